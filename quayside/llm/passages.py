"""Passages that several documents share, found by MinHash over paragraphs.

Texts are cut into paragraphs of about fifteen words. Whether a word ends a paragraph depends on the
words around it alone, so a shared passage is cut alike wherever it stands, with or without
punctuation. Equal paragraphs are one from the start. Bands of MinHash values over five-word shingles bring
like ones together; their number is tuned to the recall wanted. In each bucket, paragraphs are compared
with two leaders, and then, unless that joined them all, with each other in tiles of bounded size, by
their exact Jaccard similarity. Links are joined into groups, and neighbouring paragraphs that
occur elsewhere too form passages. These grow at both ends by the words that follow or precede them
elsewhere too, since a shared passage seldom begins where a paragraph does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import connected_components, cut, text_slices, written
from quayside.llm.hashing import BLANKS, ODD, Words, distinct, mix
from quayside.llm.near_dedup import SLOT_BITS, tile_links, tiles_apart
from quayside.llm.near_vectors import smallest_reached

WORDS = 5
THRESHOLD, RECALL = 0.8, 0.95
#: MinHash values of a band: more than one, so that a frequent phrase alone does not bring unlike paragraphs together.
ROWS = 2
#: Words that a paragraph needs to be compared, and a passage to be reported.
LEAST_WORDS, LEAST_PASSAGE = 8, 20
#: Words by which a passage may grow at each end; few paragraphs are longer.
EDGE = 48
#: Share of a passage's words that the document kept for it has in paragraphs like those of the passage.
MOST = 2 / 3
#: A word ends a paragraph if its hash is the lowest among this many words on each side; so no paragraph
#: is shorter than ``LEAST_WORDS`` unless the whole text is.
AROUND = LEAST_WORDS - 1
_TURN = np.random.default_rng(5).integers(1, 2 ** 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(threshold: float, recall: float, rows: int = 1) -> int:
    """Bands of ``rows`` values with which a pair at ``threshold`` meets in ``recall`` of cases."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def lowest_around(h: np.ndarray, owner: np.ndarray, reach: int) -> np.ndarray:
    """Where a value is lower than all others of its owner up to ``reach`` places away."""
    found = np.ones(len(h), bool)
    for k in range(1, reach + 1):
        other = owner[k:] != owner[:-k]
        found[k:] &= (h[k:] < h[:-k]) | other
        found[:-k] &= (h[:-k] < h[k:]) | other
    return found


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, first word, word count, start and end (code points) of each paragraph, and all shingle hashes.

    The shingle at a paragraph's first word and those after it, but for its last four, are its own.
    """
    words = Words(texts, BLANKS, lower=False)
    h, owner = words.hashes(), words.owner
    if not len(h):
        return (np.zeros(0, np.int64),) * 5 + (np.zeros(0, np.uint64),)
    last = np.append(owner[1:] != owner[:-1], True)
    place = np.arange(len(h))
    room = np.minimum(place - words.first[owner] + 1, words.first[owner + 1] - 1 - place)
    ends = last | (lowest_around(h, owner, AROUND) & (room >= LEAST_WORDS))
    first = np.append(0, np.flatnonzero(ends)[:-1] + 1)
    count = np.diff(np.append(first, len(h)))
    shingle = np.zeros(len(h), np.uint64)
    padded = np.append(h, np.zeros(WORDS, np.uint64))
    for k in range(WORDS):
        shingle = (shingle + padded[k:k + len(h)]) * ODD
    start, end = code_points(words)
    return owner[first], first, count, start[first], end[first + count - 1], mix(shingle)


def code_points(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in its text, in code points."""
    point = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    base = point[words.offsets[words.owner]]
    return point[words.start] - base, point[words.end] - base


def surroundings(texts: pa.Array, wanted: list[list[dict]]) -> Iterator[tuple[int, int, bool, np.ndarray, np.ndarray]]:
    """The words next to each wanted place ``at``: those ``after`` it, or those before it, nearest first.

    Yields the text's number, ``at``, ``after``, up to ``EDGE`` word hashes and the places where these words end
    (``after``) or start.
    """
    words = Words(texts, BLANKS, lower=False)
    h, (start, end) = (words.hashes() >> np.uint64(32)).astype(np.uint32).view(np.int32), code_points(words)
    for i, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        for w in wanted[i]:
            k = low + int(np.searchsorted(start[low:high], w["at"]))
            near = slice(k, min(k + EDGE, high)) if w["after"] else slice(max(k - EDGE, low), k)
            turn = 1 if w["after"] else -1
            yield i, w["at"], w["after"], h[near][::turn], (end if w["after"] else start)[near][::turn]


def grown(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """``passages`` with the words at both ends that they share with the places ``left`` and ``right`` too."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = list(surroundings(part.column("text"), part.column("wanted").to_pylist()))
            i, at, after, near, edge = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(i, pa.int64())), "at": pa.array(at, pa.int32()), "after": pa.array(after, pa.bool_()),
                "near": pa.array(near, pa.list_(pa.int32())), "edge": pa.array(edge, pa.list_(pa.int32()))})

    sides = passages.select("id", "run", F.explode(F.array(
        F.struct(F.lit(False).alias("after"), F.col("start").alias("at"), F.col("left.id").alias("other"), F.col("left.start").alias("other_at")),
        F.struct(F.lit(True).alias("after"), F.col("end").alias("at"), F.col("right.id").alias("other"), F.col("right.end").alias("other_at")),
    )).alias("side")).select("id", "run", "side.*")
    places = sides.select("id", "at", "after").union(sides.select("other", "other_at", "after"))
    wanted = places.groupBy("id").agg(F.collect_set(F.struct("at", "after")).alias("wanted"))
    around = written(texts.join(wanted, "id").mapInArrow(look, "id long, at int, after boolean, near array<int>, edge array<int>"))
    there = around.select(F.col("id").alias("other"), F.col("at").alias("other_at"), "after", F.col("near").alias("near_there"))
    differs = F.array_position(F.zip_with("near", "near_there", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    more = (
        sides.join(around, ["id", "at", "after"]).join(there, ["other", "other_at", "after"])
        .withColumn("more", F.when(differs > 0, differs - 1).otherwise(F.size("near")).cast("int")).where("more > 0")
        .withColumn("border", F.element_at("edge", F.col("more")))
        .groupBy("id", "run").agg(
            (F.max(F.expr("if(after, 0, more)")) + F.max(F.expr("if(after, more, 0)"))).alias("more"),
            F.min(F.expr("if(after, null, border)")).alias("from"), F.max(F.expr("if(after, border, null)")).alias("to")))
    return passages.join(more, ["id", "run"], "left").withColumns({
        "start": F.coalesce("from", "start"), "end": F.coalesce("to", "end"), "n_words": F.col("n_words") + F.coalesce("more", F.lit(0))})


def digest_leaders(placed: DataFrame) -> DataFrame:
    """Two members of each bucket (``band``, ``key``) that has several, and their number.

    The ids are digests, so turning some of their bits is enough to pick others in each band, and the
    shuffle needs no second hash beside them.
    """
    turned, turn = F.col("id").bitwiseXOR(F.xxhash64("band")), F.xxhash64("band")
    return placed.groupBy("band", "key").agg(F.min(turned).alias("first"), F.max(turned).alias("last"), F.count("*").alias("members")).where(
        "first <> last").select("band", "key", F.col("first").bitwiseXOR(turn).alias("first"), F.col("last").bitwiseXOR(turn).alias("last"), "members")


def shared_passages(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per occurrence of a passage that also stands elsewhere.

    Columns: ``id_col``, ``start`` and ``end`` (code points, end exclusive), ``n_words``,
    ``keep_id`` (the smallest id of a document with most of it) and ``kept`` (this is the occurrence to
    keep). Passages that recur within one document count. Where a paragraph at an edge is like its copy but
    not equal, ``start`` or ``end`` may be a few words off. Texts without any, null and empty texts,
    and rows without an id have no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    bands = bands_for(threshold, RECALL, ROWS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owner, first, count, start, end, shingle = paragraphs(part.column("text"))
            use = np.flatnonzero(count >= LEAST_WORDS)
            own = np.arange(len(shingle)) - np.repeat(first, count) <= np.repeat(count, count) - WORDS
            total = np.add.reduceat(np.where(own, shingle, 0), first) if len(first) else shingle
            keys = np.zeros((len(use), bands), np.uint64)
            for k, t in enumerate(_TURN[:bands * ROWS] if len(use) else ()):
                least = np.minimum.reduceat(np.where(own, mix(shingle * t), np.uint64(2 ** 64 - 1)), first)[use]
                keys[:, k // ROWS] = mix((keys[:, k // ROWS] + least) * ODD)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(owner[use])), "start": pa.array(start[use], pa.int32()), "end": pa.array(end[use], pa.int32()),
                "n": pa.array(count[use], pa.int32()), "digest": total[use].view(np.int64),
                **{f"key_{k}": (keys[:, k] >> np.uint64(32)).astype(np.uint32).view(np.int32) for k in range(bands)}})

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owner, first, count, start, _, shingle = paragraphs(part.column("text"))
            wanted = [{w["start"]: w["digest"] for w in own} for own in part.column("wanted").to_pylist()]
            rows = [(wanted[i][s], distinct(shingle[f:f + n - WORDS + 1]).tobytes()) for i, f, n, s in zip(
                owner.tolist(), first.tolist(), count.tolist(), start.tolist(), strict=True) if n >= LEAST_WORDS and s in wanted[i]]
            yield pa.RecordBatch.from_pydict({"id": pa.array([r[0] for r in rows], pa.int64()), "shingles": pa.array([r[1] for r in rows], pa.binary())})

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        part, node = group["part"].to_numpy(), group["id"].to_numpy()
        own = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        _, name = np.unique(np.concatenate(own), return_inverse=True)
        named = np.split(name.astype(np.uint32), np.cumsum([len(x) for x in own])[:-1])
        i, k = tile_links([(x, np.ones(len(x), np.uint8)) for x in named], np.flatnonzero(part == low), np.flatnonzero(part == high),
                          np.ones(2 ** SLOT_BITS), threshold)
        reached = smallest_reached(len(node), i, k)
        linked = np.flatnonzero(reached != np.arange(len(node)))
        return pa.table({"a": node[linked], "b": node[reached[linked]]})

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = (set(np.frombuffer(x.as_py(), np.int64).tolist()) for x in (a, b))
            out.append(len(a & b) / len(a | b))
        return pa.array(out, pa.float64())

    names = [f"key_{k}" for k in range(bands)]
    blocks = written(texts.mapInArrow(split, ", ".join(["id long, start int, end int, n int, digest long", *(f"{k} int" for k in names)])))
    classes = written(blocks.groupBy("digest").agg(F.count("*").alias("copies"), F.min("n").alias("size"), *(F.min(k).alias(k) for k in names)))
    placed = classes.select(F.col("digest").alias("id"), "size", F.posexplode(F.array(*names)).alias("band", "key"))
    leaders = written(digest_leaders(placed))  # few buckets have several members; a table's size is known, so it may go to all tasks

    met = cut(
        placed.join(leaders, ["band", "key"]).select("id", F.explode(F.array("first", "last")).alias("leader"))
        .where("id <> leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct())
    ids = met.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    places = blocks.join(ids, "digest", "left_semi").groupBy("digest").agg(F.min(F.struct("id", "start")).alias("at"))
    wanted = places.groupBy("at.id").agg(F.collect_list(F.struct("at.start", "digest")).alias("wanted"))
    held = cut(texts.join(wanted, "id").mapInArrow(sets, "id long, shingles binary").dropDuplicates(["id"]))
    left, right = (held.select(F.col("id").alias(k), F.col("shingles").alias(f"shingles_{k}")) for k in "ab")
    links = cut(met.join(left, "a").join(right, "b").where(similarity("shingles_a", "shingles_b") >= threshold).select("a", "b"))
    groups = connected_components(links)
    tiles = cut(tiles_apart(placed, leaders, groups))
    if not tiles.isEmpty():
        more = tiles.join(held, "id").groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long")
        groups = connected_components(links.unionByName(more))
    shared = classes.join(groups.withColumnRenamed("id", "digest"), "digest", "left").where("copies > 1 or component is not null").select(
        "digest", F.coalesce("component", "digest").alias("component"))
    grouped = written(blocks.join(shared, "digest").select("id", "start", "end", "n", "component"))
    at = F.struct("id", "start", "end")
    order = Window.partitionBy("id").orderBy("start")
    follows = F.col("start") <= F.lag("end").over(order) + 2
    placed = grouped.withColumn("before", F.when(follows, F.lag("component").over(order)))
    first = grouped.groupBy("component").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    joints = placed.where("before is not null").groupBy("before", "component").agg(F.min(at).alias("joint"), F.count("*").alias("times")).where("times > 1")
    # A paragraph continues a passage if it follows the same one elsewhere too.
    marked = placed.join(first, "component").join(joints, ["before", "component"], "left")
    # If neither document that has one of two neighbours first has both, the first with both counts for the later one.
    apart = F.col("joint.id") > F.greatest("first.id", F.lag("first.id").over(order))
    runs = marked.withColumn("place", F.when(apart, F.col("joint")).otherwise(F.col("first"))).withColumn("run", F.sum(F.col("joint").isNull().cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    elsewhere = F.when(F.col("place") == at, F.col("last")).otherwise(F.col("place"))
    passages = runs.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").cast("int").alias("n_words"),
        F.min_by(elsewhere, "start").alias("left"), F.max_by(elsewhere, "start").alias("right"),
        F.array_sort(F.collect_list(F.struct("place", "n", at.alias("own")))).alias("parts"),
    )
    # The first document with most of the passage, where its parts, oldest first, add up to that. Parts at the edges
    # may have been cut differently there, so it isn't asked for all of them.
    found = F.aggregate("parts", F.struct(F.lit(0).alias("words"), F.lit(None).cast("long").alias("id")), lambda have, part: F.when(
        have["words"] >= MOST * F.col("n_words"), have).otherwise(F.struct((have["words"] + part["n"]).alias("words"), part["place"]["id"].alias("id"))))
    named = written(passages.select(
        "id", "run", "start", "end", "n_words", "left", "right", found["id"].alias("keep_id"),
        F.exists("parts", lambda part: part["place"] == part["own"]).alias("first")))
    return grown(named, texts).where(F.col("n_words") >= LEAST_PASSAGE).select(
        F.col("id").alias(id_col), "start", "end", "n_words", "keep_id", ((F.col("id") == F.col("keep_id")) & F.col("first")).alias("kept"))
