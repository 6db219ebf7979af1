"""Near-duplicate documents by consistent weighted sampling of word shingles.

A document is the weighted set of its five-word shingles. A shingle's weight grows with the
logarithm of its count in the text, and shrinks a little if more than one document in a hundred has
it; document counts come from a fixed-size table over all texts. Improved consistent weighted
sampling draws ``SAMPLES`` shingles from each set so that two documents draw the same one as often
as their weighted Jaccard similarity says. Documents that agree on a whole band of samples are
candidates.

Documents with equal sets are collapsed first. In each bucket of a band, every document is compared
with two leaders that the bucket picks by hash, which joins most groups at ``n`` comparisons for a
bucket of ``n``. Buckets whose documents are not all in one group after that are compared in full, in
tiles of bounded size that return group labels, never a row per pair. Similarity is always the exact
weighted Jaccard similarity, and links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import connected_components, cut, text_slices
from quayside.llm.hashing import BLANKS, ODD, Words, distinct, mix
from quayside.llm.near_vectors import smallest_reached

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
#: Bits of a shingle's hash that choose its slot in the table of document counts.
SLOT_BITS = 18
#: Share of documents from which a shingle counts as common, and the weight that it can lose.
COMMON, DAMPING = 0.01, 0.1
#: Documents, and shingles with repeats, that a side of a tile has at most, on average.
TILE_ROWS, TILE_SHINGLES = 500, 500_000
#: Shingles that are compared at once within a tile.
COLUMNS = 2048

_RNG = np.random.default_rng(11)
_R, _LOG_C, _BETA = _RNG.gamma(2, 1, 2 ** 16), np.log(_RNG.gamma(2, 1, 2 ** 16)), _RNG.random(2 ** 16)
_PLAIN = (_LOG_C - _R * (1 - _BETA)).astype(np.float32)  # the draw of a shingle of weight 1
_TURN = _RNG.integers(1, 2 ** 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its different shingles as sorted 32-bit hashes, and their counts.

    Words are cut at spaces and line breaks, without regard to case. A shorter text is one shingle.
    """
    words = Words(texts, BLANKS)
    h, out = words.hashes(), []
    rolled = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled = (rolled + h[k:k + len(rolled)]) * ODD
    rolled = (mix(rolled) >> np.uint64(32)).astype(np.uint32)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            s = np.sort(rolled[a:b - WORDS + 1])
            new = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
            times = np.diff(np.append(new, len(s)))
            out.append((s[new], times.astype(np.uint8 if times.max() < 256 else np.uint32)))
        else:
            one = np.zeros(1, np.uint64)
            for x in h[a:b]:
                one = (one + x) * ODD
            out.append(((mix(one) >> np.uint64(32)).astype(np.uint32)[:int(b > a)], np.ones(int(b > a), np.uint8)))
    return out


def unpacked(found: bytes, count: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Shingles and their counts from the bytes of both; counts take one byte each unless one of them needs more."""
    return np.frombuffer(found, np.uint32), np.frombuffer(count, np.uint8 if len(count) < len(found) else np.uint32)


def weigh(found: np.ndarray, count: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(count, dtype=np.float32)) * rarity[found >> np.uint32(32 - SLOT_BITS)]


def signature(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One hash per band of the shingles drawn."""
    best, drawn = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(found), 4096):
        s, w = found[at:at + 4096].astype(np.uint64), weight[at:at + 4096]
        place = (mix(s)[:, None] * _TURN[None, :]) >> np.uint64(48)
        value = _PLAIN[place]
        step = np.zeros(0)
        if len(other := np.flatnonzero(w != 1)):
            r, beta = _R[place[other]], _BETA[place[other]]
            step = np.floor(np.log(w[other])[:, None] / r + beta)
            value[other] = _LOG_C[place[other]] - r * (step - beta + 1)
        first = value.argmin(axis=0)
        least = value[first, np.arange(SAMPLES)]
        levels = np.zeros(SAMPLES, np.int64)
        if len(other):
            at_other = np.searchsorted(other, first).clip(max=len(other) - 1)
            levels = np.where(other[at_other] == first, step[at_other, np.arange(SAMPLES)], 0).astype(np.int64)
        new = least < best
        best[new], drawn[new] = least[new], mix(s[first] * np.uint64(3) + levels.astype(np.uint64))[new]
    bands = np.zeros(BANDS, np.uint64)
    for row in drawn.reshape(BANDS, ROWS).T:
        bands = mix((bands + row) * ODD)
    return bands.view(np.int64)


def tile_links(sets: list[tuple[np.ndarray, np.ndarray]], a: np.ndarray, b: np.ndarray, rarity: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an index in ``a`` and one in ``b`` whose sets have a weighted Jaccard similarity of ``threshold`` or more.

    A shingle that occurs ``n`` times counts as ``n`` features whose weights add up to its own, so
    that the weight two sets share is a sum over their common features.
    """
    found, count = (np.concatenate(x) for x in zip(*sets, strict=True))
    times = count.astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    shingle = np.repeat(found, times)
    gain = np.where(nth == 1, 1, np.log(nth / np.maximum(nth - 1, 1))) * rarity[shingle >> np.uint32(32 - SLOT_BITS)]
    owner = np.repeat(np.arange(len(sets)), [int(c.sum(dtype=np.int64)) for _, c in sets])
    total = np.bincount(owner, gain, len(sets))
    _, first, column, held = np.unique(shingle.astype(np.int64) << 31 | nth, return_index=True, return_inverse=True, return_counts=True)
    common = np.flatnonzero(held > 1)
    place = np.full(len(held), -1)
    place[common] = np.arange(len(common))
    place, weight = place[column], gain[first[common]]
    order = place.argsort(kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((len(a), len(b)))
    for start in range(0, len(common), COLUMNS):
        low, high = np.searchsorted(place, (start, start + COLUMNS))
        has = np.zeros((len(sets), min(COLUMNS, len(common) - start)))
        has[owner[low:high], place[low:high] - start] = 1
        shared += (has[a] * weight[start:start + COLUMNS]) @ has[b].T
    i, k = np.nonzero(shared >= threshold * (total[a][:, None] + total[b][None, :] - shared) - 1e-9)
    return a[i], b[k]


def rarity_table(texts: DataFrame) -> np.ndarray:
    """Weight factors by slot, from the number of documents that have a shingle in the slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, documents = np.zeros(2 ** SLOT_BITS, np.int64), 0
        for part in text_slices(batches):
            for found, _ in shingles(part.column("text")):
                have[distinct(found >> np.uint32(32 - SLOT_BITS))] += 1
            documents += len(part)
        slot = np.flatnonzero(have)
        yield pa.RecordBatch.from_pydict({"slot": np.r_[-1, slot], "n": np.r_[documents, have[slot]]})

    counts = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.ones(2 ** SLOT_BITS, np.float32)
    total = max(1, counts.loc[counts["slot"] == -1, "n"].sum())
    own = counts[counts["slot"] >= 0]
    share = np.maximum(own["n"].to_numpy() / total, 1e-12)
    rarity[own["slot"].to_numpy()] = 1 - DAMPING + DAMPING * np.minimum(1, np.log(share) / np.log(COMMON))
    return rarity


def bucket_leaders(placed: DataFrame) -> DataFrame:
    """Two members, picked by hash, of each bucket (``band``, ``key``) that has several, and their number."""
    turn = F.xxhash64("id", "band")
    return placed.groupBy("band", "key").agg(
        F.min_by("id", turn).alias("first"), F.max_by("id", turn).alias("last"), F.count("*").alias("members")).where("first <> last")


def tiles_apart(placed: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that are still in several ``groups``, dealt to tiles in which each meets every other.

    Buckets of up to three are left out: comparing with two leaders compares all their members.
    """
    crowded = placed.join(leaders.where("members > 3").select("band", "key"), ["band", "key"]).join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    apart = crowded.groupBy("band", "key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("size") / TILE_SHINGLES)).cast("int").alias("parts")).where("least <> most")
    return (
        crowded.join(apart, ["band", "key"])
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("band", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id"))


def near_groups(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``group_id`` (smallest id of its group) and ``kept``.

    A text without words, and a row without an id, is a group of its own. Repeated rows are in the
    same group, and all count as kept if their id is the smallest. No documents give no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(rarity_table(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            digests, bands, sizes = [], [], []
            for found, count in shingles(part.column("text")):
                sizes.append(int(count.sum(dtype=np.int64)))
                digests.append(blake2b(found.tobytes() + count.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(signature(found, weigh(found, count, rarity.value)) if len(found) else None)
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "digest": pa.array(digests, pa.binary()), "size": pa.array(sizes, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            own = shingles(part.column("text"))
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "found": pa.array([f.tobytes() for f, _ in own], pa.binary()), "count": pa.array([c.tobytes() for _, c in own], pa.binary())})

    @F.arrow_udf("double")
    def similarity(fa: pa.Array, ca: pa.Array, fb: pa.Array, cb: pa.Array) -> pa.Array:
        out = []
        for a, na, b, nb in zip(fa, ca, fb, cb, strict=True):
            (a, na), (b, nb) = unpacked(a.as_py(), na.as_py()), unpacked(b.as_py(), nb.as_py())
            wa, wb = weigh(a, na, rarity.value), weigh(b, nb, rarity.value)
            at = np.searchsorted(b, a).clip(max=len(b) - 1)
            same = b[at] == a
            shared = float(np.minimum(wa[same], wb[at[same]]).sum())
            out.append(shared / (float(wa.sum()) + float(wb.sum()) - shared))
        return pa.array(out, pa.float64())

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        part, node = group["part"].to_numpy(), group["id"].to_numpy()
        own = list(map(unpacked, group["found"].to_pylist(), group["count"].to_pylist()))
        i, k = tile_links(own, np.flatnonzero(part == low), np.flatnonzero(part == high), rarity.value, threshold)
        reached = smallest_reached(len(node), i, k)
        linked = np.flatnonzero(reached != np.arange(len(node)))
        return pa.table({"a": node[linked], "b": node[reached[linked]]})

    signed = cut(texts.mapInArrow(sign, "id long, digest binary, size long, bands array<long>"))
    classes = signed.where("digest is not null and id is not null").groupBy("digest").agg(F.min(F.struct("id", "size", "bands")).alias("c")).select("digest", "c.*")
    placed = cut(classes.select("id", "size", F.posexplode("bands").alias("band", "key")))
    leaders = bucket_leaders(placed)
    pairs = cut(
        placed.join(leaders, ["band", "key"]).select("id", F.explode(F.array("first", "last")).alias("leader"))
        .where("id <> leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct())
    known = texts.where("id is not null").mapInArrow(sets, "id long, found binary, count binary")
    left, right = (known.select(F.col("id").alias(k), F.col("found").alias(f"found_{k}"), F.col("count").alias(f"count_{k}")) for k in "ab")
    links = cut(
        pairs.join(left, "a").join(right, "b")
        .where(similarity("found_a", "count_a", "found_b", "count_b") >= threshold).select("a", "b"))
    groups = connected_components(links)
    tiles = cut(tiles_apart(placed, leaders, groups))
    if not tiles.isEmpty():
        wanted = texts.join(tiles.select("id").distinct(), "id", "left_semi").mapInArrow(sets, "id long, found binary, count binary")
        more = tiles.join(wanted, "id").groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long")
        groups = connected_components(links.unionByName(more))
    of_class = classes.select("digest", "id").join(groups, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("group_id"))
    return signed.join(of_class, "digest", "left").withColumn(
        "group_id", F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id"))).select(
        F.col("id").alias(id_col), "group_id", F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those whose id is not the smallest of its group; columns stay as they are."""
    dropped = near_groups(docs, threshold, id_col).where("not kept").select(F.col(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
