"""How far the sources of each language differ in the words that they use.

Texts are indexed in a single pass. Each task counts words by source in a block of memory; when the
block is full, it leaves the task as a run sorted by word. Spark's shuffle merges the runs of each
hash shard into one row per language and word: its frequency in every source that has it.

Two sources are compared over all words of their language, but most words are missing from most
sources. So the comparison starts from what every pair would score if no source had a word that the other
has, which takes only the sources' histograms of counts. Then the words stream by once more, and each
corrects the pairs of sources that share it.

The table of sources goes to every task. It needs no check of its size, because the result has a row for
each two sources of a language, the square of that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import text_slices
from quayside.session import new_run_dir

#: Shares are counted in parts of this.
WHOLE = 1_000_000_000
#: Documents of its language that a word must occur in.
MIN_DOCS = 3
#: Words by source that a task counts in memory before it hands them over.
BLOCK_ROWS = 2_000_000
#: Pairs of sources that one step corrects, and sums that a task keeps.
PAIR_ROWS = 2_000_000
SLICE = 4_000_000
#: Bytes that make up words: letters, and all beyond ASCII.
_IN_WORD = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_KEYS = ["source", "term"]


def word_counts(texts: pa.Array, sources: np.ndarray) -> pa.Table:
    """Occurrences (``n``) and texts (``docs``) of each word in each source; ``sources`` has one number for each text."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    inside, edge = _IN_WORD[data], np.zeros(len(data) + 1, bool)
    edge[offsets - offsets[0]] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    letters = np.cumsum(np.append(0, inside))
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(letters[starts], letters[-1])), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    text = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
    size = max(len(words.dictionary), 1)
    in_text, n = np.unique(text * size + words.indices.to_numpy(), return_counts=True)
    in_source, which = np.unique(sources[in_text // size] * size + in_text % size, return_inverse=True)
    return pa.table({
        "source": in_source // size, "term": words.dictionary.take(pa.array(in_source % size)),
        "n": np.bincount(which, n, len(in_source)).astype(np.int64), "docs": np.bincount(which, minlength=len(in_source)).astype(np.int64)})


def add_up(tables: list[pa.Table], keys: list[str], sums: list[str]) -> pa.Table:
    """One row for each of the ``keys`` in all tables."""
    whole = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([(s, "sum") for s in sums])
    return whole.rename_columns([*keys, *sums])


def index_runs(docs: DataFrame, sources: dict[tuple[str, str], int], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Runs of ``source``, ``term``, ``n`` and ``docs`` over the texts of ``docs`` (``lang``, ``source``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.Table] = []
        for part in text_slices(batches, most=SLICE):
            own = np.array([sources[key] for key in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)], np.int64)
            block.append(word_counts(part.column("text"), own))
            if sum(map(len, block)) > block_rows:
                block = [add_up(block, _KEYS, ["n", "docs"])]
                if len(block[0]) > block_rows // 2:
                    yield from block.pop().sort_by("term").to_batches(max_chunksize=50_000)
        if block:
            yield from add_up(block, _KEYS, ["n", "docs"]).sort_by("term").to_batches(max_chunksize=50_000)

    return docs.mapInArrow(run, "source long, term string, n long, docs long")


# ---------------------------------------------------------------- exact shares and distances


def divided(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column) -> Column:
    """One more than ``WHOLE * (n + 1) / total``, rounded down; in three steps of a thousand, to stay within 64 bits."""
    rest, found = n + 1, F.lit(0)
    for _ in range(3):
        found, rest = found * 1000 + divided(rest * 1000, total), (rest * 1000) % total
    return found + 1


def distance(p: Column, q: Column) -> Column:
    return divided((p - q) * (p - q), q)


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``share`` for arrays."""
    rest, found = n + 1, 0
    for _ in range(3):
        found, rest = found * 1000 + rest * 1000 // total, rest * 1000 % total
    return found + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


# ---------------------------------------------------------------- comparison


def pair_corrections(postings: DataFrame, totals: np.ndarray) -> DataFrame:
    """What shared words change in the distances between sources: ``a``, ``b`` and ``value``, to be added up.

    ``totals`` has, for each source, what its shares are parts of.
    """
    size = len(totals)
    without = shares(np.zeros(size, np.int64), np.maximum(totals, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list[pa.Table] = []
        for batch in batches:
            source, n = batch.column("sources").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            per_word = pc.list_value_length(batch.column("sources")).to_numpy().astype(np.int64)
            k = np.repeat(per_word, per_word)
            first = np.repeat(np.cumsum(per_word) - per_word, per_word)
            p, p0, upto = shares(n, totals[source]), without[source], np.cumsum(k)
            at = 0
            while at < len(k):
                end = max(at + 1, int(np.searchsorted(upto, upto[at] - k[at] + PAIR_ROWS, side="right")))
                own = k[at:end]
                a = np.repeat(np.arange(at, end), own)
                b = np.arange(len(a)) - np.repeat(np.cumsum(own) - own, own) + np.repeat(first[at:end], own)
                a, b = a[a != b], b[a != b]
                value = distances(p[a], p[b]) - distances(p[a], p0[b]) - distances(p0[a], p[b]) + distances(p0[a], p0[b])
                sums.append(pa.table({"pair": source[a] * size + source[b], "value": value}).group_by("pair", use_threads=False)
                            .aggregate([("value", "sum")]).rename_columns(["pair", "value"]))
                at = end
                if sum(map(len, sums)) > PAIR_ROWS:
                    sums = [add_up(sums, ["pair"], ["value"])]
                    if len(sums[0]) > PAIR_ROWS // 2:
                        yield from sums.pop().to_batches()
        if sums:
            yield from add_up(sums, ["pair"], ["value"]).to_batches()

    return postings.select("sources", "counts").mapInArrow(run, "pair long, value long").select(
        divided(F.col("pair"), F.lit(size)).alias("a"), (F.col("pair") % size).alias("b"), "value")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language, and each source with its whole language.

    Words are runs of letters and of signs beyond ASCII, in lower case as far as ASCII goes; those in at
    least ``min_docs`` documents of their language count. A source's share ``p`` of a word is
    ``1 + floor(10^9 * (n + 1) / (N + V))``: ``n`` of its ``N`` counted words are this one, of ``V`` different ones in
    the language. Its distance from a share ``q`` is ``floor((p - q)^2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, an item is another source of
    the language, and the value adds up the distances of all words from that source's shares. In part ``term``,
    items are the ``top_terms`` words that the source uses more than its language does, with their distance. Ranks
    count from 1, highest value first, then by item. Null texts, languages and sources count as empty;
    every source has its pairs, with or without words. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    names = [tuple(r) for r in rows.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}
    lang_of = np.array([langs[lang] for lang, _ in names], np.int64)

    numbered = spark.createDataFrame([(i, langs[lang]) for i, (lang, _) in enumerate(names)], "source long, lang int")
    counted = (
        index_runs(rows, {name: i for i, name in enumerate(names)}).join(F.broadcast(numbered), "source")
        .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
        .where(F.col("docs") >= min_docs)
    )
    folder = new_run_dir(spark, "postings")
    counted.select("lang", "term", "n", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")).write.parquet(folder)
    postings = spark.read.parquet(folder)

    different, words = np.zeros((2, len(langs)), np.int64)
    for r in postings.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n")).collect():
        different[r.lang], words[r.lang] = r.terms, r.n
    by_source = postings.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("e"), F.col("n").alias("lang_n")).select(
        "lang", "term", "lang_n", F.col("e.sources").alias("source"), F.col("e.counts").alias("n"))
    histogram = by_source.groupBy("source", "n").agg(F.count("*").alias("terms"))
    own, kinds = np.zeros((2, len(names)), np.int64)
    for r in histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("terms")).alias("n"), F.sum("terms").alias("terms")).collect():
        own[r.source], kinds[r.source] = r.n, r.terms
    totals = own + different[lang_of]
    table = spark.createDataFrame(
        [(i, *names[i], int(lang_of[i]), int(totals[i]), int(kinds[i]), int(different[lang_of[i]]), int((words + different)[lang_of[i]]))
         for i in range(len(names))], "id long, lang string, source string, lang_id int, total long, kinds long, terms long, lang_total long")

    def side(name: str) -> DataFrame:
        known = table.withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.greatest("total", F.lit(1)))))
        return F.broadcast(known.select("lang_id", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "total", "kinds", "none", "terms")]))

    two = side("a").join(side("b"), "lang_id").where("a_id <> b_id")
    unshared = two.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), F.coalesce(
        (F.col("a_terms") - F.col("a_kinds") - F.col("b_kinds")) * distance(F.col("a_none"), F.col("b_none")), F.lit(0)).alias("value"))
    one = histogram.join(side("a"), F.col("source") == F.col("a_id")).join(side("b"), "lang_id").where("a_id <> b_id")
    p = share(F.col("n"), F.col("a_total"))
    one = one.groupBy("a_id", "b_id").agg(
        F.sum(F.col("terms") * distance(p, F.col("b_none"))).alias("ahead"), F.sum(F.col("terms") * distance(F.col("b_none"), p)).alias("back"))
    one = one.select(F.inline(F.array(
        F.struct(F.col("a_id").alias("a"), F.col("b_id").alias("b"), F.col("ahead").alias("value")),
        F.struct(F.col("b_id").alias("a"), F.col("a_id").alias("b"), F.col("back").alias("value")))))
    about = F.broadcast(table.select(F.col("id").alias("a"), "lang", "source", "total", "lang_total"))
    pairs = (
        unshared.unionByName(one).unionByName(pair_corrections(postings, totals)).groupBy("a", "b").agg(F.sum("value").alias("value"))
        .join(about, "a").join(F.broadcast(table.select(F.col("id").alias("b"), F.col("source").alias("item"))), "b")
        .select("a", "lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    terms = (
        by_source.select(F.col("source").alias("a"), "term", "n", "lang_n").join(about, "a").withColumn("p", p).withColumn("q", q).where("p > q")
        .select("a", "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    )
    order = Window.partitionBy("a").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)).drop("a")
