"""Helpers that the corpus operators share: checkpoints, text batches and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_run_dir, shared_dir

#: Bytes of text that one slice of an Arrow batch holds at most, unless one text alone is longer.
SLICE_BYTES = 500_000


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that it survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """As ``cut``, for large results: a compressed table in the shared folder takes less room than a checkpoint."""
    folder = new_run_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def array_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slice texts so that each slice holds few bytes, or lists so that it holds few values; very long ones come alone."""
    start, held = 0, 0
    length = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    for i, n in enumerate(pc.fill_null(length(texts), 0).to_pylist()):
        if held and held + n > most:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += n
    if len(texts) > start:
        yield texts.slice(start)


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches as ``array_slices`` does their texts."""
    for batch in batches:
        start = 0
        for part in array_slices(batch.column(text_col), most):
            yield batch.slice(start, len(part))
            start += len(part)
    pa.default_memory_pool().release_unused()  # the worker may stay idle for long


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (columns ``a`` and ``b``, both bigint).

    Alternates two star contractions until the links no longer change. In each, every node's
    neighbours are tied to the smallest one, so a long chain shrinks by a constant factor a round
    and a hub costs one partially aggregated minimum. Returns ``id`` and ``component``; ids
    without links to others are not listed.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(low, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = cut(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now


def keep_rows(docs: DataFrame, keepers: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``docs`` whose ``keys`` are in ``keepers``, one for each key; nulls equal nulls."""
    from pyspark.sql import Window

    names = {k: f"_keep_{i}" for i, k in enumerate(keys)}
    right = keepers.select(*[F.col(k).alias(n) for k, n in names.items()]).distinct()
    match = None
    for k, n in names.items():
        same = docs[k].eqNullSafe(right[n])
        match = same if match is None else match & same
    once = Window.partitionBy(*keys).orderBy(F.lit(0))
    return (
        docs.join(right, match, "left_semi")
        .withColumn("_nth", F.row_number().over(once)).where("_nth = 1").drop("_nth")
    )
