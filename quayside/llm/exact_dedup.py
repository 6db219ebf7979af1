"""Exact deduplication of texts, with the most frequent texts removed map-side.

Each text is reduced to the SHA-256 of its normalised form. A Misra-Gries pass over the digests
(``freqItems``, one bounded map per task) finds every digest that holds more than ``SUPPORT`` of
the rows. Their exact counts and winners form a table of at most ``1 / SUPPORT`` rows, which is
broadcast: rows of those groups are decided where they lie and never meet in one task. All other
digests take an ordinary shuffle, in which no group can hold more than that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import cut, keep_rows

#: Share of all rows above which a digest counts as frequent; bounds the broadcast table.
SUPPORT = 0.0005


def normalised(text: Column) -> Column:
    """The text with each run of spaces, tabs and line breaks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent_digests(rows: DataFrame, support: float = SUPPORT) -> DataFrame:
    """A superset of the digests that hold more than ``support`` of the rows, at most ``1 / support`` of them.

    The search runs on their hexadecimal text, because binary values are not recognised as equal there.
    """
    found = rows.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], support)
    return found.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 support: float = SUPPORT) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of rows with equal normalised texts, the one with the smallest id is kept; a null id counts as
    larger than any other. If that id is repeated within the group, one of its rows is kept.
    An empty table gives no rows. Other columns of ``docs`` are ignored, whatever their names.
    """
    rows = cut(docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"),
    ).withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    winners = cut(
        rows.join(F.broadcast(frequent_digests(rows, support)), "digest", "left_semi")
        .groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")))
    hot = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (
        rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("first", first.over(group)).withColumn("group_size", F.count("*").over(group))
    )
    return hot.unionByName(rest).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row for each different normalised text; columns stay as they are."""
    keepers = exact_groups(docs, id_col, text_col).where("kept").select(
        F.col(id_col), F.col("digest").alias("_digest"))
    marked = docs.withColumn("_digest", F.unhex(F.sha2(normalised(F.col(text_col)), 256)))
    return keep_rows(marked, keepers, [id_col, "_digest"]).drop("_digest")
