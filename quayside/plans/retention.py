"""Retention jobs: decide which dated indices to delete and what the deletion saves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.retention import (
    DEFAULT_AGE_DAYS, DEFAULT_AS_OF, classify_dated, dated_prefix, size_in_bytes,
)
from quayside.sources.snapshots import write_snapshot
from quayside.sources.tables import read_table


def clean_dated_indices(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        age_days: int = DEFAULT_AGE_DAYS) -> DataFrame:
    """Every catalog index with its trailing date, age, future flag, document count and status."""
    catalog = read_table(spark, root, "index_catalog").select("index_name", "docs_count")
    return classify_dated(catalog, "index_name", as_of, age_days).select(
        "index_name", "index_date", "age_days", "is_future",
        F.col("docs_count").try_cast("bigint").alias("docs"), "status",
    )


def apply_index_retention(spark: SparkSession, root: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                          age_days: int = DEFAULT_AGE_DAYS) -> dict[str, str]:
    """Write the catalog of kept indices as a new snapshot and the list of indices to delete."""
    catalog = read_table(spark, root, "index_catalog")
    decided = classify_dated(catalog, "index_name", as_of, age_days)
    kept = decided.where(F.col("status") == "kept").select(*catalog.columns)
    to_delete = decided.where(F.col("status") == "expired").select("index_name", "index_date", "age_days")
    return {
        "kept": write_snapshot(kept, os.path.join(out_dir, "index_catalog")),
        "delete": write_snapshot(to_delete, os.path.join(out_dir, "indices_to_delete")),
    }


def event_index_retention(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          age_days: int = DEFAULT_AGE_DAYS) -> DataFrame:
    """Daily event indices ``<event_type>-<yyyy-MM-dd>`` due for deletion, with their event counts.

    The counts are a partial-then-final aggregation on the index name, so the shuffle carries
    one row per (map task, index), not one per event.
    """
    events = read_table(spark, root, "events").select("event_type", "ts")
    per_index = (
        events.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull())
        .select(F.concat_ws("-", "event_type", F.date_format("ts", "yyyy-MM-dd")).alias("index_name"))
        .groupBy("index_name")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    return (
        classify_dated(per_index, "index_name", as_of, age_days)
        .where(F.col("status") == "expired")
        .select("index_name", "n_docs", "age_days")
    )


def retention_savings_by_prefix(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                age_days: int = DEFAULT_AGE_DAYS) -> DataFrame:
    """Per index family: dated indices, how many expire, and the documents and bytes they hold."""
    catalog = read_table(spark, root, "index_catalog").select("index_name", "docs_count", "store_size")
    decided = classify_dated(catalog, "index_name", as_of, age_days).where(F.col("index_date").isNotNull())
    expired = F.col("status") == "expired"
    return (
        decided.withColumn("prefix", dated_prefix(F.col("index_name")))
        .groupBy("prefix")
        .agg(
            F.count(F.lit(1)).alias("indices"),
            F.count_if(expired).alias("expired"),
            F.coalesce(F.sum(F.when(expired, F.coalesce(F.col("docs_count").try_cast("bigint"), F.lit(0)))),
                       F.lit(0)).cast("bigint").alias("expired_docs"),
            F.coalesce(F.sum(F.when(expired, F.coalesce(size_in_bytes(F.col("store_size")), F.lit(0.0)))),
                       F.lit(0.0)).alias("expired_bytes"),
        )
    )


_DATED = """
    CASE WHEN length(index_name) >= 10
              AND regexp_full_match(right(index_name, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(right(index_name, 10), '%Y-%m-%d') AS DATE) END"""

_AGE = """CAST(abs(trunc(date_diff('second', CAST(index_date AS TIMESTAMP),
                 TIMESTAMP '2024-01-31 12:00:00') / 86400.0)) AS INTEGER)"""

# DuckDB statement of clean_dated_indices with its default parameters.
CLEAN_DATED_INDICES_SQL = f"""
WITH d AS (SELECT index_name, docs_count, {_DATED} AS index_date FROM index_catalog),
a AS (SELECT *, {_AGE} AS age_days FROM d)
SELECT index_name, index_date, age_days,
       CAST(index_date AS TIMESTAMP) > TIMESTAMP '2024-01-31 12:00:00' AS is_future,
       TRY_CAST(docs_count AS BIGINT) AS docs,
       CASE WHEN age_days >= 14 THEN 'expired' ELSE 'kept' END AS status
FROM a
"""

# DuckDB statement of event_index_retention.
EVENT_INDEX_RETENTION_SQL = f"""
WITH i AS (SELECT event_type || '-' || strftime(ts, '%Y-%m-%d') AS index_name, count(*) AS n_docs
           FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
d AS (SELECT *, {_DATED} AS index_date FROM i),
a AS (SELECT *, {_AGE} AS age_days FROM d)
SELECT index_name, n_docs, age_days FROM a WHERE age_days >= 14
"""

# DuckDB statement of retention_savings_by_prefix.
RETENTION_SAVINGS_BY_PREFIX_SQL = f"""
WITH d AS (SELECT index_name, docs_count, store_size, {_DATED} AS index_date FROM index_catalog),
a AS (SELECT *, {_AGE} AS age_days,
             CASE WHEN ends_with(left(index_name, length(index_name) - 10), '-')
                  THEN left(index_name, length(index_name) - 11)
                  ELSE left(index_name, length(index_name) - 10) END AS prefix,
             TRY_CAST(regexp_extract(store_size, '^([0-9]*\\.?[0-9]+)(b|kb|mb|gb)$', 1) AS DOUBLE)
               * CASE regexp_extract(store_size, '^([0-9]*\\.?[0-9]+)(b|kb|mb|gb)$', 2)
                   WHEN 'b' THEN 1 WHEN 'kb' THEN 1024 WHEN 'mb' THEN 1048576 WHEN 'gb' THEN 1073741824 END
               AS bytes
      FROM d WHERE index_date IS NOT NULL)
SELECT prefix, count(*) AS indices, count(*) FILTER (WHERE age_days >= 14) AS expired,
       CAST(coalesce(sum(CASE WHEN age_days >= 14 THEN coalesce(TRY_CAST(docs_count AS BIGINT), 0) END), 0) AS BIGINT)
         AS expired_docs,
       coalesce(sum(CASE WHEN age_days >= 14 THEN coalesce(bytes, 0) END), 0.0) AS expired_bytes
FROM a GROUP BY prefix
"""
