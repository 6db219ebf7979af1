"""Read the platform's Parquet tables.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Readers return
lazy DataFrames, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLATFORM_TABLES = (
    "log_records", "index_catalog", "resources", "containers", "lambdas", "api_endpoints",
    "entitlements", "policy_rules", "policy_events", "key_changes", "invocations", "events",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))
