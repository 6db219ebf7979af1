"""Write results as new snapshots.

Inputs are never changed in place: a job that updates a table writes a complete new snapshot
to a fresh folder, and a job that plans changes writes the plan as its own table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Folder that lists the tables published together; it is written when all of them are complete.
PUBLISHED = "published"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet; returns ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write a single string column of ready-made JSON objects as JSON-lines text files."""
    df.write.mode("errorifexists").text(path)
    return path


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write snapshots of several tables that belong together under ``out_dir``, which must not exist yet.

    Their list is written last. :func:`read_published` goes by it, so nobody reads some of the tables
    while others are still missing.
    """
    for name, df in tables.items():
        write_snapshot(df, os.path.join(out_dir, name))
    write_snapshot(spark.createDataFrame([(name,) for name in tables], "name string").coalesce(1), os.path.join(out_dir, PUBLISHED))


def read_published(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables that :func:`publish` wrote to ``out_dir``; an error if it didn't end."""
    names = [r.name for r in spark.read.parquet(os.path.join(out_dir, PUBLISHED)).collect()]
    return {name: spark.read.parquet(os.path.join(out_dir, name)) for name in names}
