"""Shared pieces of the streaming jobs: table sources, bounded triggers and idempotent batch output.

Each job reads a table as a file stream, bounds every micro-batch by the size of its files, and
writes through ``foreachBatch``. A micro-batch writes its rows to its own folder
``batch=<id>`` of the output table, overwriting it: when a stopped query restarts, Spark replays
the last uncommitted batch with the same id, so the replay replaces the partial output instead
of adding to it. Progress lives in the checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Bytes of files taken per micro-batch unless the caller gives a number of files. What a batch costs
# besides its rows is paid for so much input, however many files hold it.
BATCH_BYTES = 256 << 20


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` (a folder of files, or one file) as a stream from its start.

    A batch takes ``files_per_batch`` files, or as many as ``BATCH_BYTES`` hold, but at least one.
    The schema is taken from the table as it is now. A single file is addressed by a one-file
    glob, since file streams list folders.
    """
    schema = spark.read.parquet(path).schema
    source = path if path_is_dir(spark, path) else path[:-1] + "[" + path[-1] + "]"
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*bound).parquet(source)


def batch_folder(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch={batch_id}")


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing what a failed attempt left."""
    df.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows written to an output table, with the ``batch`` that wrote them."""
    schema += ", batch bigint"
    if not path_is_dir(spark, out_dir) or not any(n.startswith("batch=") for n in list_names(spark, out_dir)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)


def read_output(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows written to an output table, without the batch column."""
    return read_batches(spark, out_dir, schema).drop("batch")


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in bounded batches, then stop; resumes from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
