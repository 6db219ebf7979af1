"""Ordered scans within groups that stay balanced when one group holds most of the rows.

A window partitioned by a group sends the whole group to one task. For positions and running
sums this module range-partitions the rows by (group, order) instead, so a hot group is split
across many tasks in order. Each task computes local running sums per (task, group); a small
table of per-(task, group) totals, prefix-summed over tasks, supplies what came before.

The range-partitioned rows are checkpointed to the shared checkpoint folder before both uses:
range bounds come from sampling, and two independent samplings could assign a row to
different chunks. The checkpoint fixes one assignment and also cuts the lineage, so a lost
executor is recovered from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir


def _as_order(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                value: Column | None = None, name: str = "running",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` (row count when None) within each group.

    Rows are ordered by ``order_cols`` (column names or sort expressions such as
    ``F.desc("score")``); the order should be total within a group. Null group keys form their
    own group.
    """
    weight = F.lit(1).cast("bigint") if value is None else value
    return running_sums(df, group_cols, order_cols, {name: weight}, num_partitions=num_partitions)


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                 sums: dict[str, Column], totals: bool = False, earlier: bool = False,
                 num_partitions: int | None = None, restart: Column | None = None, copies: bool = False) -> DataFrame:
    """Add one inclusive running sum per entry of ``sums`` within each group, in one ordered pass.

    With ``totals``, also add ``<name>_total``: the sum over the whole group. Totals come from
    the small per-(task, group) table, so no extra join on the group key is needed. With
    ``earlier``, also add ``<name>_earlier``: the sum without the row itself.

    Rows where ``restart`` is true start all sums anew; nothing summed before has an effect on them, and
    ``<name>_earlier`` is the sum at the row before. Totals are not added then. With ``copies``, rows that
    are equal in all columns are taken as one; they meet in the same task, so this needs no other shuffle.
    """
    order = [_as_order(c) for c in order_cols]
    names = list(sums)
    weights = {n: f"_w_{i}" for i, n in enumerate(names)}
    ranged = df
    for n in names:
        ranged = ranged.withColumn(weights[n], sums[n])
    tasks = _partitions(df, num_partitions)
    if restart is not None:
        ranged = ranged.withColumn("_restart", F.coalesce(restart, F.lit(False)))
        tasks *= 2  # each of them sorts its rows twice, so it gets half as many
    ranged = ranged.repartitionByRange(tasks, *[F.col(c) for c in group_cols], *order)
    if copies:
        ranged = ranged.distinct()
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    if restart is not None:
        return _sums_since_restart(ranged, df.columns, group_cols, order, weights, earlier, tasks)
    chunk = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged
    for n in names:
        local = local.withColumn(f"_l{weights[n]}", F.sum(weights[n]).over(chunk))
        if earlier:
            local = local.withColumn(f"_e{weights[n]}", F.sum(weights[n]).over(chunk.rowsBetween(Window.unboundedPreceding, -1)))
    per_chunk = local.groupBy("_pid", *group_cols).agg(
        *[F.sum(weights[n]).alias(f"_c{weights[n]}") for n in names])
    group = Window.partitionBy(*group_cols)
    chunks_before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before_cols = [F.coalesce(F.sum(f"_c{weights[n]}").over(chunks_before), F.lit(0)).alias(f"_b{weights[n]}")
                   for n in names]
    if totals:
        before_cols += [F.sum(f"_c{weights[n]}").over(group).alias(f"{n}_total") for n in names]
    before = per_chunk.select(
        F.col("_pid").alias("_bpid"), *[F.col(c).alias(f"_b_{c}") for c in group_cols], *before_cols)
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_pid") == F.col("_bpid")] + [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in group_cols],
    )
    joined = local.join(before, cond, "inner")
    for n in names:
        joined = joined.withColumn(n, F.col(f"_b{weights[n]}") + F.col(f"_l{weights[n]}"))
        if earlier:
            joined = joined.withColumn(f"{n}_earlier", F.col(f"_b{weights[n]}") + F.coalesce(f"_e{weights[n]}", F.lit(0)))
    helpers = ["_pid", "_bpid", *[f"_b_{c}" for c in group_cols]]
    for n in names:
        helpers += [weights[n], f"_l{weights[n]}", f"_e{weights[n]}", f"_b{weights[n]}"]
    return joined.drop(*helpers)


def _sums_since_restart(ranged: DataFrame, columns: list[str], group_cols: list[str], order: list[Column],
                        weights: dict[str, str], earlier: bool, tasks: int) -> DataFrame:
    """Running sums of the ``weights`` columns since the last row with ``_restart``.

    Each task's rows of a group are a chunk, which restarts cut into parts. Only the first part goes on
    from what earlier chunks left, which is found with the last row of each chunk.
    """
    # The number is given, so that small chunks are not gathered into fewer and larger tasks.
    local = ranged.withColumn("_group", F.struct(*group_cols)).drop(*group_cols).repartition(tasks, "_pid", "_group")
    chunk = Window.partitionBy("_pid", "_group")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn("_part", F.sum(F.col("_restart").cast("int")).over(chunk.orderBy(*order).rowsBetween(*so_far)))
    part = Window.partitionBy("_pid", "_group", "_part").orderBy(*order).rowsBetween(*so_far)
    local = local.withColumns({f"_l{w}": F.sum(w).over(part) for w in weights.values()})
    steps = chunk.orderBy("_part", *order)

    chunks = Window.partitionBy("_group").orderBy("_pid")
    run = Window.partitionBy("_group", "_run").orderBy("_pid").rowsBetween(*so_far)
    left = (
        local.withColumn("_next", F.lead("_pid").over(steps)).where(F.col("_next").isNull())
        .withColumn("_run", F.sum((F.col("_part") > 0).cast("int")).over(chunks.rowsBetween(*so_far)))
        .withColumns({f"_o{w}": F.sum(f"_l{w}").over(run) for w in weights.values()})
        .select("_pid", "_group", *[F.coalesce(F.lag(f"_o{w}").over(chunks), F.lit(0)).alias(f"_b{w}") for w in weights.values()])
    )
    if earlier:
        local = local.withColumns({"_epart": F.lag("_part", 1, 0).over(steps)} | {f"_e{w}": F.lag(f"_l{w}").over(steps) for w in weights.values()})
    joined = local.join(left, ["_pid", "_group"])
    found = [F.col("_group")[c].alias(c) if c in group_cols else F.col(c) for c in columns]
    for name, w in weights.items():
        found.append((F.col(f"_l{w}") + F.when(F.col("_part") == 0, F.col(f"_b{w}")).otherwise(F.lit(0))).alias(name))
        if earlier:
            found.append((F.coalesce(f"_e{w}", F.lit(0)) + F.when(F.col("_epart") == 0, F.col(f"_b{w}")).otherwise(F.lit(0))).alias(f"{name}_earlier"))
    return joined.select(*found)


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                    name: str = "pos", num_partitions: int | None = None,
                    size_name: str | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row within its group under ``order_cols``.

    With ``size_name``, also add the group's row count under that name.
    """
    counted = running_sums(df, group_cols, order_cols, {"_n": F.lit(1).cast("bigint")},
                           totals=size_name is not None, num_partitions=num_partitions)
    counted = counted.withColumn(name, F.col("_n") - 1).drop("_n")
    if size_name is not None:
        counted = counted.withColumnRenamed("_n_total", size_name)
    return counted
