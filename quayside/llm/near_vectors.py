"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Two vectors at a small angle lie close together on most random projections. Within a cell, the
vectors are sorted along ``PROJECTIONS`` of them; around each vector's own value lies a window, and
the pairs that share at least as many windows as a pair at the threshold nearly always does are
compared exactly. Cells keep this from growing with the square of the input: a vector's cell in a
table is its side of a few random planes, with more planes for more vectors, and enough tables that
close pairs meet in one of them. Cells that hold many similar vectors are worked on in tiles, so no
pair is left out and no task holds a whole group. Each tile returns sums and group labels for its
vectors, never a row per pair. Identical vectors are compared once and count by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import connected_components, cut

PROJECTIONS = 16
#: Share of pairs at the threshold that may be missed, by the cells and by the windows.
MISSED = 0.001
#: Vectors a cell has on average, and a side of a tile at most, on average.
CELL_ROWS, TILE_ROWS = 2000, 2000


def directions(n: int, dim: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dim]).standard_normal((dim, n))


def cells_for(n: int, threshold: float) -> tuple[int, int]:
    """Planes for each cell, and tables, for ``n`` different vectors."""
    planes = max(0, math.ceil(math.log2(max(1, n) / CELL_ROWS)))
    together = (1 - math.acos(min(1.0, threshold)) / math.pi) ** planes
    return planes, 1 if planes == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))


def window_for(threshold: float) -> tuple[float, int]:
    """Half the width of a window, and the collisions that a pair at the threshold nearly always reaches."""
    half = 1.5 * math.sqrt(max(2 - 2 * threshold, 1e-6))
    share, below = math.erf(1.5 / math.sqrt(2)), 0.0
    for count in range(PROJECTIONS + 1):
        below += math.comb(PROJECTIONS, count) * share ** count * (1 - share) ** (PROJECTIONS - count)
        if below > MISSED:
            return half, count
    return half, PROJECTIONS


def unit_rows(vectors: pa.Array) -> np.ndarray:
    x = np.array(vectors.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def tile_links(a: np.ndarray, b: np.ndarray, cells_a: np.ndarray, cells_b: np.ndarray, table: int,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``a`` and ``b`` with a cosine of ``threshold`` or more that no earlier table brings together."""
    half, least = window_for(threshold)
    count = np.zeros((len(a), len(b)), np.uint8)
    lines = directions(PROJECTIONS, a.shape[1], 1)
    for at_a, at_b in zip((a @ lines).T, (b @ lines).T, strict=True):
        order = at_b.argsort(kind="stable")
        rank = np.empty(len(b), np.uint32)
        rank[order] = np.arange(len(b), dtype=np.uint32)
        first = np.searchsorted(at_b[order], at_a - half).astype(np.uint32)
        width = np.searchsorted(at_b[order], at_a + half, side="right").astype(np.uint32) - first
        count += rank[None, :] - first[:, None] < width[:, None]  # unsigned: what lies before wraps round
    i, k = np.nonzero(count >= least)
    for earlier in range(table):
        new = cells_a[i, earlier] != cells_b[k, earlier]
        i, k = i[new], k[new]
    near = np.concatenate([np.zeros(0, bool), *(
        np.einsum("ij,ij->i", a[i[s:s + 20_000]], b[k[s:s + 20_000]]) >= threshold for s in range(0, len(i), 20_000))])
    return i[near], k[near]


def smallest_reached(n: int, i: np.ndarray, k: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links ``i``-``k`` lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[k])
        np.minimum.at(new, k, low[i])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def vector_links(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more; ``component_id`` is the
    smallest id that links lead to. Rows without an id, and vectors that are null, empty, zero or
    have a null or non-finite component, link with nothing. Vectors of different length don't either.
    """
    rows = cut(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).withColumn("row", F.monotonically_increasing_id()))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & (F.size("v") > 0) & ~bad & F.exists("v", lambda x: x != 0)
    good = rows.where(F.coalesce(usable, F.lit(False)))
    classes = cut(good.groupBy("v").agg(F.min("id").alias("low"), F.count("*").alias("size"), F.min("row").alias("node")))
    planes, tables = cells_for(classes.count(), threshold)

    @F.arrow_udf("array<long>")
    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for v in batches:
            found: list = [None] * len(v)
            lengths = v.value_lengths().to_numpy()
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                side = unit_rows(v.take(pa.array(own))) @ directions(tables * planes, dim, 0) > 0
                codes = side.reshape(len(own), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
                for i, c in zip(own, codes.reshape(len(own), tables), strict=True):
                    found[i] = c
            yield pa.array(found, pa.list_(pa.int64()))

    def links(key: tuple, group: pa.Table) -> pa.Table:
        table, low, high = key[0].as_py(), key[3].as_py(), key[4].as_py()
        part, node, size = (group[c].to_numpy() for c in ("part", "node", "size"))
        x, codes = unit_rows(group["v"].combine_chunks()), np.array(group["cells"].to_pylist())
        a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
        i, k = tile_links(x[a], x[b], codes[a], codes[b], table, threshold)
        i, k = a[i], b[k]
        if low == high:
            i, k = i[i < k], k[i < k]
        count = np.bincount(i, size[k], len(x)) + np.bincount(k, size[i], len(x))
        linked = np.flatnonzero(count)
        return pa.table({"a": node[linked], "b": node[smallest_reached(len(x), i, k)[linked]], "n": count[linked].astype(np.int64)})

    placed = cut(classes.withColumn("cells", cells("v")))
    spread = placed.select("*", F.size("v").alias("dim"), F.posexplode("cells").alias("table", "cell"))
    crowd = spread.groupBy("table", "dim", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    tiles = (
        spread.join(crowd, ["table", "dim", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("table", "dim", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "part", "node", "size", "v", "cells")
    )
    found = cut(tiles.groupBy("table", "dim", "cell", "low", "high").applyInArrow(links, "a long, b long, n long"))
    degree = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found).withColumnRenamed("id", "node")
    known = classes.join(groups, "node", "left").join(degree, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = known.groupBy("component").agg(F.min("low").alias("component_id"))
    classed = known.join(lowest, "component").select(F.col("v").alias("w"), "component_id", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    own = good.join(classed, F.col("v") == F.col("w")).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return own.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
