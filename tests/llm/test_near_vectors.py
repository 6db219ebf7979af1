import numpy as np
import pytest

from quayside.llm import near_vectors


def by_hand(ids, vectors, threshold=0.95):
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    low = np.array(ids)
    while True:
        new = np.where(near, low[None, :], low.max()).min(axis=1)
        if (new == low).all():
            return {i: (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), low, strict=True)}
        low = new


@pytest.mark.parametrize("cell_rows", [2000, 40])
def test_links_and_components_match_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(near_vectors, "TILE_ROWS", cell_rows)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((200, 24))
    chain = np.array([np.eye(24)[0] * np.cos(t) + np.eye(24)[1] * np.sin(t) for t in np.arange(12) * 0.3])
    crowd = base[0] + 0.1 * rng.standard_normal((300, 24))
    pairs = base[:50] + 0.15 * rng.standard_normal((50, 24))
    vectors = np.concatenate([base, chain, crowd, pairs, base[:5], np.repeat(base[7:8], 60, 0)]).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, v.tolist(), 1, 2) for i, v in zip(ids, vectors, strict=True)]
    got = near_vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_hand(ids, vectors)


def test_unusable_vectors_stay_alone(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [1e-30, 1e-30]), (8, [1e30, 1e30]), (None, [1.0, 1.0]), (9, [1.0, 1.0, 1.0]), (9, [1.0, 1.0, 1.0])]
    got = near_vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, None)] + [(7, 1, 7, True), (8, 1, 7, False), (9, 1, 9, True), (9, 1, 9, True)], key=str)
    assert near_vectors.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
