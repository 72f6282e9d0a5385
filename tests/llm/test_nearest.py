"""The k-means tree against exact search."""

import random

import numpy as np
import pytest

from flowlens.llm import nearest as tree_search

KINDS = "vec_id long, embedding array<float>, rank int"


def exact(rows, every, count=20):
    """Inner products of all pairs; an id's best score counts."""
    ids = np.array([i for i, v, _ in rows])
    values = np.array([v for _, v, _ in rows], np.float32).astype(float)
    out = {}
    for i, vector in zip(ids.tolist(), values):
        if i % every == 0:
            for other, score in zip(ids.tolist(), (values * vector).sum(axis=1).tolist()):
                if other != i:
                    scores = out.setdefault(i, {})
                    scores[other] = max(score, scores.get(other, score))
    return {i: sorted(((-s, o) for o, s in found.items()))[:count] for i, found in out.items()}


def some_rows(seed, size, width=16):
    """Made-up vectors: clusters of uneven spread and length, and many copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + rng.normal(size=width) * (0.1 + i % 5 / 5)).tolist(), 0) for i in range(size)]
    return [(i, centres[0].tolist() if i % 3 == 1 else v, x) for i, v, x in rows]


@pytest.mark.parametrize("cell", [300, 16_384])
def test_finds_most_true_neighbours(spark, monkeypatch, cell):
    monkeypatch.setattr(tree_search, "CELL_ROWS", cell)
    rows = some_rows(cell, 3000)
    found = {}
    for r in tree_search.nearest(spark.createDataFrame(rows, KINDS).repartition(4), "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    expected, hits = exact(rows, 20), 0
    assert found.keys() == expected.keys()
    for query, best in expected.items():
        got = sorted(found[query])
        assert [g[0] for g in got] == list(range(1, 21))
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len({o for _, o in best} & {g[1] for g in got})
    assert hits >= 0.9 * 20 * len(expected)


def test_small_and_odd_tables_are_exact(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(5)], 0) for i in range(50)]
    rows += [(7, [9.0] * 5, 0)] * 30 + rows[:3] + [(20, [1.0, 2.0, 0.0, 0.0, 0.0], 0)]
    odd = [(60, None, 0), (61, [0.0] * 5, 0), (62, [1.0, None], 0), (63, [float("nan")] * 5, 0), (None, [1.0] * 5, 0), (80, [float("inf")] * 5, 1)]
    table = spark.createDataFrame(rows + odd, KINDS)
    got = {}
    for r in tree_search.nearest(table, "vec_id % 20 = 0", count=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert {q: [v for _, v in sorted(x)] for q, x in got.items()} == {q: [o for _, o in x] for q, x in exact(rows, 20, 10).items()}
    few = tree_search.nearest(table.where("vec_id < 4"), "vec_id = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert tree_search.nearest(table.limit(0), "vec_id = 0").count() == 0
    assert tree_search.nearest(table, "vec_id = 999").count() == 0
