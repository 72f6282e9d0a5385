"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest

from flowlens.llm import hard_negatives

KINDS = "vec_id long, embedding array<float>, label int"


def plain(rows, every, positives=5, negatives=10):
    """All pairs, in exact whole numbers."""
    kept = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        value = (str(label), [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[i] = min(value, kept.get(i, value))
    out = set()
    for a, (label, vector) in kept.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in kept.items() if i != a)
        for up, positive, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [s for s in scores if s[2] != label and -30 * up <= -100 * s[0] <= -90 * up][:negatives]
            out |= {(a, positive, rank, i, -up, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


def some_rows(seed, size, width=20):
    """Made-up vectors: random ones, a tight group, copies, and rows that don't count."""
    rng = random.Random(seed)
    centre = [rng.gauss(0, 0.3) for _ in range(width)]
    rows = []
    for i in range(size):
        vector = [rng.gauss(0, 0.25) for _ in range(width)] if i % 3 else [c + rng.gauss(0, 0.05) for c in centre]
        rows.append((i, centre if i % 10 == 9 else vector, rng.randrange(4)))
    odd = [(size, None, 1), (size + 1, [None] * width, 1), (size + 2, [float("nan")] * width, 1), (size + 3, [float("inf")] * width, 2)]
    odd += [(size + 4, [0.0] * width, 1), (None, centre, 1), (size + 5, centre, None), (size + 6, [], 1), (size + 7, centre[:7], 3)]
    return rows + odd + rows[:9] + [(5, centre, 0), (20, centre, 9)]


@pytest.mark.parametrize("block", [40, 100_000])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rows = some_rows(block, 260)
    found = hard_negatives.mine(spark.createDataFrame(rows, KINDS).repartition(3), "vec_id % 20 = 0").collect()
    expected = plain(rows, 20)
    assert len(expected) > 300
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_few_or_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (3, [-1.0, 0.0], 2)]
    table = spark.createDataFrame(rows, KINDS)
    found = hard_negatives.mine(table, "vec_id = 0").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine(table.limit(0), "vec_id = 0").count() == 0
    assert hard_negatives.mine(table, "vec_id = 77").count() == 0


def test_postings_lose_nothing():
    rng = np.random.default_rng(2)
    rows, anchors = np.floor(rng.normal(0, 60, (300, 33))), np.floor(rng.normal(0, 60, (17, 33)))
    allowed, least = rng.random((17, 300)) < 0.8, rng.uniform(-20_000, 60_000, 17)
    scores = anchors @ rows.T
    index = hard_negatives.Postings(rows, (least / np.linalg.norm(anchors, axis=1)).min())
    a, r, s = index.join(anchors, allowed, least)
    expected = allowed & (scores >= least[:, None])
    assert set(zip(a, r)) == set(zip(*np.nonzero(expected))) and np.array_equal(s, scores[a, r])


def test_high_thresholds_keep_close_rows():
    """Made-up vectors: some are nearly the anchor, and all others drop out on the way."""
    rng = np.random.default_rng(3)
    anchor = np.floor(rng.normal(0, 60, 64))
    rows = np.floor(np.concatenate([anchor + rng.normal(0, 5, (20, 64)), rng.normal(0, 60, (300, 64))]))
    scores = rows @ anchor
    for share in (0.5, 0.7, 0.9, 0.95):
        low = share * (anchor @ anchor)
        index = hard_negatives.Postings(rows, low / np.linalg.norm(anchor))
        _, found, _ = index.join(anchor[None], np.ones((1, len(rows)), bool), np.array([low]))
        assert len(found) >= 10 and set(found) == set(np.nonzero(scores >= low)[0])
