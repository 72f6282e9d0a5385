"""Cycles, shifts, flows and long spectrograms against direct transforms."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from flowlens.operators.clusters import with_clusters
from flowlens.schemas import TRANSFER_FIELDS

DAY, EPOCH = 86_400_000, datetime(1970, 1, 1)


def direct(signal, bins):
    n = np.arange(len(signal))
    return np.array([abs(sum(signal * np.exp(-2j * np.pi * k * n / len(signal)))) for k in bins])


def legs(data_dir):
    """Legs of complete transfers, one for each log position: direction, account,
    event time and time in milliseconds, amount."""
    seen = {}
    for r in pq.read_table(os.path.join(data_dir, "transfers.parquet")).to_pylist():
        if all(r[c] is not None for c in TRANSFER_FIELDS):
            seen[r["log_partition"], r["log_offset"]] = r
    for r in seen.values():
        ts = (r["ts"] - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)
        for leg in (("income", r["name_dest"], ts - 1, ts, r["amount"]), ("outcome", r["name_orig"], ts, ts, r["amount"])):
            if leg[2] >= 0:
                yield leg


def windows(data_dir, days, net=False):
    """Days of each account window: {day: [total, moved, latest time]}."""
    found = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0, 0]))
    for direction, account, event, ts, amount in legs(data_dir):
        day = event // DAY
        key = (account, day // days * days) if net else (direction, account, day // days * days)
        entry = found[key][day]
        entry[0] += -amount if net and direction == "outcome" else amount
        entry[1] += abs(amount)
        entry[2] = max(entry[2], ts)
    return found


def calendar(days):
    signal = np.zeros(30)
    for _, (total, moved, ts) in sorted(days.items()):
        slot = (EPOCH + timedelta(milliseconds=ts)).day
        if slot < 30:
            signal[slot] = total if abs(total) > 1e-9 * moved else 0.0
    return signal


def start(row):
    return (row.window_start - EPOCH).days


def near(a, b, tolerance=1e-7):
    return a is b is None or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-6)


def moments(m):
    mean, std = m.mean(), m.std()
    z = (m - mean) / std if std > 1e-9 * mean else None
    return [mean, std, None if z is None else (z**3).mean(), None if z is None else (z**4).mean()]


def profile(signal):
    frames = np.lib.stride_tricks.sliding_window_view(signal, 30)
    power = (np.abs(np.fft.fft(frames, axis=1)) ** 2).sum(axis=0)[1:16]
    return power / power.sum()


def assert_clustered(points, clusters, distances, k, tolerance):
    """``k`` clusters, right distances to their means, and no mean clearly nearer."""
    points, clusters = np.array(points), np.array(clusters)
    assert len(set(clusters)) == k
    means = np.array([points[clusters == c].mean(axis=0) for c in sorted(set(clusters))])
    every = np.linalg.norm(points[:, None] - means, axis=2)
    own = every[np.arange(len(points)), np.searchsorted(sorted(set(clusters)), clusters)]
    assert np.allclose(own, distances, atol=1e-7) and (own <= every.min(axis=1) + tolerance).all()


def test_clusters_of_few_repeated_and_no_points(spark):
    """Made-up points: more copies than places, fewer places than clusters, none at all."""
    far = [[float(i), 0.0] for i in range(5)]
    for points, k in ((far[:1] * 500 + far[1:], 5), (far * 3, 8), (far[:1] * 9, 2), ([], 3)):
        table = spark.createDataFrame([(p,) for p in [*points, None]], "p array<double>")
        rows = with_clusters(table, "p", 2, k, 0.001).collect()
        assert len(rows) == len(points) + 1
        assert all(r.cluster is r.distance is None for r in rows if r.p is None)
        if points:
            known = [r for r in rows if r.p is not None]
            assert_clustered(*zip(*known), min(k, len({tuple(p) for p in points})), 0.001)
