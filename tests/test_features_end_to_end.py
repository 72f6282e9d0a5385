"""Feature jobs against a brute-force computation from DuckDB daily totals."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from comparison import duckdb_rows
from flowlens.plans import daily_jobs, history_jobs, transfer_jobs
from test_spectral import brute_force, brute_moments

EPOCH = datetime(1970, 1, 1)
DAY_MS = 86_400_000

TRANSFER_DAYS = """
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM transfers
              WHERE transaction_id IS NOT NULL AND ts IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
                AND name_orig IS NOT NULL AND old_balance_orig IS NOT NULL AND new_balance_orig IS NOT NULL
                AND name_dest IS NOT NULL AND old_balance_dest IS NOT NULL AND new_balance_dest IS NOT NULL),
legs AS (
  SELECT 'income' AS direction, name_dest AS account, amount, epoch_us(ts) // 1000 AS ts_ms,
         epoch_us(ts) // 1000 - 1 AS ev FROM once
  UNION ALL
  SELECT 'outcome', name_orig, amount, epoch_us(ts) // 1000, epoch_us(ts) // 1000 FROM once
)
SELECT direction, account, ev // 86400000 AS day, sum(amount) AS total, max(ts_ms) AS last_ms
FROM legs WHERE ev >= 0 GROUP BY ALL
"""


def calendar_windows(days, window_days=30):
    """(direction, account, window start day) -> 30-slot calendar signal."""
    by_window = defaultdict(list)
    for direction, account, day, total, last_ms in days:
        by_window[(direction, account, day // window_days * window_days)].append((day, total, last_ms))
    out = {}
    for key, entries in by_window.items():
        x = [0.0] * 30
        for day, total, last_ms in sorted(entries):
            slot = (EPOCH + timedelta(milliseconds=last_ms)).day
            if slot < 30:
                x[slot] = total
        out[key] = x
    return out


def check_features(result, expected_signals, frame, overlap):
    rows = result.collect()
    assert len(rows) == len(expected_signals)
    for r in rows:
        start_day = (r["window_start"] - EPOCH).days
        x = expected_signals[(r["direction"], r["account"], start_day)]
        mean, std, skew, kurt = brute_moments(brute_force(x, frame, overlap))
        assert r["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-6)
        assert r["stddev"] == pytest.approx(std, rel=1e-9, abs=1e-6)
        if skew is None:
            assert r["skewness"] is None
        elif r["skewness"] is not None and std > 1e-6 * mean:
            assert r["skewness"] == pytest.approx(skew, rel=1e-6, abs=1e-6)
            assert r["kurtosis"] == pytest.approx(kurt, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("setting", [(30, 29), (10, 9)])
def test_account_spectral_features(spark, sf001, setting):
    _, days = duckdb_rows(sf001, TRANSFER_DAYS)
    job = transfer_jobs.account_spectral_features if setting == (30, 29) else transfer_jobs.account_spectral_features_w10
    check_features(job(spark, sf001), calendar_windows(days), *setting)


def test_long_horizon_features(spark, sf0001):
    _, days = duckdb_rows(sf0001, TRANSFER_DAYS)
    windows = defaultdict(lambda: [0.0] * 180)
    active = defaultdict(int)
    for direction, account, day, total, _ in days:
        key = (direction, account, day // 180 * 180)
        windows[key][day - key[2]] = total
        active[key] += 1
    rows = transfer_jobs.long_horizon_features(spark, sf0001).collect()
    assert len(rows) == len(windows)
    for r in rows:
        key = (r["direction"], r["account"], (r["window_start"] - EPOCH).days)
        assert r["active_days"] == active[key]
        mean, std, skew, _ = brute_moments(brute_force(windows[key], 30, 29))
        assert r["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-6)
        assert r["stddev"] == pytest.approx(std, rel=1e-9, abs=1e-6)


def test_history_moments_and_signals(spark, sf001):
    from flowlens.sources import logs

    log = logs.history_revisions(spark, sf001).collect()
    newest = {}
    for r in log:
        if r["topic"] not in ("income-daily-history", "outcome-daily-history"):
            continue
        key = (r["topic"], r["account"], r["window_start"])
        if key not in newest or r["log_offset"] > newest[key]["log_offset"]:
            newest[key] = r
    expected = {}
    for key, r in newest.items():
        x = [0.0] * 30
        for e in r["history"] or []:
            if e["total"] is not None and e["last_ts"] is not None and e["last_ts"].day < 30:
                x[e["last_ts"].day] = e["total"]
        expected[key] = x
    sig = {(r["topic"], r["account"], r["window_start"]): r["signal"] for r in history_jobs.signal_daily_totals(spark, sf001).collect()}
    assert sig == expected
    for r in history_jobs.history_spectral_moments(spark, sf001).collect():
        mean, std, _, _ = brute_moments(brute_force(expected[(r["topic"], r["account"], r["window_start"])], 30, 29))
        assert r["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-6)
        assert r["stddev"] == pytest.approx(std, rel=1e-9, abs=1e-6)
    long = history_jobs.stft_magnitudes_long(spark, sf001)
    assert long.count() == 210 * len(expected)


def test_daily_aggregates_features(spark, sf001):
    from flowlens.sources import logs

    newest = {}
    for r in logs.daily_aggregates(spark, sf001).collect():
        if r["total"] is None or r["last_ts"] is None or r["topic"] not in ("income-daily", "outcome-daily"):
            continue
        key = (r["topic"], r["account"], r["window_start"])
        if key not in newest or r["log_offset"] > newest[key]["log_offset"]:
            newest[key] = r
    days = []
    for (topic, account, start), r in newest.items():
        direction = "income" if topic == "income-daily" else "outcome"
        last_ms = (r["last_ts"] - EPOCH) // timedelta(milliseconds=1)
        days.append((direction, account, (start - EPOCH).days, r["total"], last_ms))
    check_features(daily_jobs.daily_aggregates_features(spark, sf001), calendar_windows(days), 30, 29)
