"""Live tables: any split of the log into batches, and restarts, change nothing."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comparison import assert_same_rows
from flowlens.plans import leg_jobs
from flowlens.streaming import live


def fresh_dir():
    return tempfile.mkdtemp(prefix="flowlens-test-")


def in_order(data_dir, parts):
    """The log as files in offset order, the last rows of each read again in the next."""
    log = pq.read_table(os.path.join(data_dir, "leg_events.parquet")).sort_by([("log_offset", "ascending"), ("log_partition", "ascending")])
    size = log.num_rows // parts + 1
    return [log.slice(max(0, at - 40), size + min(at, 40)) for at in range(0, log.num_rows, size)]


def by_event_time(data_dir, parts):
    """The log as files of later and later event times."""
    log = pq.read_table(os.path.join(data_dir, "leg_events.parquet")).sort_by("ts")
    size = log.num_rows // parts + 1
    return [log.slice(at, size) for at in range(0, log.num_rows, size)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_routes_as_the_audit_says(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audit = leg_jobs.late_leg_audit(spark, data_dir)
    columns = ["log_partition", "log_offset", "direction", "account", "event_time", "stream_time"]
    expected = audit.where("late").select(*columns).collect()
    out = fresh_dir()
    late = live.stream_late_leg_routing(spark, data_dir, out)
    assert late.columns == live.ROUTED_COLUMNS and expected
    assert_same_rows(late.select(*columns).collect(), expected)

    source, again = fresh_dir(), fresh_dir()
    for number, part in enumerate(in_order(data_dir, 5)):
        pq.write_table(part, os.path.join(source, f"part-{number}.parquet"))
        if number != 2:  # two files wait for the third run
            live.run_late_leg_routing(spark, source, again, files_per_trigger=1)
    assert_same_rows(spark.read.parquet(f"{again}/late").select(*columns).collect(), expected)
    accepted = spark.read.parquet(f"{again}/accepted").select(*columns)
    assert_same_rows(accepted.collect(), audit.where("NOT late").select(*columns).collect())


def spectrum(row):
    signal = np.zeros(30)
    for e in row.history:
        if e.last_ts.day < 30:
            signal[e.last_ts.day] = e.total
    return np.abs(np.fft.fft(signal))


def test_spectrograms_follow_closed_days(spark, sf0001):
    one = live.live_account_spectrograms(spark, sf0001).collect()
    assert len({(r.direction, r.account, r.window_start) for r in one}) == len(one) > 100
    for r in one:
        assert len(r.magnitudes) == 1 and np.allclose(r.magnitudes[0], spectrum(r), atol=1e-6)
        assert [e.period_start for e in r.history] == sorted({e.period_start for e in r.history})

    # All legs in one batch are in time, so all days but the open ones are complete.
    whole = {(r.direction, r.account, r.window_start): r.history for r in leg_jobs.income_history_30d(spark, sf0001).selectExpr("'income' AS direction", "*").collect()}
    last = max(e.period_start for h in whole.values() for e in h)
    closed = {k: [e for e in h if e.period_start < last] for k, h in whole.items()}
    got = {(r.direction, r.account, r.window_start): [e for e in r.history if e.period_start < last] for r in one if r.direction == "income"}
    assert_same_rows([(*k, v) for k, v in got.items() if v], [(*k, v) for k, v in closed.items() if v])

    source, out = fresh_dir(), fresh_dir()
    for number, part in enumerate(by_event_time(sf0001, 4)):
        pq.write_table(pa.concat_tables([part, part.slice(0, 20)]), os.path.join(source, f"part-{number}.parquet"))
        live.run_live_spectrograms(spark, source, out, files_per_trigger=1)
    many = live.current_spectrograms(spark, out)
    assert spark.read.parquet(f"{out}/spectrograms").count() > many.count()
    before, after = (sum(e.txn_count for r in rows for e in r.history) for rows in (one, many.collect()))
    assert 0.98 * before <= after <= before
