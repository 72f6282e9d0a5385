"""Incremental roll-ups: any split of the log gives what one run gives."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from flowlens.plans import incremental, leg_jobs
from flowlens.plans.inputs import leg_log_legs
from flowlens.sources import logs


def fresh_dir():
    return tempfile.mkdtemp(prefix="flowlens-test-")


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_one_run_equals_the_batch_jobs(spark, request, tables):
    data_dir, out = request.getfixturevalue(tables), fresh_dir()
    found = incremental.incremental_activity_rollups(spark, data_dir, out)
    for seconds, job in {60: leg_jobs.activity_1min, 604_800: leg_jobs.activity_7d, 7_776_000: leg_jobs.activity_90d}.items():
        assert_same_rows(found.where(F.col("window_seconds") == seconds).drop("window_seconds").collect(), job(spark, data_dir).collect())
    income = found.where("direction = 'income'").drop("direction")
    for seconds, job in {10: leg_jobs.income_10s, 3600: leg_jobs.income_hourly, 86_400: leg_jobs.income_daily}.items():
        assert_same_rows(income.where(F.col("window_seconds") == seconds).drop("window_seconds").collect(), job(spark, data_dir).collect())
    legs = leg_log_legs(spark, data_dir).count()
    assert {r.n for r in found.groupBy("window_seconds").agg(F.sum("txn_count").alias("n")).collect()} == {legs}


def test_any_split_and_interruption_equal_one_run(spark, sf0001, monkeypatch):
    """Made-up cuts, uneven over the log partitions; each part reads some rows again."""
    log, out = logs.leg_events(spark, sf0001), fresh_dir()
    last = log.agg(F.max("log_offset")).first()[0]
    monkeypatch.setattr(incremental, "MOST_PARTS", 3)
    for number, share in enumerate([0.2, 0.2, 0.35, 0.5, 0.8, 1.0]):
        part = log.where(F.col("log_offset") <= F.lit(int(last * share)) - F.col("log_partition") * (7 if share < 1 else 0))
        if number == 3:
            with monkeypatch.context() as broken:
                broken.setattr(incremental, "_grown_lists", lambda *a: 1 / 0)
                before = incremental.rollups(spark, out).count()
                with pytest.raises(ZeroDivisionError):
                    incremental.update(part, out)
                assert incremental.rollups(spark, out).count() == before
        assert incremental.update(part.unionByName(part.limit(99)), out) == (number != 1)
    one = fresh_dir()
    incremental.update(log, one)
    assert_same_rows(incremental.rollups(spark, out).collect(), incremental.rollups(spark, one).collect())
    assert incremental._committed(spark, out) == (4, 3)
    lists = incremental.daily_lists(spark, out, 180)
    assert_same_rows(lists.collect(), leg_jobs.history_180d(spark, sf0001).select(*lists.columns).collect())
    income = incremental.daily_lists(spark, out, 30).where("direction = 'income'").drop("direction")
    assert_same_rows(income.collect(), leg_jobs.income_history_30d(spark, sf0001).select(*income.columns).collect())
    assert not incremental.update(log, out)
