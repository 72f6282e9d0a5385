"""Streams and merges accept every log position once, however it arrives."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from flowlens.functions import spectral
from flowlens.operators import revisions
from flowlens.plans import daily_jobs, history_jobs, io_jobs, transfer_jobs
from flowlens.plans.inputs import valid_distinct_transfers
from flowlens.sources import logs
from flowlens.sources.tables import read_table
from flowlens.streaming import jobs as streams


def fresh_dir():
    return tempfile.mkdtemp(prefix="flowlens-test-")


def arrive(rows, folder, name):
    """One more file in a log's folder."""
    staged = fresh_dir()
    rows.coalesce(1).write.mode("overwrite").parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def two_partitions(log):
    """The log, and the same records as a second log partition, accepted a day earlier."""
    return log, log.withColumn("log_partition", F.col("log_partition") + 100).withColumn("ingest_ts", F.expr("ingest_ts - interval 1 day"))


@pytest.mark.parametrize("newest_first", [True, False])
def test_dispatch_keeps_partitions_that_arrive_later(spark, sf0001, newest_first):
    source, out = fresh_dir(), fresh_dir()
    parts = two_partitions(logs.transfers(spark, sf0001))
    for number, rows in enumerate(parts if newest_first else parts[::-1]):
        arrive(rows, source, f"part-{number}")
        streams.run_dispatch(spark, source, out)
    arrive(parts[0].limit(500), source, "read-again")
    streams.run_dispatch(spark, source, out)
    legs = read_table(spark, f"{out}/legs")
    assert legs.groupBy(*logs.POSITION, "direction").count().where("count > 1").count() == 0
    assert legs.count() == 4 * valid_distinct_transfers(spark, sf0001).count()
    assert read_table(spark, f"{out}/quarantine").count() == 2 * transfer_jobs.validate_transfers(spark, sf0001).count()


def test_enrichment_keeps_partitions_that_arrive_later(spark, sf0001):
    source, out = fresh_dir(), fresh_dir()
    for number, rows in enumerate(two_partitions(logs.history_revisions(spark, sf0001))):
        arrive(rows, source, f"part-{number}")
        streams.run_enrichment(spark, source, out)
    found = read_table(spark, f"{out}/spectrograms", io_jobs.SPECTROGRAM_COLUMNS)
    batch = history_jobs.histories_to_spectrograms(spark, sf0001)
    assert found.count() == 2 * batch.count() == found.select(*logs.POSITION).distinct().count()
    assert_same_rows(found.where("log_partition < 100").collect(), batch.collect())


def test_running_history_inputs_hold_each_position_once(spark, sf0001):
    out = fresh_dir()
    streams.run_running_history(spark, os.path.join(sf0001, "daily_aggregates.parquet"), out)
    inputs = read_table(spark, f"{out}/daily_inputs")
    assert inputs.count() == inputs.select(*logs.POSITION).distinct().count() == daily_jobs.daily_batch(spark, sf0001).count()


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_upsert_merges_into_the_stored_table(spark, sf0001, scheme):
    table = f"{scheme}{fresh_dir()}/daily"
    batch = daily_jobs.daily_batch(spark, sf0001)
    cut = batch.approxQuantile("log_offset", [0.5], 0.0)[0]
    for part in ("log_offset <= {}", "log_offset > {}", "log_offset > {}"):
        merged = io_jobs.upsert_daily(spark, batch.where(part.format(cut)), table)
    assert_same_rows(merged.collect(), revisions.merge_daily(None, batch).select(*merged.columns).collect())


def test_validation_passes_complete_records_on(spark, odd):
    out = fresh_dir()
    rejected = io_jobs.validate_transfers(spark, odd, out)
    valid = read_table(spark, f"{out}/valid")
    everything = logs.transfers(spark, odd)
    assert valid.exceptAll(everything.distinct()).count() == 0
    assert valid.count() + rejected.count() == everything.select(*logs.POSITION).distinct().count()
    assert valid.join(rejected, logs.POSITION, "left_semi").count() == 0


def test_flagship_writes_quarantine_and_features(spark, sf0001):
    out = fresh_dir()
    returned = io_jobs.account_spectral_features(spark, sf0001, out)
    stored = spark.read.parquet(f"{out}/features/direction=income").count()
    assert 0 < stored == returned.where("direction = 'income'").count()
    assert read_table(spark, f"{out}/quarantine").count() == transfer_jobs.validate_transfers(spark, sf0001).count()
    assert set(spectral.MOMENTS) <= set(returned.columns)


def test_history_by_day_of_month_order(spark, tmp_path):
    """Made-up lists: ties keep their order, entries without a time go last."""
    rows = [
        (0, [(1.0, 1, "2026-01-20 01:00:00"), (2.0, 1, None), (3.0, 1, "2026-02-03 00:00:00"), (4.0, 1, "2026-01-03 09:00:00")]),
        (1, None),
        (2, []),
    ]
    log = spark.createDataFrame(rows, "log_offset long, h array<struct<total: double, txn_count: int, last_ts: string>>").selectExpr(
        "'a' AS account", "'income-daily-history' AS topic", "timestamp'2026-01-01' AS window_start", "timestamp'2026-01-31' AS window_end",
        "CAST(h AS array<struct<total: double, txn_count: int, last_ts: timestamp>>) AS history", "0 AS log_partition", "log_offset", "timestamp'2026-03-01' AS ingest_ts",
    )
    log.write.parquet(str(tmp_path / "history_revisions.parquet"))
    got = {r.log_offset: r.history for r in history_jobs.history_by_day_of_month(spark, str(tmp_path)).collect()}
    assert [e.total for e in got[0]] == [3.0, 4.0, 1.0, 2.0]
    assert got[1] is None and got[2] == []


@pytest.mark.parametrize(
    "job, table",
    [("stream_activity_10s", "leg_events"), ("stream_cascade_histories", "leg_events"), ("stream_running_history", "daily_aggregates")],
)
def test_many_batches_equal_one(spark, sf0001, tmp_path, monkeypatch, job, table):
    """Each file of the log spans the whole period."""
    log = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
    log.repartition(4, "log_offset").write.parquet(str(tmp_path / f"{table}.parquet"))
    one = getattr(streams, job)(spark, str(tmp_path)).collect()
    monkeypatch.setattr(logs, "BATCH_BYTES", 1)
    monkeypatch.setattr(streams, "BATCH_ROWS", log.count() // 3, raising=False)
    many = getattr(streams, job)(spark, str(tmp_path)).collect()
    assert one
    assert_same_rows(many, one)
