"""Laws of the persisted jobs: round trips, exactly-once splits, idempotence."""

from __future__ import annotations

import json
import math
import tempfile

from pyspark.sql import functions as F

from flowlens.operators import revisions
from flowlens.plans import daily_jobs, io_jobs, transfer_jobs
from flowlens.plans.inputs import valid_distinct_transfers
from flowlens.schemas import TRANSFER_FIELDS


def fresh_dir():
    return tempfile.mkdtemp(prefix="flowlens-test-")


def test_avro_round_trip_loses_nothing(spark, odd):
    exported = valid_distinct_transfers(spark, odd, TRANSFER_FIELDS).select(
        *[F.col(c) if c != "ts" else F.timestamp_millis(F.unix_millis("ts")).alias("ts") for c in TRANSFER_FIELDS]
    )
    back = io_jobs.transfers_avro_roundtrip(spark, odd, fresh_dir())
    assert back.columns == TRANSFER_FIELDS
    assert back.exceptAll(exported).count() == 0 and exported.exceptAll(back).count() == 0


def test_messages_parse_back(spark, sf0001):
    from datetime import datetime, timedelta

    from flowlens.schemas import TRANSFER_WIRE_NAMES

    epoch = datetime(1970, 1, 1)
    msgs = io_jobs.publish_transfers_by_id(spark, sf0001, fresh_dir()).collect()
    rows = valid_distinct_transfers(spark, sf0001, TRANSFER_FIELDS).collect()
    assert len(msgs) == len(rows)

    def as_wire(r):
        values = []
        for wire, name in TRANSFER_WIRE_NAMES:
            v = r[name]
            values.append((r["ts"] - epoch) // timedelta(milliseconds=1) if name == "ts" else v)
        return tuple(values)

    expected = sorted(as_wire(r) for r in rows)
    parsed = []
    for m in msgs:
        value = json.loads(m["message_value"])
        assert list(value) == [w for w, _ in TRANSFER_WIRE_NAMES]
        assert value["transactionId"] == m["message_key"]
        parsed.append(tuple(value[w] for w, _ in TRANSFER_WIRE_NAMES))
    assert sorted(parsed) == expected


def test_routes_cover_each_leg_once(spark, odd):
    routed = io_jobs.route_legs_by_type(spark, odd, fresh_dir())
    counts = routed.groupBy("log_partition", "log_offset", "direction").count()
    assert counts.filter("count != 1").count() == 0
    valid = valid_distinct_transfers(spark, odd).count()
    assert routed.count() == 2 * valid
    assert {r["route"] for r in routed.select("route").distinct().collect()} <= {
        "cash-in", "cash-out", "debit", "transfert", "payment", "other"
    }


def test_dispatch_stream_is_exactly_once(spark, odd):
    out = fresh_dir()
    first = io_jobs.dispatch_transfer_legs(spark, odd, out)
    n = first.count()
    again = io_jobs.dispatch_transfer_legs(spark, odd, out)
    assert again.count() == n == 2 * valid_distinct_transfers(spark, odd).count()
    sums = {r["direction"]: (r["n"], r["s"]) for r in again.groupBy("direction").agg(
        F.count("*").alias("n"), F.sum("amount").alias("s")).collect()}
    assert sums["income"][0] == sums["outcome"][0]
    assert math.isclose(sums["income"][1], sums["outcome"][1], rel_tol=1e-12)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == transfer_jobs.validate_transfers(spark, odd).count()


def test_upsert_any_split_and_rerun(spark, odd):
    batch = daily_jobs.daily_batch(spark, odd).cache()
    whole = revisions.merge_daily(None, batch)
    cut = batch.approxQuantile("log_offset", [0.5], 0.0)[0]
    first = revisions.merge_daily(None, batch.filter(F.col("log_offset") <= cut))
    first = spark.createDataFrame(first.collect(), first.schema)
    merged = revisions.merge_daily(first, batch.filter(F.col("log_offset") > cut))
    merged = spark.createDataFrame(merged.collect(), merged.schema)
    again = revisions.merge_daily(merged, batch.filter(F.col("log_offset") > cut))
    cols = ["direction", "account", "day_start", "total", "txn_count", "last_ts", "log_offset", "revisions"]
    for other in (merged, again):
        assert whole.select(cols).exceptAll(other.select(cols)).count() == 0
        assert other.select(cols).exceptAll(whole.select(cols)).count() == 0


def test_upsert_table_rerun_is_idempotent(spark, sf0001):
    out = fresh_dir()
    first = io_jobs.daily_aggregates_upsert(spark, sf0001, out).collect()
    second = io_jobs.daily_aggregates_upsert(spark, sf0001, out).collect()
    assert sorted(first) == sorted(second)


def test_stage_tables_counts_and_rerun(spark, sf0001):
    out = fresh_dir()
    first = {(r["table_name"], r["direction"]): r["rows_written"] for r in io_jobs.write_stage_tables(spark, sf0001, out).collect()}
    second = {(r["table_name"], r["direction"]): r["rows_written"] for r in io_jobs.write_stage_tables(spark, sf0001, out).collect()}
    assert first == second
    for d in ("income", "outcome"):
        assert first[("history", d)] == first[("spectrogram", d)]
    daily = transfer_jobs.daily_activity(spark, sf0001)
    for d in ("income", "outcome"):
        assert first[("daily", d)] == daily.filter(F.col("direction") == d).count()


def test_latest_revisions_are_idempotent(spark, odd):
    from flowlens.plans import history_jobs
    from flowlens.sources import logs

    latest = history_jobs.latest_history_revisions(spark, odd)
    assert latest.groupBy("topic", "account", "window_start").count().filter("count > 1").count() == 0
    again = revisions.latest_revisions(latest)
    assert latest.exceptAll(again).count() == 0 and again.exceptAll(latest).count() == 0
    keys = logs.history_revisions(spark, odd).select("topic", "account", "window_start").distinct().count()
    assert latest.count() == keys
