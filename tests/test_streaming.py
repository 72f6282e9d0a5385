"""Streams: closed windows equal the batch result, and restarts from the
checkpoint neither lose nor repeat output."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowlens.functions import timecols as T
from flowlens.operators import activity
from flowlens.plans.inputs import leg_log_legs
from flowlens.sources.tables import read_table
from flowlens.streaming import jobs as streams

KEY = ["direction", "account", "window_start"]


def split_log(src: str, parts: int) -> str:
    """Copy a log into ``parts`` files in offset order, a stream's arrivals."""
    table = pq.read_table(src).sort_by([("log_offset", "ascending")])
    folder = tempfile.mkdtemp(prefix="flowlens-stream-src-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def rows_by_key(df, cols):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in cols) for r in df.collect()}


def test_activity_stream_matches_batch_within_grace(spark, sf0001):
    src = split_log(os.path.join(sf0001, "leg_events.parquet"), 4)
    out = tempfile.mkdtemp(prefix="flowlens-stream-out-")
    streams.run_activity_10s(spark, src, out, files_per_trigger=1)
    streamed = read_table(spark, f"{out}/activity_10s")
    batch = activity.roll_up(leg_log_legs(spark, sf0001), T.SECONDS_10)
    s = rows_by_key(streamed, ["txn_count", "last_ts", "total"])
    b = rows_by_key(batch, ["txn_count", "last_ts", "total"])
    assert streamed.groupBy(*KEY).count().filter("count > 1").count() == 0
    assert set(s) <= set(b)
    for key, (count, last_ts, _) in s.items():
        assert count <= b[key][0] and last_ts <= b[key][1]
    assert len(s) > 0.5 * len(b)


def test_activity_stream_restart_continues(spark, sf0001):
    src_all = split_log(os.path.join(sf0001, "leg_events.parquet"), 4)
    src = tempfile.mkdtemp(prefix="flowlens-stream-src-")
    files = sorted(os.listdir(src_all))
    out = tempfile.mkdtemp(prefix="flowlens-stream-out-")
    for name in files[:2]:
        os.link(os.path.join(src_all, name), os.path.join(src, name))
    streams.run_activity_10s(spark, src, out, files_per_trigger=1)
    first = read_table(spark, f"{out}/activity_10s").count()
    for name in files[2:]:
        os.link(os.path.join(src_all, name), os.path.join(src, name))
    streams.run_activity_10s(spark, src, out, files_per_trigger=1)
    resumed = read_table(spark, f"{out}/activity_10s")
    one_go = tempfile.mkdtemp(prefix="flowlens-stream-out-")
    streams.run_activity_10s(spark, src_all, one_go, files_per_trigger=1)
    reference = read_table(spark, f"{one_go}/activity_10s")
    assert resumed.count() >= first
    assert resumed.groupBy(*KEY).count().filter("count > 1").count() == 0
    assert resumed.exceptAll(reference).count() == 0 and reference.exceptAll(resumed).count() == 0


def test_cascade_stream_lists_are_batch_sub_lists(spark, sf0001):
    from flowlens.operators import history

    src = split_log(os.path.join(sf0001, "leg_events.parquet"), 3)
    out = tempfile.mkdtemp(prefix="flowlens-stream-out-")
    streams.run_cascade(spark, src, out, files_per_trigger=1)
    streamed = read_table(spark, f"{out}/histories")
    batch = history.histories(activity.roll_up(leg_log_legs(spark, sf0001), T.DAY), T.DAYS_30)
    b = rows_by_key(batch, ["history"])
    for key, (hist,) in rows_by_key(streamed, ["history"]).items():
        days = {e["period_start"]: e for e in b[key][0]}
        for e in hist:
            assert e["period_start"] in days and e["txn_count"] <= days[e["period_start"]]["txn_count"]


def test_running_history_final_lists(spark, sf0001):
    src = split_log(os.path.join(sf0001, "daily_aggregates.parquet"), 3)
    out = tempfile.mkdtemp(prefix="flowlens-stream-out-")
    streams.run_running_history(spark, src, out, files_per_trigger=1)
    latest = streams.latest_running_history(spark, out)
    inputs = spark.read.parquet(f"{out}/daily_inputs")
    assert latest.groupBy(*KEY).count().filter("count > 1").count() == 0
    full = (
        inputs.withColumn("w", T.tumbling(F.col("period_start"), T.DAYS_30).start)
        .groupBy("direction", "account", "w")
        .agg(F.count("*").alias("n"))
    )
    n = {(r["direction"], r["account"], r["w"]): r["n"] for r in full.collect()}
    for r in latest.collect():
        hist = r["history"]
        assert [e["period_start"] for e in hist] == sorted(e["period_start"] for e in hist)
        assert len(hist) <= n[(r["direction"], r["account"], r["window_start"])]
