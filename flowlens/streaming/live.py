"""Live tables from the leg log: current spectrograms, and late legs set aside.

Each micro-batch writes to folders keyed by its id, so a batch that is replayed after
a failure replaces its own rows, and readers take the newest row of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import signals
from flowlens.functions import timecols as T
from flowlens.operators import features, history, lateness
from flowlens.operators import legs as L
from flowlens.session import run_dir, table_path
from flowlens.sources import logs
from flowlens.sources.tables import read_folders_if_any, read_table_if_any, write_table
from flowlens.streaming.jobs import HISTORY_COLUMNS, closed_days, legs_by_event_day, run_stream, stream_legs

KEY = ["direction", "account", "window_start"]
LEG_GRACE_MS = 2_000
WINDOW = "direction string, account string, window_start timestamp, window_end timestamp"
DAYS = f"{WINDOW}, total double, txn_count long, last_ts timestamp, history_date date, batch_id long"
SPECTROGRAMS = f"{WINDOW}, history array<struct<period_start: timestamp, total: double, txn_count: long, last_ts: timestamp>>, magnitudes array<array<double>>, batch_id long"


def run_live_spectrograms(spark: SparkSession, leg_path: str, out_dir: str, files_per_trigger=None) -> None:
    """Run (or continue) the stream that keeps each account's 30-day history and its
    spectrogram current.

    The days that closed since the last micro-batch join the table of days. The
    histories that they belong to are read from it, and each is written anew with its
    spectrogram: calendar signal, frame 30.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        window = T.tumbling(F.col("window_start"), T.DAYS_30).start
        closed = batch.select("*", F.to_date(window).alias("history_date")).persist()
        write_table(closed.select("*", tag), f"{out_dir}/days", ["history_date", "batch_id"])
        grown = closed.select("history_date", "direction", "account").distinct()
        folders = [f"{out_dir}/days/history_date={r.history_date}" for r in closed.select("history_date").distinct().collect()]
        days = read_folders_if_any(spark, f"{out_dir}/days", folders, DAYS).where(F.col("batch_id") <= batch_id)
        days = days.join(grown, grown.columns, "left_semi")
        lists = history.histories(days, T.DAYS_30)
        rows = lists.withColumn("signal", signals.daily_totals(F.col("history"), 30)).withColumn("magnitudes", features.magnitudes("signal", 30, 30, 29))
        write_table(rows.select(*HISTORY_COLUMNS, "magnitudes", tag), f"{out_dir}/spectrograms", ["batch_id"])
        closed.unpersist()

    days = closed_days(stream_legs(spark, leg_path, files_per_trigger))
    run_stream(days.writeStream.outputMode("append").foreachBatch(write_batch), f"{out_dir}/_checkpoints/live_spectrograms")


def current_spectrograms(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest history and spectrogram of each direction, account and window."""
    rows = read_table_if_any(spark, f"{out_dir}/spectrograms", SPECTROGRAMS)
    return history.newest_by_offset(rows, KEY, order="batch_id").select(*HISTORY_COLUMNS, "magnitudes")


def live_account_spectrograms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account's current 30-day history and spectrogram, kept up to date from the
    leg log as its days close."""
    out = out_dir or run_dir(spark, "live_account_spectrograms")
    legs_by_event_day(spark, data_dir, out, lambda path: run_live_spectrograms(spark, path, out))
    return current_spectrograms(spark, out)


SOURCE = ["topic", "log_partition"]
STREAM_TIMES = "topic string, log_partition int, reached timestamp, batch_id long"
ROUTED = (
    "log_partition int, log_offset long, direction string, account string, counterparty string, transaction_id string, "
    "ts timestamp, type string, amount double, event_time timestamp, stream_time timestamp"
)
ROUTED_COLUMNS = [column.split()[0] for column in ROUTED.split(", ")]


def run_late_leg_routing(spark: SparkSession, leg_path: str, out_dir: str, files_per_trigger=None) -> None:
    """Run (or continue) the stream that splits legs into ``accepted`` and ``late``.

    A leg is late if its 10-second window ended 2 s or more before stream time: the
    latest event time that its topic and log partition had reached in offset order.
    How far each has come is stored with every micro-batch, for the next one. As long
    as files arrive in offset order, their split into batches changes nothing; a leg
    out of order is judged by all legs read before it.
    """
    raw = logs.read_log_stream(spark, leg_path, schemas.LEG_EVENTS, files_per_trigger, batch_bytes=None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = logs.accept_new_positions(batch, batch_id, f"{out_dir}/positions")
        legs = L.with_event_time(L.from_leg_log(L.complete_legs(new))).drop("ingest_ts")
        timed = lateness.stream_time(legs, "event_time", SOURCE)
        before = read_folders_if_any(spark, f"{out_dir}/reached", [f"{out_dir}/reached/batch_id={batch_id - 1}"], STREAM_TIMES).drop("batch_id")
        timed = timed.join(before, SOURCE, "left").withColumn("stream_time", F.greatest("stream_time", "reached"))
        deadline = F.timestamp_millis(F.unix_millis(T.tumbling(F.col("event_time"), T.SECONDS_10).end) + F.lit(LEG_GRACE_MS))
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        routed = timed.select(*ROUTED_COLUMNS, "topic", (deadline <= F.col("stream_time")).alias("late"), tag).persist()
        write_table(routed.where("late").drop("late", "topic"), f"{out_dir}/late", ["batch_id"])
        write_table(routed.where("NOT late").drop("late", "topic"), f"{out_dir}/accepted", ["batch_id"])
        now = routed.groupBy(*SOURCE).agg(F.max("stream_time").alias("reached"))
        reached = before.unionByName(now).groupBy(*SOURCE).agg(F.max("reached").alias("reached"))
        write_table(reached.select("*", tag), f"{out_dir}/reached", ["batch_id"])
        routed.unpersist()
        new.unpersist()

    run_stream(raw.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/late_leg_routing")


def stream_late_leg_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the leg log as it arrives: legs in time go to one table, late ones to a
    table of their own; returns the late ones."""
    out = out_dir or run_dir(spark, "stream_late_leg_routing")
    run_late_leg_routing(spark, table_path(data_dir, "leg_events"), out)
    return read_table_if_any(spark, f"{out}/late", ROUTED).select(*ROUTED_COLUMNS)
