"""Streaming jobs over the event logs.

* ``stream_activity_10s``: 10-second activity per direction and account, each
  window emitted once after the watermark (2 s of grace) passes its end.
* ``stream_cascade_histories``: 10 s -> 1 h -> 1 day -> 30-day lists, chained
  window aggregations under one watermark, each list emitted once.
* ``stream_running_history``: the growing 30-day list re-emitted as daily
  results arrive (update mode), newest revision kept per key.
* ``run_dispatch`` and ``run_enrichment``: stateless transforms of the transfer
  and history logs into legs and spectrograms.

The stateless jobs keep no copy of a log position by comparing each micro-batch
with the table of accepted records. The windowed ones remove copies with state
keyed by position and window, which the watermark evicts. A leg whose window the watermark has closed is dropped; Spark
moves its watermark between micro-batches, so it keeps at least every leg the
per-record rule keeps. A log too large for one micro-batch is therefore read in
whole days of event time, oldest first: no later batch holds an old window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import signals
from flowlens.functions import timecols as T
from flowlens.operators import features, history
from flowlens.operators import legs as L
from flowlens.operators.validation import is_complete, missing_fields
from flowlens.session import run_dir, table_path
from flowlens.sources import logs, wire
from flowlens.sources.tables import read_table, write_table

GRACE = "2 seconds"
HISTORY_GRACE = "2 days"
# Rows that a windowed stream takes in one micro-batch, unless a single day has more.
BATCH_ROWS = 200_000_000

ACTIVITY_COLUMNS = ["direction", "account", "window_start", "window_end", "total", "txn_count", "last_ts"]
HISTORY_COLUMNS = ["direction", "account", "window_start", "window_end", "history"]


def run_stream(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _by_event_day(log: DataFrame, path: str, event_time: Column, out_dir: str, run: Callable[[str], object]) -> None:
    """Calls ``run`` with a folder to stream until it has read all of ``log``.

    A log of up to ``BATCH_ROWS`` rows is streamed from its own ``path``. A larger one
    is copied by event day, and runs of whole days arrive one after the other in a
    folder of their own, so how rows were dealt over the log's files doesn't matter.
    """
    day = F.coalesce(F.floor(F.unix_millis(event_time) / F.lit(T.MS_PER_DAY)), F.lit(0)).cast("int")
    starts, held = [], 0
    for start, rows in sorted(map(tuple, log.groupBy(day.alias("event_day")).count().collect())):
        if not starts or held + rows > BATCH_ROWS:
            starts, held = [*starts, start], 0
        held += rows
    if len(starts) < 2:
        run(path)
        return
    write_table(log.withColumn("event_day", day), f"{out_dir}/_by_day", ["event_day"])
    days = read_table(log.sparkSession, f"{out_dir}/_by_day")
    for start, stop in zip(starts, [*starts[1:], None]):
        chosen = days.where(F.col("event_day") >= start)
        chosen = chosen if stop is None else chosen.where(F.col("event_day") < stop)
        chosen.select(*log.columns).write.mode("append").parquet(f"{out_dir}/_arrivals")
        run(f"{out_dir}/_arrivals")


def legs_by_event_day(spark: SparkSession, data_dir: str, out_dir: str, run: Callable[[str], object]) -> None:
    event_time = T.direction_event_time(L.direction_of_topic(F.col("topic")), T.to_millis(F.col("ts")))
    _by_event_day(logs.leg_events(spark, data_dir), table_path(data_dir, "leg_events"), event_time, out_dir, run)


def stream_legs(spark: SparkSession, leg_path: str, files_per_trigger=None) -> DataFrame:
    """Complete legs of the leg log as a stream, with event time and watermark."""
    raw = logs.read_log_stream(spark, leg_path, schemas.LEG_EVENTS, files_per_trigger, batch_bytes=None)
    raw = raw.filter(F.col("account").isNotNull() & F.col("ts").isNotNull() & F.col("amount").isNotNull())
    return L.with_event_time(L.from_leg_log(raw)).withWatermark("event_time", GRACE)


def _activity_10s(legs: DataFrame) -> DataFrame:
    windowed = legs.withColumn("window", T.tumbling(F.col("event_time"), T.SECONDS_10))
    once = windowed.dropDuplicates(["log_partition", "log_offset", "window"])
    return once.groupBy("direction", "account", "window").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txn_count"), F.max("ts").alias("last_ts")
    )


def run_activity_10s(spark: SparkSession, leg_path: str, out_dir: str, files_per_trigger=None):
    """Run (or continue) the 10-second activity stream into ``out_dir``."""
    agg = _activity_10s(stream_legs(spark, leg_path, files_per_trigger))
    rows = agg.select(
        "direction",
        "account",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total",
        "txn_count",
        "last_ts",
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/activity_10s")
    return run_stream(writer, f"{out_dir}/_checkpoints/activity_10s")


def stream_activity_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second activity per direction and account from the leg log as a
    stream with 2 s of grace; each window is written once, when it closes."""
    out = run_dir(spark, "stream_activity_10s")
    legs_by_event_day(spark, data_dir, out, lambda path: run_activity_10s(spark, path, out))
    return read_table(spark, f"{out}/activity_10s", ACTIVITY_COLUMNS)


def _merge(df: DataFrame, length: str) -> DataFrame:
    return df.groupBy("direction", "account", T.tumbling(F.col("window"), length).alias("window")).agg(
        F.sum("total").alias("total"), F.sum("txn_count").alias("txn_count"), F.max("last_ts").alias("last_ts")
    )


def closed_days(legs: DataFrame) -> DataFrame:
    """Daily roll-ups of a stream of legs, each once its day has closed. Finished
    10-second and hourly roll-ups feed them, so that state holds few single legs."""
    days = _merge(_merge(_activity_10s(legs), T.HOUR), T.DAY)
    window = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    return days.select("direction", "account", *window, "total", "txn_count", "last_ts")


def run_cascade(spark: SparkSession, leg_path: str, out_dir: str, files_per_trigger=None):
    """Run (or continue) the cascade stream: 10 s, hourly and daily roll-ups
    feed each other, and each closed day joins its 30-day window's list."""
    tens = _activity_10s(stream_legs(spark, leg_path, files_per_trigger))
    days = _merge(_merge(tens, T.HOUR), T.DAY)
    entry = F.struct(
        F.col("window.start").alias("period_start"),
        F.col("total").cast("double").alias("total"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("last_ts").alias("last_ts"),
    )
    lists = days.groupBy("direction", "account", T.tumbling(F.col("window"), T.DAYS_30).alias("window")).agg(
        F.sort_array(F.collect_list(entry)).alias("history")
    )
    rows = lists.select(
        "direction",
        "account",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "history",
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/histories")
    return run_stream(writer, f"{out_dir}/_checkpoints/histories")


def stream_cascade_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day lists of daily results from the leg log as one streaming cascade
    (10 s, hour, day, 30 days) under 2 s of grace; each list written once."""
    out = run_dir(spark, "stream_cascade_histories")
    legs_by_event_day(spark, data_dir, out, lambda path: run_cascade(spark, path, out))
    return read_table(spark, f"{out}/histories", HISTORY_COLUMNS)


DAILY_TOPICS = {"income-daily": "income", "outcome-daily": "outcome"}


def stream_daily_inputs(spark: SparkSession, daily_path: str, files_per_trigger=None) -> DataFrame:
    raw = logs.read_log_stream(spark, daily_path, schemas.DAILY_AGGREGATES, files_per_trigger, batch_bytes=None)
    raw = raw.filter(F.col("total").isNotNull() & F.col("txn_count").isNotNull() & F.col("last_ts").isNotNull())
    direction = F.when(F.col("topic") == F.lit("income-daily"), F.lit("income")).otherwise(F.lit("outcome"))
    rows = raw.select(
        direction.alias("direction"),
        "account",
        F.col("window_start").alias("period_start"),
        "total",
        "txn_count",
        "last_ts",
        "log_partition",
        "log_offset",
    )
    return rows.withWatermark("period_start", HISTORY_GRACE).withColumn(
        "window", T.tumbling(F.col("period_start"), T.DAYS_30)
    )


def run_running_history(spark: SparkSession, daily_path: str, out_dir: str, files_per_trigger=None):
    """Run (or continue) the running-history stream: every micro-batch emits the
    grown list of each updated key, tagged with its batch id, to a revisions
    table; the cleaned daily inputs go to their own table."""
    once = stream_daily_inputs(spark, daily_path, files_per_trigger)
    # Each entry carries its log position, so collecting a set removes re-read
    # copies while keeping every distinct record (update mode allows only one
    # stateful operator, so the copies cannot be dropped by a separate step).
    entry = F.struct(
        "period_start",
        "log_offset",
        "log_partition",
        F.col("total").cast("double").alias("total"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        "last_ts",
    )
    lists = once.groupBy("direction", "account", "window").agg(F.collect_set(entry).alias("entries"))
    revisions_path = f"{out_dir}/revisions"

    def write_revisions(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                "direction",
                "account",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "entries",
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(revisions_path)
        )

    revisions = run_stream(
        lists.writeStream.outputMode("update").foreachBatch(write_revisions), f"{out_dir}/_checkpoints/revisions"
    )
    inputs = stream_daily_inputs(spark, daily_path, files_per_trigger).drop("window")

    def write_inputs(batch: DataFrame, batch_id: int) -> None:
        new = logs.accept_new_positions(batch, batch_id, f"{out_dir}/accepted_inputs")
        write_table(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/daily_inputs", ["batch_id"])
        new.unpersist()

    run_stream(inputs.writeStream.foreachBatch(write_inputs), f"{out_dir}/_checkpoints/daily_inputs")
    return revisions


def latest_running_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest revision per key, its list sorted by period start then offset."""
    revs = read_table(spark, f"{out_dir}/revisions")
    newest = history.newest_by_offset(revs, ["direction", "account", "window_start"], order="batch_id")
    ordered = F.transform(
        F.sort_array(F.col("entries")),
        lambda e: F.struct(
            e["period_start"].alias("period_start"),
            e["total"].alias("total"),
            e["txn_count"].alias("txn_count"),
            e["last_ts"].alias("last_ts"),
        ),
    )
    return newest.select("direction", "account", "window_start", "window_end", ordered.alias("history"))


def stream_running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest partial 30-day list per key from the daily roll-up log read
    as a stream, re-emitted on every update; a re-emitted day appears once per
    record."""
    out = run_dir(spark, "stream_running_history")
    log, path = logs.daily_aggregates(spark, data_dir), table_path(data_dir, "daily_aggregates")
    _by_event_day(log, path, F.col("window_start"), out, lambda path: run_running_history(spark, path, out))
    return latest_running_history(spark, out)


LEG_COLUMNS = L.LEG_COLUMNS


def run_dispatch(spark: SparkSession, transfers_path: str, out_dir: str, files_per_trigger=None):
    """Run (or continue) the dispatch stream: valid transfers become legs in
    one folder per direction; incomplete ones go to quarantine with the names
    of their missing fields.

    Each micro-batch first stores the records whose log position is new, then
    writes both outputs from these, into partitions keyed by its batch id. A batch
    replayed after a failure replaces its own files: every leg is written once.
    """
    raw = logs.read_log_stream(spark, transfers_path, schemas.TRANSFERS, files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = logs.accept_new_positions(batch, batch_id, f"{out_dir}/accepted")
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        legs = L.dispatch(new.filter(is_complete())).select(*LEG_COLUMNS, tag)
        write_table(legs, f"{out_dir}/legs", ["direction", "batch_id"])
        rejected = new.filter(~is_complete()).select("*", missing_fields().alias("missing_fields"), tag)
        write_table(rejected, f"{out_dir}/quarantine", ["batch_id"])
        new.unpersist()

    run_stream(raw.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/dispatch")


def run_wire_ingest(spark: SparkSession, wire_path: str, out_dir: str, files_per_trigger=None):
    """Run (or continue) the ingest stream: messages in the wire format become typed
    transfers; those that hold none go to quarantine with their position and bytes."""
    raw = logs.read_log_stream(spark, wire_path, schemas.WIRE_MESSAGES, files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = logs.accept_new_positions(batch, batch_id, f"{out_dir}/accepted")
        tagged = wire.decoded(new).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        bad = ["log_partition", "log_offset", "ingest_ts", "message_key", "value", "batch_id"]
        write_table(tagged.where("good").drop("good", "message_key", "value"), f"{out_dir}/transfers", ["batch_id"])
        write_table(tagged.where("NOT good").select(*bad), f"{out_dir}/quarantine", ["batch_id"])
        new.unpersist()

    run_stream(raw.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/ingest")


def run_enrichment(spark: SparkSession, history_path: str, out_dir: str, files_per_trigger=None, topics=None):
    """Run (or continue) the enrichment stream: every received 30-day history
    revision becomes its calendar signal and spectrogram (frame 30, overlap 29),
    written once per log position."""
    topics = topics or ["income-daily-history", "outcome-daily-history"]
    raw = logs.read_log_stream(spark, history_path, schemas.HISTORY_REVISIONS, files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = logs.accept_new_positions(batch, batch_id, f"{out_dir}/accepted")
        sig = new.select(
            "topic",
            "account",
            "window_start",
            "log_partition",
            "log_offset",
            signals.daily_totals(F.col("history"), 30).alias("signal"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        write_table(features.spectrogram(sig, "signal", 30, 30, 29), f"{out_dir}/spectrograms", ["batch_id"])
        new.unpersist()

    wanted = raw.filter(F.col("topic").isin(topics))
    run_stream(wanted.writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/spectrograms")
