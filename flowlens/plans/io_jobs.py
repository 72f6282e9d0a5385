"""Jobs that persist their results: dispatch, stage tables, exports, audits.

Each job writes below ``out_dir`` (by default a new run folder below the
cluster's shared checkpoint folder) and returns what it wrote, read back from
storage, so the returned rows are the persisted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import timecols as T
from flowlens.operators import features, history, revisions
from flowlens.operators import legs as L
from flowlens.operators.validation import valid_transfers
from flowlens.plans import daily_jobs, history_jobs, leg_jobs, transfer_jobs
from flowlens.plans.inputs import leg_log_legs, valid_distinct_transfers
from flowlens.schemas import TRANSFER_FIELDS
from flowlens.session import run_dir, shared_dir, table_path
from flowlens.sources import avro, logs, messages
from flowlens.sources.tables import read_table, read_table_if_any, write_table
from flowlens.streaming import jobs as streams


def _out(spark, out_dir, job):
    return out_dir or run_dir(spark, job)


def dispatch_transfer_legs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the transfer log as a checkpointed stream, quarantine incomplete
    records, and write every valid transfer as an income and an outcome leg,
    one folder per direction; returns the legs written."""
    out = _out(spark, out_dir, "dispatch_transfer_legs")
    streams.run_dispatch(spark, table_path(data_dir, "transfers"), out)
    return read_table(spark, f"{out}/legs", L.LEG_COLUMNS)


WIRE_COLUMNS = ["log_partition", "log_offset", "schema_id", *TRANSFER_FIELDS]


def log_wire_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the transfer log in its wire format as a checkpointed stream, quarantine
    messages without a complete record, and write the others as typed transfers, one
    for each log position; returns the transfers written."""
    out = _out(spark, out_dir, "log_wire_ingest")
    streams.run_wire_ingest(spark, table_path(data_dir, "wire_messages"), out)
    return read_table(spark, f"{out}/transfers", WIRE_COLUMNS)


def legs_to_daily_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll the leg log up into daily activity (written partitioned by
    direction) and 30-day lists of daily results (written keyed by direction,
    account and window); returns the lists written.

    The lists are built from the written daily table, which also cuts the
    lineage between the two stages.
    """
    out = _out(spark, out_dir, "legs_to_daily_histories")
    daily = leg_jobs.daily_activity(leg_log_legs(spark, data_dir))
    write_table(daily, f"{out}/daily", ["direction"])
    lists = history.histories(read_table(spark, f"{out}/daily"), T.DAYS_30)
    write_table(lists, f"{out}/history", ["direction"])
    return read_table(spark, f"{out}/history", streams.HISTORY_COLUMNS)


SPECTROGRAM_COLUMNS = [
    "topic",
    "account",
    "window_start",
    "log_partition",
    "log_offset",
    "signal",
    "time_axis",
    "frequency_axis",
    "fft_freqs",
    "magnitudes",
]


def histories_to_spectrograms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every received 30-day history revision, run the enrichment stream:
    calendar signal and spectrogram (frame 30, overlap 29), written once per
    log position; returns the spectrograms written."""
    out = _out(spark, out_dir, "histories_to_spectrograms")
    streams.run_enrichment(spark, table_path(data_dir, "history_revisions"), out)
    return read_table(spark, f"{out}/spectrograms", SPECTROGRAM_COLUMNS)


def stage_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the daily, history and spectrogram tables of both directions,
    partitioned by direction and date, with dynamic partition overwrite so a
    rerun replaces its partitions and leaves the tables unchanged."""
    daily = transfer_jobs.daily_activity(spark, data_dir).withColumn("day", F.to_date("window_start"))
    write_table(daily, f"{out_dir}/daily", ["direction", "day"])
    days = read_table(spark, f"{out_dir}/daily").drop("day")
    lists = history.histories(days, T.DAYS_30).withColumn("window_date", F.to_date("window_start"))
    write_table(lists, f"{out_dir}/history", ["direction", "window_date"])
    stored = read_table(spark, f"{out_dir}/history")
    from flowlens.functions import signals

    sig = stored.withColumn("signal", signals.daily_totals(F.col("history"), history_jobs.SIGNAL_LENGTH))
    spec = features.spectrogram(
        sig.drop("history"), "signal", history_jobs.SIGNAL_LENGTH, history_jobs.TOPOLOGY_FRAME,
        history_jobs.TOPOLOGY_OVERLAP,
    )
    write_table(spec, f"{out_dir}/spectrogram", ["direction", "window_date"])
    return {name: f"{out_dir}/{name}" for name in ("daily", "history", "spectrogram")}


def write_stage_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist daily activity, 30-day histories and their spectrograms for both
    directions; returns the rows written per table and direction."""
    out = _out(spark, out_dir, "write_stage_tables")
    paths = stage_tables(spark, data_dir, out)
    counts = [
        read_table(spark, path).groupBy("direction").count().select(
            F.lit(name).alias("table_name"), "direction", F.col("count").alias("rows_written")
        )
        for name, path in paths.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def transfers_avro_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export valid transfers (one per log position) to Avro files with the wire
    schema, and return the rows read back from them."""
    out = _out(spark, out_dir, "transfers_avro_roundtrip")
    valid = valid_distinct_transfers(spark, data_dir, TRANSFER_FIELDS)
    avro.write_transfers_avro(valid, f"{out}/transfers_avro")
    return avro.read_transfers_avro(spark, f"{out}/transfers_avro")


def publish_transfers_by_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish valid transfers (one per log position, replays included) as
    messages keyed by transaction id with the JSON wire record as value;
    returns the messages written."""
    out = _out(spark, out_dir, "publish_transfers_by_id")
    valid = valid_distinct_transfers(spark, data_dir, TRANSFER_FIELDS)
    write_table(messages.transfer_messages(valid), f"{out}/messages")
    return read_table(spark, f"{out}/messages", ["message_key", "message_value"])


ROUTED_COLUMNS = [
    "direction",
    "route",
    "account",
    "counterparty",
    "transaction_id",
    "ts",
    "type",
    "amount",
    "log_partition",
    "log_offset",
]


def route_legs_by_type(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the legs of valid transfers into one output per direction and
    transfer-type route; returns the legs written."""
    out = _out(spark, out_dir, "route_legs_by_type")
    write_table(transfer_jobs.route_legs_by_type(spark, data_dir), f"{out}/routes", ["direction", "route"])
    return read_table(spark, f"{out}/routes", ROUTED_COLUMNS)


def validate_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the transfer log, one record per log position: complete ones go to
    ``valid`` unchanged, the others to ``quarantine`` with the names of their
    missing fields; returns the quarantine."""
    out = _out(spark, out_dir, "validate_transfers")
    write_table(logs.distinct_positions(valid_transfers(logs.transfers(spark, data_dir))), f"{out}/valid")
    return _quarantine(spark, data_dir, out)


def _quarantine(spark, data_dir, out) -> DataFrame:
    write_table(transfer_jobs.validate_transfers(spark, data_dir), f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine", ["log_partition", "log_offset", "transaction_id", "missing_fields"])


def account_spectral_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine incomplete transfers, and write the spectral features of each
    account's daily totals per 30-day window (frame 30, overlap 29), partitioned by
    direction; returns the features written."""
    out = _out(spark, out_dir, "account_spectral_features")
    _quarantine(spark, data_dir, out)
    write_table(transfer_jobs.account_spectral_features(spark, data_dir), f"{out}/features", ["direction"])
    return read_table(spark, f"{out}/features", transfer_jobs.FEATURE_COLUMNS)


def _audit_with_side_output(spark, audit: DataFrame, out: str, columns) -> DataFrame:
    write_table(audit, f"{out}/audit")
    stored = read_table(spark, f"{out}/audit", columns)
    write_table(stored.filter(F.col("late")), f"{out}/late")
    return stored


def late_leg_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark each leg a 10-second window with 2 s of grace rejects as late, and
    write the late ones to a side output; returns the whole audit."""
    out = _out(spark, out_dir, "late_leg_audit")
    audit = leg_jobs.late_leg_audit(spark, data_dir)
    return _audit_with_side_output(spark, audit, out, audit.columns)


def late_daily_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark daily roll-ups a 180-day window with one day of grace rejects as
    late, and write the late ones to a side output; returns the whole audit."""
    out = _out(spark, out_dir, "late_daily_audit")
    audit = daily_jobs.late_daily_audit(spark, data_dir)
    return _audit_with_side_output(spark, audit, out, audit.columns)


def latest_history_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the history log to the newest revision per topic, account and
    window, written as a table partitioned by topic; returns the table."""
    out = _out(spark, out_dir, "latest_history_revisions")
    compacted = history_jobs.latest_history_revisions(spark, data_dir)
    write_table(compacted, f"{out}/latest", ["topic"])
    return read_table(spark, f"{out}/latest", compacted.columns)


UPSERT_SCHEMA = (
    "direction string, account string, day_start timestamp, total double, txn_count int, "
    "last_ts timestamp, log_offset bigint, revisions bigint"
)


def upsert_daily(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge a batch of daily roll-up records into the keyed table at ``table``.

    The table is partitioned by direction and day, and only the days in the batch
    are read and written again. The merged rows are checkpointed (to the shared
    checkpoint folder) first, since they are computed from the table itself.
    """
    shared_dir(spark)
    day = F.to_date("day_start").alias("day")
    days = [r.day for r in batch.select(day).distinct().collect()]
    current = read_table_if_any(spark, table, f"{UPSERT_SCHEMA}, day date").where(F.col("day").isin(days))
    merged = revisions.merge_daily(current.drop("day"), batch).select("*", day).checkpoint()
    write_table(merged, table, ["direction", "day"])
    return read_table_if_any(spark, table, f"{UPSERT_SCHEMA}, day date").drop("day")


def daily_aggregates_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the daily roll-up log into a table keyed by direction, account and
    day, a re-emitted day replacing its earlier value; returns the table."""
    out = _out(spark, out_dir, "daily_aggregates_upsert")
    return upsert_daily(spark, daily_jobs.daily_batch(spark, data_dir), f"{out}/daily_upsert")
