"""Jobs over the leg log: event time, activity roll-ups, histories, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import timecols as T
from flowlens.operators import activity, history, lateness
from flowlens.operators import legs as L
from flowlens.plans.inputs import complete_leg_rows, leg_log_legs
from flowlens.sources import logs

ACTIVITY_COLUMNS = ["window_start", "window_end", "total", "txn_count", "last_ts"]


def leg_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leg with its direction's event time; legs without a time, or before
    1970 once shifted, are dropped. Other values are copied, nulls included."""
    columns = [c for c in logs.leg_events(spark, data_dir).columns if c != "ingest_ts"]
    legs = L.with_event_time(L.from_leg_log(logs.distinct_positions(logs.leg_events(spark, data_dir), columns)))
    return legs.select(
        "log_partition",
        "log_offset",
        "direction",
        "account",
        "transaction_id",
        "ts",
        "event_time",
        "type",
        "amount",
        "counterparty",
    )


def _one_direction(spark, data_dir, direction: str, length: str) -> DataFrame:
    legs = leg_log_legs(spark, data_dir, directions=[direction])
    return activity.roll_up(legs, length).select("account", *ACTIVITY_COLUMNS)


def income_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received per account and 10-second window of event time."""
    return _one_direction(spark, data_dir, "income", T.SECONDS_10)


def income_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received per account and hour of event time."""
    return _one_direction(spark, data_dir, "income", T.HOUR)


def income_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each account received per UTC day, in how many transfers, and
    when the last one was."""
    return _one_direction(spark, data_dir, "income", T.DAY)


def outcome_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent per account and 10-second window of event time."""
    return _one_direction(spark, data_dir, "outcome", T.SECONDS_10)


def outcome_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent per account and hour of event time."""
    return _one_direction(spark, data_dir, "outcome", T.HOUR)


def outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each account sent per UTC day, in how many transfers, and when
    the last one was."""
    return _one_direction(spark, data_dir, "outcome", T.DAY)


def _both_directions(spark, data_dir, length: str) -> DataFrame:
    return activity.roll_up(leg_log_legs(spark, data_dir), length).select("direction", "account", *ACTIVITY_COLUMNS)


def activity_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per direction, account and one-minute window."""
    return _both_directions(spark, data_dir, T.MINUTE)


def activity_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per direction, account and seven-day window (epoch-aligned, so
    windows start on Thursdays)."""
    return _both_directions(spark, data_dir, T.WEEK)


def activity_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per direction, account and 90-day window."""
    return _both_directions(spark, data_dir, T.DAYS_90)


def amounts_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The individual amounts of each account's legs per direction and 10-second
    window, in time order."""
    return activity.amounts(leg_log_legs(spark, data_dir, extra=["transaction_id"]), T.SECONDS_10)


def daily_activity(legs: DataFrame) -> DataFrame:
    """Per direction, account and UTC day of event time."""
    return activity.roll_up(legs, T.DAY)


def _histories(spark, data_dir, directions, period: str, window: str) -> DataFrame:
    legs = leg_log_legs(spark, data_dir, directions=directions)
    return history.histories(activity.roll_up(legs, period), window)


def income_history_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiving account and 30-day window, its daily results in day order."""
    return _histories(spark, data_dir, ["income"], T.DAY, T.DAYS_30).drop("direction")


def outcome_history_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending account and 30-day window, its daily results in day order."""
    return _histories(spark, data_dir, ["outcome"], T.DAY, T.DAYS_30).drop("direction")


def history_180d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction, account and 180-day window, its daily results in day order."""
    return _histories(spark, data_dir, None, T.DAY, T.DAYS_180)


def income_hourly_history_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiving account and UTC day, its hourly results in hour order."""
    return _histories(spark, data_dir, ["income"], T.HOUR, T.DAY).drop("direction")


LEG_GRACE_MS = 2_000


def late_leg_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each leg that a 10-second window with 2 s of grace rejects as late,
    given the log's arrival order (offset order per topic and log partition)."""
    legs = L.with_event_time(L.from_leg_log(complete_leg_rows(spark, data_dir)))
    w = T.tumbling(F.col("event_time"), T.SECONDS_10)
    records = legs.select(
        "log_partition",
        "log_offset",
        "topic",
        "direction",
        "account",
        "event_time",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
    )
    marked = lateness.mark_late(records, "event_time", "window_end", LEG_GRACE_MS, ["topic", "log_partition"])
    return marked.select(
        "log_partition", "log_offset", "direction", "account", "event_time", "window_start", "stream_time", "late"
    )
