"""Jobs over the finished daily roll-up log.

Each row is one emitted daily roll-up of an account; a day may be re-emitted
later with a revised total and count, and the highest log offset holds the
newest value (a key lives in one log partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import timecols as T
from flowlens.operators import history, lateness, revisions
from flowlens.operators.legs import direction_of_topic
from flowlens.plans.history_jobs import TOPOLOGY_FRAME, TOPOLOGY_OVERLAP
from flowlens.plans.transfer_jobs import calendar_features
from flowlens.sources import logs

# Daily roll-up topics and the direction each carries.
DAILY_TOPICS = {"income-daily": "income", "outcome-daily": "outcome"}
KEY = ["topic", "account", "window_start"]
VALUES = ["total", "txn_count", "last_ts"]


def newest_days(spark: SparkSession, data_dir: str, required=VALUES) -> DataFrame:
    """Newest record per topic, account and day among records with ``required``
    fields set, with its direction."""
    log = logs.daily_aggregates(spark, data_dir)
    for c in required:
        log = log.filter(F.col(c).isNotNull())
    newest = revisions.latest_revisions(log.select(*KEY, *VALUES, "log_offset"), KEY)
    return newest.withColumn("direction", direction_of_topic(F.col("topic"), DAILY_TOPICS)).filter(
        F.col("direction").isNotNull()
    )


def history_from_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day lists of daily results per account from the daily roll-up log,
    each day at its newest revision."""
    return history.histories(newest_days(spark, data_dir), T.DAYS_30)


def daily_aggregates_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral features per account and 30-day window from the finished daily
    roll-ups rather than from raw transfers."""
    days = newest_days(spark, data_dir, required=["total", "last_ts"])
    return calendar_features(days, TOPOLOGY_FRAME, TOPOLOGY_OVERLAP)


def daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily roll-up records, one per log position, keyed by direction,
    account and day start."""
    log = logs.daily_aggregates(spark, data_dir)
    for c in VALUES:
        log = log.filter(F.col(c).isNotNull())
    batch = logs.distinct_positions(log, ["topic", "account", "window_start", *VALUES])
    batch = batch.select(
        direction_of_topic(F.col("topic"), DAILY_TOPICS).alias("direction"),
        "account",
        F.col("window_start").alias("day_start"),
        *VALUES,
        "log_offset",
    ).filter(F.col("direction").isNotNull())
    return batch


def daily_aggregates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily roll-up log merged into a table keyed by direction, account and
    day, where a re-emitted day replaces its earlier value."""
    return revisions.merge_daily(None, daily_batch(spark, data_dir))


DAILY_GRACE_MS = T.MS_PER_DAY


def late_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark daily roll-ups that a 180-day history window with one day of grace
    rejects as late, given the log's arrival order."""
    log = logs.daily_aggregates(spark, data_dir).filter(F.col("last_ts").isNotNull())
    w = T.tumbling(F.col("window_start"), T.DAYS_180)
    records = log.select(
        "log_partition",
        "log_offset",
        "topic",
        "account",
        F.col("last_ts").alias("event_time"),
        w.start.alias("window_start"),
        w.end.alias("window_end"),
    )
    marked = lateness.mark_late(records, "event_time", "window_end", DAILY_GRACE_MS, ["topic", "log_partition"])
    return marked.select("log_partition", "log_offset", "topic", "account", "window_start", "stream_time", "late")


def aggregate_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every daily roll-up (its ``last_ts``) and every history
    revision (the latest ``last_ts`` among its entries, wherever it stands)."""
    latest = F.array_max(F.col("history.last_ts"))
    sources = {
        "daily_aggregates": logs.daily_aggregates(spark, data_dir).withColumn("event_time", F.col("last_ts")),
        # Taken before copies are removed, so that no list enters the exchange.
        "history_revisions": logs.history_revisions(spark, data_dir).withColumn("event_time", latest),
    }
    columns = ["log_partition", "log_offset", "account", "topic", "event_time"]
    days, lists = (
        logs.distinct_positions(log, columns).select(F.lit(name).alias("source"), *columns) for name, log in sources.items()
    )
    return days.unionByName(lists)
