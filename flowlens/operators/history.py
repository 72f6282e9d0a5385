"""Lists of finished roll-ups per window: the sparse histories behind signals.

Each finished period (a day, or an hour) joins the list of the coarser window
holding its start. Lists are sorted by period start; their length is bounded
by the window (30 days give at most 30 entries), so collecting them never puts
an unbounded group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.timecols import tumbling

KEY = ["direction", "account"]


def entry():
    return F.struct(
        F.col("window_start").alias("period_start"),
        F.col("total").cast("double").alias("total"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("last_ts").alias("last_ts"),
    )


def histories(activity: DataFrame, length: str, keys=KEY) -> DataFrame:
    """``history ARRAY<STRUCT<period_start, total, txn_count, last_ts>>`` per key
    and ``length`` window holding each period's start."""
    w = tumbling(F.col("window_start"), length)
    return (
        activity.groupBy(*keys, w.alias("window"))
        .agg(F.sort_array(F.collect_list(entry())).alias("history"))
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "history",
        )
    )


def window_days(daily: DataFrame, length: str, slot: Column, keys=KEY, value: str = "total") -> DataFrame:
    """The active days of each key and window: ``days`` lists their ``slot`` and
    ``value`` in day order. ``slot`` may use the column ``w``, the window."""
    day = F.struct(F.col("window_start").alias("day"), slot.cast("int").alias("slot"), F.col(value).alias("value"))
    rows = daily.withColumn("w", tumbling(F.col("window_start"), length)).groupBy(*keys, "w").agg(F.sort_array(F.collect_list(day)).alias("days"))
    return rows.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "days")


def newest_by_offset(df: DataFrame, keys, order: str = "log_offset") -> DataFrame:
    """Keep the row with the highest ``order`` per key.

    ``max_by`` over a struct of all columns is a hash aggregate with partial
    aggregation: no sort, and each task sends one row per key.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_row")).select("_row.*")
