"""Tumbling-window activity roll-ups.

Per key (direction, account) and epoch-aligned tumbling window of event time:
``total`` (sum of amounts), ``txn_count`` (number of legs) and ``last_ts`` (the
latest unshifted transfer time). Windows without legs give no row.

Batch roll-ups go straight to the wanted grain: the aggregates are
decomposable, so a direct roll-up equals rolling up the final results of
smaller aligned windows, with one exchange instead of one per stage. Partial
aggregation before the exchange absorbs busy accounts: a merchant that takes a
tenth of all transfers sends one partial row per task and window, not its legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.timecols import tumbling

KEY = ["direction", "account"]


def roll_up(legs: DataFrame, length: str, keys=KEY, time_col: str = "event_time") -> DataFrame:
    """Activity of legs (``amount``, ``ts``, ``time_col``) per key and window."""
    w = tumbling(F.col(time_col), length)
    return (
        legs.groupBy(*keys, w.alias("window"))
        .agg(
            F.sum("amount").alias("total"),
            F.count(F.lit(1)).alias("txn_count"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total",
            "txn_count",
            "last_ts",
        )
    )


def merge_up(activity: DataFrame, length: str, keys=KEY) -> DataFrame:
    """Roll finished activity up into a coarser window (sum of totals and counts,
    latest ``last_ts``). The window is chosen by the finer window's start, never
    by ``last_ts``, which may lie on the next period's boundary."""
    w = tumbling(F.col("window_start"), length)
    return (
        activity.groupBy(*keys, w.alias("window"))
        .agg(
            F.sum("total").alias("total"),
            F.sum("txn_count").alias("txn_count"),
            F.max("last_ts").alias("last_ts"),
        )
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total",
            "txn_count",
            "last_ts",
        )
    )


def amounts(legs: DataFrame, length: str, keys=KEY) -> DataFrame:
    """Individual amounts per key and window, in time order (ties broken by
    transaction id, then log position)."""
    w = tumbling(F.col("event_time"), length)
    ordered = F.sort_array(
        F.collect_list(F.struct("ts", "transaction_id", "log_partition", "log_offset", "amount"))
    )
    return legs.groupBy(*keys, w.alias("window")).agg(ordered.alias("legs")).select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("legs.amount").alias("amounts"),
    )
