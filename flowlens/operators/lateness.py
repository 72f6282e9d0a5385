"""Exact late-record audit for a tumbling window with grace.

A streaming roll-up accepts a record until stream time reaches its window's
end plus the grace period. Stream time of a record is the largest event time
among records of its log partition read up to and including it (arrival order
is the log offset). So ``late = window_end + grace <= stream_time``.

The running maximum is computed in two passes so that no task ever holds a
whole log partition, however large:

1. per offset block (``block`` consecutive offsets) the largest event time,
   and the largest event time of all earlier blocks (a window over blocks,
   a table far smaller than the log);
2. within each block, a running maximum ordered by offset, combined with the
   maximum of the earlier blocks.

Each task of pass 2 holds at most one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def stream_time(records: DataFrame, time_col: str, source_keys, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``stream_time``: the running maximum of ``time_col`` per source in
    offset order, and keep one row per log position.

    ``records`` may still hold re-read copies: a maximum is unchanged by
    copies, so the block maxima are taken before de-duplication (with partial
    aggregation), and one exchange on (source, block) then serves the
    de-duplication, the join and the window.
    """
    blocked = records.withColumn("_block", F.floor(F.col("log_offset") / F.lit(block)))
    keys = [*source_keys, "_block"]
    per_block = blocked.groupBy(*keys).agg(F.max(time_col).alias("_block_max"))
    earlier = Window.partitionBy(*source_keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, F.max("_block_max").over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys).orderBy("log_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.repartition(*keys)
        .distinct()
        .join(carried, keys, "left")
        .withColumn("_running", F.max(time_col).over(within))
        .withColumn("stream_time", F.greatest(F.col("_carried"), F.col("_running")))
        .drop("_block", "_carried", "_running")
    )


def mark_late(records: DataFrame, time_col: str, window_end: str, grace_ms: int, source_keys, block=DEFAULT_BLOCK):
    """Add ``stream_time`` and ``late = window_end + grace <= stream_time``."""
    out = stream_time(records, time_col, source_keys, block)
    deadline = F.timestamp_millis(F.unix_millis(F.col(window_end)) + F.lit(grace_ms))
    return out.withColumn("late", deadline <= F.col("stream_time"))
