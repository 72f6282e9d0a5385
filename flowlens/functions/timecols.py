"""Time columns: millisecond truncation, per-direction event time, windows.

Transfers carry microsecond times but records keep whole milliseconds, so
every time is truncated to the millisecond first. An income leg's event time
is its time minus one millisecond, which makes income windows closed on the
right: a transfer exactly at midnight counts for the day before. Outcome legs
use the time unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Tumbling window lengths used across the jobs, as Spark interval strings.
SECONDS_10 = "10 seconds"
MINUTE = "1 minute"
HOUR = "1 hour"
DAY = "1 day"
WEEK = "7 days"
DAYS_30 = "30 days"
DAYS_90 = "90 days"
DAYS_180 = "180 days"


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def minus_one_ms(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts) - F.lit(1))


def direction_event_time(direction: Column, ts_ms: Column) -> Column:
    """Event time of a leg: ``ts - 1 ms`` for income, ``ts`` for outcome."""
    return F.when(direction == F.lit("income"), minus_one_ms(ts_ms)).otherwise(ts_ms)


def after_epoch(event_time: Column) -> Column:
    """True for event times at or after 1970-01-01; false for null."""
    return F.coalesce(F.unix_millis(event_time) >= F.lit(0), F.lit(False))


def tumbling(time_col, length: str) -> Column:
    """Epoch-aligned tumbling window ``[start, start + length)`` holding ``time_col``."""
    return F.window(time_col, length)


def day_start(ts: Column) -> Column:
    """Start of the UTC day holding ``ts``."""
    return F.date_trunc("day", ts)


def whole_days_between(start: Column, ts: Column) -> Column:
    """Number of whole days from ``start`` to the UTC day holding ``ts``."""
    return F.floor((F.unix_millis(ts) - F.unix_millis(start)) / F.lit(MS_PER_DAY))
