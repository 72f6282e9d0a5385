"""Sparse history lists to dense, fixed-length signals.

A history is a list of roll-up entries ``(total, txn_count, last_ts)`` (lists
built here also carry ``period_start``). A signal is a fixed-length array with
one slot per period. Slot rules:

* calendar days: slot = UTC day of month of ``last_ts``; months and years are
  ignored, slot 0 is never set, and days 30 and 31 fall off a 30-slot signal;
* calendar hours: slot = UTC hour of ``last_ts``;
* offsets: slot = whole periods from the window start to the entry's period.

Entries are applied in list order, so a later entry overwrites an earlier one
in the same slot. A null or empty list gives all zeros.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.timecols import MS_PER_DAY, minus_one_ms


def scatter(
    history: Column,
    size: int,
    slot: Callable[[Column], Column],
    value: str = "total",
    zero=0.0,
    required: tuple[str, ...] = ("total", "last_ts"),
) -> Column:
    """Dense ``size``-slot array: slot i holds ``value`` of the last entry whose
    ``slot(entry)`` is i, or ``zero``.

    Entries missing any ``required`` field are skipped. One pass over the list
    puts each value in its place; slots outside the signal drop out.
    """

    def place(signal: Column, e: Column) -> Column:
        at = slot(e).cast("int")
        known = (at >= 0) & (at < size)
        for name in required:
            known = known & e[name].isNotNull()
        filled = F.concat(F.slice(signal, 1, at), F.array(e[value]), F.slice(signal, at + F.lit(2), F.lit(size)))
        return F.when(known, filled).otherwise(signal)

    empty = F.array_repeat(F.lit(zero), size)
    return F.coalesce(F.aggregate(history, empty, place), empty)


def calendar_day_slot(e: Column) -> Column:
    return F.dayofmonth(e["last_ts"])


def calendar_hour_slot(e: Column) -> Column:
    return F.hour(e["last_ts"])


def daily_totals(history: Column, size: int = 30) -> Column:
    """Calendar signal of daily totals: slot = UTC day of month of ``last_ts``."""
    return scatter(history, size, calendar_day_slot)


def hourly_totals(history: Column, size: int = 24) -> Column:
    """Calendar signal of hourly totals: slot = UTC hour of ``last_ts``."""
    return scatter(history, size, calendar_hour_slot)


def daily_counts(history: Column, size: int = 30) -> Column:
    """Signal of daily transfer counts: slot = day of month - 1, days 1 to 29 only."""

    def slot(e: Column) -> Column:
        d = F.dayofmonth(e["last_ts"])
        return F.when(d <= F.lit(29), d - F.lit(1))

    return scatter(
        history, size, slot, value="txn_count", zero=0, required=("txn_count", "last_ts")
    ).cast("array<bigint>")


def offset_totals(
    history: Column,
    window_start: Column,
    size: int = 30,
    income: Column | None = None,
) -> Column:
    """Lossless signal: slot i holds the total of the window's i-th day.

    The day of an entry is the UTC day holding ``last_ts``; for income lists it
    is the day holding ``last_ts - 1 ms``, since an income day's latest transfer
    may sit exactly on the next midnight. Entries outside the window drop out.
    """
    start_ms = F.unix_millis(window_start)

    def slot(e: Column) -> Column:
        t = e["last_ts"] if income is None else F.when(income, minus_one_ms(e["last_ts"])).otherwise(e["last_ts"])
        return F.floor((F.unix_millis(t) - start_ms) / F.lit(MS_PER_DAY))

    return scatter(history, size, slot)


def period_totals(history: Column, window_start: Column, size: int, period_ms: int) -> Column:
    """Signal of a built history: slot = periods from the window start to ``period_start``."""
    start_ms = F.unix_millis(window_start)

    def slot(e: Column) -> Column:
        return F.floor((F.unix_millis(e["period_start"]) - start_ms) / F.lit(period_ms))

    return scatter(history, size, slot, required=("total",))
