"""Sparse history lists to dense signals: slot rules and edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowlens.functions import signals

ENTRY = "array<struct<total:double,txn_count:int,last_ts:timestamp>>"


def ts(text):
    return datetime.fromisoformat(text)


def entries(*items):
    return [{"total": t, "txn_count": c, "last_ts": None if s is None else ts(s)} for t, c, s in items]


@pytest.fixture(scope="module")
def five_days(spark):
    hist = entries(
        (10.0, 1, "1970-01-01 00:00:00"),
        (20.0, 2, "1970-01-02 00:00:00"),
        (30.0, 3, "1970-01-03 00:00:00"),
        (40.0, 4, "1970-01-04 00:00:00"),
        (50.0, 5, "1970-01-06 00:00:00"),
    )
    return spark.createDataFrame([(hist,)], f"history {ENTRY}")


def one(df, column):
    return df.select(column.alias("v")).collect()[0]["v"]


def test_calendar_totals(five_days):
    assert one(five_days, signals.daily_totals(F.col("history"))) == [0, 10, 20, 30, 40, 0, 50] + [0] * 23


def test_calendar_counts(five_days):
    assert one(five_days, signals.daily_counts(F.col("history"))) == [1, 2, 3, 4, 0, 5] + [0] * 24


def test_null_and_empty_lists_give_zeros(spark):
    df = spark.createDataFrame([(None,), ([],)], f"history {ENTRY}")
    rows = df.select(signals.daily_totals(F.col("history")).alias("s")).collect()
    assert [r["s"] for r in rows] == [[0.0] * 30, [0.0] * 30]


def test_days_30_and_31_fall_off(spark):
    hist = entries((5.0, 1, "1970-01-30 10:00:00"), (6.0, 1, "1970-01-31 10:00:00"))
    df = spark.createDataFrame([(hist,)], f"history {ENTRY}")
    assert one(df, signals.daily_totals(F.col("history"))) == [0.0] * 30


def test_later_entry_overwrites_across_months(spark):
    hist = entries((7.0, 1, "1970-02-01 12:00:00"), (9.0, 1, "1970-03-01 12:00:00"))
    df = spark.createDataFrame([(hist,)], f"history {ENTRY}")
    sig = one(df, signals.daily_totals(F.col("history")))
    assert sig[1] == 9.0 and sum(sig) == 9.0


def test_hourly_slots(spark):
    hist = entries((1.0, 1, "1970-01-01 00:30:00"), (2.0, 1, "1970-01-01 23:30:00"))
    df = spark.createDataFrame([(hist,)], f"history {ENTRY}")
    sig = one(df, signals.hourly_totals(F.col("history")))
    assert len(sig) == 24 and sig[0] == 1.0 and sig[23] == 2.0 and sum(sig) == 3.0


def test_entries_with_missing_fields_are_skipped(spark):
    hist = entries((None, 1, "1970-01-02 00:00:00"), (3.0, 1, None), (4.0, None, "1970-01-05 01:00:00"))
    df = spark.createDataFrame([(hist,)], f"history {ENTRY}")
    assert one(df, signals.daily_totals(F.col("history")))[5] == 4.0
    assert sum(one(df, signals.daily_totals(F.col("history")))) == 4.0
    assert one(df, signals.daily_counts(F.col("history"))) == [0, 1] + [0] * 28


def test_offset_slots_shift_income_midnight(spark):
    hist = entries((1.0, 1, "1970-01-02 00:00:00"), (2.0, 1, "1970-01-02 13:00:00"))
    df = spark.createDataFrame([(hist, ts("1970-01-01 00:00:00"))], f"history {ENTRY}, start timestamp")
    income = one(df, signals.offset_totals(F.col("history"), F.col("start"), income=F.lit(True)))
    outcome = one(df, signals.offset_totals(F.col("history"), F.col("start"), income=F.lit(False)))
    assert income[:2] == [1.0, 2.0]
    assert outcome[:2] == [0.0, 2.0]
