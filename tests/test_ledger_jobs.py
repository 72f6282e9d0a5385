"""Corrections applied to published days, and the rank error of amount quantiles."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from flowlens.functions import timecols as T
from flowlens.operators import activity
from flowlens.plans import ledger_jobs, leg_jobs
from flowlens.plans.inputs import leg_log_legs

DAY = ["direction", "account", "day_start"]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_corrections_complete_the_accepted_days(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    changes = ledger_jobs.late_leg_corrections(spark, data_dir)
    late = leg_jobs.late_leg_audit(spark, data_dir).where("late").select("log_partition", "log_offset")
    legs = leg_log_legs(spark, data_dir)

    def days(rows):
        return activity.roll_up(rows, T.DAY).select("direction", "account", F.col("window_start").alias("day_start"), "total", "txn_count", "last_ts")

    accepted = days(legs.join(late, ["log_partition", "log_offset"], "left_anti"))
    old = changes.where("old_count > 0").select(*DAY, "old_total", "old_count", "old_last_ts")
    assert_same_rows(old.collect(), accepted.join(changes.select(*DAY), DAY, "left_semi").collect())
    mended = accepted.join(changes.select(*DAY), DAY, "left_anti").unionByName(
        changes.select(*DAY, F.col("new_total").alias("total"), F.col("new_count").alias("txn_count"), F.col("new_last_ts").alias("last_ts"))
    )
    assert changes.count() > 0
    assert_same_rows(mended.collect(), days(legs).collect())


def check_ranks(row, amounts):
    amounts, n = sorted(amounts), len(amounts)
    assert (row.txn_count, row.min_amount, row.max_amount) == (n, amounts[0], amounts[-1])
    found = [row[name] for name in ledger_jobs.QUANTILES]
    assert [row.min_amount, *found, row.max_amount] == sorted([row.min_amount, *found, row.max_amount])
    for value, q in zip(found, ledger_jobs.QUANTILES.values()):
        assert sum(a < value for a in amounts) <= (q + 0.01) * n
        assert sum(a <= value for a in amounts) >= (q - 0.01) * n


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_stay_within_their_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts = defaultdict(list)
    for r in leg_log_legs(spark, data_dir).select("direction", "account", F.unix_millis("event_time").alias("ms"), "amount").collect():
        for days in (1, 30):
            amounts[days, r.direction, r.account, r.ms // (days * 86_400_000)].append(r.amount)
    rows = ledger_jobs.account_amount_quantiles(spark, data_dir).withColumn("ms", F.unix_millis("window_start")).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        check_ranks(r, amounts[r.window_days, r.direction, r.account, r.ms // (r.window_days * 86_400_000)])


def test_busy_accounts_keep_small_exact_enough_summaries(spark):
    """A made-up account with 300,000 legs a day for 30 days, many of equal size."""
    size = 300_000
    day = F.floor(F.col("id") / size)
    legs = spark.range(30 * size, numPartitions=8).select(
        F.lit("income").alias("direction"),
        F.lit("busy").alias("account"),
        F.timestamp_millis((day + 30) * 86_400_000 + F.col("id") % 86_400_000).alias("event_time"),
        F.round(F.exp(F.pmod(F.xxhash64("id"), F.lit(10_000)) / 1000.0) * (1 + day), 1).alias("amount"),
    )
    days = ledger_jobs.amount_summaries(legs)
    assert days.agg(F.max(F.octet_length("sketch"))).first()[0] < 100_000
    whole = ledger_jobs.merged_summaries(days, T.DAYS_30).select(
        "txn_count", F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, ledger_jobs.QUANTILES.values()))).alias("q")
    ).collect()
    assert [r.txn_count for r in whole] == [30 * size]
    for value, q in zip(whole[0].q, ledger_jobs.QUANTILES.values()):
        below, upto = legs.agg(F.count_if(F.col("amount") < value), F.count_if(F.col("amount") <= value)).first()
        assert below <= (q + 0.01) * 30 * size and upto >= (q - 0.01) * 30 * size
