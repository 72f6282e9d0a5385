"""Jobs that set published figures right, and how large single transfers are.

They compare daily roll-ups with the legs behind them: what late legs would have
changed, and which published days disagree with their legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import timecols as T
from flowlens.operators import activity, lateness
from flowlens.operators import legs as L
from flowlens.plans.inputs import complete_leg_rows, leg_log_legs
from flowlens.plans.leg_jobs import LEG_GRACE_MS
from flowlens.session import run_dir
from flowlens.sources import logs
from flowlens.sources.tables import read_table, write_table

KEY = ["direction", "account"]


def late_leg_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account and day that late legs belong to, its roll-up without them,
    as published, and with them. Replacing old by new rows in the published days
    gives what a batch run over all legs gives."""
    legs = L.with_event_time(L.from_leg_log(complete_leg_rows(spark, data_dir)))
    window = T.tumbling(F.col("event_time"), T.SECONDS_10)
    records = legs.select("log_partition", "log_offset", "topic", "direction", "account", "ts", "amount", "event_time", window.end.alias("window_end"))
    marked = lateness.mark_late(records, "event_time", "window_end", LEG_GRACE_MS, ["topic", "log_partition"])
    on_time = F.when(~F.col("late"), F.lit(True))
    figures = {"total": (F.sum, F.col("amount")), "count": (F.count, F.lit(1)), "last_ts": (F.max, F.col("ts"))}
    columns = [c for name, (f, x) in figures.items() for c in (f(F.when(on_time, x)).alias(f"old_{name}"), f(x).alias(f"new_{name}"))]
    days = marked.groupBy(*KEY, T.tumbling(F.col("event_time"), T.DAY).start.alias("day_start")).agg(F.bool_or("late").alias("changed"), *columns)
    return days.where("changed").drop("changed")


def reconcile_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose newest published roll-up disagrees with the legs behind it: missing
    (only in the legs), extra (only published), or with another count or total."""
    log = logs.daily_aggregates(spark, data_dir).where("total IS NOT NULL AND txn_count IS NOT NULL AND last_ts IS NOT NULL")
    direction = F.when(F.col("topic") == F.lit("income-daily"), F.lit("income")).otherwise(F.lit("outcome"))
    newest = F.max_by(F.struct("total", F.col("txn_count").cast("long").alias("n")), F.struct("log_offset", "log_partition"))
    published = log.groupBy(direction.alias("direction"), "account", F.col("window_start").alias("day_start")).agg(newest.alias("published"))
    days = activity.roll_up(leg_log_legs(spark, data_dir), T.DAY)
    expected = days.select(*KEY, F.col("window_start").alias("day_start"), F.struct("total", F.col("txn_count").alias("n")).alias("expected"))
    both = published.join(expected, [*KEY, "day_start"], "full")
    apart = F.abs(F.col("published.total") - F.col("expected.total")) > 1e-9 * F.greatest(F.abs("published.total"), F.abs("expected.total"))
    status = (
        F.when(F.col("published").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("extra"))
        .when((F.col("published.n") != F.col("expected.n")) | apart, F.lit("differs"))
    )
    found = both.withColumn("status", status).where("status IS NOT NULL")
    figures = [F.col(f"{side}.{field}").alias(f"{side}_{name}") for field, name in (("total", "total"), ("n", "count")) for side in ("published", "expected")]
    return found.select(*KEY, "day_start", "status", *figures)


#: Size of a quantile sketch: ranks are off by under 0.2 % of a window's legs, and
#: windows of up to as many legs are exact.
SKETCH_SIZE = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def amount_summaries(legs: DataFrame) -> DataFrame:
    """Per direction, account and day: number of legs, smallest and largest amount,
    and a sketch of all amounts, whose size does not grow with their number."""
    day = T.tumbling(F.col("event_time"), T.DAY)
    return legs.groupBy(*KEY, day.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def merged_summaries(summaries: DataFrame, length: str) -> DataFrame:
    """Daily summaries merged into longer windows."""
    return summaries.groupBy(*KEY, T.tumbling(F.col("window_start"), length).start.alias("window_start")).agg(
        F.sum("txn_count").alias("txn_count"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def account_amount_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smallest, largest and quantile amounts of each account's legs per day and per
    30-day window. Daily summaries are written first, and the longer windows are
    built from them."""
    out = out_dir or run_dir(spark, "account_amount_quantiles")
    write_table(amount_summaries(leg_log_legs(spark, data_dir)), f"{out}/daily_summaries", ["direction"])
    days = read_table(spark, f"{out}/daily_summaries")
    found = [days.withColumn("window_days", F.lit(1)), merged_summaries(days, T.DAYS_30).withColumn("window_days", F.lit(30))]
    both = found[0].unionByName(found[1])
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUANTILES.values())))
    both = both.withColumn("quantiles", quantiles)
    values = [F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return both.select("window_days", *KEY, "window_start", "txn_count", "min_amount", *values, "max_amount")
