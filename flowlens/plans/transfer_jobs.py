"""Jobs over the raw transfer log: validation, features, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import spectral
from flowlens.functions import timecols as T
from flowlens.functions.routes import route
from flowlens.operators import activity, history
from flowlens.operators import legs as L
from flowlens.operators.validation import rejected_transfers
from flowlens.plans.history_jobs import DEMO_FRAME, DEMO_OVERLAP, SIGNAL_LENGTH, TOPOLOGY_FRAME, TOPOLOGY_OVERLAP
from flowlens.plans.inputs import transfer_legs, valid_distinct_transfers
from flowlens.schemas import TRANSFER_FIELDS
from flowlens.sources import logs

FEATURE_COLUMNS = ["direction", "account", "window_start", "window_end", "mean", "stddev", "skewness", "kurtosis"]


def validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer record (one per log position) that lacks a required
    field, with the names of the missing fields, for quarantine."""
    rows = logs.distinct_positions(logs.transfers(spark, data_dir), TRANSFER_FIELDS)
    return rejected_transfers(rows).select("log_partition", "log_offset", "transaction_id", "missing_fields")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction, account and UTC day of event time, from valid transfers."""
    return activity.roll_up(transfer_legs(spark, data_dir), T.DAY)


def daily_histories(spark: SparkSession, data_dir: str, window: str = T.DAYS_30) -> DataFrame:
    return history.histories(daily_activity(spark, data_dir), window)


def calendar_features(daily: DataFrame, frame: int, overlap: int) -> DataFrame:
    """Spectral features of the calendar signal of each direction, account and 30-day
    window: slot d holds the total of the window's latest day whose ``last_ts`` falls
    on day of month d (days 30 and 31 fall off, slot 0 stays 0)."""
    windows = history.window_days(daily, T.DAYS_30, F.dayofmonth("last_ts"))
    stats = spectral.numpy_moments_of_entries(F.col("days.slot"), F.col("days.value"), SIGNAL_LENGTH, frame, overlap)
    return windows.withColumn("stats", stats).select("direction", "account", "window_start", "window_end", "stats.*").select(*FEATURE_COLUMNS)


def account_spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw transfers to per-account, per-30-day-window spectral features of
    daily totals (frame 30, overlap 29), for income and outcome."""
    return calendar_features(daily_activity(spark, data_dir), TOPOLOGY_FRAME, TOPOLOGY_OVERLAP)


def account_spectral_features_w10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account spectral features at frame 10, overlap 9: 21 frames of 10 bins."""
    return calendar_features(daily_activity(spark, data_dir), DEMO_FRAME, DEMO_OVERLAP)


LONG_SIGNAL_LENGTH = 180


def long_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and 180-day window, a 180-slot daily signal by day offset and
    its spectral features at frame 30, overlap 29.

    Each window's active days (at most 180, so the list is bounded) are
    collected as day offsets and totals; the vectorised FFT helper scatters
    them into the 180-slot signal and summarises its 151-frame spectrogram,
    which in expression form would cost 270 thousand multiply-adds per row.
    """
    daily = daily_activity(spark, data_dir)
    w = T.tumbling(F.col("window_start"), T.DAYS_180)
    grouped = (
        daily.withColumn("w", w)
        .withColumn("_slot", T.whole_days_between(F.col("w.start"), F.col("window_start")).cast("int"))
        .groupBy("direction", "account", "w")
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.sort_array(F.collect_list(F.struct("_slot", "total"))).alias("_days"),
        )
    )
    stats = spectral.numpy_moments_of_entries(
        F.col("_days._slot"), F.col("_days.total"), LONG_SIGNAL_LENGTH, TOPOLOGY_FRAME, TOPOLOGY_OVERLAP
    )
    return grouped.select(
        "direction",
        "account",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "active_days",
        stats.alias("_stats"),
    ).select(
        "direction", "account", "window_start", "window_end", "active_days",
        *[F.col(f"_stats.{c}").alias(c) for c in spectral.MOMENTS],
    )


def account_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: money received, money sent and the net flow.

    Both sides come from one aggregation with conditional sums over the legs,
    which pairs the income and outcome days of an account without a join.
    """
    legs = transfer_legs(spark, data_dir)
    day = T.tumbling(F.col("event_time"), T.DAY)
    income = F.col("direction") == F.lit("income")
    agg = legs.groupBy("account", day.alias("day")).agg(
        F.sum(F.when(income, F.col("amount")).otherwise(F.lit(0.0))).alias("received"),
        F.sum(F.when(~income, F.col("amount")).otherwise(F.lit(0.0))).alias("sent"),
        F.count(F.when(income, F.lit(1))).alias("legs_in"),
        F.count(F.when(~income, F.lit(1))).alias("legs_out"),
    )
    return agg.select(
        "account",
        F.col("day.start").alias("day_start"),
        "received",
        "sent",
        (F.col("received") - F.col("sent")).alias("net"),
        "legs_in",
        "legs_out",
    )


TOP_RECEIVERS = 10


def top_receivers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day, the ten accounts that received the most money.

    Ranked by total, then count (both descending), then account. The rank
    filter lets Spark insert a per-task group limit before the exchange, so
    each task sends at most ten rows per day, however many accounts a day has.
    """
    legs = transfer_legs(spark, data_dir).filter(F.col("direction") == F.lit("income"))
    daily = activity.roll_up(legs, T.DAY, keys=["account"])
    order = Window.partitionBy("window_start").orderBy(
        F.col("total").desc(), F.col("txn_count").desc(), F.col("account").asc()
    )
    ranked = daily.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_RECEIVERS)
    return ranked.select(
        F.col("window_start").alias("day_start"), F.col("rank").cast("int"), "account", "total", "txn_count"
    )


def route_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction, account, transfer-type route and UTC day: sum of amounts,
    number of legs and latest transfer time."""
    legs = L.with_route(transfer_legs(spark, data_dir))
    out = activity.roll_up(legs, T.DAY, keys=["direction", "account", "route"])
    return out.select(
        "direction", "account", "route", F.col("window_start").alias("day_start"), "total", "txn_count", "last_ts"
    )


def transfer_type_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer volume per route: transfers, amount moved, and exact
    numbers of distinct senders and receivers.

    Each transfer gives a row for its sender, which carries the amount, and one for
    its receiver. They are added up by account first, so that a day and route with
    many transfers is spread over many tasks before the final, small aggregation.
    """
    rows = valid_distinct_transfers(spark, data_dir, ["ts", "type", "amount", "name_orig", "name_dest"])
    day = T.tumbling(T.to_millis(F.col("ts")), T.DAY)
    sides = F.inline(
        F.array(
            F.struct(F.lit(True).alias("sends"), F.col("name_orig").alias("account"), F.col("amount").alias("moved")),
            F.struct(F.lit(False).alias("sends"), F.col("name_dest").alias("account"), F.lit(0.0).alias("moved")),
        )
    )
    keys = ["day", "route"]
    accounts = rows.select(day["start"].alias("day"), route(F.col("type")).alias("route"), sides)
    accounts = accounts.groupBy(*keys, "sends", "account").agg(F.count(F.lit(1)).alias("legs"), F.sum("moved").alias("moved"))
    return accounts.groupBy(F.col("day").alias("day_start"), "route").agg(
        F.sum(F.when(F.col("sends"), F.col("legs"))).alias("transfers"),
        F.sum("moved").alias("amount"),
        F.count_if("sends").alias("senders"),
        F.count_if(~F.col("sends")).alias("receivers"),
    )


def calendar_slot_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account window, how many active days the 30-slot calendar signal
    cannot show: days 30 and 31, and days overwritten in a shared slot.

    Used slots are counted with a bit mask (``bit_or`` then ``bit_count``): a
    fixed-size aggregate that needs no list and no second exchange.
    """
    daily = daily_activity(spark, data_dir).withColumn("slot", F.dayofmonth("last_ts"))
    w = T.tumbling(F.col("window_start"), T.DAYS_30)
    shown = F.when((F.col("slot") >= 1) & (F.col("slot") <= 29), F.expr("shiftleft(1L, slot)"))
    agg = daily.groupBy("direction", "account", w.alias("w")).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count(F.when(F.col("slot") >= 30, F.lit(1))).alias("out_of_range"),
        F.coalesce(F.bit_count(F.bit_or(shown)), F.lit(0)).cast("bigint").alias("shown_days"),
    )
    return agg.select(
        "direction",
        "account",
        F.col("w.start").alias("window_start"),
        "active_days",
        "out_of_range",
        "shown_days",
        (F.col("active_days") - F.col("out_of_range") - F.col("shown_days")).alias("collided"),
    )


CONTENT_FIELDS = [c for c in TRANSFER_FIELDS if c != "transaction_id"]


def replayed_transfers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids published at more than one log position: how often, over
    what arrival span, and whether all copies carry the same content.

    Copies are compared by a 64-bit hash of their content, which also tells which
    fields are null. Only copies of the same id are compared with each other, so a
    log of a trillion ids would hold a false match less than once in a million runs.
    """
    content = F.xxhash64(*CONTENT_FIELDS, F.array(*[F.isnull(c) for c in CONTENT_FIELDS]))
    narrow = logs.transfers(spark, data_dir).withColumn("content", content)
    rows = logs.distinct_positions(narrow, ["transaction_id", "ingest_ts", "content"])
    found = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        (F.min("content") == F.max("content")).alias("same_content"),
    )
    return found.where("positions >= 2")


def route_legs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legs of valid transfers, each tagged with its direction and
    transfer-type route (cash-in, cash-out, debit, transfert, payment, other)."""
    legs = L.with_route(L.dispatch(valid_distinct_transfers(spark, data_dir)))
    return legs.select(
        "direction",
        "route",
        "account",
        "counterparty",
        "transaction_id",
        "ts",
        "type",
        "amount",
        "log_partition",
        "log_offset",
    )
