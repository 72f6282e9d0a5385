"""Transfers to account legs, and leg logs to legs with event time.

A transfer names two accounts. It becomes an income leg on the receiver
(counterparty = sender) and an outcome leg on the sender (counterparty =
receiver); a self-transfer gives both legs on one account. Both legs come out
of one scan through ``inline`` over a two-element array, so the fan-out is a
narrow operator inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.routes import route
from flowlens.functions.timecols import after_epoch, direction_event_time, to_millis

LEG_COLUMNS = [
    "direction",
    "account",
    "counterparty",
    "transaction_id",
    "ts",
    "type",
    "amount",
    "log_partition",
    "log_offset",
]

# Leg-log topics and the direction each carries.
LEG_TOPICS = {"income-context": "income", "outcome-context": "outcome"}


def _leg(direction: str, account: str, counterparty: str):
    return F.struct(
        F.lit(direction).alias("direction"),
        F.col(account).alias("account"),
        F.col(counterparty).alias("counterparty"),
    )


def dispatch(transfers: DataFrame) -> DataFrame:
    """Two legs per transfer; ``ts`` truncated to the millisecond, all other
    values copied unchanged."""
    sides = F.array(_leg("income", "name_dest", "name_orig"), _leg("outcome", "name_orig", "name_dest"))
    return transfers.select(
        F.inline(sides),
        "transaction_id",
        to_millis(F.col("ts")).alias("ts"),
        "type",
        "amount",
        "log_partition",
        "log_offset",
    )


def with_event_time(legs: DataFrame) -> DataFrame:
    """Add ``event_time`` (``ts - 1 ms`` for income, ``ts`` for outcome) and drop
    legs whose event time is missing or before 1970."""
    return legs.withColumn("event_time", direction_event_time(F.col("direction"), F.col("ts"))).filter(
        after_epoch(F.col("event_time"))
    )


def direction_of_topic(topic_col, topics=LEG_TOPICS):
    expr = None
    for topic, direction in topics.items():
        expr = (F.when if expr is None else expr.when)(topic_col == F.lit(topic), F.lit(direction))
    return expr


def from_leg_log(leg_events: DataFrame) -> DataFrame:
    """Leg-log rows as legs: ``direction`` from the topic, ``ts`` in milliseconds.

    Rows of other topics are dropped; null values are kept here.
    """
    return (
        leg_events.withColumn("direction", direction_of_topic(F.col("topic")))
        .filter(F.col("direction").isNotNull())
        .withColumn("ts", to_millis(F.col("ts")))
    )


def complete_legs(legs: DataFrame) -> DataFrame:
    """Legs that can be rolled up: account, time and amount all set."""
    return legs.filter(F.col("account").isNotNull() & F.col("ts").isNotNull() & F.col("amount").isNotNull())


def with_route(legs: DataFrame) -> DataFrame:
    return legs.withColumn("route", route(F.col("type")))
