"""Shared inputs of the jobs: clean legs from either log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import legs as L
from flowlens.operators.validation import valid_transfers
from flowlens.sources import logs


TRANSFER_LEG_INPUT = ["transaction_id", "ts", "type", "amount", "name_orig", "name_dest"]


def valid_distinct_transfers(spark: SparkSession, data_dir: str, columns=TRANSFER_LEG_INPUT) -> DataFrame:
    """Valid transfers, one per log position, with ``columns``.

    The completeness filter is pushed into the scan; only the needed columns
    enter the de-duplicating exchange.
    """
    return logs.distinct_positions(valid_transfers(logs.transfers(spark, data_dir)), columns)


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of valid transfers with event time, one transfer per log position.

    Copies are removed before the fan-out, so the de-duplicating exchange
    carries each transfer once rather than each leg.
    """
    return L.with_event_time(L.dispatch(valid_distinct_transfers(spark, data_dir)))


ROLL_UP_INPUT = ["topic", "account", "ts", "amount"]


def complete_leg_rows(spark: SparkSession, data_dir: str, directions=None) -> DataFrame:
    """Leg-log rows with account, time and amount set (copies not yet removed)."""
    raw = logs.leg_events(spark, data_dir)
    if directions is not None:
        topics = [t for t, d in L.LEG_TOPICS.items() if d in directions]
        raw = raw.filter(F.col("topic").isin(topics))
    return raw.filter(F.col("account").isNotNull() & F.col("ts").isNotNull() & F.col("amount").isNotNull())


def leg_log_legs(spark: SparkSession, data_dir: str, directions=None, extra=()) -> DataFrame:
    """Complete legs of the leg log with event time, one per log position,
    carrying the roll-up columns plus ``extra``."""
    raw = complete_leg_rows(spark, data_dir, directions)
    rows = logs.distinct_positions(raw, [*ROLL_UP_INPUT, *extra])
    return L.with_event_time(L.from_leg_log(rows))
