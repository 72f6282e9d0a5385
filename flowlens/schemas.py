"""Declared schemas of the four event logs and of the derived records.

Logs are always read with these schemas (no inference), so a file with a
missing or retyped column fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_POSITION = [
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("ingest_ts", TimestampType()),
]

TRANSFERS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("name_orig", StringType()),
        StructField("old_balance_orig", DoubleType()),
        StructField("new_balance_orig", DoubleType()),
        StructField("name_dest", StringType()),
        StructField("old_balance_dest", DoubleType()),
        StructField("new_balance_dest", DoubleType()),
        *LOG_POSITION,
    ]
)

# The ten value fields of a transfer; a record is valid only when all are set.
TRANSFER_FIELDS = [
    "transaction_id",
    "ts",
    "type",
    "amount",
    "name_orig",
    "old_balance_orig",
    "new_balance_orig",
    "name_dest",
    "old_balance_dest",
    "new_balance_dest",
]

LEG_EVENTS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("topic", StringType()),
        StructField("account", StringType()),
        StructField("ts", TimestampType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("counterparty", StringType()),
        *LOG_POSITION,
    ]
)

DAILY_AGGREGATES = StructType(
    [
        StructField("account", StringType()),
        StructField("topic", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("total", DoubleType()),
        StructField("txn_count", IntegerType()),
        StructField("last_ts", TimestampType()),
        *LOG_POSITION,
    ]
)

LOGGED_ENTRY = StructType(
    [
        StructField("total", DoubleType()),
        StructField("txn_count", IntegerType()),
        StructField("last_ts", TimestampType()),
    ]
)

HISTORY_REVISIONS = StructType(
    [
        StructField("account", StringType()),
        StructField("topic", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("history", ArrayType(LOGGED_ENTRY)),
        *LOG_POSITION,
    ]
)

# One entry of a history built here: the period it covers comes first, so
# sorting the structs sorts the list by time.
HISTORY_ENTRY = StructType(
    [
        StructField("period_start", TimestampType()),
        StructField("total", DoubleType()),
        StructField("txn_count", LongType()),
        StructField("last_ts", TimestampType()),
    ]
)

WIRE_MESSAGES = StructType(
    [
        StructField("message_key", StringType()),
        StructField("value", BinaryType()),
        *LOG_POSITION,
    ]
)

# Wire field names of a transfer, in wire order, with the Spark column each
# one carries.
TRANSFER_WIRE_NAMES = [
    ("transactionId", "transaction_id"),
    ("timestamp", "ts"),
    ("type", "type"),
    ("amount", "amount"),
    ("nameOrig", "name_orig"),
    ("oldBalanceOrg", "old_balance_orig"),
    ("newBalanceOrig", "new_balance_orig"),
    ("nameDest", "name_dest"),
    ("oldBalanceDest", "old_balance_dest"),
    ("newBalanceDest", "new_balance_dest"),
]
