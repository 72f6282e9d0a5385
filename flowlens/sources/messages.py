"""Transfers as key/value messages keyed by transaction id.

The value is a JSON object with the ten wire fields; the event time is the
integer milliseconds since 1970-01-01. Messages are written to a folder; with
the Kafka connector on the class path the same two columns (renamed ``key``
and ``value``) can be written to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import TRANSFER_WIRE_NAMES


def transfer_messages(transfers: DataFrame) -> DataFrame:
    fields = []
    for wire, name in TRANSFER_WIRE_NAMES:
        value = F.unix_millis(F.col(name)) if name == "ts" else F.col(name)
        fields.append(value.alias(wire))
    return transfers.select(
        F.col("transaction_id").alias("message_key"),
        F.to_json(F.struct(*fields)).alias("message_value"),
    )


def write_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select(F.col("message_key").alias("key"), F.col("message_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
