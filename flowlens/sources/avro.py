"""Avro export and import of transfers under their wire field names.

The wire record has ten required fields, in this order, with the event time
as ``timestamp-millis``. Spark's Avro data source is used with an explicit
``avroSchema`` in both directions, so the files carry exactly the wire schema.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.timecols import to_millis
from flowlens.schemas import TRANSFER_WIRE_NAMES

# Wire types of the transfer record fields, by wire name.
WIRE_TYPES = {
    "transactionId": "string",
    "timestamp": {"type": "long", "logicalType": "timestamp-millis"},
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldBalanceOrg": "double",
    "newBalanceOrig": "double",
    "nameDest": "string",
    "oldBalanceDest": "double",
    "newBalanceDest": "double",
}

TRANSFER_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "RawTransaction",
        "namespace": "flowlens.wire",
        "fields": [{"name": wire, "type": WIRE_TYPES[wire]} for wire, _ in TRANSFER_WIRE_NAMES],
    }
)

# The short name needs the Avro module registered; the class name works
# whenever its classes are on the class path.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def to_wire(transfers: DataFrame) -> DataFrame:
    """Transfers under their wire names, in wire order, ``ts`` in milliseconds."""
    cols = []
    for wire, name in TRANSFER_WIRE_NAMES:
        value = to_millis(F.col(name)) if name == "ts" else F.col(name)
        cols.append(value.alias(wire))
    return transfers.select(*cols)


def from_wire(wire: DataFrame) -> DataFrame:
    return wire.select(*[F.col(w).alias(name) for w, name in TRANSFER_WIRE_NAMES])


def _with_format(action):
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return action(fmt)
        except Exception as exc:
            if "avro" not in str(exc).lower():
                raise
            last = exc
    raise last


def write_transfers_avro(transfers: DataFrame, path: str) -> None:
    """Write valid transfers as Avro records with the wire schema (all fields
    required: a null value fails the write)."""
    wire = to_wire(transfers)
    _with_format(
        lambda fmt: wire.write.mode("overwrite").format(fmt).option("avroSchema", TRANSFER_AVRO_SCHEMA).save(path)
    )


def read_transfers_avro(spark: SparkSession, path: str) -> DataFrame:
    wire = _with_format(lambda fmt: spark.read.format(fmt).option("avroSchema", TRANSFER_AVRO_SCHEMA).load(path))
    return from_wire(wire)
