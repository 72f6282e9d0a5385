"""Transfers in their wire format: framed binary Avro records.

A message value is a zero byte, a schema id in four bytes (big-endian), and an Avro
record with the ten transfer fields in wire order. All messages of an Arrow batch are
decoded together, field by field: an array keeps the place that each has reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flowlens import schemas
from flowlens.sources.avro import WIRE_TYPES

HEADER_BYTES = 5
LONGEST_VARINT = 10
#: Milliseconds beyond which a timestamp in microseconds would overflow.
LATEST_MS = (1 << 63) // 1000 - 1


class Cursor:
    """Decodes the same field of many messages at once. ``bad`` marks those that
    ended too early; their place no longer moves."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bad: np.ndarray):
        self.data, self.at, self.ends, self.bad = np.append(data, np.uint8(0)), starts.copy(), ends, bad

    def take(self, sizes) -> np.ndarray:
        """Where the next ``sizes`` bytes of each message start; moves past them."""
        self.bad |= (sizes < 0) | (sizes > self.ends - self.at)
        start = self.at
        self.at = np.where(self.bad, start, start + np.where(self.bad, 0, sizes))
        return start

    def longs(self) -> np.ndarray:
        """Numbers in seven-bit groups, the lowest first, with the sign in the last bit."""
        value, open_ = np.zeros(len(self.at), np.uint64), ~self.bad
        for group in range(LONGEST_VARINT):
            self.bad |= open_ & (self.at >= self.ends)
            open_ &= ~self.bad
            octet = self.data[np.where(open_, self.at, len(self.data) - 1)].astype(np.uint64)
            value |= np.where(open_, (octet & np.uint64(127)) << np.uint64(7 * group), np.uint64(0))
            self.at = self.at + open_
            open_ &= octet >= 128
            if not open_.any():
                break
        self.bad |= open_
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def doubles(self) -> np.ndarray:
        start = self.take(np.full(len(self.at), 8))
        places = np.where(self.bad, 0, start)[:, None] + np.arange(8)
        return np.ascontiguousarray(self.data[np.minimum(places, len(self.data) - 1)]).view("<f8").ravel()

    def strings(self) -> pa.Array:
        sizes = self.longs()
        start = self.take(sizes)
        sizes = np.where(self.bad, 0, sizes)
        ends = np.cumsum(sizes)
        octets = self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - sizes), sizes)]
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(octets)])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())


def decode(values: pa.Array) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Schema id and the ten fields of each message, and which messages are good."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    starts, ends = offsets[:-1], offsets[1:]
    cursor = Cursor(data, starts, ends, pc.is_null(values).to_numpy(zero_copy_only=False).copy())
    head = cursor.take(np.full(len(starts), HEADER_BYTES))
    head = np.where(cursor.bad, 0, head)[:, None] + np.arange(HEADER_BYTES)
    head = np.ascontiguousarray(cursor.data[np.minimum(head, len(cursor.data) - 1)])
    cursor.bad |= head[:, 0] != 0
    fields = {"schema_id": pa.array(np.ascontiguousarray(head[:, 1:]).view(">i4").ravel().astype(np.int32))}
    for wire, name in schemas.TRANSFER_WIRE_NAMES:
        if WIRE_TYPES[wire] == "string":
            fields[name] = cursor.strings()
        elif WIRE_TYPES[wire] == "double":
            fields[name] = pa.array(cursor.doubles())
        else:
            millis = cursor.longs()
            cursor.bad |= abs(millis) > LATEST_MS
            fields[name] = pa.array(np.where(cursor.bad, 0, millis) * 1000).cast(pa.timestamp("us", "UTC"))
    return fields, ~cursor.bad


def decoded(messages: DataFrame) -> DataFrame:
    """Adds ``schema_id`` and the transfer fields, decoded from ``value``, to the log
    position and bytes of each message. ``good`` is false for a message that is null,
    has another first byte or no complete record; bytes after the record are ignored.
    """
    columns = ["log_partition", "log_offset", "ingest_ts", "message_key", "value"]
    rows = messages.select(*columns)
    schema = StructType([*rows.schema]).add("good", "boolean").add("schema_id", "integer")
    for field in schemas.TRANSFERS.fields[: len(schemas.TRANSFER_FIELDS)]:
        schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields, good = decode(batch.column("value"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(good), *fields.values()], schema.names)

    return rows.mapInArrow(run, schema)
