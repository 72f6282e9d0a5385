"""Transfers in the wire format, against an encoder and a decoder for one message."""

from __future__ import annotations

import os
import struct
import tempfile
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowlens.plans import io_jobs
from flowlens.schemas import TRANSFER_FIELDS
from flowlens.sources import wire
from flowlens.streaming import jobs as streams

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def varint(value: int) -> bytes:
    value, out = (value << 1) ^ (value >> 63), b""
    value &= (1 << 64) - 1
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def message(schema_id, name, millis, kind, amount, sender, before, after, receiver, had, has) -> bytes:
    def text(x):
        return varint(len(x.encode())) + x.encode()

    numbers = [struct.pack("<d", x) for x in (amount, before, after, had, has)]
    body = text(name) + varint(millis) + text(kind) + numbers[0] + text(sender) + numbers[1] + numbers[2] + text(receiver) + numbers[3] + numbers[4]
    return b"\0" + schema_id.to_bytes(4, "big") + body


def one_by_one(value: bytes | None):
    """The fields of one message, or None if it holds no complete record."""
    if value is None or len(value) < 5 or value[0]:
        return None
    at = 5

    def number():
        nonlocal at
        out = shift = 0
        while True:
            octet, at = value[at], at + 1
            out |= (octet & 127) << shift
            if octet < 128:
                return (out >> 1) ^ -(out & 1)
            shift += 7

    def piece(size):
        nonlocal at
        if size < 0 or at + size > len(value):
            raise IndexError
        at += size
        return value[at - size : at]

    try:
        fields = [int.from_bytes(value[1:5], "big"), piece(number()).decode(), EPOCH + timedelta(milliseconds=number()), piece(number()).decode(), piece(8)]
        return tuple([*fields, piece(number()).decode(), piece(8), piece(8), piece(number()).decode(), piece(8), piece(8)])
    except IndexError:
        return None


def as_bytes(row):
    return tuple(struct.pack("<d", x) if isinstance(x, float) else x for x in row)


def fields_of(values: list[bytes | None], kind=None):
    fields, good = wire.decode(pa.array(values, kind or pa.binary()))
    rows = zip(*(c.to_pylist() for c in fields.values()))
    return [as_bytes(row) if ok else None for row, ok in zip(rows, good.tolist())]


def some_messages():
    """Made-up transfers with odd values, each also cut at every byte and extended."""
    values = [
        message(7, "id-1", 1_700_000_000_123, " Débit\t", -0.0, "C1", 1.5, float("inf"), "M" * 300, 0.1, 2.0),
        message(2**31 - 1, "", 0, "", 5e-324, "", 0.0, 0.0, "日本", -1.0, 1e300),
        message(0, "x", -1, "\0", 1.0, "a b", 2.0, 3.0, "c", 4.0, 5.0),
    ]
    cut = [v[:n] for v in values for n in range(len(v))]
    return values + [v + b"more" for v in values] + cut + [None, b"", b'{"amount": 1}', b"\x01" + values[0][1:], b"\0" * 5 + b"\xff" * 20, b"\0" * 5 + b"\x01"]


def test_decodes_as_one_by_one():
    values = some_messages()
    expected = [one_by_one(v) for v in values]
    assert sum(x is not None for x in expected) == 6
    assert fields_of(values) == expected
    assert fields_of(values[5:][::-1]) == expected[5:][::-1]
    assert fields_of([]) == [] and fields_of([None, None]) == [None, None]
    fields, good = wire.decode(pa.array(values).slice(1, 4))
    assert good.all() and fields["transaction_id"].to_pylist() == ["", "x", "id-1", ""]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_ingests_the_log(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    out = tempfile.mkdtemp(prefix="flowlens-test-")
    got = {(r.log_partition, r.log_offset): as_bytes(r[2:]) for r in io_jobs.log_wire_ingest(spark, data_dir, out).toArrow().to_pandas().itertuples(index=False)}
    log = {(r["log_partition"], r["log_offset"]): r["value"] for r in pq.read_table(os.path.join(data_dir, "wire_messages.parquet")).to_pylist()}
    expected = {k: v for k, x in log.items() if (v := one_by_one(x))}
    assert got == expected and len(expected) < len(log)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.log_partition, r.log_offset) for r in bad) == sorted(log.keys() - expected.keys())
    assert all(r.value == log[r.log_partition, r.log_offset] for r in bad)


def test_restart_and_copies_ingest_each_message_once(spark, sf0001):
    source, out = (tempfile.mkdtemp(prefix="flowlens-test-") for _ in range(2))
    log = pq.read_table(os.path.join(sf0001, "wire_messages.parquet"))
    half = log.num_rows // 2
    for number, part in enumerate([log.slice(half), log.slice(0, half + 50), log]):
        pq.write_table(part, os.path.join(source, f"part-{number}.parquet"))
        streams.run_wire_ingest(spark, source, out, files_per_trigger=1)
    found = spark.read.parquet(f"{out}/transfers")
    positions = log.select(["log_partition", "log_offset"]).group_by(["log_partition", "log_offset"]).aggregate([]).num_rows
    assert found.count() + spark.read.parquet(f"{out}/quarantine").count() == positions
    assert found.select("log_partition", "log_offset").distinct().count() == found.count()
    assert set(TRANSFER_FIELDS) < set(found.columns)
