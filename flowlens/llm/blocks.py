"""Blocks of documents and ranges of hashes: how text jobs ask the whole corpus.

Some questions about a text need all others: does this passage occur elsewhere,
how often does this word pair occur. One row per word would make the shuffle many
times the corpus. Instead

* documents are packed into *blocks* of a few megabytes, one compressed row each;
* a block sends each hash once, sorted and packed, to the *range* of hash values
  that it falls in. A passage or word that fills the corpus costs a range one
  entry for each block, so no key is hot;
* the range answers each block, and the answers meet the block again by its id.

A block's id holds a hash of its content. Blocks are packed from table scans,
which yield the same rows again when a lost task reruns. Frames whose row order
may change between runs, as after a shuffle, should be written and reread first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import carried, give_back

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 24 << 20


def to_bytes(table: pa.Table, level: int = 1) -> bytes:
    """The table, compressed; a higher level takes longer and less space."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts, compressed after their number: first the lowest byte of each, then the
    next ones, which are nearly all zero."""
    planes = counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(counts).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack_counts(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 8 * size, asbytes=True), np.uint8)
    return planes.reshape(8, -1).T.copy().view("<i8").ravel()


def cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroups rows into tables whose texts hold about ``size`` bytes; a longer
    text gets a table of its own."""
    parts, held = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy() + np.int64(16))
        at, before = 0, 0
        while at < batch.num_rows:
            stop = min(int(np.searchsorted(ends, before + size - held)) + 1, batch.num_rows)
            parts.append(batch.slice(at, stop - at))
            held, before, at = held + int(ends[stop - 1]) - before, int(ends[stop - 1]), stop
            if held >= size:
                yield pa.Table.from_batches(parts)
                parts, held = [], 0
                give_back()
    if parts:
        yield pa.Table.from_batches(parts)
    parts = batch = ends = None
    give_back()


def block_id(data: bytes, number: int) -> int:
    """Names the ``number``-th block of this task by its content and place."""
    return xxhash.xxh64_intdigest(data, seed=(TaskContext.get().partitionId() << 24) + number) >> 1


def pack(docs: DataFrame, text: str, keep: list[str], size: int = BLOCK_BYTES, also: dict[str, Column] | None = None) -> DataFrame:
    """``block`` and ``docs``: the columns ``document``, ``text`` and ``also``, packed.

    The rows are dealt by block, and Spark runs this exchange once for all the
    steps of a job that start from it.
    """

    def run(batches):
        for number, table in enumerate(cut(batches, size)):
            data = to_bytes(table)
            yield pa.RecordBatch.from_pydict({"block": [block_id(data, number)], "docs": [data]})

    blocks = carried(docs, text, keep, also).mapInArrow(run, "block long, docs binary")
    return blocks.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")


def range_bits(docs: DataFrame, text: str, size: int = RANGE_BYTES) -> int:
    """Leading hash bits that name a range, so that each range answers for about
    ``size`` bytes of text however large the corpus is."""
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0
    return max(0, math.ceil(math.log2(max(1, total) / size)))


def by_range(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bounds of each range in sorted ``hashes``."""
    if not bits:
        return np.array([0, len(hashes)])
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def head(hashes: np.ndarray, bits: int, width: int) -> np.ndarray:
    """What is left of hashes once ``width`` bytes have followed the range bits."""
    lost = max(0, 64 - bits - 8 * width)
    return hashes >> np.uint64(lost) << np.uint64(lost)


def narrow(hashes: np.ndarray, bits: int, width: int) -> bytes:
    """``width`` bytes of each hash, from behind the bits that name its range."""
    return (hashes << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def widen(data: bytes, part: int, bits: int, width: int) -> np.ndarray:
    """The hashes that ``narrow`` packed for range ``part``, as ``head`` has them."""
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    values = full.view(">u8").ravel().astype(np.uint64) >> np.uint64(bits)
    return values | np.uint64(part << (64 - bits) if bits else 0)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
