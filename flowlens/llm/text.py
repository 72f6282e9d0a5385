"""Plumbing that the text operators share: Arrow maps, word hashes, splits by id.

Operators read one text column. What a caller wants to keep of each input row
travels in one struct column named ``document``, so an input column can never
clash with a result column.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIX = np.uint64(0x9E3779B97F4A7C15)
WHITE = re.compile(rb"[\x20\x09-\x0D]")


#: Text that a task turns into Python words at a time.
PORTION_BYTES = 2 << 20


def give_back() -> None:
    """Returns freed memory to the system. Python workers outlive their tasks, and
    the pools of Arrow and of the C library would keep it in each of them."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def _tidied(result):
    give_back()
    return result


def by_group(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``work`` for ``applyInArrow``, giving back what each group has used."""
    return lambda table: _tidied(work(table))


def by_pair(work: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """As ``by_group``, for groups of two frames."""
    return lambda left, right: _tidied(work(left, right))


def portions(texts: pa.Array, size: int = PORTION_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of rows whose texts hold about ``size`` bytes; a longer
    text stands alone."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16
    ends, start = np.cumsum(lengths), 0
    while start < len(ends):
        before = ends[start] - lengths[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start = stop


def carried(docs: DataFrame, text: str, keep: list[str], also: dict[str, Column] | None = None) -> DataFrame:
    """``document`` (struct of the kept columns), ``text`` (UTF-8 bytes) and the
    columns of ``also``."""
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document")
    return docs.select(kept, F.col(f"`{text}`").cast("string").cast("binary").alias("text"), *[c.alias(n) for n, c in (also or {}).items()])


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list], dict]],
    results: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds columns computed from whole texts, a few megabytes of them at a time.

    ``make`` runs once per task and returns the function from some rows' texts
    (bytes, None for null) to their result columns, which ``results`` declares.
    """
    rows = carried(docs, text, keep or ["doc_id"])
    schema = StructType([rows.schema["document"], *StructType.fromDDL(results)])
    names = schema.names[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start, stop in portions(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = work(part.column(1).to_pylist())
                columns = [c if isinstance(c := found[n], pa.Array) else pa.array(c) for n in names]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["document", *names])
            give_back()
        batch = part = found = columns = work = None
        give_back()

    return rows.mapInArrow(run, schema)


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as
    text. A row without an id belongs to part 0."""
    crc = F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(folds)), F.lit(0))


class WordHashes(dict):
    """64-bit hash of each word, remembered for the next time it occurs. Starts
    afresh when full, so memory stays bounded whatever the vocabulary."""

    LIMIT = 1 << 16

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def all(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the information of each value over all of its 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def pieces(text: bytes, size: int = PORTION_BYTES) -> Iterator[bytes]:
    """A long text in parts of about ``size`` bytes, cut at white space only."""
    start = 0
    while start < len(text):
        stop = WHITE.search(text, start + size)
        stop = stop.start() if stop else len(text)
        yield text[start:stop]
        start = stop


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by doubling."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    done, out, power, width = 0, None, values, 1
    with np.errstate(over="ignore"):
        factor = np.uint64(0xD6E8FEB86659FD93)
        while True:
            if size & width:
                out = power if out is None else out[: len(power) - done] * factor + power[done:]
                done += width
            if done == size:
                return mixed(out[: len(values) - size + 1])
            power = power[: len(power) - width] * factor + power[width:]
            factor, width = factor * factor, width * 2
