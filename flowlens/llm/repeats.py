"""Exact repeats of long word runs, found through fixed-block anchors.

Every document is cut into non-overlapping reference blocks of ``anchor`` words,
half a window long, so that any window of a document holds at least one of its
reference blocks whole. The blocks form the index, and every rolling run of
``anchor`` words in the corpus probes it. A block met by a second run is a hit.
Hits are then extended: each full window around a hit is compared, by its 64-bit
hash, with all other such windows, and the windows that occur twice or more,
joined where they overlap, are the maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flowlens.llm.blocks import among, by_range, from_bytes, head, narrow, pack, range_bits, widen
from flowlens.llm.text import WordHashes, by_group, by_pair, rolling

PROBE_BYTES, WINDOW_BYTES = 4, 8
ASKED = "range int, block long, seen binary, asked binary"
HASHES = WordHashes()


class Words:
    """The words of a block's documents, one after the other."""

    def __init__(self, table: pa.Table):
        self.split = [(t or b"").split() for t in table["text"].to_pylist()]
        self.counts = np.fromiter(map(len, self.split), np.int64, len(self.split))
        self.ends = np.cumsum(self.counts)
        self.hashes = HASHES.all([w for words in self.split for w in words])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``size`` words inside one document."""
        values = rolling(self.hashes, size)
        starts = np.flatnonzero(np.arange(len(values)) + size <= np.repeat(self.ends, self.counts)[: len(values)])
        return starts, values[starts]

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``runs``, and which of the runs are reference blocks."""
        starts, values = self.runs(size)
        return starts, values, (starts - np.repeat(self.ends - self.counts, self.counts)[starts]) % size == 0


def _requests(block: int, seen: np.ndarray, asked: np.ndarray, bits: int, width: int) -> pa.Table:
    """Rows to each range: hashes seen, twice if seen more than once, and those
    that the block asks about."""
    seen, counts = np.unique(seen, return_counts=True)
    seen, asked = np.repeat(seen, np.minimum(counts, 2)), np.unique(asked)
    s, a = by_range(seen, bits), by_range(asked, bits)
    parts = [i for i in range(len(s) - 1) if s[i] < s[i + 1]]
    return pa.table(
        {
            "range": pa.array(parts, pa.int32()),
            "block": pa.array([block] * len(parts), pa.int64()),
            "seen": pa.array([narrow(seen[s[i] : s[i + 1]], bits, width) for i in parts], pa.binary()),
            "asked": pa.array([narrow(asked[a[i] : a[i + 1]], bits, width) for i in parts], pa.binary()),
        }
    )


def _repeated(requests: DataFrame, bits: int, width: int) -> DataFrame:
    """For each block, the hashes it asks about that were seen twice or more."""

    def answer(table: pa.Table) -> pa.Table:
        part = table["range"][0].as_py()
        seen = np.sort(np.concatenate([widen(x, part, bits, width) for x in table["seen"].to_pylist()]))
        twice = np.unique(seen[1:][seen[1:] == seen[:-1]])
        asked = [widen(x, part, bits, width) for x in table["asked"].to_pylist()]
        found = [x[among(x, twice)].tobytes() for x in asked]
        return pa.table({"block": table["block"], "found": pa.array(found, pa.binary())}).filter(
            pa.array([bool(x) for x in found], pa.bool_())
        )

    return requests.groupBy("range").applyInArrow(by_group(answer), "block long, found binary")


def _answers(table: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in table["found"].to_pylist())]))


def drop_repeats(docs: DataFrame, window: int = 35, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Removes every word that a repeated window of ``window`` words covers.

    Words are runs without ASCII white space. A window is repeated if its word
    sequence also starts anywhere else, in the same document or another; all
    windows are judged on the input, so every copy of a passage goes.

    Returns ``document`` (the columns of ``keep``, by default ``doc_id``),
    ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by
    single spaces. Null and empty texts have no words. Rows are independent of
    their ids: repeated rows count as separate documents.
    """
    size, bits = (window + 1) // 2, range_bits(docs, text)
    blocks = pack(docs, text, keep or ["doc_id"])

    def probe(batches):
        for batch in batches:
            for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                _, values, anchors = Words(from_bytes(data)).anchors(size)
                yield from _requests(block, values, values[anchors], bits, PROBE_BYTES).to_batches()

    hits = _repeated(blocks.mapInArrow(probe, ASKED), bits, PROBE_BYTES)

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        found, out = _answers(right), []
        for block, data in zip(left["block"].to_pylist(), left["docs"].to_pylist() if len(found) else []):
            words = Words(from_bytes(data))
            starts, values, anchors = words.anchors(size)
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            hit[starts[anchors & among(head(values, bits, PROBE_BYTES), found)] + 1] = 1
            before = np.cumsum(hit)
            starts, values = words.runs(window)
            values = values[before[starts + window - size + 1] > before[starts]]
            out.append(_requests(block, values, values, bits, WINDOW_BYTES))
        return pa.concat_tables(out) if out else _requests(0, *[np.empty(0, np.uint64)] * 2, bits, WINDOW_BYTES)

    windows = blocks.groupBy("block").cogroup(hits.groupBy("block")).applyInArrow(by_pair(extend), ASKED)
    repeats = _repeated(windows, bits, WINDOW_BYTES)
    results = "n_words long, n_removed long, kept_text string"
    document = docs.select(*[f"`{c}`" for c in keep or ["doc_id"]]).schema
    schema = StructType().add("document", document, False)
    for field in StructType.fromDDL(results):
        schema.add(field)

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        found, out = _answers(right), []
        for data in left["docs"].to_pylist():
            table = from_bytes(data)
            words = Words(table)
            starts, values = words.runs(window)
            starts = starts[among(values, found)]
            edges = np.bincount(starts, minlength=len(words.hashes) + 1) - np.bincount(starts + window, minlength=len(words.hashes) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[words.ends] - total[words.ends - words.counts]
            kept = [
                b" ".join(w if not n else [x for x, g in zip(w, gone[end - len(w) : end].tolist()) if not g]).decode()
                for w, n, end in zip(words.split, removed.tolist(), words.ends.tolist())
            ]
            out.append(pa.table({"document": table["document"], "n_words": words.counts, "n_removed": removed, "kept_text": kept}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(by_pair(remove), schema)
