"""Finds and removes benchmark items that leaked into a corpus.

The items, a stated query set, form a generalised suffix automaton, and every
text streams through it, which tracks the longest run of words matched so far.
Tasks build automata over blocks of items. Texts pass one block at a time, so memory
stays bounded however many items there are.
"""

from __future__ import annotations

import pickle
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.llm.automaton import SuffixAutomaton
from flowlens.llm.blocks import block_id, cut
from flowlens.llm.text import carried, give_back, portions
from flowlens.session import run_dir

#: Words hold digits, letters and anything beyond ASCII; the rest separates them.
SEPARATORS = bytes(c for c in range(128) if not (chr(c).isalnum()))
LOWERED = bytes(32 if bytes([c]) in SEPARATORS else c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD = re.compile(rb"[^" + re.escape(SEPARATORS) + rb"]+")
#: Text of the items in one automaton, which takes some hundred times as much memory.
BLOCK_BYTES = 1 << 19
SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
FOUND = "n_words long, n_hit long, spans array<struct<start: int, stop: int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LOWERED).split()


def write_automata(items: DataFrame, size: int, item_id: str, text: str, path: str) -> None:
    """Automata over the items, each from about ``BLOCK_BYTES`` of text or a single
    longer item. Items without an id or without words are left out; rows that share
    an id keep their own windows."""

    def build(batches):
        for number, table in enumerate(cut(batches, BLOCK_BYTES)):
            automaton = SuffixAutomaton(dict(enumerate(map(words_of, table["text"].to_pylist()))), size)
            data = pickle.dumps((automaton, table["id"].to_pylist()))
            if automaton.shortest:
                yield pa.RecordBatch.from_pydict({"block": [block_id(data, number)], "automaton": [data]})

    named = items.where(F.col(f"`{item_id}`").isNotNull())
    rows = named.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    rows.mapInArrow(build, "block long, automaton binary").write.parquet(path)


def _known_runs(known: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches of words that occur in the items at all, if long enough to match."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known, [0]])))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= shortest
    return list(zip(starts[long].tolist(), stops[long].tolist()))


def find_leaks(
    docs: DataFrame, items: DataFrame, size: int = 10, text: str = "text", keep: list[str] | None = None, item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Which words of each text lie in a window of an item.

    A window is ``size`` consecutive words of an item, or a whole shorter one.
    Texts are compared in lower case (A to Z) without punctuation. Returns
    ``document`` (the columns of ``keep``, by default ``doc_id``), ``n_words``,
    ``n_hit``, ``spans`` of hit words (start, stop) and ``items``, the ids as text
    of the items found, in order. Null texts and items have no words.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "benchmark-automata")
    write_automata(items, size, item_id, item_text, path)
    automata = spark.read.schema("block long, automaton binary").parquet(path)
    blocks = [r.block for r in automata.select("block").orderBy("block").collect()] or [None]
    found = carried(docs, text, keep or ["doc_id"])
    for number, block in enumerate(blocks, 1):
        # One block is at most some ten megabytes here, whatever the number of items.
        automaton = automata.where(F.col("block") == block).first() if block is not None else None
        found = _search(found, pickle.loads(automaton.automaton) if automaton else None, number == len(blocks))
        if number < len(blocks):
            found.write.parquet(f"{path}-{number}")
            found = spark.read.parquet(f"{path}-{number}")
    return found


def _search(rows: DataFrame, block: tuple[SuffixAutomaton, list[str]] | None, last: bool) -> DataFrame:
    """Adds what the items of one ``block`` hit to what earlier ones did. The texts
    stay with the rows unless it is the ``last``."""
    shared = rows.sparkSession.sparkContext.broadcast(block)
    schema = StructType([rows.schema["document"], *([] if last else [rows.schema["text"]]), *StructType.fromDDL(FOUND)])

    def hits(text: bytes | None, spans: list[dict] | None, items: list[str] | None):
        words = words_of(text)
        marks, names = np.zeros(len(words) + 1, np.int64), set(items or [])
        for span in spans or []:
            marks[span["start"]] += 1
            marks[span["stop"]] -= 1
        if words and shared.value:
            automaton, ids = shared.value
            codes = list(map(automaton.words.get, words))
            known = np.fromiter((c is not None for c in codes), np.int8, len(codes))
            for start, stop in _known_runs(known, automaton.shortest):
                for end, width, which in automaton.matches(codes[start:stop]):
                    marks[start + end - width] += 1
                    marks[start + end] -= 1
                    names.update(ids[i] for i in which)
        found = _known_runs((np.cumsum(marks[:-1]) > 0).astype(np.int8), 1) if names else []
        return len(words), sum(b - a for a, b in found), [{"start": a, "stop": b} for a, b in found], sorted(names)

    def run(batches):
        kinds = [pa.int64(), pa.int64(), pa.list_(SPAN), pa.list_(pa.string())]
        for batch in batches:
            for start, stop in portions(batch.column("text")):
                part = batch.slice(start, stop - start)
                before = [part.column(n).to_pylist() if n in part.schema.names else [None] * part.num_rows for n in ("spans", "items")]
                found = zip(*map(hits, part.column("text").to_pylist(), *before))
                held = [part.column(n) for n in schema.names[: 1 if last else 2]]
                yield pa.RecordBatch.from_arrays([*held, *(pa.array(c, k) for c, k in zip(found, kinds))], schema.names)
            give_back()

    return rows.mapInArrow(run, schema)


def remove_leaks(leaks: DataFrame, limit: float = 0.5, text: str = "text") -> DataFrame:
    """Takes the spans that ``find_leaks`` found out of the texts.

    ``leaks`` must keep the column ``text``. A document goes altogether if more
    than ``limit`` of its words were hit; from the others each span is cut, from
    its first word to its last, and the rest of the text stays as it was. Returns
    the kept columns of the documents.
    """
    whole = leaks.where(F.col("n_hit") <= F.lit(limit) * F.col("n_words"))

    def cut(batches):
        for batch in batches:
            texts = []
            for value, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                if spans:
                    places = [m.span() for m in WORD.finditer(value)]
                    at, parts = 0, []
                    for span in spans:
                        parts.append(value[at : places[span["start"]][0]])
                        at = places[span["stop"] - 1][1]
                    value = b"".join([*parts, value[at:]])
                texts.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array([t if t is None else t.decode() for t in texts], pa.string())], ["document", "text"])

    rows = whole.select("document", F.col("document")[text].cast("binary").alias("text"), "spans")
    schema = rows.select("document", F.col("text").cast("string")).schema
    columns = [F.col("text").alias(c) if c == text else F.col("document")[c].alias(c) for c in rows.schema["document"].dataType.names]
    return rows.mapInArrow(cut, schema).select(*columns)
