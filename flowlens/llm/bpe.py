"""Byte-level BPE over a corpus: each distinct pre-token is encoded once.

Texts are split into pre-tokens, whose positions are kept as codes into a word
list of their block. The word lists of all blocks meet in one shuffle by word,
where each distinct word is encoded a single time; the ids go back to the blocks
that asked, and every text is put together again by position. Decoding joins ids
with the table of token bytes, whose size the vocabulary fixes.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from flowlens.llm.blocks import block_id, cut, from_bytes, range_bits, to_bytes
from flowlens.llm.pretokens import SPLIT, pretokens
from flowlens.llm.text import by_group, by_pair, carried, give_back

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 32 << 20


def _ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(2)
def _encoding(data: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file; each Python worker builds it once."""
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=_ranks(data), special_tokens={})


@lru_cache(2)
def _token_bytes(data: bytes) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    tokens = {rank: token for token, rank in _ranks(data).items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())


def _restored(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for, from the table of token bytes."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int64)
    tokens = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), table.take(ids.flatten()))
    return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(pa.binary())


def _packed(**values: np.ndarray) -> bytes:
    """Arrays of any lengths, compressed."""
    return to_bytes(pa.table({n: pa.LargeListArray.from_arrays([0, len(v)], pa.array(v)) for n, v in values.items()}), level=6)


def _unpacked(data: bytes) -> list[np.ndarray]:
    return [c.chunk(0).values.to_numpy() for c in from_bytes(data).columns]


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), pa.array(values))


def _joined(words: list[str]) -> np.ndarray:
    """Words as one stretch of bytes, separated by one that UTF-8 never uses."""
    return np.frombuffer(b"\xff".join(w.encode() for w in words), np.uint8)


def _split(joined: np.ndarray) -> list[str]:
    return [w.decode() for w in joined.tobytes().split(b"\xff")]


def _ranges(words: list[str], bits: int) -> np.ndarray:
    """The range of hashes that encodes each word."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return hashes >> np.uint64(64 - bits) if bits else np.zeros(len(words), np.uint64)


def _coded(table: pa.Table, bits: int) -> dict[str, bytes]:
    """A block's documents, their words as codes, and the words in the order of
    their codes: by range, then by letters, since neighbours alike compress well."""
    book: dict[str, int] = defaultdict()
    book.default_factory = book.__len__
    texts = [np.fromiter(map(book.__getitem__, pretokens((t or b"").decode())), np.uint32) for t in table["text"].to_pylist()]
    counts, codes = np.fromiter(map(len, texts), np.int64, len(texts)), np.concatenate(texts)
    words = sorted(book)
    order = np.argsort(_ranges(words, bits), kind="stable")
    words = [words[i] for i in order.tolist()]
    place = np.empty(len(words), np.uint32)
    place[[book[w] for w in words]] = np.arange(len(words), dtype=np.uint32)
    # The first bytes of all codes, then the second ones, and so on.
    planes = place[codes].view(np.uint8).reshape(-1, 4).T.ravel()
    return {"docs": to_bytes(pa.table({"document": table["document"], "n": counts})), "codes": _packed(planes=planes), "words": _packed(words=_joined(words))}


def encode(docs: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of whole texts by the tiktoken rank file ``ranks``.

    Returns ``document`` (the columns of ``keep``, by default ``doc_id``) and
    ``ids``. Special tokens are ordinary text. Null and empty texts get no ids;
    repeated rows each get their own. With ``decoded`` the ids are also decoded, as
    ``decode`` does, in the same Python worker rather than a second one.
    """
    spark, keep = docs.sparkSession, keep or ["doc_id"]
    data, bits = spark.sparkContext.broadcast(Path(ranks).read_bytes()), range_bits(docs, text, RANGE_BYTES)

    def code(batches):
        for number, table in enumerate(cut(batches, BLOCK_BYTES)):
            row = _coded(table, bits)
            yield pa.RecordBatch.from_pydict({"block": [block_id(row["docs"] + row["codes"], number)], **{n: [x] for n, x in row.items()}})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = carried(docs, text, keep).mapInArrow(code, "block long, docs binary, codes binary, words binary").repartition(parts, "block")

    def ask(batches):
        for batch in batches:
            for block, data_ in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist()):
                words = _split(*_unpacked(data_))
                wanted, starts = np.unique(_ranges(words, bits), return_index=True)
                requests = [_packed(words=_joined(words[a:b])) for a, b in zip(starts, [*starts[1:], len(words)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted.astype(np.int32)), pa.array([block] * len(wanted), pa.int64()), pa.array(requests, pa.binary())], ["range", "block", "words"]
                )

    def encode_words(table: pa.Table) -> pa.Table:
        encoder, sizes, ids = _encoding(data.value), array("i"), array("i")
        asked_ = [pa.array(_split(*_unpacked(words)), pa.string()) for words in table["words"].to_pylist()]
        coded = pa.concat_arrays(asked_).dictionary_encode()
        for word in coded.dictionary.to_pylist():
            found = encoder.encode_ordinary(word)
            sizes.append(len(found))
            ids.extend(found)
        known = _lists(np.asarray(sizes), np.asarray(ids, np.int32))
        answers, at = [], 0
        for words in asked_:
            found = known.take(coded.indices.slice(at, len(words)))
            answers.append(_packed(sizes=np.diff(np.asarray(found.offsets)).astype(np.int32), ids=found.values.to_numpy()))
            at += len(words)
        return pa.table({"range": table["range"], "block": table["block"], "ids": answers})

    asked = blocks.mapInArrow(ask, "range int, block long, words binary")
    encoded = asked.groupBy("range").applyInArrow(by_group(encode_words), "range int, block long, ids binary")
    document = docs.select(*[f"`{c}`" for c in keep]).schema
    schema = StructType().add("document", document, False).add("ids", ArrayType(IntegerType()))
    schema = schema.add("decoded", "binary") if decoded else schema

    def assemble(left: pa.Table, right: pa.Table) -> pa.Table:
        sizes, ids = map(np.concatenate, zip(*map(_unpacked, right.sort_by("range")["ids"].to_pylist())))
        words = _lists(sizes, ids)
        out = []
        for docs_, codes in zip(left["docs"].to_pylist(), left["codes"].to_pylist()):
            table, (planes,) = from_bytes(docs_), _unpacked(codes)
            found = words.take(pa.array(planes.reshape(4, -1).T.copy().view(np.uint32).ravel()))
            ends = np.asarray(found.offsets)[np.concatenate([[0], np.cumsum(table["n"].to_numpy())])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)
            texts = {"decoded": _restored(lists, _token_bytes(data.value))} if decoded else {}
            out.append(pa.table({"document": table["document"], "ids": lists, **texts}))
        return pa.concat_tables(out)

    # Both steps take all columns of the blocks, so that Spark makes and deals them once.
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(by_pair(assemble), schema)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids give none."""
    data = encoded.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def join(batches):
        table = _token_bytes(data.value)
        for batch in batches:
            give_back()
            texts = _restored(batch.column("ids"), table)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(join, StructType([*encoded.schema]).add("decoded", "binary"))
