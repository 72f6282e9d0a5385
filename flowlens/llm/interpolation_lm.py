"""A word bigram model with deleted interpolation.

The probability of a word is a mixture of three estimates: how often it followed
the word before, how often it occurs at all, and a uniform share. How much each
counts depends on how often the word before was seen. These weights are learned by
expectation-maximisation on held-out counts: every training document is scored by
the counts that all others give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.llm.blocks import by_range, from_bytes, narrow, pack, pack_counts, range_bits, unpack_counts, widen
from flowlens.llm.text import WordHashes, by_group, by_pair, give_back, mixed
from flowlens.session import run_dir

WORD_BYTES, PAIR_BYTES = 8, 5
BUCKETS = 40
ROUNDS = 60
HASHES = WordHashes()
#: Words hold no white space, so these stand for nothing else.
END = HASHES[b"\n"]


class Tokens:
    """Words and word pairs of a block, as places in its sorted distinct hashes.

    Each document ends with an end token, which also stands before its first word.
    """

    def __init__(self, table: pa.Table):
        split = [(t or b"").lower().split() for t in table["text"].to_pylist()]
        self.counts = np.fromiter(map(len, split), np.int64, len(split)) + 1
        self.ends = np.cumsum(self.counts)
        hashes = np.full(self.ends[-1], END, np.uint64)
        inner = np.ones(len(hashes), bool)
        inner[self.ends - 1] = False
        hashes[inner] = HASHES.all([w for words in split for w in words])
        before = np.roll(hashes, 1)
        with np.errstate(over="ignore"):
            pairs = mixed(mixed(before) + hashes)
        self.words, self.word = np.unique(hashes, return_inverse=True)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.before = np.roll(self.word, 1)
        self.doc = np.repeat(np.arange(len(split)), self.counts)
        self.learned = table["learned"].to_numpy()


def _count(blocks: DataFrame, bits: int) -> DataFrame:
    """For each block and range, how often its words and pairs occur in training
    documents, in the order of their hashes; and, for block -1, how many distinct
    words and tokens the range has."""

    def ask(batches):
        for batch in batches:
            for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = Tokens(from_bytes(data))
                learned = tokens.learned[tokens.doc]
                columns = [[], []]
                for held, values, places, width in (
                    (columns[0], tokens.words, tokens.word, WORD_BYTES),
                    (columns[1], tokens.pairs, tokens.pair, PAIR_BYTES),
                ):
                    counts, bounds = np.bincount(places[learned], minlength=len(values)), by_range(values, bits)
                    held += [(narrow(values[a:b], bits, width), pack_counts(counts[a:b])) for a, b in zip(bounds, bounds[1:])]
                rows = [(part, block, *w, *p) for part, (w, p) in enumerate(zip(*columns)) if w[0] or p[0]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["range", "block", "words", "word_counts", "pairs", "pair_counts"])

    asked = blocks.select("block", "docs").mapInArrow(ask, "range long, block long, words binary, word_counts binary, pairs binary, pair_counts binary")

    def total(table: pa.Table) -> pa.Table:
        part, answers = table["range"][0].as_py(), {"range": table["range"].to_pylist() + [0], "block": table["block"].to_pylist() + [-1]}
        for name, width in (("word", WORD_BYTES), ("pair", PAIR_BYTES)):
            asked = [widen(x, part, bits, width) for x in table[f"{name}s"].to_pylist()]
            counts = np.concatenate([unpack_counts(x) for x in table[f"{name}_counts"].to_pylist()])
            values, places = np.unique(np.concatenate(asked), return_inverse=True)
            sums = np.bincount(places, counts, len(values)).astype(np.int64)
            ends = np.cumsum([len(x) for x in asked])
            answers[f"{name}s"] = [pack_counts(x) for x in np.split(sums[places], ends[:-1])] + [None]
            answers.setdefault("types", [None] * len(asked) + [int((sums > 0).sum())])
            answers.setdefault("tokens", [None] * len(asked) + [int(sums.sum())])
        return pa.table({k: pa.array(v, pa.binary() if k in ("words", "pairs") else pa.int64()) for k, v in answers.items()})

    return asked.groupBy("range").applyInArrow(by_group(total), "range long, block long, words binary, pairs binary, types long, tokens long")


def _counted(blocks: DataFrame, bits: int) -> DataFrame:
    """Each block with the corpus counts of its words and pairs."""
    names = ["block", "docs", "words", "pairs", "types", "tokens"]

    def attach(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("range")
        if not left.num_rows:
            sums = [sum(filter(None, right[n].to_pylist())) for n in ("types", "tokens")]
            return pa.table([pa.array([x], t) for x, t in zip([-1, None, None, None, *sums], kinds)], names)
        words, pairs = (pack_counts(np.concatenate([unpack_counts(x) for x in right[n].to_pylist()])) for n in ("words", "pairs"))
        row = [left["block"][0].as_py(), left["docs"][0].as_py(), words, pairs, None, None]
        return pa.table([pa.array([x], t) for x, t in zip(row, kinds)], names)

    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    answers = _count(blocks, bits)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(by_pair(attach), "block long, docs binary, words binary, pairs binary, types long, tokens long")


def _estimates(pair, context, word, types: int, total) -> np.ndarray:
    """The three estimates of each token's probability, from its counts."""
    return np.stack([pair / np.maximum(context, 1), word / np.maximum(total, 1), np.full(len(pair), 1 / (types + 1))])


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context)[1], BUCKETS - 1)


def learn_weights(counted: DataFrame, types: int, total: int) -> np.ndarray:
    """Mixture weights (bucket, estimate) by expectation-maximisation.

    Tasks sum up held-out tokens in cells of context bucket and estimates, sixth
    roots of ten apart; the cells' number does not grow with the corpus.
    """

    def cells(batches):
        for batch in batches:
            for data, words, pairs in zip(*(batch.column(n).to_pylist() for n in ("docs", "words", "pairs"))):
                tokens = Tokens(from_bytes(data))
                known = tokens.learned[tokens.doc]
                words, pairs = unpack_counts(words), unpack_counts(pairs)

                def others(counts, places):
                    """Counts without those of the token's own document."""
                    _, same, own = np.unique(tokens.doc * len(counts) + places, return_inverse=True, return_counts=True)
                    return np.maximum(counts[places] - own[same], 0)

                context = others(words, tokens.before)
                rest = _estimates(others(pairs, tokens.pair), context, others(words, tokens.word), types, total - tokens.counts[tokens.doc])[:, known]
                steps = np.where(rest[:2] > 0, np.round(-6 * np.log10(np.maximum(rest[:2], 1e-30))), -1).astype(np.int64)
                key, count = np.unique((_bucket(context[known]) * 1000 + steps[0] + 1) * 1000 + steps[1] + 1, return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": key, "n": count})
                tokens = words = pairs = rest = None
                give_back()

    rows = counted.mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    weights = np.tile([0.4, 0.4, 0.2], (BUCKETS, 1))
    if rows:
        cell, n = np.array(rows, np.int64).T
        steps = np.stack([cell // 1000 % 1000, cell % 1000]) - 1
        given = np.concatenate([np.where(steps < 0, 0, 10.0 ** (-steps / 6)), np.full((1, len(cell)), 1 / (types + 1))])
        bucket = cell // 1_000_000
        for _ in range(ROUNDS):
            share = weights[bucket].T * given
            share *= n / share.sum(axis=0)
            sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in share], axis=1) + [1e-9, 1e-6, 1e-6]
            weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *weights[0, 1:] / weights[0, 1:].sum()]
    return weights


def score(docs: DataFrame, learned: str = "learned", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Trains on the rows where the boolean column ``learned`` is true and scores all.

    Tokens are the words of the text in lower case (A to Z), then one end. Returns
    ``document`` (the columns of ``keep``, by default ``doc_id``), ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (log10 probability by word counts plus one, where all unseen words count as one
    more word) and ``score`` (log10 probability by the interpolated model). Null and
    empty texts have the end alone; without any training rows the uniform share decides.
    """
    spark, keep, path = docs.sparkSession, keep or ["doc_id"], run_dir(docs.sparkSession, "counted-blocks")
    bits = range_bits(docs, text)
    blocks = pack(docs, text, keep, also={"learned": F.coalesce(F.col(f"`{learned}`"), F.lit(False))})
    _counted(blocks, bits).write.parquet(path)
    counted = spark.read.parquet(path)
    sums = counted.where("docs IS NULL").agg(F.sum("types"), F.sum("tokens")).first()
    types, total = sums[0] or 0, sums[1] or 0
    counted = counted.where("docs IS NOT NULL").select("docs", "words", "pairs")
    weights = learn_weights(counted, types, total)
    document = docs.select(*[f"`{c}`" for c in keep]).schema
    schema = StructType().add("document", document, False)
    for field in StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double"):
        schema.add(field)

    def measure(batches):
        for batch in batches:
            for data, words, pairs in zip(*(c.to_pylist() for c in batch.columns)):
                table = from_bytes(data)
                tokens = Tokens(table)
                words, pairs = unpack_counts(words), unpack_counts(pairs)
                word, context = words[tokens.word], words[tokens.before]
                base = np.log10((word + 1) / (total + types + 1))
                mixture = (weights[_bucket(context)].T * _estimates(pairs[tokens.pair], context, word, types, total)).sum(axis=0)
                starts = tokens.ends - tokens.counts
                columns = [tokens.counts, np.add.reduceat((word > 0).astype(np.int64), starts), np.full(len(starts), total)]
                columns += [np.add.reduceat(base, starts), np.add.reduceat(np.log10(mixture), starts)]
                yield from pa.table([table["document"], *map(pa.array, columns)], schema.names).to_batches()
                table = tokens = words = pairs = mixture = None
                give_back()

    return counted.mapInArrow(measure, schema)
