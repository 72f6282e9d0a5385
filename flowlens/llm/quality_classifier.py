"""Text quality by logistic regression over hashed word n-grams.

Features are single words and word pairs, each as written and by shape (letter
case, digits, punctuation, repetition of the word before), hashed into a table of
fixed size. Weights are learned by follow-the-regularised-leader updates, and a
text's score is the sparse dot product of its feature shares with them.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from flowlens.llm.samples import labelled_sample
from flowlens.llm.text import PORTION_BYTES, WordHashes, give_back, map_texts, mixed, pieces

TABLE_BITS = 20
#: Labelled documents of each class that a fit reads, at most.
SAMPLE_ROWS = 5_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 0.05, 0.02, 0.01
SHAPE = np.uint64(0xFFFF)
CLASSES = bytes(
    ord("x") if 97 <= c <= 122 or c >= 128 else ord("X") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c for c in range(256)
)


class ShapedHashes(WordHashes):
    """Word hashes whose lowest 16 bits tell the word's shape alone."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        shape = bytes(c for c, _ in groupby(word.translate(CLASSES)))
        value = self[word] = xxhash.xxh64_intdigest(word) & ~0xFFFF | xxhash.xxh32_intdigest(shape) & 0xFFFF
        return value


def features(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in the table: a row for each kind of feature, a column for each word.
    ``starts`` are the first words of texts, which follow no other."""
    before = np.roll(words, 1)
    before[starts] = 0
    shape, other = words & SHAPE, before & SHAPE
    with np.errstate(over="ignore"):
        kinds = [words, mixed(before) + words, shape + np.uint64(1 << 40), (other << np.uint64(17) | shape << np.uint64(1) | (words == before)) + np.uint64(1 << 41)]
        return (mixed(np.stack(kinds)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _chance(total):
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class Leader:
    """Follow-the-regularised-leader for logistic loss; weights are made on demand
    from the sums of gradients, and small sums give none. The last is the bias."""

    def __init__(self):
        self.z, self.n = np.zeros(2**TABLE_BITS + 1), np.zeros(2**TABLE_BITS + 1)

    def weights(self, places=slice(None)):
        z, n = self.z[places], self.n[places]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, places, shares, label, weight):
        held = self.weights(places)
        gradient = (_chance(held @ shares) - label) * weight * shares
        new = self.n[places] + gradient**2
        self.z[places] += gradient - (np.sqrt(new) - np.sqrt(self.n[places])) / ALPHA * held
        self.n[places] = new


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id") -> np.ndarray:
    """Weights learned from labels 0 and 1 of at most ``SAMPLE_ROWS`` documents each.

    The updates follow one another, so one task makes them, on a sample whose size
    does not grow with the corpus. Without labelled rows all weights are zero.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, text, doc_id)

    def train(batches):
        rows, hashes = [], ShapedHashes()
        for batch in batches:
            for value, good, weight in zip(*(batch.column(n).to_pylist() for n in ("text", "label", "weight"))):
                words = hashes.all(value.split())
                places, counts = np.unique(features(words, np.arange(min(1, len(words)))), return_counts=True)
                rows.append((np.append(places, 2**TABLE_BITS), np.append(counts / max(1, len(words)), 1.0), float(good), weight))
        leader, mean = Leader(), np.mean([r[3] for r in rows] or [1.0])
        for epoch in range(EPOCHS):
            for at in np.random.default_rng(epoch).permutation(len(rows)):
                places, shares, good, weight = rows[at]
                leader.learn(places, shares, good, weight / mean)
        yield pa.RecordBatch.from_pydict({"weights": [leader.weights().astype(np.float32).tobytes()]})
        batch = rows = leader = None
        give_back()

    one = sample.repartition(1).sortWithinPartitions("id").mapInArrow(train, "weights binary")
    found = one.collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(2**TABLE_BITS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The chance that a whole text has label 1, as ``score`` beside ``document``
    (the columns of ``keep``, by default ``doc_id``). Null and empty texts are
    scored by the bias alone."""
    table = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        learned = table.value

        hashes = ShapedHashes()

        def long_text(text):
            """Sum of weights and number of words, a piece at a time. The last word of
            a piece goes before the next one, where it counts no more."""
            total, count, last = 0.0, 0, np.empty(0, np.uint64)
            for piece in pieces(text):
                words = np.concatenate([last, hashes.all(piece.split())])
                if len(words) > len(last):
                    places = features(words, np.arange(1))[:, len(last) :]
                    total, count, last = total + learned[places].sum(dtype=np.float64), count + places.shape[1], words[-1:]
            return total, count

        def rate(texts):
            if len(texts) == 1 and len(texts[0] or b"") > PORTION_BYTES:
                total, count = long_text(texts[0])
                return {"score": _chance(np.array([total / max(count, 1)]) + learned[-1])}
            split = [(t or b"").split() for t in texts]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            ends = np.cumsum(counts)
            words = hashes.all([w for words in split for w in words])
            places = features(words, (ends - counts)[counts > 0])
            sums = np.concatenate([[0.0], np.cumsum(learned[places].sum(axis=0, dtype=np.float64))])
            return {"score": _chance((sums[ends] - sums[ends - counts]) / np.maximum(counts, 1) + learned[-1])}

        return rate

    return map_texts(docs, make, "score double", text, keep)
