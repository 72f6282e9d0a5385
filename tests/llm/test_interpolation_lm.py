"""The interpolated bigram model: exact counts, proper probabilities, a better fit."""

import math
from collections import Counter

from pyspark.sql import functions as F

from flowlens.llm import interpolation_lm as lm


def tokens(text):
    return (text or "").lower().split() + ["<end>"]


def test_counts_and_base_score(spark, frame, prose, monkeypatch):
    pack, bits = lm.pack, lm.range_bits
    monkeypatch.setattr(lm, "pack", lambda *a, **b: pack(*a, **b, size=3000))
    monkeypatch.setattr(lm, "range_bits", lambda docs, text: bits(docs, text, size=4000))
    texts = [prose(i, 3 * i, 60) for i in range(60)] + [None, "", "W1 w1", "never seen"]
    df = frame(texts).withColumn("learned", F.col("doc_id") % 3 != 0)
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    for r in lm.score(df).collect():
        own = tokens(texts[r.document.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_base_probabilities_sum_to_one(spark, frame):
    """Over all known words, the end and one unseen word."""
    words = ["a", "b", "c", "never-seen"]
    df = frame(["a b a", "c a", "", *words]).withColumn("learned", F.col("doc_id") < 2)
    base = {r.document.doc_id: r.base_score for r in lm.score(df).collect()}
    chances = [10 ** base[2], *(10 ** (base[3 + i] - base[2]) for i in range(len(words)))]
    assert math.isclose(sum(chances), 1, rel_tol=1e-9)


def test_learns_word_order(spark, frame):
    """Words follow each other in a fixed circle; held-out texts are then far more
    likely than their word counts say, and shuffled ones are not."""
    circle = [f"c{i}" for i in range(50)]
    texts = [" ".join(circle[(i + j) % 50] for j in range(40)) for i in range(200)] + [" ".join(circle[::2]), ""]
    df = frame(texts).withColumn("learned", (F.col("doc_id") % 4 != 0) & (F.col("doc_id") < 200))
    rows = {r.document.doc_id: r for r in lm.score(df).collect()}
    assert rows[0].score > rows[0].base_score * 0.2
    assert rows[200].score / 26 < rows[0].score / 41 * 3


def test_empty_and_unlearned(spark, frame):
    df = frame(["a b", None]).withColumn("learned", F.lit(None).cast("boolean"))
    assert {r.train_tokens for r in lm.score(df).collect()} == {0}
    assert lm.score(df.limit(0)).count() == 0
