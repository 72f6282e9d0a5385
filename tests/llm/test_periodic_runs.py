"""Periodic runs against a search of every start and period."""

import random

import numpy as np

from flowlens.llm import periodic_runs


def plain_runs(words, shortest=24, times=3):
    """Every stretch that keeps a period, with its least one."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(shortest, times * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts(seed):
    """Made-up words over small alphabets, with repeated phrases put in."""
    rng, texts = random.Random(seed), [None, "", " ", "a", "a " * 24, "a " * 23, "a b " * 12 + "a", "x y z\n" * 8 + "x"]
    for i in range(120):
        words = [rng.choice("abcde"[: 1 + i % 5]) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            phrase = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            stretch = (phrase * 9)[: rng.randrange(1, 9 * len(phrase))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = stretch
        texts.append(" ".join(words))
    return texts


def test_equals_plain_search(spark, frame):
    texts = some_texts(3) + ["one two three " * 3000]
    rows = {r.document.doc_id: r for r in periodic_runs.collapse_runs(frame(texts)).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in rows[i].runs] == runs, text
        assert rows[i].collapsed == collapsed(words, runs)
    assert [tuple(x) for x in rows[len(texts) - 1].runs] == [(0, 9000, 3)]
    assert rows[len(texts) - 1].collapsed == "one two three"
    assert any(len(r.runs) > 1 for r in rows.values())


def test_other_limits():
    rng = np.random.default_rng(5)
    for size in range(1, 160):
        words = rng.integers(0, 1 + size % 3, size).astype(np.uint64) * np.uint64(77777) + np.uint64(5)
        for shortest, times in ((6, 2), (10, 3), (9, 4)):
            found = [tuple(x) for x in periodic_runs.find_runs(words, shortest, times).tolist()]
            assert found == plain_runs(words.tolist(), shortest, times)


def test_repeated_rows_clashing_names_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a " * 30, "x", 2), (1, "a " * 30, "x", 2), (None, None, None, None)], "doc_id long, text string, runs string, document int")
    found = periodic_runs.collapse_runs(docs, keep=docs.columns)
    rows = found.where("document.doc_id = 1").collect()
    assert [(r.collapsed, r.document.runs, len(r.runs)) for r in rows] == [("a", "x", 1)] * 2
    assert found.count() == 3
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
