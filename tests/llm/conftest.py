"""Fixtures for the corpus operators: documents that the tests make up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def frame(spark):
    """Rows of (id, text) as a documents table, dealt over a few partitions."""

    def make(texts, partitions=3):
        rows = [(i, t, "en", "made-up", None) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        return df.repartition(partitions)

    return make


@pytest.fixture
def prose():
    """Seeded random text over a vocabulary of made-up words."""

    def make(seed, words, vocabulary=400):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

    return make
