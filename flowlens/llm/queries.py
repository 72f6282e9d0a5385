"""Corpus queries over a folder of ``<table>.parquet`` files.

Each applies one operator of this package to its whole table and returns a digest
of the result, small enough to compare and complete enough to tell any change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import bpe, interpolation_lm, language_id, quality_classifier, warc
from flowlens.llm.decontaminate import find_leaks
from flowlens.llm.nearest import nearest
from flowlens.llm.quality_rules import rate
from flowlens.llm.repeats import drop_repeats
from flowlens.llm.simhash import near_duplicates
from flowlens.llm.text import fold
from flowlens.llm.token_counts import count_tokens
from flowlens.session import run_dir, table_path

GOOD = 0.7
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a learned list of quality rules keeps, with their statistics."""
    found = rate(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("document.doc_id", *counts, "base_failed", "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents with a multilingual vocabulary and decodes them again."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    found = bpe.encode(_table(spark, data_dir, "documents"), ranks, decoded=True)
    return found.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed a context."""
    found = count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.select("document.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere word by word, and what is left."""
    found = drop_repeats(_table(spark, data_dir, "documents"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from three of four
    folds of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = quality_classifier.fit(docs, labels.where(fold("doc_id", 4) != 2))
    found = quality_classifier.score(docs, weights).select("document.doc_id", "score")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four of five folds."""
    docs = _table(spark, data_dir, "documents")
    machines = language_id.fit(docs.where(fold("doc_id", 5) != 0))
    found = language_id.predict(docs, machines).select("document.doc_id", "lang_pred", "score")
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC files and lists the records read back."""
    pages, path = _table(spark, data_dir, "pages"), run_dir(spark, "archives")
    warc.write_archives(warc.with_first_copies(pages), path)
    found = warc.read_archives(spark, path).where("headers IS NOT NULL")
    kind, number = dict(pages.dtypes)["page_id"], lambda name: F.regexp_extract(F.col("headers")[name], "^<urn:page:(.+)>$", 1)
    return found.select(
        F.nullif(number("WARC-Record-ID"), F.lit("")).cast(kind).alias("page_id"),
        F.col("headers")["WARC-Payload-Length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"),
        F.nullif(number("WARC-Refers-To"), F.lit("")).cast(kind).alias("refers_to"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by a word model of six of seven folds."""
    docs = _table(spark, data_dir, "documents").withColumn("learned", fold("doc_id", 7) != 2)
    found = interpolation_lm.score(docs).select("document.doc_id", "*").drop("document")
    return found.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *found.columns[1:])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for one vector in twenty, by inner product."""
    return nearest(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
