"""From raw documents to token ids: the stages that clean a training corpus.

Each stage takes the documents that the one before kept, as a table read from
Parquet, and returns them with the same columns; the last returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import bpe
from flowlens.llm.decontaminate import find_leaks, remove_leaks
from flowlens.llm.quality_rules import rate
from flowlens.llm.repeats import drop_repeats
from flowlens.llm.simhash import first_of_each_group
from flowlens.session import run_dir, table_path


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the learned quality rules reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return rate(docs, labels, keep=docs.columns).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest id.
    Ids may repeat or be missing, so rows are told apart by their place in the files."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = docs.select("*", place.alias("_place"))
    return placed.join(first_of_each_group(placed, "_place"), "_place", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that occur elsewhere word by word; a text without any stays as
    it is, and a document of which nothing is left goes."""
    found = drop_repeats(docs, keep=docs.columns).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of benchmark items, and drops documents that are mostly such."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return remove_leaks(find_leaks(docs, items, keep=docs.columns)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    texts = docs.select("doc_id", "text", digest.alias("digest"))
    found = bpe.encode(texts, ranks, keep=["doc_id", "digest"], decoded=True)
    same = F.sha2("decoded", 256) == F.col("document.digest")
    return found.select("document.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("restored"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``. Each result is written to the shared
    folder and read again, so that a lost executor costs one stage at most."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = run_dir(spark, f"pipeline-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
