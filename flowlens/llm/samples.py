"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Texts (bytes) and labels of at most ``rows`` documents for each label value.

    Which rows are taken depends on a hash of their ids alone. Only the ids of the
    sample are sent out, a broadcast that ``rows`` bounds, so no text is shuffled
    to find them. ``weight`` is how many labelled rows a row of the sample stands
    for. Rows without id or label are left out. An id counts once, however many
    rows repeat it: with its least label and its least text.
    """
    known = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    place = F.xxhash64("id")
    # Half as many again as wanted get past their label's share of all hashes, so
    # ranking them takes one small task a label, however many rows it has.
    share = place / F.lit(2.0**64) + 0.5
    near = known.join(F.broadcast(sizes), "label").where(share * F.col("n") <= 1.5 * rows + 100)
    near = near.groupBy("id").agg(F.min(F.struct("label", "n")).alias("least")).select("id", "least.*")
    first = near.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(place, "id"))).where(F.col("place") <= rows)
    taken = first.select("id", "label", (F.col("n") / F.least("n", F.lit(rows))).alias("weight"))
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"))
    found = texts.join(F.broadcast(taken), "id").groupBy("id", "label", "weight").agg(F.min("text").alias("text"))
    return found.select("id", "text", "label", "weight")
