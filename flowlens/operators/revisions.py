"""Revision logs: newest revision per key, upsert merge, and revision audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.history import newest_by_offset


def latest_revisions(revisions: DataFrame, keys=("topic", "account", "window_start")) -> DataFrame:
    """Compact a revision log to the newest revision (highest offset) per key.

    A key lives in one log partition and copies are identical, so the newest
    revision is well defined. Idempotent: compacting the result changes nothing.
    """
    return newest_by_offset(revisions, list(keys)).select(*revisions.columns)


def merge_daily(current: DataFrame | None, batch: DataFrame, keys=("direction", "account", "day_start")) -> DataFrame:
    """Upsert a batch of daily roll-up records into a keyed table.

    ``batch`` holds one row per log position with ``keys``, ``total``,
    ``txn_count``, ``last_ts``, ``log_offset``. ``current`` is the table so far
    (same columns plus ``revisions``) or None. Per key the record with the
    highest offset wins, and ``revisions`` counts the distinct log positions
    applied. Records at or below the offset already applied to a key are
    ignored, so applying the log in offset order, in any split into batches,
    gives the same table, and applying a batch twice changes nothing.
    """
    keys = list(keys)
    value_cols = ["total", "txn_count", "last_ts", "log_offset"]
    incoming = batch.select(*keys, *value_cols)
    if current is not None:
        applied = current.select(*keys, F.col("log_offset").alias("_applied"))
        incoming = incoming.join(applied, keys, "left").filter(
            F.col("_applied").isNull() | (F.col("log_offset") > F.col("_applied"))
        ).drop("_applied")
    packed = F.struct(*[F.col(c) for c in value_cols])
    merged = incoming.groupBy(*keys).agg(
        F.max_by(packed, F.col("log_offset")).alias("_new"),
        F.count(F.lit(1)).alias("_n"),
    )
    fresh = merged.select(*keys, *[F.col(f"_new.{c}").alias(c) for c in value_cols], F.col("_n").alias("revisions"))
    if current is None:
        return fresh
    old = current.select(*keys, *value_cols, "revisions")
    both = old.join(fresh.select(*keys, *[F.col(c).alias(f"n_{c}") for c in [*value_cols, "revisions"]]), keys, "full")
    has_new = F.col("n_log_offset").isNotNull()
    return both.select(
        *keys,
        *[F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        (F.coalesce(F.col("revisions"), F.lit(0)) + F.coalesce(F.col("n_revisions"), F.lit(0))).alias("revisions"),
    )


def revision_breaks(revisions: DataFrame, keys=("topic", "account", "window_start")) -> DataFrame:
    """Revisions whose predecessor (by offset, same key) is not a prefix of them.

    ``reason`` is ``shorter`` when the list has fewer entries than its
    predecessor, else ``changed``. A null list counts as empty; entries compare
    field by field with null equal to null. The first revision is never flagged.
    Each window of this audit holds one key's revisions, a short list.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("log_offset")
    empty = F.array().cast(revisions.schema["history"].dataType)
    entries = F.coalesce(F.col("history"), empty)
    with_prev = revisions.select(
        *keys,
        "log_partition",
        "log_offset",
        entries.alias("cur"),
        F.lag(entries).over(order).alias("prev"),
        F.lag("log_offset").over(order).alias("prev_offset"),
    ).filter(F.col("prev_offset").isNotNull())
    shorter = F.size("cur") < F.size("prev")
    extends = F.slice(F.col("cur"), 1, F.size("prev")) == F.col("prev")
    return with_prev.select(
        *keys,
        "log_partition",
        "log_offset",
        "prev_offset",
        F.when(shorter, F.lit("shorter")).when(~extends, F.lit("changed")).alias("reason"),
    ).filter(F.col("reason").isNotNull())
