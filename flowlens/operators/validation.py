"""Required-field validation of transfer records.

A transfer is valid only when all ten value fields are set. Only null counts as
missing: blank strings, unknown types, zero or negative amounts, epoch times
and balances that do not add up are all valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import TRANSFER_FIELDS


def missing_fields(fields=TRANSFER_FIELDS) -> Column:
    """Names of the null fields, in field order (empty when none is null)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]))


def is_complete(fields=TRANSFER_FIELDS) -> Column:
    cond = F.lit(True)
    for c in fields:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_transfers(df: DataFrame) -> DataFrame:
    """Records with every value field set. The conjunction of ``IS NOT NULL``
    tests is pushed to the Parquet scan."""
    return df.filter(is_complete())


def rejected_transfers(df: DataFrame) -> DataFrame:
    """One row per rejected record, with the names of its missing fields."""
    return (
        df.filter(~is_complete())
        .withColumn("missing_fields", missing_fields())
    )


def split_transfers(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: every record lands in exactly one of the two."""
    return valid_transfers(df), rejected_transfers(df)
