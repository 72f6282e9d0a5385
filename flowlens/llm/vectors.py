"""Vectors of a table: which ones count, and how tasks hold them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles. Shorter ones end in zeros, which change no inner
    product; those over ``width`` are cut to it."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0)) if width is None else width
    if len(values) == len(sizes) * width:
        return values.reshape(len(sizes), width)
    inside = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.zeros((len(sizes), width))
    rows[np.repeat(np.arange(len(sizes)), sizes)[inside < width], inside[inside < width]] = values[inside < width]
    return rows


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def as_wide(*parts: np.ndarray) -> list[np.ndarray]:
    """Matrices with zeros added on the right, so that all are equally wide."""
    width = max(p.shape[1] for p in parts)
    return [np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]


def first_rows(found: DataFrame, group: list[str], order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each group, numbered from 1 in ``rank``."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= count)
