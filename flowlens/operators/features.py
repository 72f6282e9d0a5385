"""Signals to spectrograms and spectral features.

Two engines compute the same spectrogram: ``"numpy"`` runs a vectorised FFT on
Arrow batches in the Python workers, ``"expression"`` evaluates built-in Spark
higher-order functions in the JVM. The expression form costs ``T * W * W``
interpreted multiply-adds per row (about a millisecond per 30-day window at
frame 30), the FFT a few microseconds, so ``"numpy"`` is the default; the
expression engine needs no Python workers and serves as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import spectral

DEFAULT_ENGINE = "numpy"
ENGINES = ("numpy", "expression")


def _engine(engine: str) -> str:
    if engine not in ENGINES:
        raise ValueError(f"engine must be one of {ENGINES}, got {engine!r}")
    return engine


def magnitudes(signal: str, length: int, frame: int, overlap: int, engine: str = DEFAULT_ENGINE):
    if _engine(engine) == "expression" or spectral.frame_count(length, frame, overlap) == 0:
        return spectral.magnitudes(F.col(signal), length, frame, overlap)
    return spectral.numpy_magnitudes(F.col(signal), frame, overlap)


def spectrogram(df: DataFrame, signal: str, length: int, frame: int, overlap: int, engine: str = DEFAULT_ENGINE):
    """Add the spectrogram record: ``time_axis``, ``frequency_axis``,
    ``fft_freqs`` and ``magnitudes`` of the ``length``-sample ``signal``."""
    return (
        df.withColumn("time_axis", spectral.time_axis(length, frame, overlap))
        .withColumn("frequency_axis", spectral.frequency_axis(frame))
        .withColumn("fft_freqs", spectral.fft_freqs(length, frame, overlap))
        .withColumn("magnitudes", magnitudes(signal, length, frame, overlap, engine))
    )


def features(df: DataFrame, signal: str, length: int, frame: int, overlap: int, engine: str = DEFAULT_ENGINE):
    """Add ``mean``, ``stddev``, ``skewness`` and ``kurtosis`` of the signal's
    spectrogram magnitudes (all frames and bins, the zero bin included)."""
    if _engine(engine) == "expression" or spectral.frame_count(length, frame, overlap) == 0:
        mags = df.withColumn("_mags", spectral.magnitudes(F.col(signal), length, frame, overlap))
        return spectral.with_moments(mags, "_mags").drop("_mags")
    stats = df.withColumn("_stats", spectral.numpy_moments(F.col(signal), frame, overlap))
    return stats.select("*", *[F.col(f"_stats.{c}").alias(c) for c in spectral.MOMENTS]).drop("_stats")
