"""Short-time Fourier transform of signal arrays, and spectrogram statistics.

Definition (textbook STFT: rectangular frame, no padding or normalisation,
incomplete last frame dropped, both halves of the spectrum kept):

    N = signal length, W = frame length, H = W - overlap,
    T = floor((N - W) / H) + 1 frames, F = W bins,
    m[t][k] = | sum_{n < W} x[t*H + n] * exp(-2*pi*i*k*n / W) |

The spectrogram is a built-in Spark expression evaluated in the JVM on each
row, ``T * W * W`` multiply-adds per row; cosine and sine tables are passed as
array literals, since Catalyst cannot fold trigonometry inside lambda bodies.
For long spectrograms (many frames) ``numpy_moments`` computes the statistics
with a vectorised FFT over Arrow batches instead.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Skewness and kurtosis are only defined when the spread is above rounding
# noise relative to the mean; flat spectra give NULL.
FLAT_SPECTRUM_TOLERANCE = 1e-9

# Sample rate behind the signed bin frequencies (fft_freqs) of the spectrogram
# record; the time and frequency axes use a rate of 1.
FFT_FREQS_SAMPLE_RATE = 4.0

MOMENTS = ["mean", "stddev", "skewness", "kurtosis"]


def frame_count(length: int, frame: int, overlap: int) -> int:
    _check(frame, overlap)
    if length < frame:
        return 0
    return (length - frame) // (frame - overlap) + 1


def _check(frame: int, overlap: int) -> None:
    if frame < 1 or not 0 <= overlap < frame:
        raise ValueError(f"need frame >= 1 and 0 <= overlap < frame, got {frame}, {overlap}")


def _table(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _unit_circle(frame: int):
    """cos and sin of ``2*pi*j/W`` for j < W, exact at the quarter turns."""
    cos, sin = [], []
    for j in range(frame):
        if 4 * j % frame == 0:
            c, s = [(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)][4 * j // frame]
        else:
            c, s = math.cos(2 * math.pi * j / frame), math.sin(2 * math.pi * j / frame)
        cos.append(c)
        sin.append(s)
    return cos, sin


def magnitudes(signal: Column, length: int, frame: int, overlap: int) -> Column:
    """``T x W`` magnitudes of a signal array of known ``length`` (an empty array
    when ``length < frame``).

    The signal is real, so bins k and W - k have equal magnitude: only bins 0
    to W/2 are summed, and the upper half is copied from them.
    """
    n_frames = frame_count(length, frame, overlap)
    if n_frames == 0:
        return F.array().cast("array<array<double>>")
    hop = frame - overlap
    half = frame // 2
    cos_values, sin_values = _unit_circle(frame)
    cos, sin = _table(cos_values), _table(sin_values)
    samples = F.sequence(F.lit(0), F.lit(frame - 1))

    def bin_magnitude(t: Column, k: Column) -> Column:
        def part(table: Column) -> Column:
            return F.aggregate(
                samples,
                F.lit(0.0),
                lambda acc, n: acc + signal[t * F.lit(hop) + n] * table[(k * n) % F.lit(frame)],
            )

        return F.hypot(part(cos), part(sin))

    lower = F.transform(
        F.sequence(F.lit(0), F.lit(n_frames - 1)),
        lambda t: F.transform(F.sequence(F.lit(0), F.lit(half)), lambda k: bin_magnitude(t, k)),
    )
    return F.transform(
        lower,
        lambda bins: F.transform(
            samples, lambda k: bins[F.when(k <= F.lit(half), k).otherwise(F.lit(frame) - k)]
        ),
    )


def time_axis(length: int, frame: int, overlap: int) -> Column:
    """Start sample of each frame, ``t * H``."""
    n_frames = frame_count(length, frame, overlap)
    return _table(t * (frame - overlap) for t in range(n_frames)).cast("array<double>")


def frequency_axis(frame: int) -> Column:
    """Frequency of each bin, ``k / W``, at a sample rate of 1."""
    return _table(k / frame for k in range(frame))


def fft_freqs(length: int, frame: int, overlap: int, rate: float = FFT_FREQS_SAMPLE_RATE) -> Column:
    """Signed bin frequencies ``(k if 2k < W else k - W) * rate / W``, one row per frame."""
    row = _table((k if 2 * k < frame else k - frame) * rate / frame for k in range(frame))
    return F.array_repeat(row, frame_count(length, frame, overlap))


def empty_frames(signal: Column, length: int, frame: int, overlap: int) -> Column:
    """Number of frames whose samples are all zero (their magnitudes are all 0)."""
    n_frames = frame_count(length, frame, overlap)
    if n_frames == 0:
        return F.lit(0)
    hop = frame - overlap
    return F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(n_frames - 1)),
            lambda t: F.forall(F.slice(signal, t * F.lit(hop) + F.lit(1), F.lit(frame)), lambda v: v == F.lit(0.0)),
        )
    ).cast("int")


def with_moments(df: DataFrame, mags: str, prefix: str = "") -> DataFrame:
    """Add population ``mean`` and ``stddev`` of all magnitudes of the ``mags``
    spectrogram (``T x W`` array), and ``skewness = mean(z^3)`` and
    ``kurtosis = mean(z^4)`` with ``z = (m - mean) / stddev`` (kurtosis is not
    excess kurtosis).

    Skewness and kurtosis are NULL unless ``stddev > 1e-9 * mean``; an empty
    spectrogram gives NULL everywhere. Each statistic is its own projection,
    and the flattened magnitudes are referenced by several of them, so Catalyst
    keeps them in their own projection and computes them once.
    """
    flat, n = f"{prefix}_flat_m", f"{prefix}_n_m"
    mean, std = f"{prefix}mean", f"{prefix}stddev"
    m = F.col(flat)
    out = (
        df.withColumn(flat, F.flatten(F.col(mags)))
        .withColumn(n, F.size(m).cast("double"))
        .withColumn(mean, F.try_divide(F.aggregate(m, F.lit(0.0), lambda a, v: a + v), F.col(n)))
    )
    mu = F.col(mean)
    out = out.withColumn(
        std, F.sqrt(F.try_divide(F.aggregate(m, F.lit(0.0), lambda a, v: a + (v - mu) * (v - mu)), F.col(n)))
    )
    sigma = F.col(std)
    shaped = sigma > F.lit(FLAT_SPECTRUM_TOLERANCE) * mu

    def standard_moment(power: int) -> Column:
        def add(a, v):
            z = (v - mu) / sigma
            return a + (z * z * z if power == 3 else (z * z) * (z * z))

        return F.when(shaped, F.aggregate(m, F.lit(0.0), add) / F.col(n))

    return (
        out.withColumn(f"{prefix}skewness", standard_moment(3))
        .withColumn(f"{prefix}kurtosis", standard_moment(4))
        .drop(flat, n)
    )


def _numpy_kernels(frame: int, overlap: int, chunk: int):
    """The vectorised spectrogram kernels, as closures over plain numbers only,
    so they are shipped to Python workers by value and need no import of this
    package there."""
    hop = frame - overlap
    tolerance = FLAT_SPECTRUM_TOLERANCE

    def half_spectra(x):
        """Magnitudes of bins 0..W/2 per frame (a real signal's other bins
        mirror them), shape (rows, T, W//2 + 1)."""
        rows, length = x.shape
        n_frames = (length - frame) // hop + 1 if length >= frame else 0
        if n_frames == 0 or rows == 0:
            return np.zeros((rows, n_frames, frame // 2 + 1))
        frames = np.lib.stride_tricks.sliding_window_view(x, frame, axis=1)[:, ::hop, :][:, :n_frames, :]
        return np.abs(np.fft.rfft(frames, axis=-1))

    # How often each half-spectrum bin occurs in the full spectrum.
    weight = np.full(frame // 2 + 1, 2.0)
    weight[0] = 1.0
    if frame % 2 == 0:
        weight[-1] = 1.0

    def spectra(x):
        h = half_spectra(x)
        mirrored = h[..., 1 : (frame + 1) // 2][..., ::-1]
        return np.concatenate([h, mirrored], axis=-1)

    def moments(x):
        h = half_spectra(x).reshape(x.shape[0], -1, frame // 2 + 1)
        out = np.full((x.shape[0], 4), np.nan)
        count = h.shape[1] * frame
        if count == 0:
            return out
        w = weight[None, None, :]
        mean = (h * w).sum(axis=(1, 2)) / count
        d = h - mean[:, None, None]
        std = np.sqrt((d * d * w).sum(axis=(1, 2)) / count)
        shaped = std > tolerance * mean
        z = d / np.where(shaped, std, 1.0)[:, None, None]
        z2 = z * z
        out[:, 0], out[:, 1] = mean, std
        out[:, 2] = np.where(shaped, (z2 * z * w).sum(axis=(1, 2)) / count, np.nan)
        out[:, 3] = np.where(shaped, (z2 * z2 * w).sum(axis=(1, 2)) / count, np.nan)
        return out

    def blocks(signals):
        for start in range(0, len(signals), chunk):
            block = signals.iloc[start : start + chunk]
            yield np.stack([np.asarray(v, dtype=float) for v in block])

    return spectra, moments, blocks


def numpy_magnitudes(signal: Column, frame: int, overlap: int, chunk: int = 1024) -> Column:
    """``T x W`` spectrogram magnitudes computed by a vectorised FFT on Arrow
    batches; the same values as ``magnitudes`` (to rounding)."""
    spectra, _, blocks = _numpy_kernels(frame, overlap, chunk)

    @F.pandas_udf("array<array<double>>")
    def spectrogram_magnitudes(signals: pd.Series) -> pd.Series:
        out = []
        for x in blocks(signals):
            out.extend(list(map(list, row)) for row in spectra(x))
        return pd.Series(out, dtype=object)

    return spectrogram_magnitudes(signal)


def numpy_moments(signal: Column, frame: int, overlap: int, chunk: int = 1024) -> Column:
    """Spectrogram statistics as a ``struct<mean, stddev, skewness, kurtosis>``
    column, computed by a vectorised FFT on Arrow batches, with the same
    definition and guard as ``with_moments``. Rows are processed ``chunk`` at a
    time, so memory stays bounded whatever the batch size."""
    _, moments, blocks = _numpy_kernels(frame, overlap, chunk)
    schema = ", ".join(f"{c} double" for c in MOMENTS)

    @F.pandas_udf(schema)
    def spectrogram_moments(signals: pd.Series) -> pd.DataFrame:
        parts = [moments(x) for x in blocks(signals)]
        values = np.concatenate(parts) if parts else np.zeros((0, 4))
        return pd.DataFrame(values, columns=MOMENTS)

    return spectrogram_moments(signal)


def numpy_moments_of_entries(slots: Column, values: Column, length: int, frame: int, overlap: int, chunk: int = 1024):
    """As ``numpy_moments``, for a signal given sparsely: ``length`` zeros with
    ``values[j]`` at slot ``slots[j]`` (slots outside ``[0, length)`` are
    dropped, and a later entry overwrites an earlier one in the same slot)."""
    _, moments, _ = _numpy_kernels(frame, overlap, chunk)
    schema = ", ".join(f"{c} double" for c in MOMENTS)

    @F.pandas_udf(schema)
    def spectrogram_moments(slot_lists: pd.Series, value_lists: pd.Series) -> pd.DataFrame:
        parts = []
        for start in range(0, len(slot_lists), chunk):
            s_block = slot_lists.iloc[start : start + chunk]
            v_block = value_lists.iloc[start : start + chunk]
            x = np.zeros((len(s_block), length))
            sizes = np.array([0 if (a is None or b is None) else len(a) for a, b in zip(s_block, v_block)])
            if sizes.sum():
                rows = np.repeat(np.arange(len(s_block)), sizes)
                ss = np.concatenate([np.asarray(a, dtype=np.int64) for a, n in zip(s_block, sizes) if n])
                vs = np.concatenate([np.asarray(b, dtype=float) for b, n in zip(v_block, sizes) if n])
                keep = (ss >= 0) & (ss < length) & ~np.isnan(vs)
                rows, ss, vs = rows[keep], ss[keep], vs[keep]
                # Later entries overwrite earlier ones: keep each (row, slot)'s last entry.
                order = np.lexsort((np.arange(len(ss)), ss, rows))
                last = np.ones(len(order), dtype=bool)
                last[:-1] = (rows[order][1:] != rows[order][:-1]) | (ss[order][1:] != ss[order][:-1])
                pick = order[last]
                x[rows[pick], ss[pick]] = vs[pick]
            parts.append(moments(x))
        values_out = np.concatenate(parts) if parts else np.zeros((0, 4))
        return pd.DataFrame(values_out, columns=MOMENTS)

    return spectrogram_moments(slots, values)
