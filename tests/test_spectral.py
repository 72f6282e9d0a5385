"""Spectrogram and statistics: fixed cases, laws, and a brute-force DFT."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions import spectral
from flowlens.operators import features

# Five daily totals on days 1, 2, 3, 4 and 6 of a month, as a 30-slot signal.
FIVE_DAYS = [0.0, 10.0, 20.0, 30.0, 40.0, 0.0, 50.0] + [0.0] * 23

# (frame, overlap) -> (frames, mean, stddev, skewness, kurtosis)
FIVE_DAY_MOMENTS = {
    (10, 9): (21, 19.769764, 32.581243, 1.619226, 5.172542),
    (30, 29): (1, 64.127555, 37.251265, 0.774128, 2.999047),
    (10, 5): (5, 22.877494, 32.811892, 1.496023, 5.432635),
}


def brute_force(x, frame, overlap):
    hop = frame - overlap
    n_frames = (len(x) - frame) // hop + 1 if len(x) >= frame else 0
    return [
        [abs(sum(x[t * hop + n] * np.exp(-2j * math.pi * k * n / frame) for n in range(frame))) for k in range(frame)]
        for t in range(n_frames)
    ]


def brute_moments(m):
    m = np.asarray(m, dtype=float).ravel()
    if m.size == 0:
        return None, None, None, None
    mean, std = m.mean(), m.std()
    if not std > 1e-9 * mean:
        return mean, std, None, None
    z = (m - mean) / std
    return mean, std, (z**3).mean(), (z**4).mean()


@pytest.fixture(scope="module")
def signals_df(spark):
    """Random made-up signals, plus the five-day, all-zero and one-spike cases."""
    rng = np.random.default_rng(7)
    rows = [(0, FIVE_DAYS), (1, [0.0] * 30), (2, [0.0] * 7 + [12.34] + [0.0] * 22)]
    for i in range(3, 40):
        x = rng.integers(-500, 5000, 30).astype(float)
        x[rng.random(30) < 0.5] = 0.0
        rows.append((i, [float(v) for v in x]))
    return spark.createDataFrame(rows, "id long, signal array<double>")


@pytest.mark.parametrize("engine", features.ENGINES)
@pytest.mark.parametrize("setting", sorted(FIVE_DAY_MOMENTS))
def test_five_day_moments(spark, engine, setting):
    frame, overlap = setting
    df = spark.createDataFrame([(FIVE_DAYS,)], "signal array<double>")
    row = features.features(df, "signal", 30, frame, overlap, engine).collect()[0]
    _, mean, std, skew, kurt = FIVE_DAY_MOMENTS[setting]
    assert round(row["mean"], 6) == pytest.approx(mean, abs=1e-6)
    assert round(row["stddev"], 6) == pytest.approx(std, abs=1e-6)
    assert round(row["skewness"], 6) == pytest.approx(skew, abs=1e-6)
    assert round(row["kurtosis"], 6) == pytest.approx(kurt, abs=1e-6)


@pytest.mark.parametrize("engine", features.ENGINES)
def test_five_day_frames(spark, engine):
    df = spark.createDataFrame([(FIVE_DAYS,)], "signal array<double>")
    out = features.spectrogram(df, "signal", 30, 10, 9, engine).collect()[0]
    mags = out["magnitudes"]
    assert len(mags) == 21 and all(len(f) == 10 for f in mags)
    assert [round(v, 6) for v in mags[0][:3]] == [150.0, 82.823154, 16.245985]
    assert [round(f[0], 6) for f in mags] == [150, 150, 140, 120, 90, 50, 50] + [0] * 14
    assert out["time_axis"] == [float(t) for t in range(21)]
    assert out["frequency_axis"] == pytest.approx([k / 10 for k in range(10)])
    assert out["fft_freqs"] == [[0.0, 0.4, 0.8, 1.2, 1.6, -2.0, -1.6, -1.2, -0.8, -0.4]] * 21


def test_time_sparsity_of_five_days(spark):
    df = spark.createDataFrame([(FIVE_DAYS,)], "signal array<double>")
    empty = df.select(spectral.empty_frames(F.col("signal"), 30, 10, 9).alias("e")).collect()[0]["e"]
    assert empty == 14


@pytest.mark.parametrize("engine", features.ENGINES)
def test_flat_and_short_spectra(spark, engine):
    rows = [([0.0] * 30,), ([0.0] * 7 + [12.34] + [0.0] * 22,)]
    out = features.features(spark.createDataFrame(rows, "signal array<double>"), "signal", 30, 30, 29, engine)
    zeros, single = out.collect()
    assert zeros["mean"] == 0 and zeros["stddev"] == 0
    assert zeros["skewness"] is None and zeros["kurtosis"] is None
    assert single["mean"] == pytest.approx(12.34) and single["stddev"] < 1e-13
    assert single["skewness"] is None and single["kurtosis"] is None
    short = spark.createDataFrame([([1.0] * 20,)], "signal array<double>")
    row = features.features(short, "signal", 20, 30, 29, engine).collect()[0]
    assert [row[c] for c in spectral.MOMENTS] == [None] * 4


@pytest.mark.parametrize("setting", [(30, 29), (10, 9), (10, 5), (7, 3)])
def test_engines_equal_brute_force(spark, signals_df, setting):
    frame, overlap = setting
    expected = {r["id"]: brute_force(r["signal"], frame, overlap) for r in signals_df.collect()}
    for engine in features.ENGINES:
        spec = features.spectrogram(signals_df, "signal", 30, frame, overlap, engine).collect()
        stats = {r["id"]: r for r in features.features(signals_df, "signal", 30, frame, overlap, engine).collect()}
        for r in spec:
            want = np.asarray(expected[r["id"]])
            got = np.asarray(r["magnitudes"])
            assert got.shape == want.shape
            assert np.allclose(got, want, rtol=1e-9, atol=1e-6)
            mean, std, skew, kurt = brute_moments(want)
            s = stats[r["id"]]
            assert s["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-6)
            assert s["stddev"] == pytest.approx(std, rel=1e-9, abs=1e-6)
            if skew is None:
                assert s["skewness"] is None and s["kurtosis"] is None
            else:
                assert s["skewness"] == pytest.approx(skew, rel=1e-7, abs=1e-6)
                assert s["kurtosis"] == pytest.approx(kurt, rel=1e-7, abs=1e-6)


def test_spectrogram_laws(spark, signals_df):
    rows = features.spectrogram(signals_df, "signal", 30, 10, 9, "expression").collect()
    for r in rows:
        x = np.asarray(r["signal"])
        for t, bins in enumerate(r["magnitudes"]):
            frame = x[t : t + 10]
            assert bins[0] == pytest.approx(abs(frame.sum()), abs=1e-6)
            for k in range(1, 10):
                assert bins[k] == pytest.approx(bins[10 - k], rel=1e-12, abs=1e-9)
            assert sum(b * b for b in bins) == pytest.approx(10 * (frame**2).sum(), rel=1e-9, abs=1e-6)


def test_long_signal_numpy_equals_brute_force():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 1000, (4, 180)).astype(float)
    x[rng.random((4, 180)) < 0.7] = 0.0
    _, moments, _ = spectral._numpy_kernels(30, 29, 2)
    got = moments(x)
    for row, want_row in zip(got, x):
        want = brute_moments(brute_force(list(want_row), 30, 29))
        assert np.allclose(row, np.asarray(want, dtype=float), rtol=1e-9, atol=1e-6)


def test_bad_frame_settings_are_rejected():
    with pytest.raises(ValueError):
        spectral.frame_count(30, 10, 10)
    with pytest.raises(ValueError):
        spectral.frame_count(30, 0, 0)


def test_sparse_entries_later_entry_wins(spark):
    rows = [([3, 40, 3, -1, 200], [1.0, 5.0, 2.0, 9.0, 9.0]), (None, None), ([], [])]
    df = spark.createDataFrame(rows, "slots array<int>, vals array<double>")
    got = df.select(
        spectral.numpy_moments_of_entries(F.col("slots"), F.col("vals"), 180, 30, 29).alias("m")
    ).collect()
    x = [0.0] * 180
    x[3], x[40] = 2.0, 5.0
    mean, std, skew, kurt = brute_moments(brute_force(x, 30, 29))
    first = got[0]["m"]
    assert first["mean"] == pytest.approx(mean, rel=1e-9) and first["stddev"] == pytest.approx(std, rel=1e-9)
    assert first["skewness"] == pytest.approx(skew, rel=1e-7) and first["kurtosis"] == pytest.approx(kurt, rel=1e-7)
    for empty in got[1:]:
        assert empty["m"]["mean"] == 0.0 and empty["m"]["skewness"] is None
