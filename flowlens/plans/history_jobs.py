"""Jobs over the history log: compaction, signals, spectrograms, audits.

The history log holds one row per emitted revision of an account's list for a
topic and window; each revision is a longer prefix of the final list. Most
jobs read only the newest revision of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import signals, spectral
from flowlens.operators import features, revisions
from flowlens.sources import logs

DAILY_HISTORY_TOPICS = ["income-daily-history", "outcome-daily-history"]
HOURLY_HISTORY_TOPICS = ["income-hourly-history"]
KEY = ["topic", "account", "window_start"]

SIGNAL_LENGTH = 30
TOPOLOGY_FRAME, TOPOLOGY_OVERLAP = 30, 29
DEMO_FRAME, DEMO_OVERLAP = 10, 9


def latest_history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history log to the newest revision of each topic, account
    and window; the row is kept unchanged, a null or empty list included."""
    newest = revisions.latest_revisions(logs.history_revisions(spark, data_dir), KEY)
    return newest.select(*KEY, "window_end", "history", "log_partition", "log_offset", "ingest_ts")


def newest_histories(spark: SparkSession, data_dir: str, topics: list[str], extra: list[str] | None = None) -> DataFrame:
    """The newest revision of each list of some topics, with ``extra`` columns."""
    log = logs.history_revisions(spark, data_dir).filter(F.col("topic").isin(topics))
    return revisions.latest_revisions(log.select(*KEY, *(extra or []), "history", "log_offset"), KEY)


def signal_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest 30-day list as a 30-slot signal of daily totals by calendar
    day of month."""
    newest = newest_histories(spark, data_dir, DAILY_HISTORY_TOPICS)
    return newest.select(*KEY, signals.daily_totals(F.col("history"), SIGNAL_LENGTH).alias("signal"))


def signal_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest one-day list of hourly results as a 24-slot signal by UTC hour."""
    newest = newest_histories(spark, data_dir, HOURLY_HISTORY_TOPICS)
    return newest.select(*KEY, signals.hourly_totals(F.col("history"), 24).alias("signal"))


def signal_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest 30-day list as a 30-slot signal of daily transfer counts
    (slot = day of month - 1, days 1 to 29)."""
    newest = newest_histories(spark, data_dir, DAILY_HISTORY_TOPICS)
    return newest.select(*KEY, signals.daily_counts(F.col("history"), SIGNAL_LENGTH).alias("counts"))


def signal_offset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless 30-slot signal: slot i holds the total of the window's i-th day."""
    newest = newest_histories(spark, data_dir, DAILY_HISTORY_TOPICS)
    income = F.col("topic").startswith("income")
    sig = signals.offset_totals(F.col("history"), F.col("window_start"), SIGNAL_LENGTH, income=income)
    return newest.select(*KEY, sig.alias("signal"))


def _newest_calendar_signals(spark, data_dir) -> DataFrame:
    return signal_daily_totals(spark, data_dir)


def stft_spectrogram_w10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectrogram of each newest calendar signal at frame 10, overlap 9."""
    sig = _newest_calendar_signals(spark, data_dir)
    out = features.spectrogram(sig, "signal", SIGNAL_LENGTH, DEMO_FRAME, DEMO_OVERLAP)
    return out.select(*KEY, "time_axis", "frequency_axis", "magnitudes")


def stft_magnitudes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectrogram magnitudes in long form: one row per key, frame and bin."""
    sig = _newest_calendar_signals(spark, data_dir)
    mags = sig.select(*KEY, features.magnitudes("signal", SIGNAL_LENGTH, DEMO_FRAME, DEMO_OVERLAP).alias("m"))
    frames = mags.select(*KEY, F.posexplode_outer("m").alias("frame", "bins"))
    return frames.select(*KEY, "frame", F.posexplode_outer("bins").alias("bin", "magnitude"))


def stft_fft_freqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed bin frequencies per frame at sample rate 4, frame 10, overlap 9."""
    log = logs.history_revisions(spark, data_dir).filter(F.col("topic").isin(DAILY_HISTORY_TOPICS))
    keys = log.select(*KEY).distinct()
    return keys.select(*KEY, spectral.fft_freqs(SIGNAL_LENGTH, DEMO_FRAME, DEMO_OVERLAP).alias("fft_freqs"))


def history_spectral_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, standard deviation, skewness and kurtosis of each newest 30-day
    history's spectrogram at frame 30, overlap 29."""
    sig = _newest_calendar_signals(spark, data_dir)
    out = features.features(sig, "signal", SIGNAL_LENGTH, TOPOLOGY_FRAME, TOPOLOGY_OVERLAP)
    return out.select(*KEY, "mean", "stddev", "skewness", "kurtosis")


def stft_time_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spectrogram frames without activity, at frame 10, overlap 9."""
    sig = _newest_calendar_signals(spark, data_dir)
    n_frames = spectral.frame_count(SIGNAL_LENGTH, DEMO_FRAME, DEMO_OVERLAP)
    empty = spectral.empty_frames(F.col("signal"), SIGNAL_LENGTH, DEMO_FRAME, DEMO_OVERLAP)
    return sig.select(*KEY, empty.alias("empty_frames")).withColumn(
        "time_sparsity", F.col("empty_frames") / F.lit(float(n_frames))
    )


def histories_to_spectrograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every received 30-day history revision (one per log position), the
    calendar signal and its spectrogram at frame 30, overlap 29."""
    log = logs.history_revisions(spark, data_dir).filter(F.col("topic").isin(DAILY_HISTORY_TOPICS))
    rows = logs.distinct_positions(log, ["topic", "account", "window_start", "history"])
    sig = rows.select(
        "topic",
        "account",
        "window_start",
        "log_partition",
        "log_offset",
        signals.daily_totals(F.col("history"), SIGNAL_LENGTH).alias("signal"),
    )
    out = features.spectrogram(sig, "signal", SIGNAL_LENGTH, TOPOLOGY_FRAME, TOPOLOGY_OVERLAP)
    return out.select(
        "topic",
        "account",
        "window_start",
        "log_partition",
        "log_offset",
        "signal",
        "time_axis",
        "frequency_axis",
        "fft_freqs",
        "magnitudes",
    )


def history_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each received list reordered by UTC day of month of its entries'
    ``last_ts``, stable among equal days, entries without a time last.

    The sort key carries each entry's list position, which makes the order
    total, so the result does not depend on the sort being stable.
    """
    rows = logs.distinct_positions(
        logs.history_revisions(spark, data_dir), ["topic", "account", "window_start", "history"]
    )
    keyed = F.transform(
        F.col("history"),
        lambda e, i: F.struct(
            e["last_ts"].isNull().alias("no_time"),
            F.dayofmonth(e["last_ts"]).alias("day"),
            i.alias("pos"),
            e.alias("entry"),
        ),
    )
    ordered = F.transform(F.sort_array(keyed), lambda s: s["entry"])
    return rows.select("log_partition", "log_offset", "topic", "account", "window_start", ordered.alias("history"))


def history_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """History revisions that do not extend the previous revision of their key,
    a sign of restarts or replays upstream."""
    rows = logs.distinct_positions(
        logs.history_revisions(spark, data_dir), ["topic", "account", "window_start", "history"]
    )
    return revisions.revision_breaks(rows, KEY).select(
        "topic", "account", "window_start", "log_partition", "log_offset", "prev_offset", "reason"
    )
