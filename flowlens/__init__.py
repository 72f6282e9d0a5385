"""flowlens: per-account activity and time-frequency features on Spark.

Money transfers are split into an incoming (income) and an outgoing (outcome)
leg, rolled up over tumbling event-time windows, assembled into dense per-window
signals, and summarised by a short-time Fourier spectrogram and its moments.
Every transform is a ``DataFrame -> DataFrame`` function or a ``Column``
function, so the same code runs in batch and under Structured Streaming.
"""

__version__ = "0.1.0"
