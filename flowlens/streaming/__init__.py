"""Structured Streaming versions of the jobs.

The transforms are the batch ones; streams add a watermark (the grace period),
checkpointed state, and exactly-once file sinks. Runs here use the
``availableNow`` trigger: each run processes what is in the source folder and
stops, and a rerun with the same checkpoint continues where it stopped.
"""
