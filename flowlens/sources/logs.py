"""Batch and streaming readers for the four event logs.

Every log row carries its log position ``(log_partition, log_offset)``. Rows
that share a position are identical copies (a dump re-read after a restart),
so each position is counted once. The same record may also be replayed at a
later position; replays are separate records and do count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.session import table_path, use_utc
from flowlens.sources.tables import read_folders_if_any, write_table

POSITION = ["log_partition", "log_offset"]
# Log positions that share a folder of accepted records.
OFFSETS_PER_BLOCK = 1_000_000
# What a stateless stream reads in one micro-batch, unless told a number of files.
BATCH_BYTES = 16 << 30


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet log with its declared schema (no inference)."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_log_stream(spark: SparkSession, path: str, schema, files_per_trigger=None, batch_bytes=BATCH_BYTES) -> DataFrame:
    """Read a Parquet log as a stream of files.

    ``path`` may name a folder of files or one file, on any file system. It is
    passed as a pattern that matches it alone, since Spark takes a plain path for
    a folder. A micro-batch holds ``files_per_trigger`` files, or else about
    ``batch_bytes``, or all there are if that is None.
    """
    use_utc(spark)
    limits = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": batch_bytes}
    path = path.rstrip("/")
    return spark.readStream.schema(schema).options(**{k: v for k, v in limits.items() if v}).parquet(f"{path[:-1]}[{path[-1]}]")


def accept_new_positions(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The records of a micro-batch whose log position is new, each once.

    ``path`` holds the positions accepted so far, in folders by log partition and
    block of offsets; only the folders that the batch touches are listed and read.
    Positions that the same batch stored before a failure don't count as seen and
    are written over, so each is accepted exactly once however late, in whatever
    order and in how many copies it arrives. The records are persisted: the caller
    releases them once the batch is written.
    """
    spark, keys = batch.sparkSession, ["log_partition", "offset_block", "batch_id"]
    block = F.floor(F.col("log_offset") / F.lit(OFFSETS_PER_BLOCK)).cast("bigint")
    touched = batch.select("log_partition", block.alias("offset_block")).distinct().collect()
    folders = [f"{path}/log_partition={p}/offset_block={b}" for p, b in touched]
    stored = "log_offset long, log_partition int, offset_block long, batch_id long"
    seen = read_folders_if_any(spark, path, folders, stored).where(F.col("batch_id") != batch_id)
    new = batch.dropDuplicates(POSITION).join(seen.select(*POSITION), POSITION, "left_anti").select(*batch.columns).persist()
    positions = new.select(*POSITION, block.alias("offset_block"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    write_table(positions, path, keys)
    return new


def distinct_positions(df: DataFrame, columns=None) -> DataFrame:
    """Keep one row per log position, with ``columns`` (all when None).

    Copies of a position are identical, so a plain ``distinct`` over the
    needed columns plus the position is exact. It plans as a hash aggregate on
    its keys (a subset ``dropDuplicates`` would need a sort-based aggregate for
    string values), and its exchange hashes whole rows including the position,
    which spreads evenly whatever the skew of accounts.
    """
    if columns is not None:
        keep = [c for c in columns if c not in POSITION]
        df = df.select(*keep, *POSITION)
    return df.distinct()


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "transfers"), schemas.TRANSFERS)


def wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "wire_messages"), schemas.WIRE_MESSAGES)


def leg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "leg_events"), schemas.LEG_EVENTS)


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "daily_aggregates"), schemas.DAILY_AGGREGATES)


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "history_revisions"), schemas.HISTORY_REVISIONS)
