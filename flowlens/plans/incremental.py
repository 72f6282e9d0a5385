"""Roll-ups that grow with the leg log: each run reads only the records it lacks.

A run adds a folder of partial results for the new legs and then commits, by writing
how far it has read every log partition. Readers add up the folders of committed
runs, so an interrupted run leaves nothing behind that counts, and its repetition
writes over it. Now and then a run merges all earlier folders into its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import timecols as T
from flowlens.operators import activity, history
from flowlens.operators import legs as L
from flowlens.plans.inputs import ROLL_UP_INPUT
from flowlens.session import run_dir, use_utc
from flowlens.sources import logs
from flowlens.sources.tables import read_folders_if_any, read_table_if_any, write_table

#: Window lengths in seconds, each with the finer one that it is built from.
LEVELS = {10: None, 60: 10, 3600: 60, 86_400: 3600, 604_800: 86_400, 7_776_000: 86_400}
DAY_SECONDS = 86_400
LIST_DAYS = [30, 180]
#: Folders of partial results that readers add up, before a run merges them.
MOST_PARTS = 16

KEY = ["direction", "account", "window_start"]
PARTS = "direction string, account string, window_start timestamp, window_end timestamp, total double, txn_count long, last_ts timestamp, run int, window_seconds long"
COVERED = "log_partition int, covered long, first_part int, run int"
LISTS = (
    "direction string, account string, window_start timestamp, window_end timestamp, "
    "history array<struct<period_start: timestamp, total: double, txn_count: long, last_ts: timestamp>>, run int, window_days int"
)
ACTIVITY_COLUMNS = ["direction", "account", "window_start", "window_end", "total", "txn_count", "last_ts"]


def _committed(spark: SparkSession, path: str) -> tuple[int, int]:
    """The last committed run and the first whose partial results still count."""
    last = read_table_if_any(spark, f"{path}/covered", COVERED).agg(F.max(F.struct("run", "first_part")).alias("last")).first().last
    return (last.run, last.first_part) if last else (-1, 0)


def _parts(spark: SparkSession, path: str, first: int, last: int, seconds: int) -> DataFrame:
    """Partial results of some runs for one window length, added up."""
    folders = [f"{path}/parts/run={run}/window_seconds={seconds}" for run in range(first, last + 1)]
    return activity.merge_up(read_folders_if_any(spark, f"{path}/parts", folders, PARTS), f"{seconds} seconds").select(*ACTIVITY_COLUMNS)


def update(log: DataFrame, path: str) -> bool:
    """Takes in the records of the leg ``log`` that the results at ``path`` don't cover
    yet: those beyond the last offset read of their log partition. Returns whether
    there were any; if not, nothing changes."""
    spark = log.sparkSession
    use_utc(spark)
    last, first = _committed(spark, path)
    covered = read_table_if_any(spark, f"{path}/covered", COVERED).where(F.col("run") == last).select("log_partition", "covered")
    known = {r.log_partition: r.covered for r in covered.collect()}
    if known:
        # Reaches the scan, which skips row groups that hold no later offset.
        log = log.where((F.col("log_offset") > min(known.values())) | ~F.col("log_partition").isin(list(known)))
    new = log.join(covered, "log_partition", "left").where(F.col("covered").isNull() | (F.col("log_offset") > F.col("covered"))).drop("covered")
    ends = {r.log_partition: r.end for r in new.groupBy("log_partition").agg(F.max("log_offset").alias("end")).collect()}
    if not ends:
        return False

    run = last + 1
    legs = L.with_event_time(L.from_leg_log(logs.distinct_positions(L.complete_legs(new), ROLL_UP_INPUT)))
    for seconds, finer in LEVELS.items():
        if finer is None:
            rows = activity.roll_up(legs, f"{seconds} seconds")
            if merging := run - first >= MOST_PARTS:
                rows = activity.merge_up(rows.unionByName(_parts(spark, path, first, last, seconds)), f"{seconds} seconds")
        else:
            rows = activity.merge_up(_parts(spark, path, run, run, finer), f"{seconds} seconds")
        write_table(rows.select(*ACTIVITY_COLUMNS), f"{path}/parts/run={run}/window_seconds={seconds}")
    first = run if merging else first
    for days in LIST_DAYS:
        write_table(_grown_lists(spark, path, first, run, days), f"{path}/lists/run={run}/window_days={days}")

    rows = [(partition, end, first, run) for partition, end in (known | ends).items()]
    commit = spark.createDataFrame(rows, COVERED).coalesce(1)
    write_table(commit.drop("run"), f"{path}/covered/run={run}")
    return True


def _grown_lists(spark: SparkSession, path: str, first: int, run: int, days: int) -> DataFrame:
    """The lists of daily results, over windows of so many ``days``, to which this
    run's legs belong."""
    window = T.tumbling(F.col("window_start"), f"{days} days").start.alias("list_start")
    touched = _parts(spark, path, run, run, DAY_SECONDS).select("direction", "account", window).distinct()
    all_days = _parts(spark, path, first, run, DAY_SECONDS).withColumn("list_start", window)
    return history.histories(all_days.join(touched, touched.columns, "left_semi"), f"{days} days")


def rollups(spark: SparkSession, path: str) -> DataFrame:
    """The roll-ups of all committed runs, for every window length."""
    last, first = _committed(spark, path)
    found = None
    for seconds in LEVELS:
        rows = _parts(spark, path, first, last, seconds).select(F.lit(seconds).cast("long").alias("window_seconds"), *ACTIVITY_COLUMNS)
        found = rows if found is None else found.unionByName(rows)
    return found


def daily_lists(spark: SparkSession, path: str, days: int) -> DataFrame:
    """The current list of daily results of each account and window of 30 or 180 days."""
    last, _ = _committed(spark, path)
    rows = read_table_if_any(spark, f"{path}/lists", LISTS).where((F.col("window_days") == days) & (F.col("run") <= last))
    return history.newest_by_offset(rows, KEY, order="run").drop("run", "window_days")


def incremental_activity_rollups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring every account's roll-ups, from 10 seconds to 90 days, up to date with the
    leg log, reading only what earlier runs into ``out_dir`` have not covered."""
    out = out_dir or run_dir(spark, "incremental_activity_rollups")
    update(logs.leg_events(spark, data_dir), out)
    return rollups(spark, out)
