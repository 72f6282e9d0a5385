"""Session helpers: UTC time zone and the shared folder for job outputs.

Jobs that persist tables or run streams write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be on shared storage (HDFS,
S3, ...), so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All calendar fields (hour, day of month, UTC day) are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session first, then from the Spark context. Only a local
    session (tests, a laptop) may fall back to a fresh folder of its own; on a
    cluster an unset folder is an error, since a machine-local folder would be
    lost with its executor.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage"
            )
        # The setting can't change once Spark runs; the context remembers the folder.
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-"))
        value = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder.

    Each run gets its own folder, so concurrent or repeated runs never write
    over each other's files.
    """
    return f"{shared_dir(spark)}/flowlens/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")
