"""Writing derived tables and reading them back.

Jobs write Parquet below a folder they are given (by default a new run folder
below the cluster's shared checkpoint folder). Partitioned tables are written
with dynamic partition overwrite, so re-running a job replaces exactly the
partitions it produces and leaves the table as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, partitioned by ``partition_by``.

    A partitioned write is first rebalanced on its partition columns: rows of
    one partition value meet in few tasks, so each folder gets few files, and
    adaptive execution splits a value that is too large into several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_if_any(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet, on
    any file system that Spark reads."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_folders_if_any(spark: SparkSession, path: str, folders: list[str], schema) -> DataFrame:
    """Those of some partition ``folders`` of the table at ``path`` that exist, on any
    file system; no other folder is listed."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    found = [f for f in folders if (p := hadoop(f)).getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)]
    return spark.read.schema(schema).option("basePath", path).parquet(*found) if found else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, columns=None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
