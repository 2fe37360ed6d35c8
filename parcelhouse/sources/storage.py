"""Small file-system helpers over Hadoop's FileSystem API, so that paths on
any Hadoop-compatible store (local, HDFS, object stores) behave alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder counts as written once its commit marker exists."""
    return path_exists(spark, f"{path}/_SUCCESS")


def cluster_for_write(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Bring the rows of each partition value together before a write, so
    that not every task adds a small file to every folder.  Adaptive
    execution sizes the tasks: a busy day or month is split over as many as
    its bytes need."""
    return df.hint("rebalance", *partition_by)


def folder_state(spark: SparkSession, path: str) -> int:
    """A hash of the files below ``path``: names, sizes and change times."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return 0
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return hash(tuple(sorted(found)))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), clustered: bool = False) -> None:
    """Replace a whole table folder with ``df``, whatever the session's mode of
    overwriting partitions is.  ``clustered`` says that each task's rows have
    few partition values already."""
    if partition_by:
        (df if clustered else cluster_for_write(df, partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
