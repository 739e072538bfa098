"""Sinks: text lines, tables and per-file text exports.

Every sink refuses an output folder that already exists and publishes
atomically: Spark writes into a hidden staging folder next to the target,
which is renamed to the target only when the write succeeded.  A failed job
therefore leaves no output folder; the staging folder it made in the same
run is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fs_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Run ``write(staging)`` and move the staging folder to ``path`` on success."""
    fs, target = fs_path(spark, path)
    # With its file system named, tasks that write by other means than Spark's reach the same place.
    target = fs.makeQualified(target)
    if fs.exists(target):
        raise FileExistsError(f"output folder already exists: {path}")
    # Spark's readers skip names with "_", but not if they hold a "=" as partitions do.
    staging = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_staging-{uuid.uuid4().hex}")
    try:
        write(staging.toString())
        if not fs.rename(staging, target):
            raise FileExistsError(f"could not move the result to {path}")
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)
        raise


def tab_line(*cols) -> Column:
    """Fields rendered as strings and joined by tabs."""
    return F.concat_ws("\t", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def write_lines(df: DataFrame, path: str, *cols, order_by: list | None = None) -> None:
    """Write one text line per row: the given columns joined by tabs.

    With ``order_by`` the rows are range-partitioned and sorted first, so
    the part files hold the lines in order.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order_by) if order_by else df
    out = ordered.select(tab_line(*cols).alias("value"))
    publish(spark, path, lambda staging: out.write.text(staging))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table."""
    spark = df.sparkSession

    def write(staging: str) -> None:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)

    publish(spark, path, write)
