"""Incremental raw word counts kept current across repeated batch runs.

Each run reads the lines it has not processed before, counts their tokens
and merges the counts into the stored table.  It writes one folder,
``run=<number>``, with the whole merged table (``counts``), the keys of the
lines it took in (``lines``) and the files these came from (``files``).  The folder appears
whole or not at all, so a line delivered again, or a run repeated after a
failure, never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from textloom.plans.corpus import word_count
from textloom.sinks import fs_path, publish
from textloom.sources.lines import LINE_KEY, distinct_lines

COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
FILE_SCHEMA = StructType([StructField("path", StringType())])
KEY_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType())])


def last_run(spark: SparkSession, store_root: str) -> int | None:
    """Number of the latest run, if there was one."""
    fs, folder = fs_path(spark, store_root)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name[4:]) for name in names if name.startswith("run=")), default=None)


def _taken_in(spark: SparkSession, store_root: str, part: str, schema: StructType) -> DataFrame:
    """What all runs have recorded of one kind."""
    if last_run(spark, store_root) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store_root}/run=*/{part}")


def stored_word_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored ``(word, n)`` table after the latest run."""
    run = last_run(spark, store_root)
    if run is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{store_root}/run={run}/counts")


def update_from_table(spark: SparkSession, path: str, store_root: str) -> None:
    """Merge the token counts of a Parquet line table's new files into the store.  Files never change once written."""
    lines = spark.read.parquet(path).withColumn("path", F.col("_metadata.file_path"))
    new = lines.join(_taken_in(spark, store_root, "files", FILE_SCHEMA), "path", "left_anti")
    if not new.isEmpty():
        update_word_counts(new, store_root)


def update_word_counts(lines: DataFrame, store_root: str) -> int:
    """Merge the token counts of not-yet-processed lines into the store.

    Returns the number of the run.  The merge is a full outer join of the
    stored counts with the new ones on ``word``.  Where ``lines`` has a column
    ``path``, the files in it are recorded as taken in.
    """
    spark = lines.sparkSession
    last = last_run(spark, store_root)
    run = 0 if last is None else last + 1
    fresh = distinct_lines(lines).join(_taken_in(spark, store_root, "lines", KEY_SCHEMA), LINE_KEY, "left_anti")
    delta = word_count(fresh).withColumnRenamed("n", "added")
    merged = (stored_word_counts(spark, store_root).join(delta, "word", "full_outer")
              .select("word", (F.coalesce("n", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("n")))
    files = lines.select("path").distinct() if "path" in lines.columns else spark.createDataFrame([], FILE_SCHEMA)

    def write(folder: str) -> None:
        merged.write.parquet(f"{folder}/counts")
        fresh.select(*LINE_KEY).write.parquet(f"{folder}/lines")
        files.write.parquet(f"{folder}/files")

    publish(spark, f"{store_root}/run={run}", write)
    return run
