"""Results of micro-batches as partitioned tables.

Each batch writes its rows to a folder of its own, ``batch=<id>``, which
appears whole or not at all.  After a crash Spark runs a batch again; what
the batch had already written then stays as it is, so nothing is counted
twice.  The table is an ordinary Parquet table partitioned by ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from textloom.sinks import path_exists, publish


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Add the rows of a batch to a table, unless they are there."""
    folder = f"{table}/batch={batch}"
    if not path_exists(rows.sparkSession, folder):
        publish(rows.sparkSession, folder, rows.write.parquet)


def read_batches(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of all batches, or of those before one, with a column ``batch``.  A table without batches is empty."""
    whole = StructType(schema.fields).add("batch", LongType())
    if not path_exists(spark, table):
        return spark.createDataFrame([], whole)
    rows = spark.read.schema(whole).parquet(table)
    return rows if before is None else rows.where(F.col("batch") < before)


def latest_by_key(changes: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The most recent version of each key in a table of changed rows.

    ``max_by`` over a struct of the value columns combines map-side, so a
    key changed in every batch still never gathers its versions in one task.
    """
    values = [c for c in changes.columns if c not in keys and c != order]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
