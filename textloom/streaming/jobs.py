"""Structured Streaming versions of the line-table jobs.

Lines arrive as Parquet files dropped into a folder (any streaming source
with the line-table schema works).  A line may be delivered again, even
much later, and blocks of a file may arrive days late, so:

* copies are removed with streaming de-duplication on
  ``(file_name, line_no)``; without a watermark the seen keys stay in the
  state store (use the RocksDB provider for large state), which is what
  "a re-delivered line counts once, however late" requires;
* aggregations run without a watermark and in update mode: every
  micro-batch writes the groups it changed to a table partitioned by batch,
  and the current table is the latest version of each key;
* the tagged join and the offset-keyed key/value reformatting need all
  earlier records, so they run per micro-batch against the records that
  earlier batches wrote to such a table (``foreachBatch``).

All queries resume from their checkpoint after a stop or a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from textloom.functions.records import field, split_fields
from textloom.operators.joins import tagged_pairs_with_new
from textloom.operators.offsets import with_byte_offsets
from textloom.plans.corpus import tokens, words
from textloom.plans.keyvalue import key_values
from textloom.plans.registry import format_pairs, parse_tagged_records
from textloom.sources.lines import LINE_KEY
from textloom.streaming.batches import latest_by_key, read_batches, write_batch

LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("loaded_at", TimestampType()),
])


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line-table Parquet files that land in ``folder``, oldest first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _once(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(LINE_KEY)


def running_word_counts(stream: DataFrame) -> DataFrame:
    """Streaming ``(word, n)`` over raw whitespace tokens."""
    return tokens(_once(stream)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_species_counts(stream: DataFrame, sep: str = ";") -> DataFrame:
    """Streaming ``(species, n)``: census records per exact field-2 text."""
    rec = _once(stream).withColumn("fields", split_fields("line", sep))
    return (rec.where(F.size("fields") >= 3).select(field("fields", 2).alias("species"))
            .groupBy("species").agg(F.count(F.lit(1)).alias("n")))


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def running_daily_word_counts(stream: DataFrame) -> DataFrame:
    """Streaming ``(day, word, n)`` of normalized words per UTC load day.

    Late rows update the day of their own ``loaded_at``; no watermark closes
    a day, so nothing is dropped for lateness.  Rows without a load time are
    left out.
    """
    timed = _once(stream).where(F.col("loaded_at").isNotNull())
    return (words(timed, keep=["loaded_at"]).select(utc_day("loaded_at").alias("day"), "word")
            .groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))


def _start(writer, spark: SparkSession, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its number of state partitions.

    A streaming query fixes its shuffle partitions when it first starts and
    keeps them in its checkpoint, so the session setting is changed only
    while the query starts and restored afterwards.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_changelog(updates: DataFrame, store_root: str, checkpoint: str, available_now: bool = True,
                    query_name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write the groups that each micro-batch changed to the table ``changes`` under ``store_root``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{store_root}/changes", batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, updates.sparkSession, available_now, state_partitions)


def read_current(spark: SparkSession, store_root: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current table of an aggregation: the latest version of each key."""
    return latest_by_key(read_batches(spark, f"{store_root}/changes", schema), keys).select(*schema.fieldNames())


WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType(), False)])
SPECIES_COUNT_SCHEMA = StructType([StructField("species", StringType()), StructField("n", LongType(), False)])
DAILY_COUNT_SCHEMA = StructType([StructField("day", DateType()), StructField("word", StringType()),
                                 StructField("n", LongType(), False)])

RECORD_SCHEMA = StructType([StructField(c, t) for c, t in [
    ("file_name", StringType()), ("line_no", LongType()), ("tag", StringType()), ("key", StringType()),
    ("value", StringType())]])
PAIR_SCHEMA = StructType([StructField("key", StringType()), StructField("left", StringType()),
                          StructField("right", StringType())])
KV_LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                             StructField("line", StringType())])
DESCRIBED_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                               StructField("offset", LongType()), StructField("text", StringType())])


def _new_rows(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of the batch whose line was not seen in an earlier batch or earlier in this one.

    Copies of a line agree in every column, so ``distinct`` (a hash
    aggregate) removes repeats within the batch.
    """
    return batch.distinct().join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")


def _matching(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Stored rows whose ``column`` value occurs in the batch.

    A semi-join against the batch's distinct values: a micro-batch is small
    next to the store, so Spark's size check broadcasts the values and the
    store is filtered where it is scanned, never shuffled; a batch too large
    to broadcast is joined by shuffling both sides.
    """
    values = batch.select(column).where(F.col(column).isNotNull()).distinct()
    return stored.join(values, column, "left_semi")


def start_tagged_join(stream: DataFrame, store_root: str, checkpoint: str, sep: str = ";",
                      available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Pairwise tagged join over a line stream; each pair is appended once.

    A micro-batch joins its new records with each other and with the
    records of the same keys stored by earlier batches, then stores its pairs
    and its new records.  Both follow from the batch and earlier ones alone,
    so a batch that is run again completes what it had begun.  Re-delivered lines are
    ignored: they are checked against stored lines of the same files only.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        old = read_batches(spark, f"{store_root}/records", RECORD_SCHEMA, before=batch_id).drop("batch")
        lines = batch.select("file_name", "line_no", "line")
        new_lines = _new_rows(lines, _matching(old, lines, "file_name"))
        new = parse_tagged_records(new_lines, sep)
        partners = _matching(old, new, "key")
        pairs = tagged_pairs_with_new(new, partners, LINE_KEY)
        write_batch(format_pairs(pairs), f"{store_root}/pairs", batch_id)
        write_batch(new, f"{store_root}/records", batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, spark, available_now, state_partitions)


def read_tagged_join(spark: SparkSession, store_root: str) -> DataFrame:
    """All pairs emitted so far: ``(key, left, right)``."""
    return read_batches(spark, f"{store_root}/pairs", PAIR_SCHEMA).select("key", "left", "right")


def start_key_value_descriptions(stream: DataFrame, store_root: str, checkpoint: str, sep: str = ";",
                                 available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Reformat key/value lines with their byte offsets as lines arrive.

    An offset depends on every earlier line of the file, and blocks of a
    file may arrive late, so each micro-batch recomputes the offsets of the
    files it touched (from all their stored lines) and emits their lines
    again; the current table keeps the latest version of each line.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        old = read_batches(spark, f"{store_root}/lines", KV_LINE_SCHEMA, before=batch_id).drop("batch")
        arrived = batch.select("file_name", "line_no", "line")
        same_files = _matching(old, arrived, "file_name")
        new = _new_rows(arrived, same_files)
        lines = same_files.join(new.select("file_name").distinct(), "file_name", "left_semi").unionByName(new)
        located = key_values(with_byte_offsets(lines), sep)
        described = located.select("file_name", "line_no", "offset",
                                   F.format_string("key:%s and value: %s", "key", "value").alias("text"))
        write_batch(described, f"{store_root}/changes", batch_id)
        write_batch(new, f"{store_root}/lines", batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, spark, available_now, state_partitions)


def read_key_value_descriptions(spark: SparkSession, store_root: str) -> DataFrame:
    """Current ``(file_name, offset, text)`` of every key/value line seen so far."""
    current = latest_by_key(read_batches(spark, f"{store_root}/changes", DESCRIBED_SCHEMA),
                            ["file_name", "line_no"])
    return current.select("file_name", "offset", "text")


# Final answer of the daily counts once every row has arrived, in DuckDB SQL.
DAILY_WORD_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line, loaded_at FROM corpus_lines WHERE loaded_at IS NOT NULL),
w AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day,
             unnest(regexp_extract_all(lower(line), '[a-z]+')) AS word FROM lines)
SELECT day, word, count(*) AS n FROM w GROUP BY day, word
"""
