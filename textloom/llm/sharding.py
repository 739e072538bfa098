"""Put documents into shards in random order.

The shuffle takes two passes over data that no machine could hold.  The first
scatters the records over buckets by seeded hashes, the second
shuffles one bucket at a time in memory (Fisher-Yates) and writes it.  The
buckets one after the other are a random order of everything, which is cut
into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.common import saved
from textloom.sinks import publish
from textloom.sources.lines import read_table

#: Text in a bucket.  A task needs about six times as much memory.
BUCKET_BYTES = 32 << 20


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffled_buckets(docs: DataFrame, seed: int, bucket_bytes: int, text_col: str) -> DataFrame:
    """``(bucket, place, record)``: all records, those of each bucket in random order, written to the shared folder."""
    total = docs.agg(F.sum(text_size(F.col(text_col)))).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    # A hash of the row's place, not of what is in it, scatters equal rows as well.
    draw = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (docs.select(F.struct("*").alias("record"), draw.alias("draw"))
                 .withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "draw"))
    shuffled = scattered.groupBy("bucket").agg(F.collect_list("record").alias("records")).select(
        "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    return saved(shuffled, "shuffled-buckets")


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 1, bucket_bytes: int = BUCKET_BYTES, text_col: str = "text") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, a document's place in its shard (from 0, without gaps).

    Every order of the documents is about as likely, and shards differ by one
    document at most.  ``docs`` has to be a stored table, whose rows come in
    the same order again when a lost task is repeated.  Runs over it agree
    for the same ``seed``, bucket size and file splits.  Nulls, repeated rows and empty texts are
    rows like any others; a text larger than a bucket makes its bucket larger.  Columns
    named ``shard`` or ``slot`` are replaced.  An empty table gives an empty result.
    """
    shuffled = shuffled_buckets(docs, seed, bucket_bytes, text_col)
    in_order = Window.orderBy("bucket")
    # One row for each bucket, so these sums and the broadcast stay small.
    starts = (shuffled.groupBy("bucket").count()
              .select("bucket", (F.sum("count").over(in_order) - F.col("count")).alias("start"), F.sum("count").over(Window.partitionBy()).alias("total")))
    place = F.col("start") + F.col("place")
    number = F.expr(f"((start + place + 1) * {shards}L - 1) div total")
    return (shuffled.join(F.broadcast(starts), "bucket").withColumns({"_shard": number, "_at": place})
            .select("record.*", F.col("_shard").cast("int").alias("_shard"), (F.col("_at") - F.expr(f"(_shard * total) div {shards}L")).alias("_slot"))
            .drop("shard", "slot").withColumnsRenamed({"_shard": "shard", "_slot": "slot"}))


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 1) -> None:
    """Write shuffled documents to a new folder with one folder of Parquet files for each shard, in order of ``slot``."""
    placed = shard_documents(docs, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    publish(docs.sparkSession, path, lambda staging: placed.write.partitionBy("shard").parquet(staging))


def sharded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text as it arrived there."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
