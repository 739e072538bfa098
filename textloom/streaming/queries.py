"""The streaming and incremental jobs applied to a folder of tables.

Each job reads its table as a stream, up to what is there now, and returns
the state it reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.session import scratch_path
from textloom.sources.lines import table_path
from textloom.streaming import jobs
from textloom.streaming.incremental import stored_word_counts, update_from_table


def table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A line table as a stream.  A stream reads folders and patterns but no single file, so its name is given as a pattern."""
    return jobs.line_stream(spark, table_path(tables_dir, f"{table[:-1]}[{table[-1]}]"))


def _changelog(spark, tables_dir, table, build, schema, keys):
    root = scratch_path(spark, f"stream-{table}")
    updates = build(table_stream(spark, tables_dir, table))
    jobs.start_changelog(updates, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return jobs.read_current(spark, f"{root}/store", schema, keys)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw token counts of the corpus."""
    return _changelog(spark, tables_dir, "corpus_lines", jobs.running_word_counts, jobs.WORD_COUNT_SCHEMA, ["word"])


def streaming_trees_per_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running record counts per species."""
    return _changelog(spark, tables_dir, "census_lines", jobs.running_species_counts, jobs.SPECIES_COUNT_SCHEMA, ["species"])


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running normalized word counts per load day."""
    return _changelog(spark, tables_dir, "corpus_lines", jobs.running_daily_word_counts, jobs.DAILY_COUNT_SCHEMA, ["day", "word"])


def streaming_join_tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise tagged join of records as they arrive."""
    root = scratch_path(spark, "stream-tagged")
    jobs.start_tagged_join(table_stream(spark, tables_dir, "tagged_lines"), f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return jobs.read_tagged_join(spark, f"{root}/store")


def streaming_describe_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value lines with their byte offsets as they arrive."""
    root = scratch_path(spark, "stream-kv")
    jobs.start_key_value_descriptions(table_stream(spark, tables_dir, "kv_lines"), f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return jobs.read_key_value_descriptions(spark, f"{root}/store")


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw token counts after taking in the corpus's files."""
    store = scratch_path(spark, "incremental-word-count")
    update_from_table(spark, table_path(tables_dir, "corpus_lines"), store)
    return stored_word_counts(spark, store)
