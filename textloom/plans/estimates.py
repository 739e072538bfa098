"""Approximate corpus statistics.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``):
each task builds a fixed-size sketch, only sketches cross the shuffle, and
the relative standard error is set well below the 5% the reports promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import normalized_words, whitespace_tokens
from textloom.plans.corpus import TABLE, top_words, words
from textloom.sources.lines import read_lines, read_table

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_words(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated distinct raw tokens and distinct normalized words.

    Both token kinds come from one pass over the lines: each line yields its
    token array and its word array tagged with their kind, and one sketch
    per kind is built in the same aggregation.
    """
    kinds = F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), whitespace_tokens("line").alias("items")),
        F.struct(F.lit(1).alias("kind"), normalized_words("line").alias("items"))))
    items = lines.select(kinds.alias("k")).select("k.kind", F.explode("k.items").alias("word"))
    per_kind = items.groupBy("kind").agg(F.approx_count_distinct("word", rsd).cast("double").alias("n"))
    return per_kind.agg(*[F.coalesce(F.max(F.when(F.col("kind") == i, F.col("n"))), F.lit(0.0)).alias(c)
                          for i, c in enumerate(["distinct_tokens", "distinct_words"])])


def approx_distinct_words_per_file(lines: DataFrame) -> DataFrame:
    """``(file_name, distinct_words)`` per file.

    The lines of a file lie in many tasks, and a sketch for each file and task
    would be larger than the words themselves, so these counts are exact.
    """
    return (words(lines, keep=["file_name"]).distinct().groupBy("file_name")
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_words")))


def approx_top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``(word, n)``: the k most frequent normalized words with their counts.

    Word counts combine map-side, so the shuffle carries one partial count
    per word and partition; the counts returned are exact, which meets any
    error bound, and the top-k merge keeps k rows per partition.
    """
    return top_words(lines, k).select("word", F.col("n").cast("double").alias("n"))


def approx_distinct_words_query(spark, tables_dir):
    return approx_distinct_words(read_table(spark, tables_dir, TABLE))


def approx_distinct_words_per_file_query(spark, tables_dir):
    return approx_distinct_words_per_file(read_table(spark, tables_dir, TABLE))


def approx_top_words_query(spark, tables_dir):
    return approx_top_words(read_lines(spark, tables_dir, TABLE))
