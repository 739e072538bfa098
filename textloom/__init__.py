"""textloom: batch and streaming text analytics on Spark.

The library turns raw line tables (one row per line of a text file) and
document tables into word counts, anagram groups, per-category counts and
means, pairwise joins of tagged relations and byte-offset keyed records.
Every job is a composition of built-in Spark DataFrame operators, so the
optimizer plans, partitions and spills the work.
"""

__version__ = "0.1.0"
