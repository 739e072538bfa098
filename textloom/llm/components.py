"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links are rewired in turns: a node's larger neighbours to its smallest
    one, then its smaller ones likewise, until every node hangs on the
    smallest of its component.  No step lists the neighbours of a node in one
    row, and the number of links never grows.  Rows with a null are ignored.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        links = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest).where("a <> b").distinct(), "links")
        # Order does not matter to these sums, so they change exactly when the links do.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = now
