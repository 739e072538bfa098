"""Mix sources of documents to target weights.

Every document gets a hash-random key.  The keys of a source are cut into
ranges, the ranges' word totals are summed up in key order, and the range in
which a source reaches its budget is sorted to find the exact cut.  Only one
total per range and the rows of one range per source are ever sorted, so the
documents themselves stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.common import saved, word_count
from textloom.sources.lines import read_table

#: Documents per key range: what one task sorts to find a source's cut.
RANGE_ROWS = 1000


def source_targets(sources: DataFrame, weights: list[float], share: float, max_epochs: int) -> DataFrame:
    """Add ``target``, the words each source gives to the mix.

    ``sources`` has one row per source with its ``words``.  Weights go to the
    sources in code-point order, null last, and repeat.  The targets share
    ``share`` times all words by weight; none exceeds ``max_epochs`` times
    its source, and what that leaves over is shared by weight again.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sources.withColumn("number", F.row_number().over(by_name).cast("long"))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("number") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("words") * F.lit(float(max_epochs))))
    # Sources fill up in the order of most / weight.  Supposing that those before a row are full, the rest share
    # what is left; the true level is the largest of these, as any other guess gives too little.
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("words").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .drop("weight", "most", "level"))


def mix_sources(docs: DataFrame, weights: list[float] = (5.0, 2.0, 1.0), share: float = 1.5, max_epochs: int = 2,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Say how many words of each document the mix takes.

    Adds ``size`` (words of the text; 0 for null), ``source_size``,
    ``target`` (of the document's source, see ``source_targets``) and
    ``taken``: whole passes over a source first, then documents in the order
    of their random keys up to the exact budget, the last one in part.  A
    column that already has one of these names is replaced.  Runs agree,
    because keys depend on ids only.  Null is a source of its own.  Rows of a
    source with the same id share a key; where the cut falls on them, each
    gives an equal part.  An empty table gives an empty result.
    """
    key = F.xxhash64(F.col(id_col), F.lit("mix"))
    sized = saved(docs.select(F.col(source_col).alias("source"), key.alias("key"),
                              word_count(F.col(text_col)).alias("words")), "mix-sizes")
    sources = saved(source_targets(sized.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("rows")),
                                   list(weights), share, max_epochs)
                    .withColumn("passes", F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0))
                    .withColumn("rest", F.floor("target") - F.col("passes") * F.col("words"))
                    .withColumn("ranges", F.ceil(F.col("rows") / RANGE_ROWS)), "mix-sources")

    # A key's place in the order of unsigned 53-bit numbers, so that equal ranges hold about as many rows.
    place = F.shiftrightunsigned("key", 11)
    ranged = (sized.join(sources.select("source", "number", "rest", "ranges"), sized.source.eqNullSafe(sources.source))
              .select("number", "rest", "key", "words", place.alias("place"),
                      F.floor(place / F.lit(math.pow(2, 53)) * F.col("ranges")).alias("range")))
    in_order = Window.partitionBy("number").orderBy("range")
    cut_ranges = saved(ranged.groupBy("number", "range").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
                       .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
                       .where("before <= rest and rest < before + words")
                       .select("number", "range", "before"), "mix-ranges")
    in_range = Window.partitionBy("number").orderBy("place", "key")
    cuts = (ranged.join(cut_ranges, ["number", "range"])
            .groupBy("number", "rest", "before", "place", "key").agg(F.sum("words").alias("words"))
            .withColumn("before", F.col("before") + F.sum("words").over(in_range) - F.col("words"))
            .where("before <= rest and rest < before + words")
            .select("number", F.col("place").alias("cut_place"), F.col("key").alias("cut_key"),
                    ((F.col("rest") - F.col("before")) / F.col("words")).alias("part")))
    plan = saved(sources.join(cuts, "number", "left")
                 .select(F.col("source").alias("_source"), F.col("words").alias("_source_size"), F.col("target").alias("_target"),
                         F.col("passes").alias("_passes"), F.col("rest").alias("_rest"),
                         F.col("cut_place").alias("_cut_place"), F.col("cut_key").alias("_cut_key"),
                         F.col("part").alias("_part")), "mix-plan")

    mine, size = F.struct(F.shiftrightunsigned(key, 11), key), word_count(F.col(text_col))
    cut = F.struct("_cut_place", "_cut_key")
    again = (F.when(F.col("_cut_key").isNull() | (mine > cut), 0)
             .when(mine < cut, F.col("size")).otherwise(F.round(F.col("_part") * F.col("size"))))
    return (docs.withColumn("size", size).join(plan, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"),
                          "taken": (F.col("_passes") * F.col("size") + again).cast("long")})
            .drop(*[c for c in plan.columns]))


def mixed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document: ``(doc_id, size, source_size, target, taken)``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
