"""Find benchmark items inside training documents.

Items are grouped by size.  Those of fewer than five words are one shingle.  The more five-word shingles an item has, the more
of its smallest hashes (its MinHash sketch) are kept: one more than may be
missing from a document that still contains enough of it, so every such
document shares a hash with the sketch.  Shingles of all documents are looked
up in the sketches, and the pairs found are measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.common import let, matches, saved, windows
from textloom.sources.lines import read_table

SHINGLE_WORDS = 5
#: Items of fewer words occur in texts that have nothing to do with them.
FEWEST_WORDS = 3
WORD = r"[\p{L}\p{M}\p{N}]+"
#: Thai to Burmese, Khmer, Japanese and Chinese put no spaces between words; each of their letters counts as one.
UNSPACED = r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def words_of(text: Column) -> Column:
    """Lower-cased words in order; a null text has none."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, rf"({UNSPACED}\p{{M}}*)", " $1 ")).otherwise(text)
    return matches(F.lower(spaced), WORD)


def shingles(text: Column, sizes: list[int]) -> Column:
    """Distinct hashes of all runs of so many words; case and punctuation do not count."""
    return let(words_of(text), lambda words: F.array_distinct(F.concat(*[windows(words, size) for size in sizes])))


def item_shingles(text: Column) -> Column:
    """Distinct hashes of an item's runs of five words, or of the whole item if it has fewer."""
    def own(words: Column) -> Column:
        whole = F.when(F.size(words) >= FEWEST_WORDS, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) < SHINGLE_WORDS, whole).otherwise(F.array_distinct(windows(words, SHINGLE_WORDS)))

    return let(words_of(text), own)


def item_sketches(items: DataFrame, least: float, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, size_class, n_shingles, shingles, sketch)`` and ``n_words`` (up to five) for each different item of three words or more."""
    sized = (items.select(F.col(id_col).alias("item_id"), item_shingles(F.col(text_col)).alias("shingles"),
                          F.least(F.size(words_of(F.col(text_col))), F.lit(SHINGLE_WORDS)).alias("n_words")).distinct()
             .withColumn("n_shingles", F.size("shingles")).where("n_shingles > 0")
             .withColumn("size_class", F.ceil(F.log2("n_shingles")).cast("int")))
    largest = F.least(F.pow(F.lit(2), F.col("size_class")).cast("int"), 2 * F.col("n_shingles"))
    missing = F.floor(largest * F.lit(1 - least) + 1e-9).cast("int")
    return sized.withColumn("sketch", F.slice(F.sort_array("shingles"), 1, missing + 1))


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, containment)``: documents that hold at least ``least`` of an item's shingles.

    Null texts and items under three words match nothing.  Rows with equal ids
    are versions of one document or item; a pair reports the best of them.
    Rows with a null id match like any others and are reported under null.
    """
    known = saved(item_sketches(items, least, item_id_col, item_text_col), "items")
    sketches = saved(known.select("item_id", F.explode("sketch").alias("shingle")).distinct(), "item-sketches")
    sizes = [row.n_words for row in known.select("n_words").distinct().orderBy("n_words").collect()] or [SHINGLE_WORDS]  # three at most
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hits = texts.select("doc_id", F.explode(shingles(F.col("text"), sizes)).alias("shingle")).join(sketches, "shingle")
    pairs = saved(hits.select("doc_id", "item_id").distinct(), "item-candidates")
    looked_up = pairs.select(F.col("doc_id").alias("_id")).distinct()
    held = (texts.join(looked_up, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .select(F.col("doc_id").alias("_id"), shingles(F.col("text"), sizes).alias("held")))
    wanted = pairs.join(known.withColumnRenamed("item_id", "_item"), F.col("item_id").eqNullSafe(F.col("_item")))
    share = F.size(F.array_intersect("held", "shingles")) / F.col("n_shingles")
    found = held.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("containment", share)
    return (found.where(F.col("containment") >= least).groupBy("doc_id", "item_id")
            .agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold no benchmark item.  Documents without an id stay only if none of these holds one."""
    found = saved(find_items(docs, items, least, id_col, text_col).select(F.col("doc_id").alias("_id")).distinct(), "contaminated")
    return docs.join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left_anti")


def contaminated_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of the ``benchmark`` table: ``(doc_id, item_id, containment)``."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return find_items(docs.select("doc_id", "text"), items.select("item_id", "text"))
