"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into two segments of 32 bits.  Two fingerprints that
differ in up to three bits differ in one bit at most in one of the segments.
So every segment is looked up in a table of all segments, as it is and with
each bit changed, and what is found there is compared in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.common import saved
from textloom.llm.components import connected_components
from textloom.sources.lines import read_table

#: Fingerprints with a segment in common that are compared with each other.
CROWD = 30
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words of a lower-cased text, repeats included."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-size].tolist()]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:].tolist())]
                    or [digest(joined, 42)], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of the hashes."""
    if not len(hashes):
        return 0
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 255):  # a byte counts up to 255
        part = hashes[start:start + 255]
        for shift in range(8):
            ones[:, shift] += ((part >> np.uint64(shift)) & _LOW_BITS).sum(dtype=np.uint64).reshape(1).view(np.uint8)
    return int(np.packbits(ones.reshape(64) * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a long: A-Z lower-cased, words between white space, hashed in shingles.

    A text of fewer words is one shingle; a null text or one without words has fingerprint 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = [majority_bits(shingle_hashes((text or b"").lower(), shingle_words))
                  for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhash(text)


def changes(value: Column, bits: int) -> Column:
    """All numbers that differ from a 64-bit one in at most ``bits`` bits."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return F.array(*[value.bitwiseXOR(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` (up to three) bits apart.

    ``prints`` has each fingerprint (``print``) once.  Near copies of one text
    share their segments.  Where more than ``CROWD`` fingerprints have the
    same one, comparing all of them would take the square of their number.
    They are looked up by both segments together instead, with few bits
    changed: all that meet there are near enough to hang on one of them.
    """
    if max_bits > 3:
        raise ValueError("at most three bits")

    def segment(number: int) -> Column:
        return F.shiftrightunsigned("print", 32 * number).bitwiseAND(F.lit((1 << 32) - 1))

    def keyed(values) -> DataFrame:
        """One row for each of a fingerprint's values in either segment."""
        both = F.array(*[F.struct(F.lit(number).alias("segment"), values(segment(number)).alias("values")) for number in (0, 1)])
        return prints.select("print", F.explode(both).alias("s")).select("print", "s.segment", F.explode("s.values").alias("value"))

    table = keyed(F.array)
    # Of two segments that differ in one bit, the one without it finds the other.
    asked = keyed(lambda value: F.array_distinct(F.array(value, *[value.bitwiseOR(F.lit(1 << b)) for b in range(32)])))
    crowds = saved(table.groupBy("segment", "value").count().where(F.col("count") > CROWD).drop("count"), "crowded-segments")
    found = (asked.join(table.join(crowds, ["segment", "value"], "left_anti").withColumnRenamed("print", "other"), ["segment", "value"])
             .where((F.col("print") != F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits))
             .select(F.col("print").alias("a"), F.col("other").alias("b")))

    crowded = asked.join(crowds, ["segment", "value"], "left_semi").select("print").distinct()
    near, far = max_bits // 2, max_bits - max_bits // 2
    met = crowded.select("print", F.explode(changes(F.col("print"), far)).alias("entry"))
    is_near = F.bit_count(F.col("print").bitwiseXOR(F.col("entry"))) <= near
    hub = F.min(F.when(is_near, F.col("print"))).over(Window.partitionBy("entry"))
    return found.union(met.withColumn("hub", hub).where(F.col("print") != F.col("hub")).select("print", "hub"))


def _groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each row's id, text hash and fingerprint; and each fingerprint's group, with the smallest id in it."""
    rows = saved(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                             fingerprint(F.col(text_col), shingle_words).alias("print")), "prints")
    distinct = saved(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-prints")
    linked = saved(connected_components(near_fingerprints(distinct.select("print"), max_bits))
                   .join(distinct, F.col("node") == F.col("print")).select("node", "component", "first_id"), "linked-prints")
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = distinct.join(linked.drop("first_id").join(first, "component"), F.col("print") == F.col("node"), "left").select(
        "print", F.coalesce("component", "print").alias("group"), F.when(F.col("node").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"))
    return rows, labels


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable, or null if no row
    of the group has one.  Equal fingerprints are compared once, so large
    groups of copies cost no more than others.  Rows with equal ids but different texts are
    different documents.  An empty table gives an empty result.
    """
    rows, labels = _groups(docs, shingle_words, max_bits, id_col, text_col)
    return rows.join(labels, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id.

    Texts are told apart by id and text, so one that shares its id with
    another text stays if no copy of it does.  Rows without an id
    stay only if no other does; of those with the same id, the text decides.  Equal rows leave one.
    """
    rows, labels = _groups(docs, shingle_words, max_bits, id_col, text_col)
    choice = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    placed = rows.join(labels.select("print", "group"), "print")
    crowds = placed.groupBy("group").agg(F.min(choice).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    several = saved(placed.join(crowds, "group").withColumn("stays", choice == F.col("kept"))
                    .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "stays").count(), "near-duplicates")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    rest = docs.join(several.where("not stays"), same, "left_anti")
    # A row that occurs several times passes this step; all others don't.
    repeated = several.where("stays and count > 1")
    return rest.join(repeated, same, "left_anti").unionByName(
        rest.join(repeated, same, "left_semi").withColumn("_hash", F.xxhash64(text_col)).dropDuplicates([id_col, "_hash"]).drop("_hash"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
