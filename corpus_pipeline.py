"""Turn raw documents into a training mix.

Low-quality documents go, one document of each group of near duplicates
stays, documents that hold benchmark items go, credentials are blanked out,
and the sources are mixed by weight.  Each step works on what the one before
it kept, written to the shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.common import saved
from textloom.llm.decontamination import drop_contaminated
from textloom.llm.mixing import mix_sources
from textloom.llm.quality_classifier import score_quality
from textloom.llm.secret_scan import redact_secrets, starter_detector
from textloom.llm.simhash import drop_near_duplicates
from textloom.sources.lines import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are judged as empty ones.  Repeated rows stay or go together.
    """
    return score_quality(docs).where(F.col("quality") >= 0.5).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    Null, empty and blank texts are one group.  Of rows that repeat an id, every different text counts by itself.
    """
    return drop_near_duplicates(docs).select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark.

    Null and empty texts hold none, and null and empty items are in no document.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts.  Every row stays, null texts as they are."""
    return redact_secrets(docs, starter_detector(docs), path_col="source").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with ``taken``, the words it takes of each (up to twice its size).

    Documents without words add none and go.  A null source is one of its own.
    """
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("secret scans", blank_secrets),
    ("mixing sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; an empty table gives an empty mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
