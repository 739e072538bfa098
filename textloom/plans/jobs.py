"""Path-to-path jobs: read a line source, compute, write text lines or tables.

Each job reads either a line table in Parquet (``file_name, line_no, line``
and optionally ``loaded_at``; copies of a line are collapsed) or a folder of
plain text files, and writes to an output folder that must not exist yet.
Text outputs hold one line per row with tab-separated fields, sorted by the
first column; tables are Parquet.  Outputs appear atomically, so a failed
job (for example a strict job meeting an invalid record) leaves nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.functions.text import format_set
from textloom.plans import census, corpus, keyvalue, reading, registry
from textloom.plans.export import export_text_files
from textloom.sinks import path_exists, write_lines, write_table
from textloom.sources.lines import distinct_lines, scan_line_table


def load_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Distinct lines from a Parquet line table or from plain text files."""
    if fmt == "text":
        return scan_line_table(spark, path)
    table = spark.read.parquet(path)
    columns = ["line"] + (["loaded_at"] if "loaded_at" in table.columns else [])
    return distinct_lines(table, columns)


def word_count(spark, src, out, fmt="parquet"):
    """Lines 'word<TAB>n' in ascending byte order of word."""
    write_lines(corpus.word_count(load_lines(spark, src, fmt)), out, "word", "n", order_by=["word"])


def word_count_normalized(spark, src, out, fmt="parquet"):
    """Lines 'n<TAB>word'."""
    write_lines(corpus.word_count_normalized(load_lines(spark, src, fmt)), out, "n", "word", order_by=["word"])


def anagram_sets(spark, src, out, fmt="parquet"):
    """Lines 'key<TAB>{w1, w2}'."""
    sets = corpus.anagram_sets(load_lines(spark, src, fmt))
    write_lines(sets, out, "key", format_set("members"), order_by=["key"])


def anagram_word_counts(spark, src, out, fmt="parquet"):
    """Lines 'key<TAB>word<TAB>n': anagrams stand together, with the occurrences of each word."""
    counts = corpus.anagram_word_counts(load_lines(spark, src, fmt))
    write_lines(counts, out, "key", "word", "n", order_by=["key", "word"])


def trees_per_species(spark, src, out, fmt="parquet", sep=";"):
    """Lines 'species<TAB>n'."""
    write_lines(census.trees_per_species(load_lines(spark, src, fmt), sep), out, "species", "n",
                order_by=["species"])


def mean_height_per_species(spark, src, out, fmt="parquet", sep=";"):
    """Lines 'species<TAB>mean', skipping invalid heights."""
    write_lines(census.mean_height_per_species(load_lines(spark, src, fmt), sep), out, "species", "mean",
                order_by=["species"])


def mean_height_per_species_strict(spark, src, out, fmt="parquet", sep=";"):
    """Lines 'species<TAB>mean'; an invalid height fails the job and writes nothing."""
    means = census.mean_height_per_species_strict(load_lines(spark, src, fmt), sep)
    write_lines(means, out, "species", "mean", order_by=["species"])


def join_tagged_records(spark, src, out, fmt="parquet", sep=";"):
    """Lines 'key<TAB>left<TAB>right'."""
    pairs = registry.join_tagged_records(load_lines(spark, src, fmt), sep)
    write_lines(pairs, out, "key", "left", "right", order_by=["key", "left", "right"])


def join_tagged_records_strict(spark, src, out, fmt="parquet", sep=";"):
    """Lines 'key<TAB>left<TAB>right'; a short record fails the job and writes nothing."""
    pairs = registry.join_tagged_records_strict(load_lines(spark, src, fmt), sep)
    write_lines(pairs, out, "key", "left", "right", order_by=["key", "left", "right"])


def describe_key_values(spark, src, out, fmt="parquet", sep=";"):
    """Lines 'offset<TAB>text'."""
    described = keyvalue.describe_key_values(load_lines(spark, src, fmt), sep)
    write_lines(described, out, "offset", "text", order_by=["file_name", "offset"])


def corpus_tokens(spark, src, out, fmt="parquet"):
    """Token index table ``(file_name, line_no, position, token)``."""
    write_table(corpus.corpus_tokens(load_lines(spark, src, fmt)), out)


def key_value_table(spark, src, out, fmt="parquet", sep=";"):
    """Table ``(file_name, offset, key, value)``."""
    write_table(keyvalue.key_value_table(load_lines(spark, src, fmt), sep), out)


def district_tree_report(spark, src, out, fmt="parquet", sep=";"):
    """Table with a row per district: trees, species, the commonest one and heights."""
    write_table(census.district_tree_report(load_lines(spark, src, fmt), sep), out)


def file_keywords(spark, src, out, fmt="parquet"):
    """Table ``(file_name, rank, word, n, files, score)``."""
    write_table(corpus.file_keywords(load_lines(spark, src, fmt)), out)


def word_collocations(spark, src, out, fmt="parquet"):
    """Table ``(first, second, n, lift)``."""
    write_table(corpus.word_collocations(load_lines(spark, src, fmt)), out)


def keyword_concordance(spark, src, out, fmt="parquet"):
    """Table ``(file_name, line_no, position, word, before, after)``."""
    write_table(reading.keyword_concordance(load_lines(spark, src, fmt)), out)


def possible_misprints(spark, src, out, fmt="parquet"):
    """Table of lines with a likely misprint and its suggested correction."""
    write_table(reading.possible_misprints(load_lines(spark, src, fmt)), out)


def planting_survival(spark, src, out, fmt="parquet", sep=";"):
    """Table ``(species, decade, trees, lost, survival)``."""
    write_table(census.planting_survival(load_lines(spark, src, fmt), sep), out)


def suspect_tree_heights(spark, src, out, fmt="parquet", sep=";"):
    """Table of trees with an unlikely height and the usual range of their species."""
    write_table(census.suspect_tree_heights(load_lines(spark, src, fmt), sep), out)


def owner_portfolios(spark, src, out, fmt="parquet", sep=";"):
    """Table with a row per owner: keys held and what is recorded under them."""
    write_table(registry.owner_portfolios(load_lines(spark, src, fmt), sep), out)


def metadata_records(spark, src, out, fmt="parquet", sep=";"):
    """Catalogue table with a row per file and a column per known key."""
    write_table(keyvalue.metadata_records(load_lines(spark, src, fmt), sep=sep), out)


def write_both(clean, out, rejects, rejects_out):
    """Write two tables, or neither where one of the folders exists."""
    for path in (out, rejects_out):
        if path_exists(clean.sparkSession, path):
            raise FileExistsError(f"output folder already exists: {path}")
    write_table(clean, out)
    write_table(rejects, rejects_out)


def parse_census_records(spark, src, out, rejects_out, fmt="parquet", sep=";"):
    """Clean census records to ``out`` and quarantined lines to ``rejects_out``."""
    lines = load_lines(spark, src, fmt)
    write_both(census.parse_census_records(lines, sep), out, census.census_rejects(lines, sep), rejects_out)


def parse_tagged_records(spark, src, out, rejects_out, fmt="parquet", sep=";"):
    """Tagged records to ``out`` and short lines to ``rejects_out``."""
    lines = load_lines(spark, src, fmt)
    write_both(registry.parse_tagged_records(lines, sep), out, registry.tagged_rejects(lines, sep), rejects_out)


def export_files(spark, src, out, stats_out, fmt="parquet"):
    """One text file per ``file_name`` under ``out``; per-file sizes to ``stats_out``."""
    export_text_files(load_lines(spark, src, fmt), out, stats_out)


JOBS = {
    "word_count": word_count,
    "word_count_normalized": word_count_normalized,
    "anagram_sets": anagram_sets,
    "anagram_word_counts": anagram_word_counts,
    "trees_per_species": trees_per_species,
    "mean_height_per_species": mean_height_per_species,
    "mean_height_per_species_strict": mean_height_per_species_strict,
    "join_tagged_records": join_tagged_records,
    "join_tagged_records_strict": join_tagged_records_strict,
    "describe_key_values": describe_key_values,
    "corpus_tokens": corpus_tokens,
    "key_value_table": key_value_table,
    "district_tree_report": district_tree_report,
    "file_keywords": file_keywords,
    "word_collocations": word_collocations,
    "keyword_concordance": keyword_concordance,
    "possible_misprints": possible_misprints,
    "planting_survival": planting_survival,
    "suspect_tree_heights": suspect_tree_heights,
    "owner_portfolios": owner_portfolios,
    "metadata_records": metadata_records,
    "parse_census_records": parse_census_records,
    "parse_tagged_records": parse_tagged_records,
    "export_text_files": export_files,
}
