"""Jobs over a documents table: one text per row, identified by ``doc_id``.

Every row counts, including texts that repeat another's; a null text gives
nothing.  The same tokenizers as the corpus jobs apply to whole texts, where
line breaks separate like any other separator.

Functions named ``*_query`` take ``(spark, tables_dir)`` and read the
``documents`` table of that folder.  The ``*_SQL`` constants give the same
answers in DuckDB SQL and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.text import strip_cr
from textloom.plans import corpus
from textloom.sources.lines import read_table, text_to_lines

TABLE = "documents"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").alias("line")).where(F.col("line").isNotNull())


def documents_word_count(docs: DataFrame) -> DataFrame:
    """``(word, n)``: raw whitespace tokens over all texts."""
    return corpus.word_count(_texts(docs))


def documents_word_count_normalized(docs: DataFrame) -> DataFrame:
    """``(n, word)``: normalized words over all texts."""
    return corpus.word_count_normalized(_texts(docs))


def documents_anagram_sets(docs: DataFrame) -> DataFrame:
    """``(key, members)``: distinct raw tokens grouped by anagram key."""
    return corpus.anagram_sets(_texts(docs))


def documents_anagram_word_counts(docs: DataFrame) -> DataFrame:
    """``(key, word, n)``: occurrences of each normalized word with its anagram key."""
    return corpus.anagram_word_counts(_texts(docs))


def documents_anagram_bags(docs: DataFrame) -> DataFrame:
    """``(group, rows)``: every normalized word occurrence of the texts, as
    ``(key, word)`` sorted by word, per anagram key."""
    return corpus.anagram_bags(_texts(docs))


def documents_describe_lines(docs: DataFrame, sep: str = " ") -> DataFrame:
    """``(doc_id, offset, text)`` for each line of each text that holds ``sep``.

    Lines are cut at LF; offsets count UTF-8 bytes before the line within its
    text.  A document is a single row, so its lines are bounded by the row
    size and the running sum runs per document.  Documents are dealt out by id
    before they are cut, so the same shuffle serves the running sum.
    """
    lines = text_to_lines(docs.select("doc_id", "text").repartition("doc_id"), "doc_id")
    w = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    located = lines.withColumn("offset", F.coalesce(F.sum(F.octet_length("line") + 1).over(w), F.lit(0)).cast("long"))
    parts = F.split(strip_cr("line"), sep, 2)
    kv = located.withColumn("_kv", parts).where(F.size("_kv") == 2)
    return kv.select("doc_id", "offset",
                     F.format_string("key:%s and value: %s", F.col("_kv")[0], F.col("_kv")[1]).alias("text"))


def _docs(spark, tables_dir):
    return read_table(spark, tables_dir, TABLE)


def documents_word_count_query(spark, tables_dir):
    return documents_word_count(_docs(spark, tables_dir))


def documents_word_count_normalized_query(spark, tables_dir):
    return documents_word_count_normalized(_docs(spark, tables_dir))


def documents_anagram_sets_query(spark, tables_dir):
    return documents_anagram_sets(_docs(spark, tables_dir))


def documents_anagram_word_counts_query(spark, tables_dir):
    return documents_anagram_word_counts(_docs(spark, tables_dir))


def documents_anagram_bags_query(spark, tables_dir):
    return documents_anagram_bags(_docs(spark, tables_dir))


def documents_describe_lines_query(spark, tables_dir):
    return documents_describe_lines(_docs(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DOCUMENTS_WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents)
SELECT word, count(*) AS n FROM t GROUP BY word
"""

DOCUMENTS_WORD_COUNT_NORMALIZED_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM documents)
SELECT count(*) AS n, word FROM t GROUP BY word
"""

DOCUMENTS_ANAGRAM_WORD_COUNTS_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM documents)
SELECT array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '') AS key, word, count(*) AS n FROM t GROUP BY word
"""

DOCUMENTS_ANAGRAM_SETS_SQL = """
WITH t AS (SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents)
SELECT array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '') AS key, list_sort(list(word)) AS members
FROM t GROUP BY 1
"""

DOCUMENTS_ANAGRAM_BAGS_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM documents),
k AS (SELECT array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '') AS key, word FROM t)
SELECT key AS "group", list({'key': key, 'word': word} ORDER BY word) AS "rows" FROM k GROUP BY key
"""

DOCUMENTS_DESCRIBE_LINES_SQL = """
WITH p AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL),
q AS (SELECT doc_id, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM p),
l AS (SELECT doc_id, i, ls[i] AS line FROM q, range(1, len(ls) + 1) r(i)),
o AS (SELECT doc_id, regexp_replace(line, '\\r$', '') AS s,
             CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY doc_id ORDER BY i
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset" FROM l)
SELECT doc_id, "offset", 'key:' || s[1:strpos(s, ' ') - 1] || ' and value: ' || s[strpos(s, ' ') + 1:] AS text
FROM o WHERE strpos(s, ' ') > 0
"""
