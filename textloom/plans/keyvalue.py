"""Jobs over ``key;value`` metadata lines held as a line table.

A line is split at its first separator: the key is the text before it and
the value everything after it, later separators included.  Lines without a
separator give no record but still occupy bytes, so byte offsets are
computed over all distinct lines before any line is dropped.

Functions named ``*_query`` take ``(spark, tables_dir)`` and read the
``kv_lines`` table of that folder.  The ``*_SQL`` constants give the same
answers in DuckDB SQL and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.records import split_key_value
from textloom.operators.aggregates import count_by_key, distinct_set_by_key
from textloom.operators.offsets import with_byte_offsets
from textloom.sources.lines import read_lines, read_table

TABLE = "kv_lines"
CATALOGUE_KEYS = ("title", "lang", "year", "source", "size", "tags", "id", "note")


def key_values(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Lines that hold a separator, with ``key`` and ``value`` columns added."""
    parts = split_key_value("line", sep)
    split = lines.withColumn("_kv", parts).where(F.size("_kv") == 2)
    return split.withColumn("key", F.col("_kv")[0]).withColumn("value", F.col("_kv")[1]).drop("_kv")


def key_value_table(lines: DataFrame, sep: str = ";", drop_copies: bool = False) -> DataFrame:
    """``(file_name, offset, key, value)``: records keyed by byte offset.

    With ``drop_copies`` the input may hold repeated deliveries of a line.
    """
    located = with_byte_offsets(lines.select("file_name", "line_no", "line"), drop_copies=drop_copies)
    return key_values(located, sep).select("file_name", "offset", "key", "value")


def describe_key_values(lines: DataFrame, sep: str = ";", drop_copies: bool = False) -> DataFrame:
    """``(file_name, offset, text)`` with text 'key:K and value: V'."""
    return key_value_table(lines, sep, drop_copies).select(
        "file_name", "offset", F.format_string("key:%s and value: %s", "key", "value").alias("text"))


def kv_key_counts(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(key, n)``: lines per key."""
    return count_by_key(key_values(lines, sep), "key")


def kv_value_counts(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(key, value, n)``: lines per pair of key and value."""
    return count_by_key(key_values(lines, sep), ["key", "value"])


def kv_values_per_key(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(key, values)``: each key's distinct values, sorted by code point."""
    return distinct_set_by_key(key_values(lines, sep), "key", "value", "values")


def metadata_records(lines: DataFrame, keys: tuple[str, ...] = CATALOGUE_KEYS, sep: str = ";") -> DataFrame:
    """``(file_name, <one column per key>)``: a record for every file.

    The last line of a file with a key gives its value, even an empty one; a
    key the file lacks is null.  Repeated deliveries of a line change nothing.
    """
    pieces = lines.select("file_name", "line_no", split_key_value("line", sep).alias("_kv"))
    value, key = F.get("_kv", 1), F.get("_kv", 0)
    place = {k: F.when(value.isNotNull() & (key == k), F.col("line_no")) for k in keys}
    return pieces.groupBy("file_name").agg(*[F.max_by(value, place[k]).alias(k) for k in keys])


def _lines(spark, tables_dir):
    return read_lines(spark, tables_dir, TABLE)


def describe_key_values_query(spark, tables_dir):
    return describe_key_values(read_table(spark, tables_dir, TABLE), drop_copies=True)


def key_value_table_query(spark, tables_dir):
    return key_value_table(read_table(spark, tables_dir, TABLE), drop_copies=True)


def kv_key_counts_query(spark, tables_dir):
    return kv_key_counts(_lines(spark, tables_dir))


def kv_value_counts_query(spark, tables_dir):
    return kv_value_counts(_lines(spark, tables_dir))


def kv_values_per_key_query(spark, tables_dir):
    return kv_values_per_key(_lines(spark, tables_dir))


def metadata_records_query(spark, tables_dir):
    return metadata_records(read_table(spark, tables_dir, TABLE))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KV = """l AS (SELECT DISTINCT file_name, line_no, line FROM kv_lines),
o AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s,
             CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
      FROM l),
kv AS (SELECT file_name, "offset", s[1:strpos(s, ';') - 1] AS key, s[strpos(s, ';') + 1:] AS value
       FROM o WHERE strpos(s, ';') > 0)"""

DESCRIBE_KEY_VALUES_SQL = f"""
WITH {_KV}
SELECT file_name, "offset", 'key:' || key || ' and value: ' || value AS text FROM kv
"""

KEY_VALUE_TABLE_SQL = f"""
WITH {_KV}
SELECT file_name, "offset", key, value FROM kv
"""

KV_KEY_COUNTS_SQL = f"""
WITH {_KV}
SELECT key, count(*) AS n FROM kv GROUP BY key
"""

KV_VALUE_COUNTS_SQL = f"""
WITH {_KV}
SELECT key, value, count(*) AS n FROM kv GROUP BY key, value
"""

KV_VALUES_PER_KEY_SQL = f"""
WITH {_KV}
SELECT key, list_sort(list(DISTINCT value)) AS "values" FROM kv GROUP BY key
"""

METADATA_RECORDS_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM kv_lines),
kv AS (SELECT file_name, line_no, CASE WHEN strpos(s, ';') > 0 THEN s[1:strpos(s, ';') - 1] END AS key, s[strpos(s, ';') + 1:] AS value FROM l)
SELECT file_name, """ + ", ".join(f"arg_max(value, line_no) FILTER (WHERE key = '{k}') AS {k}" for k in CATALOGUE_KEYS) + """
FROM kv GROUP BY file_name
"""
