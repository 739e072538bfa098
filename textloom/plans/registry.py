"""Jobs over interleaved tagged relations held as a line table.

A registry line is ``tag;key;value[;extra...]``: several relations share
one input and the tag says which relation a record belongs to.  Records with
fewer than three fields (after Java's split rules) cannot take part in a
join.  Tags, keys and values compare as exact text.

Functions named ``*_query`` take ``(spark, tables_dir)`` and read the
``tagged_lines`` table of that folder.  The ``*_SQL`` constants give the
same answers in DuckDB SQL and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.records import field, split_fields
from textloom.sources.lines import LINE_KEY, read_lines

TABLE = "tagged_lines"
MIN_FIELDS = 3


def _with_fields(lines: DataFrame, sep: str) -> DataFrame:
    return lines.withColumn("fields", split_fields("line", sep)).withColumn("n_fields", F.size("fields"))


def parse_tagged_records(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(file_name, line_no, tag, key, value)`` of lines with three or more fields."""
    rec = _with_fields(lines, sep).where(F.col("n_fields") >= MIN_FIELDS)
    return rec.select("file_name", "line_no", field("fields", 0).alias("tag"),
                      field("fields", 1).alias("key"), field("fields", 2).alias("value"))


def tagged_rejects(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(file_name, line_no, line, n_fields)`` of lines too short to join."""
    rec = _with_fields(lines, sep).where(F.col("n_fields") < MIN_FIELDS)
    return rec.select("file_name", "line_no", "line", F.col("n_fields").cast("int").alias("n_fields"))


def strict_tagged_records(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Like :func:`parse_tagged_records`, but a short line fails the job.

    The check is part of the key expression, which the join's record counts
    read for every line, so no short line can slip through.
    """
    rec = _with_fields(lines, sep)
    message = F.concat(F.lit("record with fewer than 3 fields at "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(": "), F.to_json(F.array(F.col("line"))))
    key = F.when(F.col("n_fields") >= MIN_FIELDS, field("fields", 1)).otherwise(F.raise_error(message).cast("string"))
    return rec.select("file_name", "line_no", field("fields", 0).alias("tag"), key.alias("key"),
                      field("fields", 2).alias("value"))


def _tag_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("key", "tag").agg(F.count(F.lit(1)).alias("n"))


def tagged_join_fanout(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(key, tags, records, output_rows)``: the join's size per key, from counts alone.

    For counts n_i per tag, the pairs are (sum(n)^2 - sum(n^2)) / 2.
    """
    return _fanout(_tag_counts(parse_tagged_records(lines, sep)))


def _fanout(counts: DataFrame) -> DataFrame:
    """Size of the join from ``(key, tag, n)``; squares of large counts need more than 64 bits."""
    n = F.col("n").cast("decimal(19,0)")
    per_key = counts.groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("tags"),
        F.sum("n").cast("long").alias("records"),
        F.sum(n * n).alias("_sq"))
    total = F.col("records").cast("decimal(19,0)")
    return per_key.select("key", "tags", "records", F.call_function("div", total * total - F.col("_sq"), F.lit(2)).alias("output_rows"))


def permits_without_inspection(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(file_name, line_no, key, permit)``: permits for whose key no inspection exists in any file."""
    records = parse_tagged_records(lines, sep)
    inspected = records.where(F.col("tag") == "inspection").select("key").distinct()
    return (records.where(F.col("tag") == "permit").join(inspected, "key", "left_anti")
            .select("file_name", "line_no", "key", F.col("value").alias("permit")))


def owner_portfolios(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(owner, keys, parcels, permits, inspections, open_permits)``: what is recorded under the keys of each owner.

    ``open_permits`` are those whose key was never inspected.  Records are
    counted per key before owners meet them, so a key with many records is
    one row by then.  A key of several owners counts for each.
    """
    records = parse_tagged_records(lines, sep)
    held = records.where(F.col("tag") == "owner").select(F.col("value").alias("owner"), "key").distinct()
    kinds = {"parcels": "parcel", "permits": "permit", "inspections": "inspection"}
    per_key = records.where(F.col("tag").isin(*kinds.values())).groupBy("key").agg(
        *[F.count_if(F.col("tag") == tag).alias(name) for name, tag in kinds.items()])
    open_permits = F.when(F.col("inspections") == 0, F.col("permits"))
    sums = {**{name: F.col(name) for name in kinds}, "open_permits": open_permits}
    return held.join(per_key, "key", "left").groupBy("owner").agg(
        F.count(F.lit(1)).alias("keys"), *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in sums.items()])


def tagged_unmatched_keys(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(key, tag, records)`` for keys whose records all carry one tag."""
    counts = _tag_counts(parse_tagged_records(lines, sep))
    per_key = counts.groupBy("key").agg(F.count(F.lit(1)).alias("_tags"), F.min("tag").alias("tag"),
                                        F.sum("n").cast("long").alias("records"))
    return per_key.where(F.col("_tags") == 1).select("key", "tag", "records")


def tag_pair_fanout(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(left_tag, right_tag, keys, output_rows)``: for each pair of tags, the
    keys holding both and the rows the pairwise join emits for them.

    Computed from per-``(key, tag)`` counts only, so the join itself is
    never run; a key pairs its few tags with each other.
    """
    counts = _tag_counts(parse_tagged_records(lines, sep))
    a, b = counts.alias("a"), counts.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.tag") < F.col("b.tag")))
    return pairs.groupBy(F.col("a.tag").alias("left_tag"), F.col("b.tag").alias("right_tag")).agg(
        F.count(F.lit(1)).alias("keys"), F.sum(F.col("a.n") * F.col("b.n")).cast("long").alias("output_rows"))


def tag_profile(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(tag, records, keys)`` per tag."""
    counts = _tag_counts(parse_tagged_records(lines, sep))
    return counts.groupBy("tag").agg(F.sum("n").cast("long").alias("records"),
                                     F.count(F.lit(1)).alias("keys"))


# ---------------------------------------------------------------- queries


def _lines(spark, tables_dir):
    return read_lines(spark, tables_dir, TABLE)


def parse_tagged_records_query(spark, tables_dir):
    return parse_tagged_records(_lines(spark, tables_dir))


def tagged_rejects_query(spark, tables_dir):
    return tagged_rejects(_lines(spark, tables_dir))


def permits_without_inspection_query(spark, tables_dir):
    return permits_without_inspection(_lines(spark, tables_dir))


def owner_portfolios_query(spark, tables_dir):
    return owner_portfolios(_lines(spark, tables_dir))


def tagged_join_fanout_query(spark, tables_dir):
    return tagged_join_fanout(_lines(spark, tables_dir))


def tagged_unmatched_keys_query(spark, tables_dir):
    return tagged_unmatched_keys(_lines(spark, tables_dir))


def tag_pair_fanout_query(spark, tables_dir):
    return tag_pair_fanout(_lines(spark, tables_dir))


def tag_profile_query(spark, tables_dir):
    return tag_profile(_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECORDS = """recs AS (
  SELECT file_name, line_no, line, CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, ';') END AS f
  FROM (SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '\\r$', ''), ';+$', '') AS b
        FROM (SELECT DISTINCT file_name, line_no, line FROM tagged_lines))),
r AS (SELECT file_name, line_no, f[1] AS tag, f[2] AS key, f[3] AS value FROM recs WHERE len(f) >= 3)"""

PARSE_TAGGED_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no, tag, key, value FROM r
"""

TAGGED_REJECTS_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS n_fields FROM recs WHERE len(f) < 3
"""

TAGGED_PAIRS_SQL = f"""
WITH {_RECORDS}
SELECT a.key, a.tag AS left_tag, a.value AS left_value, b.tag AS right_tag, b.value AS right_value
FROM r a JOIN r b ON a.key = b.key AND a.tag < b.tag
"""

JOIN_TAGGED_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT a.key, a.tag || ': ' || a.value AS "left", b.tag || ': ' || b.value AS "right"
FROM r a JOIN r b ON a.key = b.key AND a.tag < b.tag
"""

TAGGED_JOIN_FANOUT_SQL = f"""
WITH {_RECORDS}, c AS (SELECT key, tag, count(*) AS n FROM r GROUP BY key, tag)
SELECT key, CAST(count(*) AS INTEGER) AS tags, CAST(sum(n) AS BIGINT) AS records,
       CAST((sum(n) * sum(n) - sum(n * n)) // 2 AS BIGINT) AS output_rows
FROM c GROUP BY key
"""

TAGGED_JOIN_BY_FILE_SQL = f"""
WITH {_RECORDS}
SELECT a.file_name, a.key, a.tag || ': ' || a.value AS "left", b.tag || ': ' || b.value AS "right"
FROM r a JOIN r b ON a.file_name = b.file_name AND a.key = b.key AND a.tag < b.tag
"""

PERMITS_WITHOUT_INSPECTION_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no, key, value AS permit FROM r
WHERE tag = 'permit' AND key NOT IN (SELECT key FROM r WHERE tag = 'inspection')
"""

OWNER_PORTFOLIOS_SQL = f"""
WITH {_RECORDS}, held AS (SELECT DISTINCT value AS owner, key FROM r WHERE tag = 'owner')
SELECT owner, count(DISTINCT held.key) AS keys, count(*) FILTER (tag = 'parcel') AS parcels, count(*) FILTER (tag = 'permit') AS permits,
       count(*) FILTER (tag = 'inspection') AS inspections,
       count(*) FILTER (tag = 'permit' AND held.key NOT IN (SELECT key FROM r WHERE tag = 'inspection')) AS open_permits
FROM held LEFT JOIN r USING (key) GROUP BY owner
"""

TAGGED_UNMATCHED_KEYS_SQL = f"""
WITH {_RECORDS}
SELECT key, min(tag) AS tag, count(*) AS records FROM r GROUP BY key HAVING count(DISTINCT tag) = 1
"""

TAG_PAIR_FANOUT_SQL = f"""
WITH {_RECORDS}, c AS (SELECT key, tag, count(*) AS n FROM r GROUP BY key, tag)
SELECT a.tag AS left_tag, b.tag AS right_tag, count(*) AS keys, CAST(sum(a.n * b.n) AS BIGINT) AS output_rows
FROM c a JOIN c b ON a.key = b.key AND a.tag < b.tag GROUP BY a.tag, b.tag
"""

TAG_PROFILE_SQL = f"""
WITH {_RECORDS}
SELECT tag, count(*) AS records, count(DISTINCT key) AS keys FROM r GROUP BY tag
"""
