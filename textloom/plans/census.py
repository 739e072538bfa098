"""Jobs over tree-census records held as a line table.

A census line is a ``;``-separated record: species is field 2 and height
(whole metres) is field 6, both 0-based.  Fields follow Java's split rules:
a trailing CR is removed, trailing empty fields are dropped and interior ones
stay; or, in the runs-collapsed variants, a run of separators splits once.
Header lines are ordinary records: they count as a species and fail the
integer test for height.

Functions named ``*_query`` take ``(spark, tables_dir)`` and read the
``census_lines`` table of that folder.  The ``*_SQL`` constants give the
same answers in DuckDB SQL and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.records import field, is_int32, parse_int32, parse_int32_or_fail, split_fields
from textloom.operators.aggregates import count_by_key, integer_mean_by_key
from textloom.sources.lines import read_lines

TABLE = "census_lines"
SPECIES_FIELD = 2
DISTRICT_FIELD = 4
PLANTED_FIELD = 5
HEIGHT_FIELD = 6
STATUS_FIELD = 8
MIN_FIELDS_COUNT = 3
MIN_FIELDS_MEAN = 7


def records(lines: DataFrame, sep: str = ";", collapse_runs: bool = False) -> DataFrame:
    """Lines with their ``fields`` array and field count ``n_fields``."""
    with_fields = lines.withColumn("fields", split_fields("line", sep, collapse_runs))
    return with_fields.withColumn("n_fields", F.size("fields"))


def trees_per_species(lines: DataFrame, sep: str = ";", collapse_runs: bool = False,
                      by_file: bool = False) -> DataFrame:
    """``([file_name,] species, n)``: records per exact field-2 text."""
    rec = records(lines, sep, collapse_runs).where(F.col("n_fields") >= MIN_FIELDS_COUNT)
    keys = (["file_name"] if by_file else []) + ["species"]
    return count_by_key(rec.withColumn("species", field("fields", SPECIES_FIELD)), keys)


def valid_heights(lines: DataFrame, sep: str = ";", collapse_runs: bool = False) -> DataFrame:
    """``(file_name, line_no, species, height)`` of records with a valid integer height."""
    rec = records(lines, sep, collapse_runs).where(F.col("n_fields") >= MIN_FIELDS_MEAN)
    raw = field("fields", HEIGHT_FIELD)
    return rec.where(is_int32(raw)).select(
        "file_name", "line_no", field("fields", SPECIES_FIELD).alias("species"), raw.try_cast("int").alias("height"))


def mean_height_per_species(lines: DataFrame, sep: str = ";", collapse_runs: bool = False,
                            by_file: bool = False) -> DataFrame:
    """``([file_name,] species, mean)``: truncated mean of valid heights."""
    keys = (["file_name"] if by_file else []) + ["species"]
    return integer_mean_by_key(valid_heights(lines, sep, collapse_runs), keys, "height")


def mean_height_per_species_strict(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Like :func:`mean_height_per_species`, but an invalid height fails the job.

    The check is part of the filter that picks the records, so it runs even
    where the means are not read, and only on records with enough fields.
    The error names the file, line and height text.
    """
    rec = records(lines, sep)
    where = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    checked = parse_int32_or_fail(field("fields", HEIGHT_FIELD), where)
    rec = rec.where(F.when(F.col("n_fields") >= MIN_FIELDS_MEAN, checked.between(-2 ** 31, 2 ** 31 - 1)).otherwise(F.lit(False)))
    heights = rec.select(field("fields", SPECIES_FIELD).alias("species"), field("fields", HEIGHT_FIELD).try_cast("int").alias("height"))
    return integer_mean_by_key(heights, "species", "height")


def tallest_trees_per_species(lines: DataFrame, k: int = 10, sep: str = ";") -> DataFrame:
    """``(species, rank, height, file_name, line_no)``: the k tallest trees of each species.

    Equal heights come in the order of file and line.  Every task keeps its
    own k tallest first, so a common species is not gathered whole.
    """
    order = Window.partitionBy("species").orderBy(F.desc("height"), "file_name", "line_no")
    return (valid_heights(lines, sep).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("species", "rank", "height", "file_name", "line_no"))


def _classified(lines: DataFrame, sep: str = ";") -> DataFrame:
    rec = records(lines, sep)
    ok_height = is_int32(field("fields", HEIGHT_FIELD))
    reason = (F.when(F.col("n_fields") < MIN_FIELDS_MEAN, F.lit("too_few_fields"))
              .when(~ok_height, F.lit("bad_height")))
    return rec.withColumn("reason", reason)


def parse_census_records(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Clean typed records: ``(file_name, line_no, species, height, fields)``."""
    return _classified(lines, sep).where(F.col("reason").isNull()).select(
        "file_name", "line_no", field("fields", SPECIES_FIELD).alias("species"),
        parse_int32(field("fields", HEIGHT_FIELD)).alias("height"), "fields")


def census_rejects(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Quarantined lines: ``(file_name, line_no, line, reason)``."""
    return _classified(lines, sep).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def census_quality_by_file(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(file_name, lines, ok, too_few_fields, bad_height)`` per file."""
    c = _classified(lines, sep)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("ok"),
        F.count_if(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        F.count_if(F.col("reason") == "bad_height").alias("bad_height"))


# Characters trimmed from species names: space, tab, U+00A0 and U+FEFF.
_EDGE = "\\A[ \\t\\u00a0\\ufeff]+|[ \\t\\u00a0\\ufeff]+\\z"
# Inner white space collapsed to one space: space, tab and U+00A0.
_INNER = "[ \\t\\u00a0]+"


def species_normal_form(species) -> F.Column:
    """Trim, collapse inner white space to one space and lower-case."""
    trimmed = F.regexp_replace(species, _EDGE, "")
    return F.lower(F.regexp_replace(trimmed, _INNER, " "))


def species_name_variants(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(normalized, variants, records)`` for names spelled two or more ways."""
    rec = records(lines, sep).where(F.col("n_fields") >= MIN_FIELDS_COUNT)
    spellings = count_by_key(rec.select(field("fields", SPECIES_FIELD).alias("raw")), "raw", "records")
    grouped = spellings.withColumn("normalized", species_normal_form(F.col("raw"))).groupBy("normalized").agg(
        F.sort_array(F.collect_list("raw")).alias("variants"), F.sum("records").cast("long").alias("records"))
    return grouped.where(F.size("variants") >= 2)


def district_tree_report(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(district, trees, species, top_species, top_trees, mean_height, max_height)`` over valid heights.

    Spellings of a species count together; of equally common species the
    first by code point is the top one.  Trees are counted per district and
    species first, so a large district gathers one row per species.
    """
    rec = records(lines, sep).where(F.col("n_fields") >= MIN_FIELDS_MEAN)
    raw = field("fields", HEIGHT_FIELD)
    trees = rec.where(is_int32(raw)).select(
        field("fields", DISTRICT_FIELD).alias("district"),
        species_normal_form(field("fields", SPECIES_FIELD)).alias("species"), raw.try_cast("int").alias("height"))
    per_species = trees.groupBy("district", "species").agg(
        F.count(F.lit(1)).alias("n"), F.sum("height").alias("total"), F.max("height").alias("highest"))
    top = F.min(F.struct((-F.col("n")).alias("fewer"), "species"))
    return per_species.groupBy("district").agg(
        F.sum("n").alias("trees"), F.count(F.lit(1)).alias("species"), top.alias("top"),
        F.sum("total").alias("total"), F.max("highest").alias("max_height")).select(
        "district", "trees", "species", F.col("top.species").alias("top_species"), (-F.col("top.fewer")).alias("top_trees"),
        F.call_function("div", "total", "trees").alias("mean_height"), "max_height")


def planting_survival(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(species, decade, trees, lost, survival)``: trees planted per decade and how many are dead or removed.

    Spellings of a species count together; records without a four-digit year are left out.
    """
    rec = records(lines, sep).where(field("fields", PLANTED_FIELD).rlike("\\A[0-9]{4}\\z"))
    planted = rec.select(
        species_normal_form(field("fields", SPECIES_FIELD)).alias("species"),
        F.concat(F.substring(field("fields", PLANTED_FIELD), 1, 3), F.lit("0")).cast("int").alias("decade"),
        F.coalesce(field("fields", STATUS_FIELD).isin("dead", "removed"), F.lit(False)).alias("is_lost"))
    counted = planted.groupBy("species", "decade").agg(F.count(F.lit(1)).alias("trees"), F.count_if("is_lost").alias("lost"))
    return counted.withColumn("survival", (F.col("trees") - F.col("lost")) / F.col("trees"))


def suspect_tree_heights(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(file_name, line_no, species, height, low, high)``: trees far outside the usual heights of their species.

    The usual range reaches one and a half times the distance between the
    quartiles beyond them.  Quartiles come from a count of each different height,
    so a common species gathers no more rows than it has heights.
    """
    trees = valid_heights(lines, sep).withColumn("species", species_normal_form(F.col("species")))

    def quartile(share: float) -> F.Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY height)")

    quartiles = trees.groupBy("species").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    beyond = 1.5 * (F.col("q3") - F.col("q1"))
    limits = quartiles.select("species", (F.col("q1") - beyond).alias("low"), (F.col("q3") + beyond).alias("high"))
    return (trees.join(limits, "species").where((F.col("height") < F.col("low")) | (F.col("height") > F.col("high")))
            .select("file_name", "line_no", "species", "height", "low", "high"))


def height_quantiles_per_species(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(species, n, p50, p90)``: exact count and approximate quantiles of valid heights.

    ``percentile_approx`` keeps a bounded sketch per species and merges the
    sketches of partial aggregates, so a large species never gathers its
    heights in one place; rank error is at most ``n / accuracy``.
    """
    h = valid_heights(lines)
    q = F.percentile_approx("height", [0.5, 0.9], accuracy)
    return h.groupBy("species").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "species", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------- queries


def _lines(spark, tables_dir):
    return read_lines(spark, tables_dir, TABLE)


def trees_per_species_query(spark, tables_dir):
    return trees_per_species(_lines(spark, tables_dir))


def trees_per_species_by_file_query(spark, tables_dir):
    return trees_per_species(_lines(spark, tables_dir), by_file=True)


def trees_per_species_runs_collapsed_query(spark, tables_dir):
    return trees_per_species(_lines(spark, tables_dir), collapse_runs=True)


def tallest_trees_per_species_query(spark, tables_dir):
    return tallest_trees_per_species(_lines(spark, tables_dir))


def mean_height_per_species_query(spark, tables_dir):
    return mean_height_per_species(_lines(spark, tables_dir))


def mean_height_per_species_by_file_query(spark, tables_dir):
    return mean_height_per_species(_lines(spark, tables_dir), by_file=True)


def mean_height_per_species_runs_collapsed_query(spark, tables_dir):
    return mean_height_per_species(_lines(spark, tables_dir), collapse_runs=True)


def mean_height_per_species_strict_query(spark, tables_dir):
    return mean_height_per_species_strict(_lines(spark, tables_dir))


def parse_census_records_query(spark, tables_dir):
    return parse_census_records(_lines(spark, tables_dir))


def census_rejects_query(spark, tables_dir):
    return census_rejects(_lines(spark, tables_dir))


def census_quality_by_file_query(spark, tables_dir):
    return census_quality_by_file(_lines(spark, tables_dir))


def species_name_variants_query(spark, tables_dir):
    return species_name_variants(_lines(spark, tables_dir))


def district_tree_report_query(spark, tables_dir):
    return district_tree_report(_lines(spark, tables_dir))


def planting_survival_query(spark, tables_dir):
    return planting_survival(_lines(spark, tables_dir))


def suspect_tree_heights_query(spark, tables_dir):
    return suspect_tree_heights(_lines(spark, tables_dir))


def approx_height_quantiles_per_species_query(spark, tables_dir):
    return height_quantiles_per_species(_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Fields: strip one trailing CR, drop trailing separators, split; '' has no field.
_FIELDS = """recs AS (
  SELECT file_name, line_no, line, CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, ';') END AS f
  FROM (SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '\\r$', ''), ';+$', '') AS b
        FROM (SELECT DISTINCT file_name, line_no, line FROM census_lines)))"""

_FIELDS_COLLAPSED = """recs AS (
  SELECT file_name, line_no, line, CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split_regex(b, ';+') END AS f
  FROM (SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '\\r$', ''), ';+$', '') AS b
        FROM (SELECT DISTINCT file_name, line_no, line FROM census_lines)))"""

_VALID = "(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL)"

_NORMAL_FORM = """lower(regexp_replace(regexp_replace({}, '^[ \\t\\x{{a0}}\\x{{feff}}]+|[ \\t\\x{{a0}}\\x{{feff}}]+$', '', 'g'),
                                  '[ \\t\\x{{a0}}]+', ' ', 'g'))"""

TREES_PER_SPECIES_SQL = f"""
WITH {_FIELDS}
SELECT f[3] AS species, count(*) AS n FROM recs WHERE len(f) >= 3 GROUP BY 1
"""

TREES_PER_SPECIES_BY_FILE_SQL = f"""
WITH {_FIELDS}
SELECT file_name, f[3] AS species, count(*) AS n FROM recs WHERE len(f) >= 3 GROUP BY 1, 2
"""

TREES_PER_SPECIES_RUNS_COLLAPSED_SQL = f"""
WITH {_FIELDS_COLLAPSED}
SELECT f[3] AS species, count(*) AS n FROM recs WHERE len(f) >= 3 GROUP BY 1
"""

TALLEST_TREES_PER_SPECIES_SQL = f"""
WITH {_FIELDS}, t AS (SELECT f[3] AS species, CAST(f[7] AS INTEGER) AS height, file_name, line_no FROM recs WHERE len(f) >= 7 AND {_VALID}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY species ORDER BY height DESC, file_name, line_no) AS INTEGER) AS rank FROM t)
SELECT species, rank, height, file_name, line_no FROM r WHERE rank <= 10
"""

PLANTING_SURVIVAL_SQL = f"""
WITH {_FIELDS},
t AS (SELECT {_NORMAL_FORM.format("f[3]")} AS species, CAST(f[6] AS INTEGER) // 10 * 10 AS decade, coalesce(f[9] IN ('dead', 'removed'), false) AS lost
      FROM recs WHERE regexp_full_match(f[6], '[0-9]{{4}}'))
SELECT species, decade, count(*) AS trees, count(*) FILTER (lost) AS lost, (count(*) - count(*) FILTER (lost)) / count(*) AS survival FROM t GROUP BY 1, 2
"""

SUSPECT_TREE_HEIGHTS_SQL = f"""
WITH {_FIELDS},
t AS (SELECT file_name, line_no, {_NORMAL_FORM.format("f[3]")} AS species, CAST(f[7] AS INTEGER) AS height FROM recs WHERE len(f) >= 7 AND {_VALID}),
o AS (SELECT species, list(height ORDER BY height) AS h FROM t GROUP BY 1),
q AS (SELECT species, h[CAST(ceil(len(h) / 4) AS BIGINT)] AS q1, h[CAST(ceil(3 * len(h) / 4) AS BIGINT)] AS q3 FROM o),
b AS (SELECT species, CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS low, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS high FROM q)
SELECT file_name, line_no, species, height, low, high FROM t JOIN b USING (species) WHERE height < low OR height > high
"""

MEAN_HEIGHT_PER_SPECIES_SQL = f"""
WITH {_FIELDS}
SELECT f[3] AS species, CAST(sum(CAST(f[7] AS BIGINT)) // count(*) AS BIGINT) AS mean
FROM recs WHERE len(f) >= 7 AND {_VALID} GROUP BY 1
"""

MEAN_HEIGHT_PER_SPECIES_BY_FILE_SQL = f"""
WITH {_FIELDS}
SELECT file_name, f[3] AS species, CAST(sum(CAST(f[7] AS BIGINT)) // count(*) AS BIGINT) AS mean
FROM recs WHERE len(f) >= 7 AND {_VALID} GROUP BY 1, 2
"""

MEAN_HEIGHT_PER_SPECIES_RUNS_COLLAPSED_SQL = f"""
WITH {_FIELDS_COLLAPSED}
SELECT f[3] AS species, CAST(sum(CAST(f[7] AS BIGINT)) // count(*) AS BIGINT) AS mean
FROM recs WHERE len(f) >= 7 AND {_VALID} GROUP BY 1
"""

PARSE_CENSUS_RECORDS_SQL = f"""
WITH {_FIELDS}
SELECT file_name, line_no, f[3] AS species, CAST(f[7] AS INTEGER) AS height, f AS fields
FROM recs WHERE len(f) >= 7 AND {_VALID}
"""

CENSUS_REJECTS_SQL = f"""
WITH {_FIELDS}
SELECT file_name, line_no, line, CASE WHEN len(f) < 7 THEN 'too_few_fields' ELSE 'bad_height' END AS reason
FROM recs WHERE len(f) < 7 OR NOT {_VALID}
"""

CENSUS_QUALITY_BY_FILE_SQL = f"""
WITH {_FIELDS}
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE len(f) >= 7 AND {_VALID}) AS ok,
       count(*) FILTER (WHERE len(f) < 7) AS too_few_fields,
       count(*) FILTER (WHERE len(f) >= 7 AND NOT {_VALID}) AS bad_height
FROM recs GROUP BY file_name
"""

SPECIES_NAME_VARIANTS_SQL = f"""
WITH {_FIELDS},
s AS (SELECT f[3] AS raw, count(*) AS records FROM recs WHERE len(f) >= 3 GROUP BY 1),
n AS (SELECT {_NORMAL_FORM.format("raw")} AS normalized, raw, records FROM s)
SELECT normalized, list_sort(list(raw)) AS variants, CAST(sum(records) AS BIGINT) AS records
FROM n GROUP BY normalized HAVING count(*) >= 2
"""

DISTRICT_TREE_REPORT_SQL = f"""
WITH {_FIELDS},
t AS (SELECT f[5] AS district, {_NORMAL_FORM.format("f[3]")} AS species, CAST(f[7] AS INTEGER) AS height
      FROM recs WHERE len(f) >= 7 AND {_VALID}),
s AS (SELECT district, species, count(*) AS n FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY n DESC, species) AS place FROM s)
SELECT t.district, count(*) AS trees, count(DISTINCT t.species) AS species, any_value(r.species) AS top_species,
       any_value(r.n) AS top_trees, CAST(sum(CAST(height AS BIGINT)) // count(*) AS BIGINT) AS mean_height, max(height) AS max_height
FROM t JOIN r ON t.district = r.district AND r.place = 1 GROUP BY t.district
"""
