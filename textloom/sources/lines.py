"""Line-table sources.

A line table has one row per line of a text file: ``file_name``, ``line_no``
(position in the file, increasing, possibly with gaps), ``line`` (text
without its LF; a CR of a CRLF file stays) and ``loaded_at``.  Loaders may
deliver a line more than once; copies agree in every column, so a line is
identified by ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "line_no"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(file_name, line_no)``, keeping only ``columns``.

    Copies of a line agree in every column, so a plain ``distinct`` over
    the kept columns removes them.  It plans as a hash aggregate (no sort),
    and columns are pruned first so the shuffle carries only what the job
    reads.
    """
    keep = list(dict.fromkeys(LINE_KEY + (columns if columns is not None else ["line"])))
    return lines.select(*keep).distinct()


def read_lines(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct lines of a named line table."""
    return distinct_lines(read_table(spark, tables_dir, name), columns)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``line``).

    LF, CR and CRLF endings, compressed files and hidden files are handled by
    Spark's text reader.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_line_table(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read text files into the line-table shape ``(file_name, line_no, line)``.

    Lines are split at LF only, so a CR before an LF stays in the line, and
    a final LF ends the last line rather than starting an empty one.
    ``line_no`` is the exact 1-based position of the line in its file.

    Files are read in splits, so a large file is read by many tasks.  Within
    a split, lines come in file order, so a line's place in its split is its
    row number there; each split then starts after the lines of the earlier
    splits of its file, a running sum over one row per split.  Lines are
    never shuffled to be numbered.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select("file_name", "_split", "_first",
                          F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_base"))
    return raw.join(bases, ["file_name", "_split"]).select(
        "file_name", (F.col("_base") + F.col("_row") - F.col("_first") + 1).cast("long").alias("line_no"), "line")


def text_to_lines(docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """Split a text column at LF into ``(id, line_no, line)`` rows.

    ``line_no`` starts at 1.  A final LF ends the last line, so it adds no
    empty line; a CR before an LF stays at the end of its line.
    """
    pieces = F.split(F.col(text_col), "\n")
    last_empty = F.element_at(pieces, -1) == ""
    kept = F.when(last_empty, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (docs.where(F.col(text_col).isNotNull())
            .select(id_col, F.posexplode(kept).alias("pos", "line"))
            .select(id_col, (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def scan_lines_with_offset(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Text files as ``(file_name, offset, line)``: the byte offset of each line in its file.

    Offsets count every byte before the line, CRs and LFs included, and
    restart at 0 in each file.
    """
    from textloom.operators.offsets import with_byte_offsets

    located = with_byte_offsets(scan_line_table(spark, path, recursive))
    return located.select("file_name", "offset", "line")
