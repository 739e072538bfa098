"""Write a line table back out as plain text files, one per ``file_name``.

Lines are hash-partitioned by file and sorted by ``(file_name, line_no)``
within each partition, so every file is written by one task in one
sequential pass while the partition streams through in Arrow batches; no
file is ever held whole in memory.  A file is first written under a name
unique to the task attempt and then moved into place, so a retried or
speculative attempt never leaves a half-written file.

The output is published atomically: everything is written into a hidden
staging folder that is renamed to the output folder at the end.
"""

from __future__ import annotations

import posixpath
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.session import scratch_path
from textloom.sinks import publish
from textloom.sources.lines import read_lines

FILE_STATS_SCHEMA = "file_name string, lines long, bytes long"

# The writer runs in Python workers, which need not have this package
# installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _relative(name: str) -> str:
    parts = [p for p in name.replace("\\", "/").split("/") if p not in ("", ".")]
    if not parts or ".." in parts:
        raise ValueError(f"cannot export a file named {name!r}")
    return "/".join(parts)


def _arrow_filesystem(base: str):
    """Arrow file system and root path for a Hadoop-style location."""
    from pyarrow import fs as pafs

    if base.startswith("file:") and not base.startswith("file://"):
        base = "file://" + base[len("file:"):]
    if "://" not in base:
        return pafs.LocalFileSystem(), base
    return pafs.FileSystem.from_uri(base)


def _file_writer(base: str):
    """Per-partition writer: consumes sorted batches, yields per-file stats."""

    def write(batches):
        from pyspark import TaskContext

        attempt = TaskContext.get().taskAttemptId()
        filesystem, root = _arrow_filesystem(base)
        state = {"name": None, "stream": None, "tmp": None, "lines": 0, "bytes": 0}

        def close():
            if state["stream"] is None:
                return None
            state["stream"].close()
            final = posixpath.join(root, _relative(state["name"]))
            filesystem.move(state["tmp"], final)
            row = (state["name"], state["lines"], state["bytes"])
            state.update(stream=None, tmp=None, lines=0, bytes=0)
            return row

        for pdf in batches:
            done = []
            if len(pdf) == 0:
                continue
            change = pdf["file_name"].ne(pdf["file_name"].shift())
            for _, run in pdf.groupby(change.cumsum(), sort=False):
                name = run["file_name"].iat[0]
                if name != state["name"]:
                    row = close()
                    if row:
                        done.append(row)
                    final = posixpath.join(root, _relative(name))
                    filesystem.create_dir(posixpath.dirname(final), recursive=True)
                    state["tmp"] = f"{final}.{attempt}.tmp"
                    state["stream"] = filesystem.open_output_stream(state["tmp"])
                    state["name"] = name
                data = ("\n".join(run["line"].tolist()) + "\n").encode("utf-8")
                state["stream"].write(data)
                state["lines"] += len(run)
                state["bytes"] += len(data)
            if done:
                yield pd.DataFrame(done, columns=["file_name", "lines", "bytes"])
        row = close()
        if row:
            yield pd.DataFrame([row], columns=["file_name", "lines", "bytes"])

    return write


def export_text_files(lines: DataFrame, out_dir: str, stats_path: str) -> DataFrame:
    """Write each file's distinct lines in ``line_no`` order under ``out_dir``.

    Returns ``(file_name, lines, bytes)`` per written file, read back from
    ``stats_path`` where the write job stored it.
    """
    spark = lines.sparkSession
    ordered = (lines.select("file_name", "line_no", "line")
               .repartition("file_name").sortWithinPartitions("file_name", "line_no"))

    def write(staging: str) -> None:
        stats = ordered.select("file_name", "line").mapInPandas(_file_writer(staging), FILE_STATS_SCHEMA)
        stats.write.parquet(stats_path)

    publish(spark, out_dir, write)
    return spark.read.parquet(stats_path)


def export_text_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the corpus into a fresh folder under the shared folder."""
    lines = read_lines(spark, tables_dir, "corpus_lines")
    out = scratch_path(spark, "export")
    return export_text_files(lines, f"{out}/files", f"{out}/stats")


def read_exported(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read exported files back as ``(file_name, line_no, line)``, names relative to ``out_dir``."""
    from textloom.sources.lines import scan_line_table
    root = out_dir.rstrip("/")
    table = scan_line_table(spark, root, recursive=True)
    marker = root.removeprefix("file:") + "/"
    return table.withColumn("file_name", F.substring_index(F.col("file_name"), marker, -1))


# Per-file line counts and sizes the export reports, in DuckDB SQL.
EXPORT_TEXT_FILES_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines)
SELECT file_name, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes FROM lines GROUP BY file_name
"""
