"""Check every capture of a URL against the filter lists of its time.

List entries are dated: each adds or removes a domain or a path.  They become
intervals in which a pattern is listed, and captures are joined with the
intervals that hold the moment of their fetch.  Time is cut into periods, which
are dealt to a fixed number of groups in turn.  A capture meets only the
intervals of its own group, so a pattern that matches a large part of all
captures is spread over the groups, and no interval is copied more often than
there are groups, however long it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS, GROUPS = 30, 16


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and every parent domain, and its host with every leading part of its path.

    Scheme, user, port, query and letter case of the host do not count.
    """
    place = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"
    host = F.lower(F.regexp_extract(url, place, 1))
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    parts = F.filter(F.split(F.regexp_extract(url, place, 2), "/"), lambda x: x != "")

    def leading(items: Column, piece) -> Column:
        return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(1), F.size(items)), piece)).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(
        leading(labels, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")),
        leading(F.when(F.size(labels) > 0, parts).otherwise(F.array().cast("array<string>")),
                lambda i: F.concat_ws("/", F.array_join(labels, "."), F.array_join(F.slice(parts, F.lit(1), i), "/")))))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, listed_from, listed_to)`` from dated entries ``(pattern, entered_at, listed)``.

    An entry holds until the next of its pattern, ``listed_to`` excluded and
    null for the last.  Of entries at the same moment, one that lists wins.
    Entries with a null are ignored.
    """
    moments = entries.dropna(subset=["pattern", "entered_at", "listed"]).groupBy("pattern", "entered_at").agg(F.max("listed").alias("listed"))
    following = F.lead("entered_at").over(Window.partitionBy("pattern").orderBy("entered_at"))
    return (moments.withColumn("listed_to", following).where("listed")
            .select("pattern", F.col("entered_at").alias("listed_from"), "listed_to"))


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``blocked_by``, the longest pattern that was listed when the URL was fetched.

    Every row stays.  One without a URL, a host or a time is not blocked.
    Equal captures get equal verdicts, and columns with the new names are
    replaced.
    """
    def period(moment: Column) -> Column:
        return F.floor(F.unix_timestamp(moment) / (PERIOD_DAYS * 86400))

    distinct = captures.select(F.col(url_col).alias("_url"), F.col(time_col).cast("timestamp").alias("_time")).dropna().distinct()
    first = period(F.col("listed_from"))
    last = F.least(F.coalesce(period(F.col("listed_to")), first + GROUPS - 1), first + GROUPS - 1)
    pieces = listed_intervals(entries).withColumn("period", F.explode(F.sequence(first, last))).withColumn("group", F.pmod("period", F.lit(GROUPS)))
    asked = (distinct.withColumn("group", F.pmod(period(F.col("_time")), F.lit(GROUPS)))
             .withColumn("pattern", F.explode(url_patterns(F.col("_url")))))
    found = (asked.join(pieces, ["pattern", "group"])
             .where((F.col("_time") >= F.col("listed_from")) & (F.col("listed_to").isNull() | (F.col("_time") < F.col("listed_to"))))
             .groupBy("_url", "_time").agg(F.max(F.struct(F.length("pattern"), "pattern"))["pattern"].alias("_pattern")))
    return (captures.join(found, (F.col(url_col) == F.col("_url")) & (F.col(time_col).cast("timestamp") == F.col("_time")), "left")
            .withColumns({"blocked": F.col("_pattern").isNotNull(), "blocked_by": F.col("_pattern")}).drop(*found.columns))
