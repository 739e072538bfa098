"""Audit how document filters act together, in whichever order they are applied.

Documents are counted by the set of filters that they fail.  For each part of
the collection these counts make a decision diagram with one level for each filter,
which is brought into every order by swapping neighbouring levels.  What the
filters remove one after the other lies along the path on which all are passed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.common import SPACED_WORD, let, matches
from textloom.sources.lines import read_table

#: Under 200 words, few different words, many capitals, symbols, and a text that a smaller id has as well.
FILTERS = "ABCDE"
#: A filter order is a row for each filter, so more would give too many.
MOST_FILTERS = 7
REPORT = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
Counts = tuple[int, ...]


@dataclass(slots=True, eq=False)
class Node:
    """Documents of one path: how many there are, and the nodes of those that pass and fail the level's filter."""

    counts: Counts
    passed: Node | None = None
    failed: Node | None = None


def _joined(nodes: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
    """The node with these two below it; equal ones are shared."""
    counts = tuple(a + b for a, b in zip(passed.counts, failed.counts))
    return nodes.setdefault((id(passed), id(failed)), Node(counts, passed, failed))


class Diagram:
    """Counts of documents by the filters they fail, one level for each filter in ``order``."""

    def __init__(self, counts: dict[int, Counts], filters: int):
        """``counts``: for each set of failed filters (bit ``i`` for filter ``i``) the documents, and those of other kinds."""
        none = (0,) * len(next(iter(counts.values())))
        ends: dict[Counts, Node] = {}
        row = [ends.setdefault(c, Node(c)) for c in (counts.get(failed, none) for failed in range(1 << filters))]
        self.order, self.levels = list(range(filters)), []
        for level in reversed(self.order):  # the last filter has the highest bit and stands lowest
            nodes: dict[tuple[int, int], Node] = {}
            row = [_joined(nodes, row[failed], row[failed | 1 << level]) for failed in range(1 << level)]
            self.levels.insert(0, list(nodes.values()))
        self.root = row[0]

    def swap(self, level: int) -> None:
        """Exchange a level with the one below.  Nodes above don't change, as theirs stand for the same documents."""
        below: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            first, second = node.passed, node.failed
            node.passed, node.failed = _joined(below, first.passed, second.passed), _joined(below, first.failed, second.failed)
        self.levels[level + 1] = list(below.values())
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Counts, Counts, Counts]]:
        """For each filter in order: itself, what it keeps and removes of what came to it, and what fails no later one either."""
        node = self.root
        for level, number in enumerate(self.order):
            only = node.failed
            for _ in self.order[level + 1:]:
                only = only.passed
            yield number, node.passed.counts, node.failed.counts, only.counts
            node = node.passed


def neighbour_swaps(items: int) -> Iterator[int]:
    """Places to swap with the next one, in turn, so that every order of the items comes by once."""
    if items < 2:
        return
    left = True
    for inner in [*neighbour_swaps(items - 1), None]:
        yield from range(items - 2, -1, -1) if left else range(items - 1)  # the last item moves through all others
        if inner is not None:
            yield inner + left
        left = not left


def order_steps(counts: dict[int, Counts], filters: str) -> pd.DataFrame:
    """A row for each order and step, from counts ``(documents, good, toxic)`` by failed filters."""
    diagram = Diagram(counts, len(filters))
    fails = [sum(c[0] for failed, c in counts.items() if failed >> i & 1) for i in range(len(filters))]
    rows, total = [], [0] * len(filters)
    for swap in [None, *neighbour_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(filters[i] for i in diagram.order)
        for step, (number, kept, removed, only) in enumerate(diagram.steps(), 1):
            total[number] += removed[0]
            rows.append([order, step, kept[0], removed[0], fails[number] - removed[0], only[0], *removed[1:], number])
    table = pd.DataFrame(rows, columns=["filter_order", "step", *REPORT])
    table["shapley"] = [total[number] for number in table["shapley"]]
    return table


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, by part.

    ``failures`` has ``part``, ``failed`` (bit ``i`` set where filter ``i``
    fails) and the numbers of ``documents``, ``good`` and ``toxic`` ones;
    rows of equal part and filters add up, and no part has more than there are sets of
    filters.  Each part gives a row for each order of the filters' letters
    and each step, with documents ``kept`` after it and ``removed`` by it,
    those that fail its filter but went before (``redundant``), fail no other
    filter (``unique_fails``), or are removed though good or because toxic; and ``shapley``,
    all that its filter removes over all orders.  A null part is the part ``""``.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters")

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {failed: tuple(map(int, own)) for failed, *own in rows[["failed", "documents", "good", "toxic"]].itertuples(index=False)}
        return order_steps(counts, filters).assign(part=rows["part"].iloc[0])

    summed = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])
    schema = ", ".join(["part string, filter_order string, step int", *[f"{c} long" for c in REPORT]])
    return summed.groupBy("part").applyInPandas(report, schema)


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count documents by part and the ``FILTERS`` they fail, as ``audit_orders`` takes them.

    Null texts count as empty.  Of documents with the same text, those with
    the smallest id pass the last filter; one without an id passes it, too.  A document is
    good or toxic if any row of ``labels`` (``doc_id, quality, toxic``) says so.
    """
    text = F.coalesce(text_col, F.lit(""))

    def fails(condition, number: int):
        return F.when(condition, 1 << number).otherwise(0)

    by_words = let(matches(text, SPACED_WORD), lambda words: fails(F.size(words) < 200, 0) + fails(
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words), 1))
    failed = by_words + fails(100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), 2) + fails(text.rlike("[#$%&*|]"), 3)
    # Two hashes with different seeds stand for a text from here on.
    facts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"), failed.alias("failed"),
                        F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("second_hash"))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["hash", "second_hash", "part", "failed", "good", "toxic"]
    each = facts.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy(*kinds, "doc_id").agg(F.count("*").alias("n"))
    # Copies are counted before those of one text meet, so a text that fills a third of the table comes as a few rows.
    copies = each.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
                                      F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    first = F.min("first").over(Window.partitionBy("hash", "second_hash"))
    original = F.col("unnamed") + F.when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0)
    both = F.array(F.struct(F.col("failed"), original.alias("n")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - original).alias("n")))
    counted = (copies.withColumn("least", first).select("part", "good", "toxic", F.explode(both).alias("found")).where("found.n > 0")
               .select("part", "good", "toxic", "found.failed", "found.n"))
    return counted.groupBy("part", "failed").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                                 F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def filter_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the standard filters over all documents, by language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return audit_orders(count_failures(docs, read_table(spark, tables_dir, "labels")))
