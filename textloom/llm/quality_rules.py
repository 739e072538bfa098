"""Judge texts by rules that vote, weighted by how far each can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import weak_labels
from textloom.llm.common import SPACED_WORD, let, matches, saved, windows
from textloom.llm.weak_labels import vote
from textloom.sources.lines import read_table

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words which occurs twice or more, the first place included.

    Sorting numbers made of a run's hash and its place brings equal runs
    together.  There is room for a part of the hash only, so neighbours that
    agree in it are compared by their whole hashes.
    """
    def div(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b)

    def covered(runs: Column) -> Column:
        n = F.size(runs).cast("long")
        tagged = F.sort_array(F.transform(runs, lambda h, i: F.pmod(h, div(F.lit(2 ** 63 - 1), n)) * n + i))

        def same(a: Column, b: Column) -> Column:
            return F.coalesce((div(a, n) == div(b, n)) & (F.get(runs, (a % n).cast("int")) == F.get(runs, (b % n).cast("int"))), F.lit(False))

        return let(tagged, lambda s: let(F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))),
            lambda x: x % n)), lambda places: F.aggregate(
                F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("long"), lambda total, x: total + x)))

    return let(windows(words, WINDOW), lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(covered(runs)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(SPACED_WORD))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what the rules look at: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` and ``n_repeat_words``.  A null text counts as empty."""
    text = F.col(text_col)
    counts = let(matches(text, SPACED_WORD), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    return docs.withColumns({
        "_counts": counts,
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": repeated_lines(text),
    }).withColumns({c: F.col("_counts")[c] for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")


def rule_votes() -> dict[str, Column]:
    """The rules, over the columns of ``measure``.  They overlap, and each abstains between its limits."""
    n = F.col("n_words")
    return {
        "length": vote(n < 10, n >= 50),
        "symbols": vote(F.col("n_symbols") * 10 > n, F.col("n_symbols") * 50 < n),
        "symbol_share": vote(F.col("n_symbols") * 25 > F.col("word_chars"), F.col("n_symbols") * 200 < F.col("word_chars")),
        "word_length": vote((F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
                            F.col("word_chars").between(3 * n, 10 * n)),
        "repeated_words": vote(F.col("n_repeat_words") * 5 > n, F.col("n_repeat_words") * 20 < n),
        "repeated_lines": vote(F.col("n_dup_lines") * 50 > n, F.col("n_dup_lines") == 0),
    }


def judge(docs: DataFrame, text_col: str = "text", least_quality: float = 0.5) -> DataFrame:
    """Replace the text by its measures, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts under 10 words and those with over a fifth of
    their words in repeated runs: they are never kept.  Of the others, those
    stay whose probability of being good (``quality``), by the votes of all
    rules and the trust these have earned, is at least ``least_quality``.
    Every row gives a row; columns with the names of the new ones are replaced.
    """
    measured = saved(measure(docs, text_col).drop(text_col), "quality-measures")
    votes = rule_votes()
    model = weak_labels.fit(measured.select(*[v.alias(name) for name, v in votes.items()]))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return measured.withColumns({"base_failed": failed, "quality": model.probability(list(votes.values()))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
