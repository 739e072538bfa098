"""Find license notices in texts by diagonal voting.

Runs of words of every text are looked up in the license templates.  A hit at
word ``p`` of a text and word ``t`` of a template votes for the diagonal
``p - t``.  Votes on one diagonal are a literal copy; neighbouring diagonals
are joined, since words may have been added or left out.  A span is verified
by the share of its template that it holds: runs seen twice count once.  Words
marked with ``*`` in a template tell it from its variants and must be there.

Templates are the paragraphs of whole license texts, short notices, and the
names of the Creative Commons licenses.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.common import let, matches, saved, windows
from textloom.sources.lines import read_table

#: Words of a lower-cased text: everything but ASCII marks, white space and capitals.
#: It names the characters of words, as Java takes several times longer to match those outside a set.
WORD = "[0-9a-z\u0080-\U0010FFFF]+"
#: Phrases that name a license by themselves, and notices that count from half their length on.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
#: Words from which a paragraph of a license counts by itself.
PARAGRAPH = 12
#: Words that tell the lesser GPL's paragraphs from those of the GPL.
LESSER = {"lesser", "library"}
#: Parts of Creative Commons licenses, by short and by long name.
VARIANTS = {"by": ["attribution"], "by sa": ["attribution sharealike", "attribution share alike"],
            "by nc": ["attribution noncommercial", "attribution non commercial"],
            "by nd": ["attribution noderivatives", "attribution noderivs", "attribution no derivatives"],
            "by nc sa": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
            "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution non commercial no derivatives"]}


def license_texts() -> dict[str, str]:
    """Paragraphs of the license texts beside this module, with the label that the file's name starts with.

    The lesser GPL shares much of its wording with the GPL.  Its paragraphs
    are its own where they name the library; the others speak for the GPL.
    """
    found = {}
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        label = "public-domain" if path.stem == "public-domain" else path.stem.split("-")[0]
        for paragraph in re.split(r"\n\s*\n|\n(?=\s*[0-9]+\. )", path.read_text("utf-8")):
            words = re.findall(WORD + r"\*?", paragraph.lower())
            own = next((i for i, word in enumerate(words) if word in LESSER), None) if "lesser" in path.stem else None
            if own is not None:
                words[own] += "*"
            if len(words) >= PARAGRAPH:
                found.setdefault(" ".join(words), label if own is None else "lgpl")
    return found


def creative_commons() -> dict[str, str]:
    """Names of all variants, with each version and with none; every word counts."""
    versioned = [(f"{start} {name} {version}", short) for short, long in VARIANTS.items() for version in ("1 0", "2 0", "2 5", "3 0", "4 0")
                 for start, name in [("cc", short), ("licenses", short), *(("commons", name) for name in long)]]
    plain = [(f"{given} under cc {short}", short) for short in VARIANTS for given in ("licensed", "released", "published", "available", "shared")]
    named = [(f"creative commons {name} license", short) for short, long in VARIANTS.items() for name in long]
    return {" ".join(f"{word}*" for word in text.split()): "cc-" + short.replace(" ", "-") for text, short in [*versioned, *plain, *named]}


NOTICES |= license_texts() | creative_commons()
#: Words hashed together: short runs for phrases, longer ones for notices.
PHRASE_RUN, NOTICE_RUN = 2, 4
#: Words by which a copy may be shifted and still be the same span.
SHIFT = 3


def lowered(text: Column) -> Column:
    """Text with A-Z lower-cased; the Kelvin sign and the dotted capital I do not turn into plain letters."""
    return F.lower(F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı")))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(run, template, at, label, phrase, n_runs, length, needed)`` for every run of words of every template."""
    rows = [(i, text, label, text in phrases, len(text.split()), PHRASE_RUN if text in phrases else NOTICE_RUN)
            for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    if sum(row[4] for row in rows) > 100_000:
        raise ValueError("templates of more than 100,000 words in all")
    table = spark.createDataFrame(rows, "template int, text string, label string, phrase boolean, length int, size int")
    marked = F.split("text", " ")
    words = F.split(F.replace("text", F.lit("*"), F.lit("")), " ")
    # Places of the runs that hold a marked word.
    needed = F.when(F.contains("text", F.lit("*")), F.filter(F.sequence(F.lit(0), F.col("length") - F.col("size")), lambda at: F.exists(
        F.slice(marked, at + 1, F.col("size")), lambda word: F.endswith(word, F.lit("*"))))).otherwise(F.array().cast("array<int>"))
    hashed = F.when(F.col("phrase"), windows(words, PHRASE_RUN)).otherwise(windows(words, NOTICE_RUN))
    return table.select("template", "label", "phrase", "length", (F.col("length") - F.col("size") + 1).alias("n_runs"),
                        needed.alias("needed"), F.posexplode(hashed).alias("at", "run"))


def find_spans(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str], least: float) -> DataFrame:
    """``(doc_id, digest, label, phrase, start, end, coverage)`` of every span in ``docs(doc_id, digest, text)``."""
    words = matches(lowered(F.col("text")), WORD)
    both = let(words, lambda w: F.concat(windows(w, PHRASE_RUN), windows(w, NOTICE_RUN)).alias("runs"))
    runs = docs.select("doc_id", "digest", F.explode(F.array(both)).alias("runs")).select(
        "doc_id", "digest", F.size("runs").alias("n"), F.posexplode("runs").alias("place", "run"))
    # The templates are a parameter of at most 100,000 words, so every task can hold them.
    hits = runs.join(F.broadcast(template_runs(docs.sparkSession, phrases, notices)), "run")
    # A text of w words has w - 1 runs of two words, followed by w - 3 of four.
    short = F.when(F.col("n") < 3, F.col("n")).otherwise(F.floor((F.col("n") + NOTICE_RUN - PHRASE_RUN) / 2))
    hits = saved(hits.withColumn("place", F.when(F.col("phrase"), F.col("place")).otherwise(F.col("place") - short).cast("long")), "license-hits")

    text = ["doc_id", "digest", "template"]
    diagonals = hits.distinct().groupBy(*text, "label", "phrase", "length", "n_runs", "needed", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("start"), F.max("place").alias("last"),
        F.collect_set(F.when(~F.col("phrase"), F.col("at"))).alias("seen"))
    exact = diagonals.where("phrase and votes = n_runs").select(
        "doc_id", "digest", "label", "phrase", "start", (F.col("start") + F.col("length") - 1).alias("end"), F.lit(1.0).alias("coverage"))
    in_order = Window.partitionBy(*text).orderBy("diagonal")
    merged = (diagonals.where("not phrase")
              .withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -10 ** 9).over(in_order) > SHIFT).cast("int"))
              .withColumn("span", F.sum("new").over(in_order))
              .groupBy(*text, "label", "phrase", "n_runs", "needed", "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("start").alias("start"), F.max("last").alias("last"))
              .withColumn("held", F.size("seen")).where(F.size(F.array_except("needed", "seen")) == 0))
    # "CC BY" is no name of its own where "CC BY-SA" starts at the same word.
    named = F.size("needed") == F.col("n_runs")
    longest = F.max(F.when(named, F.col("last"))).over(Window.partitionBy("doc_id", "digest", "start"))
    merged = merged.withColumn("longest", longest).where(~named | (F.col("last") == F.col("longest")))
    return exact.unionByName(merged.where(F.col("held") >= F.col("n_runs") * least).select(
        "doc_id", "digest", "label", "phrase", "start", (F.col("last") + NOTICE_RUN - 1).alias("end"),
        (F.col("held") / F.col("n_runs")).alias("coverage")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, least: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add what each text says of licenses.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first
    and last start of the phrases; ``base_labels`` and ``labels``: distinct
    labels of the phrases and of all spans, sorted and comma-joined;
    ``score``: the best coverage of a template.  Texts without a license, null
    ones among them, have 0, null and empty values.  Equal rows get equal
    results; columns with the names of the new ones are replaced.
    """
    digest = F.xxhash64(F.col(text_col))
    spans = find_spans(docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"), F.col(text_col).alias("text")), phrases, notices, least)
    start = F.when(F.col("phrase"), F.col("start"))
    found = saved(spans.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.count(start).alias("_n_base"), F.min(start).alias("_first"), F.max(start).alias("_last"), F.max("coverage").alias("_score"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("_base"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("_labels")), "license-spans")
    counted = docs.withColumns({"n_words": F.regexp_count(lowered(F.col(text_col)), F.lit(WORD)).cast("long"), "_own": digest})
    return counted.join(found, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest")), "left").withColumns({
        "n_base": F.coalesce("_n_base", F.lit(0).cast("long")), "first_word": F.col("_first"), "last_word": F.col("_last"),
        "base_labels": F.coalesce("_base", F.lit("")), "labels": F.coalesce("_labels", F.lit("")),
        "score": F.coalesce("_score", F.lit(0.0))}).drop("_own", *found.columns)


def document_licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
