"""Jobs over a text corpus held as a line table.

Every job first reduces the table to distinct lines (a line delivered twice
counts once), then tokenizes each line where it sits and aggregates with a
map-side combine.  Two token kinds exist:

* whitespace tokens: runs of characters other than space, tab, LF, CR and
  form feed, kept exactly as written;
* normalized words: runs of ASCII a-z in the lower-cased line.

Functions named ``*_query`` take ``(spark, tables_dir)`` and read the
``corpus_lines`` table of that folder; the others take DataFrames.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import (NON_LETTER_RUN, anagram_key, normalized_words, punctuation_tokens, strip_cr, upper_text,
                                     whitespace_split, whitespace_tokens)
from textloom.operators.aggregates import expand_counted, group_to_bag
from textloom.operators.offsets import with_byte_offsets
from textloom.sources.lines import read_lines, read_table

TABLE = "corpus_lines"

# ---------------------------------------------------------------- tokens


def tokens(lines: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace token (column ``word``)."""
    return (lines.select(*(keep or []), F.explode(whitespace_split(text)).alias("word"))
            .where(F.col("word") != ""))


def words(lines: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per normalized word (column ``word``)."""
    return (lines.select(*(keep or []), F.explode(F.split(F.lower(F.col(text)), NON_LETTER_RUN)).alias("word"))
            .where(F.col("word") != ""))


def _count_words(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- counts


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of every raw whitespace token."""
    return _count_words(tokens(lines))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """``(n, word)``: occurrences of every normalized word, count first."""
    return _count_words(words(lines)).select("n", "word")


def word_count_upper(lines: DataFrame) -> DataFrame:
    """``(word, n)``: whitespace tokens upper-cased by full Unicode rules.

    Upper-casing never creates or removes a separator, so the whole line is
    upper-cased once before tokenizing.
    """
    return _count_words(tokens(lines.select(upper_text("line").alias("line"))))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``(file_name, word, n)``: normalized word occurrences per file."""
    return (words(lines, keep=["file_name"]).groupBy("file_name", "word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``(word, files)``: number of files in which each normalized word occurs."""
    per_file = words(lines, keep=["file_name"]).select("word", "file_name").distinct()
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def punctuation_word_count(lines: DataFrame) -> DataFrame:
    """``(n, word)``: lower-cased words split only at space, double quote, comma, parentheses and asterisk."""
    found = lines.select(F.explode(punctuation_tokens(F.lower(strip_cr("line")))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("n", "word")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the k most frequent normalized words.

    Ties are broken by the word, so the cut is unique.  Each partition keeps
    its own top k before the merge.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    top = _count_words(words(lines)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n")


def corpus_token_totals(lines: DataFrame) -> DataFrame:
    """One row: lines, files, tokens, distinct_tokens, words, distinct_words."""
    a = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
    b = word_count(lines).agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens"))
    c = _count_words(words(lines)).agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    cols = ["lines", "files", "tokens", "distinct_tokens", "words", "distinct_words"]
    merged = a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    return merged.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in cols])


def file_text_stats(lines: DataFrame) -> DataFrame:
    """``(file_name, lines, blank_lines, tokens, bytes)`` per file."""
    n_tokens = F.size(whitespace_tokens("line"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n_tokens == 0).alias("blank_lines"),
        F.sum(n_tokens).cast("long").alias("tokens"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))


def repeated_line_texts(lines: DataFrame) -> DataFrame:
    """``(line, positions, files)`` for non-blank texts found at two or more positions."""
    texts = (lines.where(F.size(whitespace_tokens("line")) > 0)
             .select("file_name", strip_cr("line").alias("text")))
    return (texts.groupBy("text")
            .agg(F.count(F.lit(1)).alias("positions"), F.count_distinct("file_name").alias("files"))
            .where(F.col("positions") >= 2)
            .select(F.col("text").alias("line"), "positions", "files"))


def opening_lines(lines: DataFrame) -> DataFrame:
    """The lines of those loads that first brought some normalized word.

    Lines without a load time stay where a word has no other.
    """
    first = words(lines, keep=["loaded_at"]).groupBy("word").agg(F.min("loaded_at").alias("first"))
    loads = F.broadcast(first.select("first").distinct())
    return lines.join(loads, F.col("loaded_at").eqNullSafe(F.col("first")), "left_semi")


def word_first_seen(lines: DataFrame) -> DataFrame:
    """``(word, first_loaded_at, files_at_first)`` per normalized word.

    Loads that brought no word first are left out before words are counted
    per file.  Each file then keeps the earliest load time of a word, and the
    earliest of all picks the number of files.  All steps combine map-side,
    so a frequent word never gathers its occurrences in one task.
    """
    in_file = (words(opening_lines(lines), keep=["file_name", "loaded_at"])
               .groupBy("word", "file_name").agg(F.min("loaded_at").alias("loaded_at")))
    per_time = in_file.groupBy("word", "loaded_at").agg(F.count("file_name").alias("files"))
    return per_time.groupBy("word").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.coalesce(F.min_by(F.when(F.col("loaded_at").isNotNull(), F.col("files")), "loaded_at"),
                   F.lit(0)).cast("long").alias("files_at_first"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(file_name, rank, word, n, files, score)``: the k words that most set each file apart.

    ``score`` is ``n * ln(number of files / files with the word)``, rounded
    to 6 decimals; words with score 0 are left out and ties go by the word.
    """
    # A window leaves the counts with their words; counting files apart would read all of them once more.
    per_file = word_count_per_file(lines).withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("word")))
    total = lines.select(F.count_distinct("file_name")).scalar()
    scored = per_file.withColumn("score", F.round(F.col("n") * F.log(total / F.col("files")), 6))
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("file_name", "rank", "word", "n", "files", "score"))


def word_collocations(lines: DataFrame) -> DataFrame:
    """``(first, second, n, lift)``: neighbouring normalized words of a line, in reading order.

    ``lift`` is how many times more often the pair occurs than if words
    followed each other at random.
    """
    found = lines.select(normalized_words("line").alias("w")).where(F.size("w") > 1)
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second"))
    # Saying that no word is null keeps all uses of the counts alike, so Spark makes them once.
    side_by_side = found.select(F.inline(neighbours)).where("first IS NOT NULL AND second IS NOT NULL")
    pairs = side_by_side.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    starts, ends = (pairs.groupBy(side).agg(F.sum("n").cast("double").alias(f"n_{side}")) for side in ("first", "second"))
    total = starts.select(F.sum("n_first")).scalar()
    return pairs.join(starts, "first").join(ends, "second").select(
        "first", "second", "n", (F.col("n") * total / (F.col("n_first") * F.col("n_second"))).alias("lift"))


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, position, token)``: every token with its place.

    The split and the leading-separator flag are computed once per line,
    below the generator, so a token row never carries its line along.
    """
    split = lines.select("file_name", "line_no", whitespace_split("line").alias("_pieces"))
    flagged = split.select("file_name", "line_no", "_pieces",
                           F.when(F.get("_pieces", 0) == "", 0).otherwise(1).alias("_shift"))
    exploded = flagged.select("file_name", "line_no", "_shift", F.posexplode("_pieces").alias("pos", "token"))
    return (exploded.where(F.col("token") != "")
            .select("file_name", "line_no", (F.col("pos") + F.col("_shift")).cast("int").alias("position"), "token"))


def upper_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, upper)``: each line upper-cased by full Unicode rules."""
    return lines.select("file_name", "line_no", upper_text("line").alias("upper"))


def line_byte_offsets(lines: DataFrame, drop_copies: bool = False) -> DataFrame:
    """``(file_name, line_no, offset, bytes)`` for every line.

    With ``drop_copies`` the input may hold repeated deliveries of a line.
    """
    located = with_byte_offsets(lines.select("file_name", "line_no", "line"), drop_copies=drop_copies)
    return located.select("file_name", "line_no", "offset", "bytes")


def corpus_line_index(lines: DataFrame, drop_copies: bool = False) -> DataFrame:
    """``(file_name, line_no, offset, bytes, tokens, words)`` for every line.

    The per-line facts most reports start from, in one table: where the line
    sits in its file, its size, and how many whitespace tokens and normalized
    words it holds.  Counts are array sizes computed where the line sits, so
    the only shuffle is the one that places lines in their blocks for the
    offsets (and removes repeated deliveries when ``drop_copies`` is set).
    """
    located = with_byte_offsets(lines.select("file_name", "line_no", "line"), drop_copies=drop_copies)
    return located.select("file_name", "line_no", "offset", "bytes",
                          F.size(whitespace_tokens("line")).cast("long").alias("tokens"),
                          F.size(normalized_words("line")).cast("long").alias("words"))


# ---------------------------------------------------------------- anagrams


def distinct_with_key(occurrences: DataFrame) -> DataFrame:
    """``(key, word)`` for each distinct word; the key is computed once per word."""
    return occurrences.select("word").distinct().withColumn("key", anagram_key("word"))


def anagram_sets(lines: DataFrame) -> DataFrame:
    """``(key, members)``: distinct raw tokens grouped by anagram key."""
    keyed = distinct_with_key(tokens(lines))
    return keyed.groupBy("key").agg(F.sort_array(F.collect_list("word")).alias("members"))


def anagram_sets_normalized(lines: DataFrame) -> DataFrame:
    """``(key, members)``: distinct normalized words grouped by anagram key."""
    keyed = distinct_with_key(words(lines))
    return keyed.groupBy("key").agg(F.sort_array(F.collect_list("word")).alias("members"))


def anagram_set_sizes(lines: DataFrame) -> DataFrame:
    """``(size, groups)``: how many anagram keys have each number of members."""
    sizes = distinct_with_key(tokens(lines)).groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("groups"))


def largest_anagram_sets(lines: DataFrame, k: int = 50) -> DataFrame:
    """``(rank, key, size, members)``: the k largest groups of two or more words.

    Sizes are counted without building member lists; members are collected
    only for the k winning keys, a side whose size is bounded by k.
    """
    keyed = distinct_with_key(words(lines))
    order = [F.col("size").desc(), F.col("key").asc()]
    top = (keyed.groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("size"))
           .where(F.col("size") >= 2).orderBy(*order).limit(k))
    members = (keyed.join(F.broadcast(top.select("key")), "key")
               .groupBy("key").agg(F.sort_array(F.collect_list("word")).alias("members")))
    return (top.join(members, "key")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "key", "size", "members"))


def anagram_word_counts(lines: DataFrame) -> DataFrame:
    """``(key, word, n)``: compact anagram bags, one row per distinct normalized word."""
    return _count_words(words(lines)).select(anagram_key("word").alias("key"), "word", "n")


def anagram_bags(lines: DataFrame) -> DataFrame:
    """``(group, rows)``: every normalized word occurrence, as ``(key, word)``, per key.

    Built from the compact counts, so only distinct words are shuffled and
    collected; the repeats are generated in the final projection.
    """
    return group_to_bag(anagram_word_counts(lines), "key", "word")


def anagram_word_lists(lines: DataFrame) -> DataFrame:
    """``(key, words)``: all occurrences of a key's words, sorted, joined with ','."""
    entries = F.sort_array(F.collect_list(F.struct(F.col("word").alias("v"), F.col("n"))))
    grouped = anagram_word_counts(lines).groupBy("key").agg(entries.alias("_entries"))
    return grouped.select("key", F.array_join(expand_counted(F.col("_entries"), lambda e: e["v"]), ",").alias("words"))


# ---------------------------------------------------------------- queries


def _lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_lines(spark, tables_dir, TABLE, columns)


def _delivered(spark, tables_dir):
    """Lines as delivered, for reports that a repeated line does not change."""
    return read_table(spark, tables_dir, TABLE)


def word_count_query(spark, tables_dir):
    return word_count(_lines(spark, tables_dir))


def word_count_normalized_query(spark, tables_dir):
    return word_count_normalized(_lines(spark, tables_dir))


def word_count_upper_query(spark, tables_dir):
    return word_count_upper(_lines(spark, tables_dir))


def word_count_per_file_query(spark, tables_dir):
    return word_count_per_file(_lines(spark, tables_dir))


def word_document_frequency_query(spark, tables_dir):
    return word_document_frequency(_delivered(spark, tables_dir))


def punctuation_word_count_query(spark, tables_dir):
    return punctuation_word_count(_lines(spark, tables_dir))


def top_words_query(spark, tables_dir):
    return top_words(_lines(spark, tables_dir))


def corpus_token_totals_query(spark, tables_dir):
    return corpus_token_totals(_lines(spark, tables_dir))


def file_text_stats_query(spark, tables_dir):
    return file_text_stats(_lines(spark, tables_dir))


def repeated_line_texts_query(spark, tables_dir):
    return repeated_line_texts(_lines(spark, tables_dir))


def word_first_seen_query(spark, tables_dir):
    return word_first_seen(_delivered(spark, tables_dir))


def file_keywords_query(spark, tables_dir):
    return file_keywords(_lines(spark, tables_dir))


def word_collocations_query(spark, tables_dir):
    return word_collocations(_lines(spark, tables_dir))


def corpus_tokens_query(spark, tables_dir):
    return corpus_tokens(_lines(spark, tables_dir))


def upper_text_query(spark, tables_dir):
    return upper_lines(_lines(spark, tables_dir))


def line_byte_offsets_query(spark, tables_dir):
    return line_byte_offsets(read_table(spark, tables_dir, TABLE), drop_copies=True)


def corpus_line_index_query(spark, tables_dir):
    return corpus_line_index(read_table(spark, tables_dir, TABLE), drop_copies=True)


def anagram_sets_query(spark, tables_dir):
    return anagram_sets(_delivered(spark, tables_dir))


def anagram_sets_normalized_query(spark, tables_dir):
    return anagram_sets_normalized(_delivered(spark, tables_dir))


def anagram_set_sizes_query(spark, tables_dir):
    return anagram_set_sizes(_delivered(spark, tables_dir))


def largest_anagram_sets_query(spark, tables_dir):
    return largest_anagram_sets(_delivered(spark, tables_dir))


def anagram_word_counts_query(spark, tables_dir):
    return anagram_word_counts(_lines(spark, tables_dir))


def anagram_bags_query(spark, tables_dir):
    return anagram_bags(_lines(spark, tables_dir))


def anagram_word_lists_query(spark, tables_dir):
    return anagram_word_lists(_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT_LINES = "lines AS (SELECT DISTINCT file_name, line_no, line, loaded_at FROM corpus_lines)"
_TOKENS = "toks AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM lines)"
_WORDS = "wrds AS (SELECT file_name, loaded_at, unnest(regexp_extract_all(lower(line), '[a-z]+')) AS word FROM lines)"
_KEY = "array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '')"

WORD_COUNT_SQL = f"""
WITH {_DISTINCT_LINES}, {_TOKENS}
SELECT word, count(*) AS n FROM toks GROUP BY word
"""

PUNCTUATION_WORD_COUNT_SQL = f"""
WITH {_DISTINCT_LINES},
w AS (SELECT unnest(regexp_extract_all(lower(regexp_replace(line, '\\r$', '')), '[^ ",()*]+')) AS word FROM lines)
SELECT count(*) AS n, word FROM w GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}
SELECT count(*) AS n, word FROM wrds GROUP BY word
"""

# DuckDB's upper maps 'ß' to a capital sharp s; full Unicode rules give 'SS'.
WORD_COUNT_UPPER_SQL = f"""
WITH {_DISTINCT_LINES}, {_TOKENS}
SELECT upper(replace(word, 'ß', 'SS')) AS word, count(*) AS n FROM toks GROUP BY 1
"""

WORD_COUNT_PER_FILE_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}
SELECT file_name, word, count(*) AS n FROM wrds GROUP BY file_name, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}
SELECT word, count(DISTINCT file_name) AS files FROM wrds GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}, c AS (SELECT word, count(*) AS n FROM wrds GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""

FILE_KEYWORDS_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}, c AS (SELECT file_name, word, count(*) AS n FROM wrds GROUP BY 1, 2),
d AS (SELECT word, count(*) AS files FROM c GROUP BY 1),
s AS (SELECT file_name, word, n, files, round(n * ln((SELECT count(DISTINCT file_name) FROM lines) / files), 6) AS score FROM c JOIN d USING (word)),
r AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, files, score
      FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10
"""

WORD_COLLOCATIONS_SQL = f"""
WITH {_DISTINCT_LINES}, w AS (SELECT regexp_extract_all(lower(line), '[a-z]+') AS w FROM lines),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2)
SELECT first, second, n, CAST(n AS DOUBLE) * CAST(sum(n) OVER () AS DOUBLE)
       / (CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) * CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE)) AS lift
FROM c
"""

CORPUS_TOKEN_TOTALS_SQL = f"""
WITH {_DISTINCT_LINES}, {_TOKENS}, {_WORDS}
SELECT (SELECT count(*) FROM lines) AS lines,
       (SELECT count(DISTINCT file_name) FROM lines) AS files,
       (SELECT count(*) FROM toks) AS tokens,
       (SELECT count(DISTINCT word) FROM toks) AS distinct_tokens,
       (SELECT count(*) FROM wrds) AS words,
       (SELECT count(DISTINCT word) FROM wrds) AS distinct_words
"""

FILE_TEXT_STATS_SQL = f"""
WITH {_DISTINCT_LINES},
t AS (SELECT file_name, line, len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS k FROM lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE k = 0) AS blank_lines,
       CAST(sum(k) AS BIGINT) AS tokens, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
FROM t GROUP BY file_name
"""

REPEATED_LINE_TEXTS_SQL = f"""
WITH {_DISTINCT_LINES},
t AS (SELECT file_name, regexp_replace(line, '\\r$', '') AS text FROM lines
      WHERE len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) > 0)
SELECT text AS line, count(*) AS positions, count(DISTINCT file_name) AS files
FROM t GROUP BY text HAVING count(*) >= 2
"""

WORD_FIRST_SEEN_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS},
f AS (SELECT word, min(loaded_at) AS first_loaded_at FROM wrds GROUP BY word)
SELECT f.word, f.first_loaded_at,
       count(DISTINCT w.file_name) FILTER (WHERE w.loaded_at = f.first_loaded_at) AS files_at_first
FROM f JOIN wrds w ON w.word = f.word GROUP BY f.word, f.first_loaded_at
"""

CORPUS_TOKENS_SQL = f"""
WITH {_DISTINCT_LINES},
t AS (SELECT file_name, line_no, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM lines)
SELECT file_name, line_no, CAST(p AS INTEGER) AS position, toks[p] AS token
FROM t, range(1, len(toks) + 1) r(p)
"""

UPPER_TEXT_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT file_name, line_no, upper(replace(line, 'ß', 'SS')) AS upper FROM lines
"""

LINE_BYTE_OFFSETS_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT file_name, line_no,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       CAST(strlen(line) AS BIGINT) AS bytes
FROM lines
"""

CORPUS_LINE_INDEX_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT file_name, line_no,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       CAST(strlen(line) AS BIGINT) AS bytes,
       CAST(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS BIGINT) AS tokens,
       CAST(len(regexp_extract_all(lower(line), '[a-z]+')) AS BIGINT) AS words
FROM lines
"""

ANAGRAM_SETS_SQL = f"""
WITH {_DISTINCT_LINES}, {_TOKENS}, d AS (SELECT DISTINCT word FROM toks)
SELECT {_KEY} AS key, list_sort(list(word)) AS members FROM d GROUP BY 1
"""

ANAGRAM_SETS_NORMALIZED_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}, d AS (SELECT DISTINCT word FROM wrds)
SELECT {_KEY} AS key, list_sort(list(word)) AS members FROM d GROUP BY 1
"""

ANAGRAM_SET_SIZES_SQL = f"""
WITH {_DISTINCT_LINES}, {_TOKENS}, d AS (SELECT DISTINCT word FROM toks),
s AS (SELECT {_KEY} AS key, count(*) AS size FROM d GROUP BY 1)
SELECT CAST(size AS INTEGER) AS size, count(*) AS groups FROM s GROUP BY size
"""

LARGEST_ANAGRAM_SETS_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}, d AS (SELECT DISTINCT word FROM wrds),
g AS (SELECT {_KEY} AS key, CAST(count(*) AS INTEGER) AS size, list_sort(list(word)) AS members
      FROM d GROUP BY 1 HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY size DESC, key) AS INTEGER) AS rank, key, size, members
FROM g ORDER BY size DESC, key LIMIT 50
"""

ANAGRAM_WORD_COUNTS_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}
SELECT {_KEY} AS key, word, count(*) AS n FROM wrds GROUP BY word
"""

ANAGRAM_BAGS_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}, k AS (SELECT {_KEY} AS key, word FROM wrds)
SELECT key AS "group", list({{'key': key, 'word': word}} ORDER BY word) AS "rows" FROM k GROUP BY key
"""

ANAGRAM_WORD_LISTS_SQL = f"""
WITH {_DISTINCT_LINES}, {_WORDS}, k AS (SELECT {_KEY} AS key, word FROM wrds)
SELECT key, string_agg(word, ',' ORDER BY word) AS words FROM k GROUP BY key
"""
