import re

from conftest import line_table
from pyspark.sql import functions as F
from textloom.plans import corpus

# The lines of a small made-up book; the third line is empty, the fourth is
# delivered twice and a CRLF file adds a CR to its line.
BOOK = {"book.txt": ["Le chien, la niche", "chien  chine\tniche", "", "L'été 42"],
        "crlf.txt": ["niche\r"]}


def lines(spark):
    table = line_table(spark, BOOK)
    again = table.where("line_no = 4")
    from textloom.sources.lines import distinct_lines
    return distinct_lines(table.unionByName(again), ["line", "loaded_at"])


def test_word_count(spark):
    got = {r.word: r.n for r in corpus.word_count(lines(spark)).collect()}
    assert got == {"42": 1, "L'été": 1, "Le": 1, "chien": 1, "chien,": 1, "chine": 1, "la": 1, "niche": 3}


def test_word_count_normalized_counts_first(spark):
    df = corpus.word_count_normalized(lines(spark))
    assert df.columns == ["n", "word"]
    got = {r.word: r.n for r in df.collect()}
    assert got == {"chien": 2, "chine": 1, "l": 1, "la": 1, "le": 1, "niche": 3, "t": 1}


def test_anagram_sets_drop_duplicates(spark):
    got = {r.key: r.members for r in corpus.anagram_sets(lines(spark)).collect()}
    assert got["cehin"] == ["chien", "chine", "niche"]
    assert got[",cehin"] == ["chien,"]
    assert got["'Ltéé"] == ["L'été"]
    assert sum(len(m) for m in got.values()) == 8


def test_anagram_bags_keep_duplicates(spark):
    got = {r["group"]: [(e.key, e.word) for e in r["rows"]] for r in corpus.anagram_bags(lines(spark)).collect()}
    assert got["cehin"] == [("cehin", "chien")] * 2 + [("cehin", "chine")] + [("cehin", "niche")] * 3
    assert got["l"] == [("l", "l")] and got["t"] == [("t", "t")]


def test_word_lists_match_bags(spark):
    lists = {r.key: r.words for r in corpus.anagram_word_lists(lines(spark)).collect()}
    assert lists["cehin"] == "chien,chien,chine,niche,niche,niche"


def test_corpus_tokens_positions(spark):
    rows = corpus.corpus_tokens(line_table(spark, {"f": [" a  b", "c ", ""]})).collect()
    assert sorted((r.line_no, r.position, r.token) for r in rows) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]


def test_line_byte_offsets_match_running_sum(spark):
    text = ["é;1", "nosep", "", "k;v;w\r", "x" * 5]
    got = {r.line_no: (r.offset, r.bytes) for r in corpus.line_byte_offsets(line_table(spark, {"f": text})).collect()}
    want, pos = {}, 0
    for i, line in enumerate(text, 1):
        size = len(line.encode("utf-8"))
        want[i] = (pos, size)
        pos += size + 1
    assert got == want


def test_line_index_against_plain_python(spark):
    # Made-up lines with a vertical tab, a no-break space, CRLF, accents, a
    # blank line and a repeated delivery of line 2.
    text = ["Le chien,\x0bla niche", "L'été 42", "", "  a\u00a0b  c\r", "\t\f"]
    df = line_table(spark, {"f": text}).unionByName(line_table(spark, {"f": text[:2]}).where("line_no = 2"))
    got = {r.line_no: (r.offset, r.bytes, r.tokens, r.words)
           for r in corpus.corpus_line_index(df, drop_copies=True).collect()}
    want, pos = {}, 0
    for i, line in enumerate(text, 1):
        size = len(line.encode("utf-8"))
        toks = [t for t in re.split("[ \t\n\r\f]+", line) if t]
        wrds = [w for w in re.split("[^a-z]+", line.lower()) if w]
        want[i] = (pos, size, len(toks), len(wrds))
        pos += size + 1
    assert got == want


def test_file_stats_and_totals(spark):
    stats = {r.file_name: r for r in corpus.file_text_stats(lines(spark)).collect()}
    assert (stats["book.txt"].lines, stats["book.txt"].blank_lines, stats["book.txt"].tokens) == (4, 1, 9)
    assert stats["crlf.txt"].bytes == len("niche\r".encode()) + 1
    totals = corpus.corpus_token_totals(lines(spark)).first()
    assert (totals.lines, totals.files, totals.tokens, totals.distinct_tokens) == (5, 2, 10, 8)


def test_top_words_ranks_ties_by_word(spark):
    top = corpus.top_words(lines(spark), k=3).collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(1, "niche", 3), (2, "chien", 2), (3, "chine", 1)]


def test_upper_text_full_mapping(spark):
    got = corpus.upper_lines(line_table(spark, {"f": ["straße é 1\r"]})).first().upper
    assert got == "STRASSE É 1\r"


def test_distinct_estimates_on_small_and_empty_input(spark):
    from textloom.plans import estimates
    est = estimates.approx_distinct_words(lines(spark)).first()
    assert (est.distinct_tokens, est.distinct_words) == (8.0, 7.0)
    none = estimates.approx_distinct_words(lines(spark).where("false")).first()
    assert (none.distinct_tokens, none.distinct_words) == (0.0, 0.0)


def fixed_plan(spark, made):
    """The plan of ``made()`` as text, with repeated parts shown once."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        return made()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_file_keywords_read_the_counts_once(spark):
    table = line_table(spark, {"a": ["oak oak", None, ""], "b": ["1", "OAK elm"], "c": [None]})
    table = table.unionByName(line_table(spark, {"x": ["fir"]}).withColumn("file_name", F.lit(None).cast("string")))
    plan = fixed_plan(spark, lambda: corpus.file_keywords(table))
    assert plan.count("Generate explode") == 1 and "Join" not in plan and "ReusedExchange" not in plan
    # Lines without a file name make no file of their own, but their words are ranked.
    assert {tuple(r) for r in corpus.file_keywords(table).collect()} == {
        ("a", 1, "oak", 2, 2, 0.81093), ("b", 1, "elm", 1, 1, 1.098612), ("b", 2, "oak", 1, 2, 0.405465), (None, 1, "fir", 1, 1, 1.098612)}
    assert corpus.file_keywords(table.where("false")).count() == 0


def test_file_keywords_leave_out_words_of_all_files(spark):
    table = line_table(spark, {"a": ["oak elm oak the", "ash"], "b": ["the fir"], "c": ["the elm"], "d": ["The 1"]})
    found = corpus.file_keywords(table, k=2).orderBy("file_name", "rank")
    assert [tuple(r) for r in found.collect()] == [
        ("a", 1, "oak", 2, 1, 2.772589), ("a", 2, "ash", 1, 1, 1.386294), ("b", 1, "fir", 1, 1, 1.386294),
        ("c", 1, "elm", 1, 2, 0.693147)]


def test_collocations_stay_within_lines(spark):
    found = corpus.word_collocations(line_table(spark, {"a": ["la la, la", "le-la", "", "le"], "b": ["La le"]}))
    assert {(r.first, r.second): (r.n, r.lift) for r in found.collect()} == {
        ("la", "la"): (2, 2 * 4 / (3 * 3)), ("le", "la"): (1, 4 / 3), ("la", "le"): (1, 4 / 3)}


def test_collocations_count_the_pairs_once(spark):
    table = line_table(spark, {"a": ["la le la", None, "", "la"], "b": ["1 la 2", "LE-la"]})
    assert fixed_plan(spark, lambda: corpus.word_collocations(table)).count("Generate inline") == 1
    found = corpus.word_collocations(table).collect()
    assert {tuple(r) for r in found} == {("la", "le", 1, 3.0), ("le", "la", 2, 1.5)}
    assert corpus.word_collocations(table.where("file_name = 'c'")).count() == 0


def test_first_seen_reads_only_loads_with_new_words(spark):
    rows = [("a", 1, "oak elm", 2), ("b", 1, "Oak", 2), ("b", 2, "oak oak", 1), ("c", 1, "oak", 1), ("c", 2, "fir", None),
            ("a", 2, "elm", 3), ("d", 1, "oak elm", 4), ("d", 2, "ash", 5), ("e", 1, "42", 6), ("e", 2, "elm", None)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string, day int").selectExpr(
        "file_name", "line_no", "line", "timestamp_seconds(day * 86400) AS loaded_at")
    day = "CAST(unix_seconds({}) / 86400 AS INT) AS day"
    opening = corpus.opening_lines(table).selectExpr(day.format("loaded_at")).distinct()
    assert {r.day for r in opening.collect()} == {None, 1, 2, 5}
    found = corpus.word_first_seen(table).selectExpr("word", day.format("first_loaded_at"), "files_at_first")
    assert {tuple(r) for r in found.collect()} == {("oak", 1, 2), ("elm", 2, 1), ("fir", None, 0), ("ash", 5, 1)}
