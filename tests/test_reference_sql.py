"""Each job against its DuckDB reference SQL on the sf0.01 and odd tables."""

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from textloom.functions import sql as text_sql
from textloom.plans import corpus, documents, estimates
TABLES = ["corpus_lines", "census_lines", "tagged_lines", "kv_lines", "documents"]


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=datetime.timezone.utc)).astimezone(datetime.timezone.utc)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = corpus.corpus_token_totals_query(spark, folder).first()
    est = estimates.approx_distinct_words_query(spark, folder).first()
    assert abs(est.distinct_tokens - exact.distinct_tokens) <= 0.05 * exact.distinct_tokens
    assert abs(est.distinct_words - exact.distinct_words) <= 0.05 * exact.distinct_words
    per_file = {r.file_name: r.distinct_words for r in estimates.approx_distinct_words_per_file_query(spark, folder).collect()}
    counts = corpus.word_count_per_file_query(spark, folder).groupBy("file_name").count().collect()
    for r in counts:
        assert abs(per_file[r.file_name] - r["count"]) <= 0.05 * r["count"]
    top = {r.word: r.n for r in estimates.approx_top_words_query(spark, folder).collect()}
    exact_counts = sorted((r.n for r in corpus.word_count_normalized_query(spark, folder).collect()), reverse=True)
    assert len(top) == min(100, len(exact_counts)) and min(top.values()) >= 0.99 * exact_counts[99]


def test_sql_functions_agree_with_dataframe_forms(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = text_sql.sql_text_functions_query(spark, folder)
    assert rows.count() == corpus.word_count_query(spark, folder).count()
    bad = rows.where("anagram_key != array_join(sort_array(split(word, '')), '') OR upper != upper(word)")
    assert bad.count() == 0
