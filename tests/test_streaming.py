import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import line_table
from textloom.plans import census, corpus, keyvalue, registry
from textloom.streaming import jobs, queries
from textloom.streaming.batches import read_batches, write_batch
from textloom.streaming.incremental import last_run, stored_word_counts, update_from_table, update_word_counts


# Deliveries below are made-up lines; a later delivery repeats earlier lines on purpose.
def deliver(spark, inbox, i, files):
    line_table(spark, files).write.parquet(os.path.join(inbox, f"d{i:03d}"))


def test_a_batch_is_written_once_and_whole(spark, scratch):
    df, table = spark.range(3).withColumnRenamed("id", "n"), os.path.join(scratch, "table")
    assert read_batches(spark, table, df.schema).count() == 0
    write_batch(df, table, 0)
    write_batch(df, table, 0)
    # What a crash leaves behind: a batch that was being written.
    df.write.parquet(f"{table}/_staging-lost")
    write_batch(df, table, 1)
    assert Counter(r.batch for r in read_batches(spark, table, df.schema).collect()) == {0: 3, 1: 3}
    assert {r.batch for r in read_batches(spark, table, df.schema, before=1).collect()} == {0}


def test_a_tagged_join_completes_a_half_written_batch(spark, scratch):
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    deliver(spark, inbox, 0, {"r": ["A;1;a", "B;1;b"]})

    def run(checkpoint):
        jobs.start_tagged_join(jobs.line_stream(spark, inbox + "/*", 1), out, os.path.join(scratch, checkpoint)).awaitTermination()

    run("first")
    # The pairs of batch 0 were written, its records were not, and Spark runs it again.
    os.rename(f"{out}/records", os.path.join(scratch, "lost"))
    run("again")
    deliver(spark, inbox, 1, {"s": ["C;1;c"]})
    run("again")
    assert sorted(tuple(r) for r in jobs.read_tagged_join(spark, out).collect()) == [
        ("1", "A: a", "B: b"), ("1", "A: a", "C: c"), ("1", "B: b", "C: c")]


def test_word_count_stream_resumes_and_ignores_redelivery(spark, scratch):
    inbox, ckpt, out = (os.path.join(scratch, d) for d in ("inbox", "ckpt", "out"))
    deliver(spark, inbox, 0, {"a": ["x y", "y"]})

    def run():
        updates = jobs.running_word_counts(jobs.line_stream(spark, inbox + "/*", files_per_trigger=1))
        jobs.start_changelog(updates, out, ckpt).awaitTermination()

    run()
    deliver(spark, inbox, 1, {"a": ["x y", "y", "z"]})  # lines 1 and 2 again, then a new line 3
    deliver(spark, inbox, 2, {"b": ["x"]})
    run()
    got = {r.word: r.n for r in jobs.read_current(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]).collect()}
    assert got == {"x": 2, "y": 2, "z": 1}


def test_tagged_join_stream_emits_each_pair_once(spark, scratch):
    inbox, ckpt, out = (os.path.join(scratch, d) for d in ("inbox", "ckpt", "out"))
    deliver(spark, inbox, 0, {"r": ["A;1;a", "B;1;b"]})
    deliver(spark, inbox, 1, {"r": ["A;1;a", "B;1;b", "C;1;c"]})

    def run():
        jobs.start_tagged_join(jobs.line_stream(spark, inbox + "/*", 1), out, ckpt).awaitTermination()

    run()
    deliver(spark, inbox, 2, {"s": ["A;1;a2", "A;2;x"]})
    run()
    got = sorted(tuple(r) for r in jobs.read_tagged_join(spark, out).collect())
    assert got == sorted([("1", "A: a", "B: b"), ("1", "A: a", "C: c"), ("1", "B: b", "C: c"),
                          ("1", "A: a2", "B: b"), ("1", "A: a2", "C: c")])


def test_key_value_stream_updates_offsets_of_late_lines(spark, scratch):
    inbox, ckpt, out = (os.path.join(scratch, d) for d in ("inbox", "ckpt", "out"))
    rows = [("f", 2, "b;2", None)]
    spark.createDataFrame(rows, jobs.LINE_SCHEMA).write.parquet(os.path.join(inbox, "d0"))

    def run():
        jobs.start_key_value_descriptions(jobs.line_stream(spark, inbox + "/*", 1), out, ckpt).awaitTermination()

    run()
    late = [("f", 1, "aa;1", None)]
    spark.createDataFrame(late, jobs.LINE_SCHEMA).write.parquet(os.path.join(inbox, "d1"))
    run()
    got = {r.offset: r.text for r in jobs.read_key_value_descriptions(spark, out).collect()}
    assert got == {0: "key:aa and value: 1", 5: "key:b and value: 2"}


def test_key_value_stream_appends_late_middles_and_redeliveries(spark, scratch):
    inbox, ckpt, out = (os.path.join(scratch, d) for d in ("inbox", "ckpt", "out"))
    # Made-up deliveries: appends, a late middle line, a line with no
    # separator, a second file and a repeated line.
    deliveries = [
        [("f", 1, "a;1"), ("f", 2, "bb;2"), ("g", 1, "x;é")],
        [("f", 4, "d;4"), ("f", 5, "nosep")],
        [("f", 3, "ccc;3"), ("f", 2, "bb;2"), ("g", 2, "y;")],
        [("f", 6, "e;6")],
    ]
    for i, rows in enumerate(deliveries):
        delivery = spark.createDataFrame([(*r, None) for r in rows], jobs.LINE_SCHEMA).coalesce(1)
        delivery.write.parquet(os.path.join(inbox, f"d{i}"))
    jobs.start_key_value_descriptions(jobs.line_stream(spark, inbox + "/*", 1), out, ckpt).awaitTermination()
    got = sorted((r.file_name, r.offset, r.text) for r in jobs.read_key_value_descriptions(spark, out).collect())
    lines = sorted({r for rows in deliveries for r in rows})
    want, pos = [], {}
    for f, _, line in lines:
        if ";" in line:
            k, v = line.split(";", 1)
            want.append((f, pos.get(f, 0), f"key:{k} and value: {v}"))
        pos[f] = pos.get(f, 0) + len(line.encode("utf-8")) + 1
    assert got == sorted(want)


def test_daily_counts_use_utc_day(spark, scratch):
    inbox, ckpt, out = (os.path.join(scratch, d) for d in ("inbox", "ckpt", "out"))
    rows = [("f", 1, "Word word", "2026-03-01 23:30:00"), ("f", 2, "word", "2026-03-02 00:30:00"),
            ("f", 3, "word", None)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string, ts string")
    df.select("file_name", "line_no", "line", F.to_timestamp("ts").alias("loaded_at")).write.parquet(inbox + "/d0")
    updates = jobs.running_daily_word_counts(jobs.line_stream(spark, inbox + "/*"))
    jobs.start_changelog(updates, out, ckpt).awaitTermination()
    got = {(str(r.day), r.word): r.n for r in
           jobs.read_current(spark, out, jobs.DAILY_COUNT_SCHEMA, ["day", "word"]).collect()}
    assert got == {("2026-03-01", "word"): 2, ("2026-03-02", "word"): 1}


def test_incremental_runs_count_each_line_once(spark, scratch):
    first = line_table(spark, {"a": ["x y"]})
    both = line_table(spark, {"a": ["x y", "y z"]})
    update_word_counts(first, scratch)
    update_word_counts(both, scratch)
    update_word_counts(both.unionByName(both), scratch)
    got = {r.word: r.n for r in stored_word_counts(spark, scratch).collect()}
    assert got == {"x": 1, "y": 2, "z": 1}


def test_a_half_made_run_is_done_again(spark, scratch):
    table, store = os.path.join(scratch, "lines"), os.path.join(scratch, "store")
    line_table(spark, {"a": ["x y"]}).write.parquet(table)
    update_from_table(spark, table, store)
    # What a crash leaves behind: counts of a run that recorded no lines.
    spark.createDataFrame([("x", 7)], "word string, n long").write.parquet(f"{store}/_staging-lost/counts")
    line_table(spark, {"b": ["y z"]}).write.mode("append").parquet(table)
    update_from_table(spark, table, store)
    update_from_table(spark, table, store)
    assert {r.word: r.n for r in stored_word_counts(spark, store).collect()} == {"x": 1, "y": 2, "z": 1}
    assert last_run(spark, store) == 1


@pytest.mark.parametrize("name, sql", [
    ("streaming_word_count", corpus.WORD_COUNT_SQL), ("streaming_trees_per_species", census.TREES_PER_SPECIES_SQL),
    ("streaming_join_tagged_records", registry.JOIN_TAGGED_RECORDS_SQL), ("streaming_describe_key_values", keyvalue.DESCRIBE_KEY_VALUES_SQL),
    ("daily_word_counts", jobs.DAILY_WORD_COUNTS_SQL), ("word_count_incremental", corpus.WORD_COUNT_SQL)])
def test_streams_reach_the_batch_answer(spark, data_root, name, sql):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("corpus_lines", "census_lines", "tagged_lines", "kv_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    got = Counter(tuple(r) for r in getattr(queries, name)(spark, folder).collect())
    assert got == Counter(con.sql(sql).fetchall())
