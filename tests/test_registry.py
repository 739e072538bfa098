from collections import Counter

import pytest

from conftest import line_table
from textloom.plans import registry

# Made-up registry records: three relations A, B and C interleaved.
RECORDS = ["A;1;a1", "A;1;a2", "B;1;b1", "C;1;c1", "A;2;p", "A;2;q", "A;3;x", "B;3;y", "B;3;y;ignored", "B;01;z"]


def test_fanout_matches_join(spark):
    lines = line_table(spark, {"r": RECORDS})
    fan = {r.key: (r.tags, r.records, r.output_rows) for r in registry.tagged_join_fanout(lines).collect()}
    assert fan == {"1": (3, 4, 5), "2": (1, 2, 0), "3": (2, 3, 2), "01": (1, 1, 0)}
    unmatched = {r.key: (r.tag, r.records) for r in registry.tagged_unmatched_keys(lines).collect()}
    assert unmatched == {"2": ("A", 2), "01": ("B", 1)}
    profile = {r.tag: (r.records, r.keys) for r in registry.tag_profile(lines).collect()}
    assert profile == {"A": (5, 3), "B": (4, 3), "C": (1, 1)}


def test_rejects(spark):
    lines = line_table(spark, {"r": RECORDS + ["owner;123;", "permit;77", ""]})
    rej = {r.line: r.n_fields for r in registry.tagged_rejects(lines).collect()}
    assert rej == {"owner;123;": 2, "permit;77": 2, "": 0}


def test_fanout_of_billions_of_records(spark):
    # Made-up counts: the squares of such groups exceed 64 bits.
    counts = spark.createDataFrame([("k", "a", 4_000_000_000), ("k", "b", 3)], "key string, tag string, n long")
    assert [tuple(r) for r in registry._fanout(counts).collect()] == [("k", 2, 4_000_000_003, 12_000_000_000)]
