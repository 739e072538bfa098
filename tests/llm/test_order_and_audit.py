"""Shuffled shards and the audit of filters, against brute-force versions."""

import re
from collections import Counter
from itertools import permutations
from random import Random

from prose import no_docs, odd_docs, sentence
from pyspark.sql import functions as F

from textloom.llm import filter_audit, sharding


def placed(rows):
    return {(r.shard, r.slot): r.doc_id for r in rows}


def test_shards_hold_all_documents_in_random_order(spark, scratch, odd_docs, no_docs):
    spark.range(1003).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 7).cast("int")).alias("text")).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    rows = sharding.shard_documents(docs, 8, bucket_bytes=1000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) == 1 and {(s, i) for s in range(8) for i in range(sizes[s])} == placed(rows).keys()
    assert all(r.text == "é" * (r.doc_id % 7) for r in rows)
    order = [i for _, i in sorted(placed(rows).items())]
    # Neighbours are no longer neighbours, and no part of the table stays in its part of the order.
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 12
    assert all(380 < sum(part) / len(part) < 620 for part in (order[i:i + 250] for i in range(0, 1000, 250)))
    assert placed(sharding.shard_documents(docs, 8, bucket_bytes=1000).collect()) == placed(rows)
    assert placed(sharding.shard_documents(docs, 8, seed=2, bucket_bytes=1000).collect()) != placed(rows)

    # Equal rows are scattered as well.
    same = spark.range(1000).select(F.lit(1).alias("doc_id"), F.lit("copy").alias("text"))
    buckets = sharding.shuffled_buckets(same, 1, 500, "text").groupBy("bucket").count().collect()
    assert len(buckets) == 10 and max(r["count"] for r in buckets) < 150
    odd = sharding.shard_documents(odd_docs.withColumn("slot", F.lit("old")), 4)
    assert odd.count() == odd_docs.count() and odd.drop("shard", "slot").exceptAll(odd_docs).count() == 0
    assert sharding.shard_documents(no_docs).count() == 0


def test_every_order_is_about_as_likely(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(3)], "doc_id long, text string").coalesce(1)
    orders = Counter(tuple(i for _, i in sorted(placed(sharding.shard_documents(docs, 1, seed).collect()).items())) for seed in range(40))
    assert len(orders) == 6 and max(orders.values()) < 20


def test_written_shards_can_be_read_in_order(spark, scratch, odd_docs):
    sharding.write_shards(odd_docs, f"{scratch}/shards", 3)
    first = spark.read.parquet(f"{scratch}/shards/shard=0").collect()
    assert [r.slot for r in first] == list(range(len(first))) and spark.read.parquet(f"{scratch}/shards").count() == odd_docs.count()


def failed_filters(doc_id, text, docs):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search(r"[#$%&*|]", text), any(doc_id is not None and i is not None and i < doc_id and (t or "") == text for i, t, _ in docs))) if fails}


def brute_audit(docs, good, toxic):
    found = {}
    failed = [(part or "", i, failed_filters(i, text, docs)) for i, text, part in docs]
    for part in {p for p, _, _ in failed}:
        shapley = Counter()
        own = [(i, f) for p, i, f in failed if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                found[part, order, step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                            sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), name]
        for key, row in found.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return found


def test_all_orders_of_filters_are_audited(spark, odd_docs, no_docs):
    pick = Random(2)
    texts = [" ".join(f"w{pick.randrange(kinds)}" for _ in range(n)) + end for n in (30, 250) for kinds in (5, 9000) for end in ("", " 100%", "X" * 90)]
    docs = [(i, pick.choice(texts), pick.choice(["aa", "bb", None])) for i in range(90)] + [(7, texts[0], "aa"), (7, texts[0], "bb"), (None, texts[1], "aa"), (91, None, "bb"), (92, "", "")]
    labels = [(i, i % 2, i % 5 == 0 and 1 or 0) for i in range(0, 95, 3)] + [(None, 1, 1), (3, None, None)]
    failures = filter_audit.count_failures(spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = filter_audit.audit_orders(failures).collect()
    want = brute_audit(docs, {i for i, good, _ in labels if good == 1 and i is not None}, {i for i, _, toxic in labels if toxic == 1 and i is not None})
    assert len(rows) == len(want) == 3 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.REPORT] for r in rows} == want

    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    odd = filter_audit.audit_orders(filter_audit.count_failures(odd_docs, none, "source"))
    assert odd.where("step = 1").select(F.sum(F.col("kept") + F.col("removed"))).first()[0] == 120 * odd_docs.count()
    assert filter_audit.audit_orders(filter_audit.count_failures(no_docs, none, "source")).count() == 0


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        items, seen = list(range(n)), set()
        for at in [None, *filter_audit.neighbour_swaps(n)]:
            if at is not None:
                items[at], items[at + 1] = items[at + 1], items[at]
            assert tuple(items) not in seen
            seen.add(tuple(items))
        assert seen == set(permutations(range(n)))
