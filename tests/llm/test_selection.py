"""Operators that judge, group or drop whole documents, against brute-force versions."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash
from prose import no_docs, odd_docs, sentence

from textloom.llm import quality_classifier, quality_rules, simhash, weak_labels
from textloom.llm.components import connected_components
from textloom.llm.mixing import mix_sources, source_targets


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(100, 100), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_within_two_bits(spark, odd_docs, no_docs):
    # Long texts that differ in their last words, so that fingerprints lie a few bits apart.
    base = sentence(0, 900, 7).split()
    rows = [(i, " ".join([*base[:900 - i], *sentence(i, i, 3).split()])) for i in range(40)] + [(50, None), (51, ""), (52, "Two words")]
    prints = {i: brute_fingerprint(t) for i, t in rows}
    want = {i: i for i in prints}
    for _ in rows:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                want[a] = want[b] = min(want[a], want[b])
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == want and len(set(want.values())) < len(want)

    assert simhash.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # Rows 2 to 4 and one without an id have no words and are copies of each other.
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 5, 6, 7, None])
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_no_text_is_lost_where_ids_repeat(spark):
    a, b = sentence(0, 60, 3), sentence(5, 60, 7)
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b), (7, b)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [(3, a), (5, b)]


@pytest.mark.parametrize("crowd", [0, 2, 1000])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_all_near_fingerprints_are_connected(spark, monkeypatch, crowd, max_bits):
    monkeypatch.setattr(simhash, "CROWD", crowd)  # from all segments crowded to none
    pick = Random(4)
    prints = {0, -1}
    for _ in range(12):
        prints.add(pick.getrandbits(64) - (1 << 63))
    for _ in range(60):
        changed = pick.choice(sorted(prints)) % (1 << 64)
        for _ in range(pick.randint(1, 4)):
            changed ^= 1 << pick.randrange(64)
        prints.add(changed - (1 << 64) * (changed >> 63))
    want = {p: p for p in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if ((a ^ b) % (1 << 64)).bit_count() <= max_bits:
                want[a] = want[b] = min(want[a], want[b])
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= max_bits for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == want


def test_label_model_trusts_rules_that_agree(spark):
    # Rules 0 and 1 see the same bad texts; rule 2 votes against every third text, whatever it is.
    rows = [(0, 0, i % 3 and 1) if i % 5 == 0 else (1, 1, i % 3 and 1) for i in range(600)]
    model = weak_labels.fit(spark.createDataFrame(rows, "a int, b int, c int"))
    assert model.odds((1, 1, 0)) > 0 > model.odds((0, 0, 1))
    assert weak_labels.fit(spark.createDataFrame([], "a int, b int")).odds((0, 1)) == 0


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {w for at in places.values() if len(at) > 1 for i in at for w in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_measure_exactly_and_drop_junk(spark, odd_docs, no_docs):
    good = [(i, sentence(i, 19 + i % 3, 1 + i % 4)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "%%%" for w in sentence(i, 19, 1 + i % 4).split())) for i in range(12)]
    looped = [(200, "a b c d e f a b c d e f g"), (201, "one line here\nanother\none line here\n\n\n")]
    rows = good + junk + looped
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(text)
    assert all(found[i].kept for i, _ in good if not found[i].base_failed) and not any(found[i].kept for i, _ in junk + looped)
    assert quality_rules.judge(odd_docs).count() == odd_docs.count() and quality_rules.judge(no_docs).count() == 0


def test_quality_classifier_learns_without_labels(spark, odd_docs, no_docs):
    pick = Random(1)

    def varied(n):
        return [pick.choice(["to", "in", "ren", "mal", "sto"]) + pick.choice(["", "ka", "ler", "ning", "dor"]) + pick.choice("aeiou ") for _ in range(n)]

    good = [(i, " ".join(varied(40 + i))) for i in range(300)]
    junk = [(1000 + i, " ".join(w.strip() + "***" for w in varied(60))) for i in range(30)]
    junk += [(2000 + i, " ".join([f"word{i}"] * 50)) for i in range(30)]
    scored = quality_classifier.score_quality(spark.createDataFrame(good + junk, "doc_id long, text string")).collect()
    right = sum((r.quality >= 0.5) == (r.doc_id < 1000) for r in scored)
    assert right >= 0.95 * len(scored)
    assert quality_classifier.score_quality(odd_docs).where("quality between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.score_quality(no_docs).count() == 0


def test_quality_classifier_learns_the_same_again(spark, scratch):
    rows = [(i, sentence(i, 60 + i % 9, 1 + i % 3) if i % 4 else "$$$ WIN " * 30) for i in range(800)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(16).write.parquet(f"{scratch}/docs")
    runs = [quality_classifier.score_quality(spark.read.parquet(f"{scratch}/docs")).orderBy("doc_id").collect() for _ in range(2)]
    assert runs[0] == runs[1]


def test_long_texts_are_measured_in_pieces(monkeypatch):
    texts = [sentence(i, 50 * i, 3).encode() for i in range(9)]
    measured = [quality_classifier.shares(t) for t in texts]
    whole = quality_classifier.features(texts, measured)
    monkeypatch.setattr(quality_classifier, "BLOCK_BYTES", 700)
    assert (quality_classifier.features(texts, measured) == whole).all()
    blocks = list(quality_classifier._blocks(pa.array([*texts, None], pa.binary())))
    assert sum(blocks, []) == [*texts, b""] and all(sum(map(len, b[:-1])) < 700 for b in blocks)


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (1 + i % 9), s) for i in range(400) for s in ("a", "b", "c", None) if s != "a" or i < 40]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r.size for r in mixed)
    assert abs(sum(r.taken for r in mixed) - 1.5 * total) <= 4 and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and sum(r.size for r in own) == own[0].source_size
    again = mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.source, r.taken) for r in again} == {(r.doc_id, r.source, r.taken) for r in mixed}
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0


def test_targets_share_what_small_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 90), (None, 0)], "source string, words long")
    found = {r.source: r.target for r in source_targets(sources, [5.0, 2.0, 1.0], 1.5, 2).collect()}
    # "a" stops at 20; the other 280 words go 2 to 1.
    assert found["a"] == 20 and found[None] == 0 and abs(found["b"] - 280 * 2 / 3) < 1e-6 and abs(found["c"] - 280 / 3) < 1e-6
