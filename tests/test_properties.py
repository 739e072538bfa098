"""Laws the jobs must keep on arbitrary small inputs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import line_table
from textloom.functions.text import anagram_key
from textloom.plans import corpus

# Made-up text drawn from letters, accented letters, separators and punctuation.
ALPHABET = "aAbéß Ω\t\x0b\xa0\f,'1😀\r"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts)
def test_counts_sum_to_token_total(spark, lines):
    table = line_table(spark, {"f": lines})
    total = sum(len([t for t in __import__("re").split("[ \t\n\r\f]+", s) if t]) for s in lines)
    got = corpus.word_count(table).collect()
    assert sum(r.n for r in got) == total and all(r.n >= 1 for r in got)


@SETTINGS
@given(texts)
def test_bags_agree_with_counts(spark, lines):
    table = line_table(spark, {"f": lines})
    counts = {r.word: r.n for r in corpus.word_count_normalized(table).collect()}
    bags = Counter(e.word for r in corpus.anagram_bags(table).collect() for e in r["rows"])
    assert dict(bags) == counts


@SETTINGS
@given(st.text(alphabet=ALPHABET, min_size=1, max_size=12), st.randoms())
def test_permutation_keeps_anagram_key(spark, word, rnd):
    shuffled = "".join(rnd.sample(word, len(word)))
    df = spark.createDataFrame([(word,), (shuffled,)], "w string")
    keys = [r[0] for r in df.select(anagram_key("w")).collect()]
    assert keys[0] == keys[1] == "".join(sorted(word))
