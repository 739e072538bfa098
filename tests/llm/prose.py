"""Made-up documents for tests."""

import pytest

WORDS = "the quick brown fox jumps over the lazy dog while seven small birds sing in an old green tree near our house".split()


def sentence(start, n=40, step=1):
    """Made-up prose: words picked in turn, with a different step for each text."""
    return " ".join(WORDS[(start + i * step) % len(WORDS)] + (str(i % 7) if step > 1 and i % 5 == 0 else "") for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, empty and long texts, repeated rows and ids, and columns that operators add themselves."""
    rows = [(1, sentence(0), "a"), (1, sentence(0), "a"), (2, None, None), (3, "", "b"), (4, " \t\n ", "b"),
            (5, sentence(3, 30_000, 7), "a"), (None, sentence(5), None), (None, None, "a"), (6, "école ÉCOLE 漢字 \U0001F600 \x00", "c"),
            (7, "x" * 50_000, "c")]
    clashing = "size long, score double, quality double, label string, target double, taken long, fingerprint string, blocked boolean, n_words long"
    return spark.createDataFrame([r + (None,) * 9 for r in rows], f"doc_id long, text string, source string, {clashing}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
