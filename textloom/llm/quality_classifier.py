"""A quality classifier that needs no labelled texts.

Simple labellers, each right only about some texts, vote on every text.
Expectation-maximisation finds how far each can be trusted, and the resulting
probabilities train a linear scorer on hashed features, which also judges
texts on which the labellers say little.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import exp
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import weak_labels
from textloom.llm.weak_labels import ABSTAIN, AGAINST, FOR, LabelModel
from textloom.sources.lines import read_table

LABELLERS = ["length", "symbols", "symbol_share", "capitals", "exclamations", "same_word", "same_pair", "same_line"]
#: Number of hashed features, and about how many texts the scorer learns from.
SLOTS, TRAINING_TEXTS = 4096, 10_000
#: A block of texts ends at either number.  Long texts are hashed in pieces of so many bytes.
BLOCK_TEXTS, BLOCK_BYTES = 64, 1 << 20
_CAPITALS, _SYMBOLS, _LETTERS = (bytes(range(65, 91)), b"#*$%&|<>", bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def shares(text: bytes) -> dict[str, float]:
    """How much of a text is symbols, capitals, exclamation marks or repeats."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(1, len(words))
    size = len(text)
    return {
        "words": len(words),
        "symbols": (size - len(text.translate(None, _SYMBOLS))) / n,
        "capitals": (size - len(text.translate(None, _CAPITALS))) / max(1, size - len(text.translate(None, _LETTERS))),
        "exclamations": text.count(b"!") / n,
        "same_word": sum(map(eq, words, words[1:])) / n,
        "same_pair": 1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 0.0,
        "same_line": (len(lines) - len(set(lines))) / max(1, len(lines)),
    }


def label(share: dict[str, float]) -> tuple[int, ...]:
    """One vote for each of ``LABELLERS``."""
    def limits(name: str, good: float, bad: float) -> int:
        return FOR if share[name] <= good else AGAINST if share[name] >= bad else ABSTAIN

    return (AGAINST if share["words"] < 3 else FOR if share["words"] >= 50 else ABSTAIN,
            limits("symbols", 0.01, 0.2), limits("symbols", 0.05, 0.4), limits("capitals", 0.1, 0.4),
            limits("exclamations", 0.05, 0.3), limits("same_word", 0.03, 0.2), limits("same_pair", 0.3, 0.6), limits("same_line", 0.1, 0.6))


def features(texts: list[bytes], measured: list[dict[str, float]]) -> np.ndarray:
    """One row of unit length for each text: hashed three-byte sequences and the shares, in ``SLOTS`` slots."""
    data, edges = np.frombuffer(b"".join(texts) + b"\0\0", np.uint8), np.cumsum([0] + [len(t) for t in texts])
    counts = np.zeros(len(texts) * SLOTS, np.int64)
    for start in range(0, edges[-1], BLOCK_BYTES):
        part = data[start:start + BLOCK_BYTES + 2].astype(np.uint32)
        slots = (part[:-2] * 961 + part[1:-1] * 31 + part[2:]) * np.uint32(2654435761) >> np.uint32(20)
        row = np.repeat(np.arange(len(texts)), np.diff(np.clip(edges, start, start + BLOCK_BYTES)))
        counts += np.bincount(row * SLOTS + slots, minlength=len(counts))
    x = counts.reshape(len(texts), SLOTS).astype(np.float32)
    x = np.sqrt(x / np.maximum(1, x.sum(axis=1, keepdims=True)))
    for name in ("symbols", "capitals", "exclamations", "same_word", "same_pair", "same_line"):
        x[:, zlib.crc32(name.encode()) % SLOTS] += np.sqrt([min(1.0, m[name]) for m in measured])
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in turn, few enough at a time to hold in memory beside their features."""
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if len(block) == BLOCK_TEXTS or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def votes(text: Column) -> Column:
    """The labellers' votes on a text, as an array; a null text counts as empty."""
    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([label(shares(t)) for block in _blocks(texts) for t in block], pa.list_(pa.int32()))

    return vote(text)


def train(docs: DataFrame, labels: LabelModel, text_col: str = "text", texts: int = TRAINING_TEXTS, passes: int = 4) -> np.ndarray:
    """Weights of the linear scorer; the last is the constant.

    It learns from a random sample of about ``texts`` texts.  These are
    shuffled into one task, as neighbours in a table are often alike, and
    the task holds one block of features at a time.  Their order is drawn
    where they are read, so that runs over the same files learn the same.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moved = np.zeros(SLOTS + 1, np.float32), np.full(SLOTS + 1, 1e-6, np.float32)
        for batch in batches:
            for block in _blocks(batch.column(0)):
                measured = [shares(t) for t in block]
                good = np.array([1 / (1 + exp(-labels.odds(label(m)))) for m in measured], np.float32)
                x = np.hstack([features(block, measured), np.ones((len(block), 1), np.float32)])
                for start in [*range(0, len(block), 8)] * passes:
                    own, wanted = x[start:start + 8], good[start:start + 8]
                    change = (wanted - 1 / (1 + np.exp(-own @ weights))) @ own / len(own)
                    moved += change ** 2
                    weights += 0.5 * change / np.sqrt(moved)
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(float)]})

    share = min(1.0, texts / max(1, docs.count()))
    sample = docs.select(text_col, F.rand(1).alias("_turn")).sample(share, seed=1).repartition(1).sortWithinPartitions("_turn", text_col)
    learnt = sample.mapInArrow(learn, "weights array<double>").first()
    return np.array(learnt[0], np.float32) if learnt else np.zeros(SLOTS + 1, np.float32)


def score_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``quality``, the probability that a text is worth keeping, learnt from the texts themselves.

    Null and empty texts are scored like any others (low, where longer texts
    dominate).  An existing column ``quality`` is replaced; an empty table
    gives an empty result.
    """
    labels = weak_labels.fit(docs.select(votes(F.col(text_col)).alias("votes")).select(
        *[F.col("votes")[i].alias(name) for i, name in enumerate(LABELLERS)]))
    weights = train(docs, labels, text_col)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [features(block, [shares(t) for t in block]) @ weights[:-1] + weights[-1] for block in _blocks(texts)]
        return pa.array(1 / (1 + np.exp(-np.concatenate(found or [np.empty(0)]).astype(float))))

    return docs.withColumn("quality", score(F.col(text_col)))


def quality_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and verdict for every document: ``(doc_id, quality, kept)``."""
    scored = score_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
