"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector: the letters' vectors, rotated by their place, are
multiplied.  A text is the sum of its runs, a language the sum of its texts,
and a text belongs to the language whose direction is closest to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.sources.lines import read_table

DIMENSIONS = 1024
#: Characters and texts encoded together, and different runs whose vectors are held at once.
#: With them, memory grows neither with the number of texts nor with the letters of a script.
BLOCK_CHARS, BLOCK_TEXTS, BLOCK_RUNS = 1_000_000, 1000, 8192


@cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The vector of a letter, or of the gap between words (code 0)."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def bind(runs: np.ndarray) -> np.ndarray:
    """One vector for each run of three letters, given as a number of 21 bits a letter."""
    bound = np.ones((len(runs), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        which, letters = pd.factorize((runs >> shift) & 0x1FFFFF)
        bound *= np.stack([np.roll(letter_vector(int(c)), 2 - place) for c in letters])[which]
    return bound


def encode(texts: list[str]) -> np.ndarray:
    """One vector for each text, zero where it has no letter."""
    lengths = [len(t) + 2 for t in texts]
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes[~_letters()[codes]] = 0
    row = np.repeat(np.arange(len(texts)), lengths)
    kept = (codes != 0) | (np.roll(codes, 1) != 0) | (np.diff(row, prepend=-1) != 0)
    codes, row = codes[kept], row[kept]
    # A run that reaches into the next text holds the gaps of both in its middle, which no run of one text has.
    runs = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    inside = (row[:-2] == row[2:]) & (codes[1:-1] != 0)
    found, distinct = pd.factorize(runs[inside])
    block = (found // BLOCK_RUNS).astype(np.uint16)  # numpy sorts such short numbers in linear time
    order, ends = np.argsort(block, kind="stable"), np.cumsum(np.bincount(block))
    row = row[:-2][inside]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, end in enumerate(ends):
        part, own = distinct[i * BLOCK_RUNS:(i + 1) * BLOCK_RUNS], order[ends[i - 1] if i else 0:end]
        counts = np.bincount(row[own] * len(part) + found[own] - i * BLOCK_RUNS, minlength=len(texts) * len(part))
        vectors += counts.reshape(len(texts), len(part)).astype(np.float32) @ bind(part).astype(np.float32)
    return vectors


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        block.append((text.as_py() or b"").decode("utf-8", "replace").lower())
        size += len(block[-1])
        if size >= BLOCK_CHARS or len(block) == BLOCK_TEXTS:
            yield block
            block, size = [], 0
    if block:
        yield block


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The direction of every language in ``docs``; rows without a language are left out.

    A partition gives one vector per language, which Spark adds up.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, start = batch.column(1).to_pylist(), 0
            for texts in _blocks(batch.column(0)):
                vectors, own = encode(texts), np.array(langs[start:start + len(texts)], object)
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=float)
                start += len(texts)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "total": [total]})

    totals = docs.where(F.col(lang_col).isNotNull()).select(text_col, lang_col).mapInArrow(add_up, "lang string, total array<double>")
    summed = totals.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("col"))
    profiles: dict[str, np.ndarray] = {}
    for lang, pos, value in summed.collect():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[pos] = value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The closest language and its cosine (0 to 1), as a struct ``(lang_pred, score)``.

    A text that is null or has no letter, and any text where no language was
    learnt, is ``und`` with score 0.  Of languages that are equally close, the
    first by name is taken.
    """
    names, directions = [*profiles, "und"], np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32)

    @F.arrow_udf("lang_pred string, score double")
    def closest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in _blocks(texts):
            vectors = encode(block)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ directions.T / np.maximum(norms, 1e-9)[:, None]
            best = np.where(norms > 0, cosines[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            langs += [names[i] for i in best]
            scores.append(np.clip(cosines[np.arange(len(best)), best], 0, 1))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [np.empty(0)]), pa.float64())],
                                          ["lang_pred", "score"])

    return closest(text)


def document_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the two thirds that are not held out:
    ``(doc_id, held_out, lang_pred, score)``."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
