"""Score texts with a language model that mixes predictors of several contexts.

The model reads a text byte by byte and predicts each of a byte's eight bits.
Predictors for the last one to six bytes know how often the bit was 1 or 0
there.  The counts are exact and grow with the training texts: they stay in a
table, packed in groups that share three bytes of context, and runs of bytes are brought to them.  A logistic mixer joins them with weights that
depend on the bit's place and on how long a context is known, and a last
table corrects the mixed probability by what came of such predictions.
Weights and corrections are learnt online, each step predicting before it
learns.  A unigram model of whole words gives a base score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.common import saved
from textloom.sources.lines import read_table

#: Lengths of the contexts.  Counts for up to ``SHORT`` bytes fit in every task.
ORDERS, SHORT = (1, 2, 3, 4, 6), 2
#: Steps of the correction table.
STEPS = 33
#: Every task has room for the scores of 2 ** 22 frequent runs; those of all others are joined.
RUN_BITS = 22
#: Runs whose counts are looked up together, and runs or words that a task counts before it passes them on.
CHUNK, HELD = 50_000, 1_000_000
#: Bytes of training text for each group of contexts, and the least and most groups.
GROUP_BYTES, FEWEST_GROUPS, MOST_GROUPS = 8_000_000, 32, 20_000
GATES = 8 * (len(ORDERS) + 1)
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 100_000
BLOCK_BYTES = 1_000_000
#: Stands for the end of a text among the hashed words.
END = 0
HASH_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2 ** 64, and of its inverse."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-cased texts: ``(text, which, hashes)``; word ``i`` is ``hashes[which[i]]`` of text ``text[i]``.

    A word's hash is a polynomial over random values of its bytes, so the
    hashes of all words come from one running sum over the texts.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    power, inverse = _powers(1 << len(data).bit_length())
    total = np.cumsum(BYTE_VALUES[data] * power[:len(data)])
    edges = np.flatnonzero(np.diff(~WHITE_SPACE[data]))
    starts, ends = edges[::2], edges[1::2]
    which, hashes = pd.factorize(((total[ends] - total[starts]) * inverse[starts]).view(np.int64))
    first = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    return np.searchsorted(first, starts, "right") - 1, which, hashes


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the six before it in its text, as one number, and where each text starts.

    The nearest byte before comes first and the byte itself last, so runs with
    a context in common are neighbours in order.  Six entries before each text are -1.
    """
    gap = max(ORDERS)
    data = b"".join([bytes(gap) + t for t in texts])
    seen = np.ndarray(len(data) - gap, "<u8", data + bytes(8), 0, (1,)).astype(np.int64)
    run = np.concatenate([np.full(gap, -1), (seen & (1 << 8 * gap) - 1) << 8 | seen >> 8 * gap & 255])
    first = np.cumsum([0] + [len(t) + gap for t in texts])[:-1]
    for step in range(gap):
        run[first + step] = -1
    return run, first


def shortened(run: np.ndarray, order: int) -> np.ndarray:
    """Runs with only the nearest ``order`` bytes before the last one."""
    return run >> 8 * (max(ORDERS) - order + 1) << 8 | run & 255


def run_places(run: np.ndarray, bits: int) -> np.ndarray:
    """Where a table of ``2 ** bits`` frequent runs may hold each run."""
    return ((run.astype(np.uint64) * np.uint64(HASH_BASE)) >> np.uint64(64 - bits)).astype(np.int64)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and the running sum of their counts."""
    order = np.argsort(keys, kind="stable")
    return keys[order], np.append(0.0, np.cumsum(n[order]))


def context_sums(run: np.ndarray, n: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sums of the counts by context, for each of ``ORDERS``; ``short`` has those of the shortest ones.

    ``run`` holds all training runs that share three bytes of context with any of them.
    """
    return short + [_summed(shortened(run, order), n) for order in ORDERS[SHORT:]]


def count_sights(run: np.ndarray, sums: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How often the first 0 to 8 bits of each run's last byte came after its contexts: by run, order and bits."""
    sights = np.empty((len(run), len(ORDERS), 9))
    for i, (order, (keys, total)) in enumerate(zip(ORDERS, sums)):
        found, distinct = pd.factorize(shortened(run, order))
        for bits in range(9):
            low = distinct >> 8 - bits << 8 - bits
            came = total[np.searchsorted(keys, low + (1 << 8 - bits))] - total[np.searchsorted(keys, low)]
            sights[:, i, bits] = came[found]
    return sights


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def inputs(run: np.ndarray, sights: np.ndarray, leave_out: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predictors' log-odds, gates and bits, a row for each bit.  ``leave_out`` takes one sight of the
    byte itself from the counts, as if it was new."""
    bits = ((run & 255)[:, None] >> 7 - np.arange(8)) & 1
    sights = sights.transpose(0, 2, 1)
    same, other = sights[:, 1:], sights[:, :-1] - sights[:, 1:]
    if leave_out:
        same = np.maximum(same - 1, 0)
    odds = np.log((same + 0.2) / (other + 0.2)) * (2 * bits - 1)[:, :, None]
    gate = np.arange(8) * (len(ORDERS) + 1) + (same + other > 1).sum(axis=2)
    return np.concatenate([odds.reshape(-1, len(ORDERS)), np.full((bits.size, 1), 0.3)], axis=1), gate.ravel(), bits.ravel()


@dataclass
class ByteModel:
    """Mixing weights by gate, and corrections by gate and step."""

    weights: np.ndarray
    corrections: np.ndarray

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mixed probability of a 1, and the step of the correction table it falls in."""
        x = np.clip((odds * self.weights[gate]).sum(axis=1), -8, 8)
        return _squash(x), np.rint((x + 8) * (STEPS - 1) / 16).astype(np.int64)

    def log10_probability(self, run: np.ndarray, sights: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each run's last byte."""
        out = []
        for start in range(0, len(run), 20_000):
            odds, gate, bits = inputs(run[start:start + 20_000], sights[start:start + 20_000])
            p, step = self.mix(odds, gate)
            p = (p + self.corrections[gate, step]) / 2
            out.append(np.log10(np.where(bits == 1, p, 1 - p)).reshape(-1, 8).sum(axis=1))
        return np.concatenate(out or [np.empty(0)])


def _new_weights() -> np.ndarray:
    return np.full((GATES, len(ORDERS) + 1), 0.3)


def packed(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted numbers, with one more number each, in few bytes: equal places of their differences stand together."""
    planes = np.stack([np.diff(keys, prepend=0), values]).astype("<i8").view(np.uint8).reshape(2, -1, 8)
    return pa.compress(planes.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``packed`` was given."""
    planes = np.frombuffer(pa.decompress(data, 16 * size, "zstd"), np.uint8).reshape(2, 8, size)
    differences, values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(2, size)
    return np.cumsum(differences), values


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys of all parts, and the sums of their counts."""
    keys, n = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(n[order], new) if len(new) else n


PACKED = "word boolean, part int, size long, data binary"


def _rows(word: bool, groups: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Sorted keys dealt to groups, in the form ``PACKED``.  Runs with the same nearest three bytes share a group."""
    part = ((keys if word else keys >> 32).astype(np.uint64) * np.uint64(HASH_BASE) >> np.uint64(32)).astype(np.int64) % groups
    order = np.argsort(part, kind="stable")
    used, first = np.unique(part[order], return_index=True)
    pieces = np.split(order, first[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays([
        pa.array([word] * len(pieces), pa.bool_()), pa.array(used, pa.int32()), pa.array([len(p) for p in pieces], pa.int64()),
        pa.array([packed(keys[p], values[p]) for p in pieces], pa.binary())], ["word", "part", "size", "data"])


def count_corpus(docs: DataFrame, text_col: str, groups: int) -> DataFrame:
    """How often each hashed word (``word`` true) and each seven-byte run occurs, one row of the form ``PACKED`` for each group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {True: [], False: []}

        def counted(most: int) -> Iterator[pa.RecordBatch]:
            for word, parts in held.items():
                if sum(len(keys) for keys, _ in parts) > 2 * most:
                    parts[:] = [_added(parts)]
                    if len(parts[0][0]) > most:
                        yield _rows(word, groups, *parts.pop())

        for batch in batches:
            for texts in _blocks(batch.column(0)):
                _, which, hashes = tokens(texts)
                run = np.sort(runs(texts)[0])
                new = np.flatnonzero(np.diff(run, prepend=-1))
                held[True].append((np.append(hashes, END), np.append(np.bincount(which, minlength=len(hashes)), len(texts))))
                held[False].append((run[new], np.diff(new, append=len(run))))
                yield from counted(HELD)
        yield from counted(0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in batches:
            for word, part, size, data in zip(*(column.to_pylist() for column in batch.columns)):
                if group != (word, part) and parts:
                    yield _rows(group[0], groups, *_added(parts))
                    parts = []
                group = word, part
                parts.append(unpacked(data, size))
                if len(parts) > 100:
                    parts = [_added(parts)]
        if parts:
            yield _rows(group[0], groups, *_added(parts))

    found = docs.select(text_col).mapInArrow(count, PACKED)
    return saved(found.repartition("word", "part").sortWithinPartitions("word", "part").mapInArrow(add, PACKED), "corpus-counts")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of each row of the form ``PACKED``."""
    for batch in batches:
        for size, data in zip(batch.column("size").to_pylist(), batch.column("data")):
            yield unpacked(data.as_py(), size)


def word_counts(counted: DataFrame) -> DataFrame:
    """``(key, n)`` for each hashed word."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _groups(batches):
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    return counted.where("word").mapInArrow(unpack, "key long, n long")


def short_contexts(known: DataFrame) -> Broadcast:
    """Sums for contexts of one and two bytes, at most 2 ** 24 however much there is to learn from."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in _groups(batches):
            keys, n = _added([(shortened(run, SHORT), n)])
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    table = known.mapInArrow(cut, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    return known.sparkSession.sparkContext.broadcast([_summed(keys >> 16 << 8 | keys & 255, n), _summed(keys, n)])


def frequent_runs(known: DataFrame, short: Broadcast, model: ByteModel) -> Broadcast:
    """Log10 probabilities of the most frequent runs, each at its place in a table of 2 ** ``RUN_BITS``.

    Runs are chosen by how often they occur, as far as they fill half the
    table.  Where two have the same place, the less frequent one is left out.
    """
    steps = 8  # classes of counts in a doubling

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, n in _groups(batches):
            found = np.bincount((np.log2(n) * steps).astype(int))
            yield pa.RecordBatch.from_pydict({"class": np.arange(len(found)), "n": found})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in _groups(batches):
            sums, often = context_sums(run, n, short.value), (np.log2(n) * steps).astype(int) >= least
            run, n = run[often], n[often]
            for start in range(0, len(run), CHUNK):
                part = run[start:start + CHUNK]
                yield pa.RecordBatch.from_pydict({"key": part, "n": n[start:start + CHUNK], "value": model.log10_probability(part, count_sights(part, sums))})

    bits = RUN_BITS
    least, room = 64 * steps, 1 << bits - 1
    for row in known.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).orderBy(F.desc("class")).collect():
        room -= row["n"]
        if room < 0:
            break
        least = row["class"]
    top = known.mapInArrow(predict, "key long, n long, value double").toArrow().sort_by("n")
    runs_held, values = np.full(1 << bits, -2), np.zeros(1 << bits, np.float32)
    keys = top.column("key").to_numpy()
    place = run_places(keys, bits)
    runs_held[place], values[place] = keys, top.column("value").to_numpy()
    return known.sparkSession.sparkContext.broadcast((runs_held, values))


def rare_scores(known: DataFrame, short: Broadcast, model: ByteModel, asked: DataFrame, groups: int) -> DataFrame:
    """``(_row, value)``: sums of the log10 probabilities of the runs that rows of ``asked(_row, runs)`` hold."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.column(1).flatten().to_numpy()
            row = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            order = np.argsort(run, kind="stable")
            yield _rows(False, groups, run[order], row[order])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nothing = None, (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            for part, is_asked, size, data in zip(*(batch.column(c).to_pylist() for c in ("part", "asked", "size", "data"))):
                keys, values = unpacked(data, size)
                if part != group or not is_asked:
                    group, sums = part, context_sums(*(nothing if is_asked else (keys, values)), short.value)
                if is_asked:
                    which, distinct = pd.factorize(keys)
                    score = np.concatenate([model.log10_probability(x, count_sights(x, sums)) for x in
                                            (distinct[start:start + CHUNK] for start in range(0, len(distinct), CHUNK))])
                    which_row, row = pd.factorize(values)
                    yield pa.RecordBatch.from_pydict({"_row": row, "value": np.bincount(which_row, score[which], len(row))})

    both = known.withColumn("asked", F.lit(False)).union(asked.mapInArrow(deal, PACKED).withColumn("asked", F.lit(True)))
    found = both.repartition("part").sortWithinPartitions("part", "asked").mapInArrow(predict, "_row long, value double")
    return found.groupBy("_row").agg(F.sum("value").alias("value"))


def learn_bytes(known: DataFrame, short: Broadcast) -> ByteModel:
    """Fit the byte model to the runs' counts.  Tasks learn weights from their own runs, which are then averaged."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, random = ByteModel(_new_weights(), np.empty(0)), np.random.default_rng(1)
        came, total = np.zeros(GATES * STEPS), np.zeros(GATES * STEPS)
        for run, n in _groups(batches):
            sums, mixed = context_sums(run, n, short.value), random.permutation(len(run))
            for chunk in (mixed[start:start + CHUNK] for start in range(0, len(run), CHUNK)):
                sights = count_sights(run[chunk], sums)
                for own in (slice(start, start + 512) for start in range(0, len(chunk), 512)):
                    odds, gate, bits = inputs(run[chunk[own]], sights[own], leave_out=True)
                    p, step = model.mix(odds, gate)
                    times = np.repeat(n[chunk[own]], 8).astype(float)
                    came += np.bincount(gate * STEPS + step, times * bits, GATES * STEPS)
                    total += np.bincount(gate * STEPS + step, times, GATES * STEPS)
                    per_gate = np.maximum(np.bincount(gate, times, GATES), 1)
                    for i in range(odds.shape[1]):
                        model.weights[:, i] += 0.02 * np.bincount(gate, times * (bits - p) * odds[:, i], GATES) / per_gate
        yield pa.RecordBatch.from_pydict({
            "part": np.repeat(["weight", "came", "total"], [model.weights.size, came.size, total.size]),
            "place": np.concatenate([np.arange(model.weights.size), np.arange(came.size), np.arange(total.size)]),
            "value": np.concatenate([model.weights.ravel() * total.sum(), came, total]), "n": np.full(model.weights.size + 2 * came.size, total.sum())})

    parts = known.mapInArrow(learn, "part string, place long, value double, n double")
    weights, came, total = _new_weights().ravel(), np.zeros(GATES * STEPS), np.zeros(GATES * STEPS)
    for part, place, value, n in parts.groupBy("part", "place").agg(F.sum("value"), F.sum("n")).collect():
        if part == "weight":
            weights[place] = value / n if n else weights[place]
        else:
            (came if part == "came" else total)[place] = value
    expected = np.tile(_squash(np.linspace(-8, 8, STEPS)), GATES)
    return ByteModel(weights.reshape(GATES, -1), ((came + 20 * expected) / (total + 20)).reshape(GATES, STEPS))


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Score the texts of ``docs`` by what ``training`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that training
    holds), ``train_tokens``, ``base_score`` (log10 probability of the tokens
    by their counts, half a count added to each) and ``score`` (log10
    probability of the text's bytes by the mixed model; 0 for an empty text).
    Columns with these names are replaced.  A null text counts as empty.
    Every row gives a row, equal ones equal scores.  An empty training table
    scores all bytes about alike.
    """
    size = training.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = min(max(size // GROUP_BYTES, FEWEST_GROUPS), MOST_GROUPS)
    counted = count_corpus(training, text_col, groups)
    words = saved(word_counts(counted), "word-counts")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    below = max(1.0, train_tokens + 0.5 * (distinct + 1))
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    # The last entry only stops searches for larger keys.
    common = docs.sparkSession.sparkContext.broadcast(tuple(np.append(frequent.column(c).to_numpy(), last) for c, last in (("key", 2 ** 63 - 1), ("n", 0))))
    known = counted.where("not word")
    short = short_contexts(known)
    model = learn_bytes(known, short)
    bits, frequent_values = RUN_BITS, frequent_runs(known, short, model)

    @F.arrow_udf("n_tokens long, n_known long, base_score double, rare array<long>, score double, rare_runs array<long>")
    def score(texts: pa.Array) -> pa.Array:
        keys, counts = common.value
        top_runs, top_values = frequent_values.value
        columns: list[list] = [[], [], [], [], [], []]
        for block in _blocks(texts):
            text, which, hashes = tokens(block)
            hashes, n = np.append(hashes, END), len(block)  # an end for each text
            text, which = np.append(text, np.arange(n)), np.append(which, np.full(n, len(hashes) - 1))
            at = np.searchsorted(keys, hashes)
            held = keys[at] == hashes
            value = np.where(held, np.log10((counts[at] + 0.5) / below), 0)
            rare = np.flatnonzero(~held[which])
            rare = rare[np.argsort(text[rare], kind="stable")]
            run, first = runs(block)
            place = run_places(run, bits)
            known_run = top_runs[place] == run
            other = ~known_run & (run >= 0)
            for column, found in zip(columns, (
                    np.bincount(text, minlength=n), np.bincount(text, held[which], n).astype(int), np.bincount(text, value[which], n),
                    np.split(hashes[which[rare]], np.cumsum(np.bincount(text[rare], minlength=n))[:-1]),
                    np.add.reduceat(np.where(known_run, top_values[place], 0), first),
                    np.split(run[other], np.cumsum(np.add.reduceat(other.astype(int), first))[:-1]))):
                column.extend(found)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.float64(), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["n_tokens", "n_known", "base_score", "rare", "score", "rare_runs"])

    scored = saved(docs.withColumn("_scores", score(F.col(text_col))).drop(text_col).withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("_row", F.explode("_scores.rare").alias("key")).join(words, "key", "left")
    added = rare.groupBy("_row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(below))).alias("_base"), F.count("n").alias("_known"))
    more = rare_scores(known, short, model, scored.where(F.size("_scores.rare_runs") > 0).select("_row", "_scores.rare_runs"), groups).withColumnRenamed("value", "_more")
    return scored.join(added, "_row", "left").join(more, "_row", "left").withColumns({
        "n_tokens": F.col("_scores.n_tokens"), "n_known": F.col("_scores.n_known") + F.coalesce("_known", F.lit(0)),
        "train_tokens": F.lit(train_tokens).cast("long"), "base_score": F.col("_scores.base_score") + F.coalesce("_base", F.lit(0.0)),
        "score": F.col("_scores.score") + F.coalesce("_more", F.lit(0.0))}).drop("_scores", "_row", "_base", "_known", "_more")


def document_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and base scores of every document, learnt from the four fifths that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs.withColumn("held_out", held_out), docs.where(~held_out)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
