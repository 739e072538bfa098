"""Repair the order of turns in conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Turns are sorted within their conversation
and streamed from the last to the first.  All that is carried from one batch
to the next is the cheapest way on from each state of such a conversation, so a conversation
may be of any length.  What was chosen at each turn is two bytes, kept on
disk for giant conversations, and followed from the first turn on at the end.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.common import saved

#: Where a turn leads, by its role's first letter: from nothing, a system turn, a user's and an assistant's.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
#: Costs of edits; keeping a turn is free, but a truncated one costs more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Choices held in memory for one conversation.
HELD_CHOICES = 1 << 20

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@cache
def choose(costs: tuple[int, ...], ranks: tuple[int, ...], turn: str | None) -> tuple[tuple, tuple, int, tuple]:
    """Best edits from one turn on: their costs and ranks by state, what all costs have in common, and the choices.

    ``costs`` and ``ranks`` are those from the next turn on; a rank says where a state's
    edits, written as letters, stand in order among those of the others.  ``turn`` is its
    role's first letter and that of its fault, or None behind the last turn.  A choice is
    the letters up to this turn, and the state behind it.
    """
    best = []
    for state, leads in enumerate(NEXT):
        options = [(0, ("",), ("", state))] if turn is None and state in COMPLETE else []
        if turn:
            options.append((DELETE + costs[state], ("D", ranks[state]), ("D", state)))
            if turn[1] not in "bd":
                more = TRUNCATED if turn[1] == "t" else 0
                options += [(more + costs[to], ("K", ranks[to]), ("K", to)) if role == turn[0] else
                            (more + REROLE + costs[to], ("R", ranks[to]), ("R", to))
                            for role, to in leads.items() if role == turn[0] or role in ROLES]
        best.append(min(options, default=(float("inf"), (), ("", state))))
    for _ in NEXT:  # inserted turns before this one
        best = [min([own, *[(INSERT + best[to][0], ("I", best[to][1]), ("I" + best[to][2][0], best[to][2][1]))
                            for role, to in leads.items() if role in ROLES]]) for own, leads in zip(best, NEXT)]
    least, order = min(b[0] for b in best), sorted({b[1] for b in best})
    return tuple(b[0] - least for b in best), tuple(order.index(b[1]) for b in best), least, tuple(b[2] for b in best)


class Conversation:
    """What is known of a conversation when its turns have been read from the last one back to some place."""

    def __init__(self, name: str | None, known: dict[tuple, int]):
        self.name, self.known = name, known
        self.counts = dict.fromkeys(COUNTS, 0)
        self.later, self.latest, self.earliest = "", None, None
        self.choices, self.spilled = array("H"), None
        self.costs, self.ranks = (), ()
        self._choose(None)

    def _choose(self, turn: str | None) -> None:
        self.costs, self.ranks, more, choice = choose(self.costs, self.ranks, turn)
        self.counts["cost"] += more
        self.choices.append(self.known.setdefault(choice, len(self.known)))
        if len(self.choices) >= HELD_CHOICES:
            self.spilled = self.spilled or TemporaryFile()
            self.spilled.write(self.choices.tobytes())
            self.choices = array("H")

    def add(self, number: int | None, role: str, fault: str) -> None:
        """Take the turn before those read so far; ``fault`` is b(lank), d(uplicate), t(runcated) or empty."""
        if number is not None and number != self.earliest:
            self.latest = number if self.latest is None else self.latest
            self.earliest = number
            self.counts["gaps"] -= 1
        if fault:
            self.counts[{"b": "blank", "d": "duplicate", "t": "truncated"}[fault]] += 1
        self.counts["illegal"] += bool(self.later) and role + self.later not in SOUND_PAIRS
        self.later = role
        self._choose(role + (fault or " "))

    def _from_first(self) -> Iterator[int]:
        yield from reversed(self.choices)
        if self.spilled:
            size = HELD_CHOICES * self.choices.itemsize
            for start in range(self.spilled.tell() - size, -1, -size):
                self.spilled.seek(start)
                yield from reversed(array("H", self.spilled.read(size)))

    def end(self) -> dict:
        """The conversation's counts and its edits, in order of its turns."""
        if self.latest is not None:
            self.counts["gaps"] += self.latest - self.earliest + 1
        self.counts["cost"] += self.costs[0]
        choices, state, edits = list(self.known), 0, []
        for number in self._from_first():
            letters, state = choices[number][state]
            edits.append(letters)
        return {"conv": self.name, **self.counts, "audit": "".join(edits)}


def plan_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits and counts of sorted conversations, the last turns first."""
    current, known = None, {}
    for batch in batches:
        ended = []
        for name, number, numbered, role, fault in batch.itertuples(index=False, name=None):
            if current is None or name != current.name:
                if current:
                    ended.append(current.end())
                current = Conversation(name, known)
            current.add(number if numbered else None, role, fault)
        yield pd.DataFrame(ended, columns=["conv", *COUNTS, "audit"])
    if current:
        yield pd.DataFrame([current.end()])


class Edited:
    """Applies a conversation's edits as its turns come by."""

    def __init__(self, name: str | None, audit: str):
        self.name, self.audit, self.at, self.state = name, audit, 0, 0

    def _new_role(self) -> str:
        letter = next(role for role in NEXT[self.state] if role in ROLES)
        self.state = NEXT[self.state][letter]
        return ROLES[letter]

    def inserted(self) -> Iterator[tuple[str, str]]:
        """Turns to insert before the next one."""
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._new_role(), ""

    def take(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What becomes of the next turn."""
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = NEXT[self.state][role[0]]
            yield role, text
        elif edit == "R":
            yield self._new_role(), text


def edited_turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, list[tuple[str, str]], bool]]:
    """Sound turns of sorted conversations, each of which begins with a row that holds its edits: its name, turns and whether it ends."""
    current = None
    for batch in batches:
        for name, audit, role, text in batch.itertuples(index=False, name=None):
            if audit is not None:
                if current:
                    yield current.name, list(current.inserted()), True
                current = Edited(name, audit)
            else:
                yield name, list(current.take(role, text)), False
    if current:
        yield current.name, list(current.inserted()), True


def write_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each sound turn, numbered from 0."""
    rows, place, size = [], 0, 0
    for name, turns, ends in edited_turns(batches):
        for role, text in turns:
            rows.append((name, place, role, text))
            place, size = place + 1, size + len(text)
        place = 0 if ends else place
        if len(rows) >= 10_000 or size >= 1 << 24:
            yield pd.DataFrame(rows, columns=["conv", "turn", "role", "text"])
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=["conv", "turn", "role", "text"])


def hash_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's sound turns, written ``role:text`` and joined by newlines."""
    found, digest, between = [], hashlib.sha256(), ""
    for name, turns, ends in edited_turns(batches):
        for role, text in turns:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        if ends:
            found.append((name, digest.hexdigest()))
            digest, between = hashlib.sha256(), ""
        if len(found) >= 10_000:
            yield pd.DataFrame(found, columns=["conv", "repaired_sha256"])
            found = []
    yield pd.DataFrame(found, columns=["conv", "repaired_sha256"])


def fault(last: Column, copy: Column) -> Column:
    """The first letter of a turn's fault (blank, duplicate or truncated), by its last character that is no white space; empty for none."""
    return F.when(last == "", "b").when(copy > 1, "d").when(last.isin(".", "!", "?"), "").otherwise("t")


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with nulls in words, the conversation's name as text, and a hash by which equal ones are known."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("second_hash"))


def _plans(turns: DataFrame) -> DataFrame:
    same = Window.partitionBy("conv", "role", "hash", "second_hash").orderBy(F.col("turn").asc_nulls_first())
    # Only a few bytes of each turn are moved and sorted here, not its text.
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = (_turns(turns).withColumn("last", last).drop("text").withColumn("copy", F.row_number().over(same))
             .repartition("conv").sortWithinPartitions("conv", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("hash"), F.desc("copy"))
             .select("conv", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"),
                     F.rpad("role", 1, " ").alias("role"), fault(F.col("last"), F.col("copy")).alias("fault")))
    return saved(facts.mapInPandas(plan_edits, ", ".join(["conv string", *[f"{c} long" for c in COUNTS], "audit string"])), "conversation-edits")


def _with_edits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in order, each conversation behind a row that holds its edits."""
    rows = _turns(turns).drop("second_hash").withColumn("audit", F.lit(None).cast("string"))
    return (rows.unionByName(plans.select("conv", "audit"), allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "hash").select("conv", "audit", "role", "text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Sound conversations ``(conv_id, turn, role, text)``, with turns numbered from 0, made by the cheapest edits.

    Takes ``(conv_id, turn, role, text)``.  Blank turns and those that repeat
    an earlier one go.  Others are kept, deleted or given to the user or the assistant,
    and empty turns are inserted where that is cheaper.  Turns come in
    order of their number, nulls first, then of their role and a hash of their text.  A null role
    or text counts as empty, and rows with a null id are one conversation.
    Other columns are left out; an empty table gives an empty result.
    """
    kept = _with_edits(turns, _plans(turns)).mapInPandas(write_turns, "conv string, turn long, role string, text string")
    return kept.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "turn", "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What ``repair_conversations`` finds and does in each conversation.

    Returns ``conv_id``; ``gaps``, the numbers missing among its turns; turns
    that are ``blank``, ``duplicate`` or else ``truncated`` (no sentence end);
    ``illegal`` pairs of neighbours; the edits' ``cost``; ``audit``, a
    letter for each edit (Keep, Rerole, Delete, Insert), the first in order where several are
    as cheap; and ``repaired_sha256`` of the sound conversation.
    """
    plans = _plans(turns)
    hashes = _with_edits(turns, plans).mapInPandas(hash_turns, "conv string, repaired_sha256 string").withColumnRenamed("conv", "_conv")
    return plans.join(hashes, F.col("conv").eqNullSafe(F.col("_conv"))).select(
        F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *COUNTS, "audit", "repaired_sha256")
