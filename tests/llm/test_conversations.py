"""Repair of conversations, against a search through all edits.  All turns are made up."""

import hashlib
import random
import re

from textloom.llm import conversation_repair
from textloom.llm.conversation_repair import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\v\f\r"


def faults(rows):
    """Each turn's fault in order."""
    seen = set()
    for role, text in rows:
        yield "blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen else "truncated" if text.strip(WHITE)[-1] not in ".!?" else ""
        seen.add((role, text))


def cheapest(rows):
    """Cost, edits and sound turns, by trying all edits that cost no more than deleting every turn."""
    marks, most, found = list(faults(rows)), 2 * len(rows), []

    def follow(i, cost, edits, turns):
        if cost > most:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in turns)):
            found.append((cost, edits, turns))
        for role in ("user", "assistant"):
            follow(i, cost + 5, edits + "I", [*turns, (role, "")])
        if i < len(rows):
            role, text = rows[i]
            follow(i + 1, cost + 2, edits + "D", turns)
            if marks[i] not in ("blank", "duplicate"):
                more = 5 * (marks[i] == "truncated")
                follow(i + 1, cost + more, edits + "K", [*turns, rows[i]])
                for other in {"user", "assistant"} - {role}:
                    follow(i + 1, cost + more + 1, edits + "R", [*turns, (other, text)])

    follow(0, 0, "", [])
    return min(found)


def made_up(pick, n):
    roles = pick.choices(["system", "user", "assistant", "tool"], [1, 4, 4, 1], k=n)
    return [(role, pick.choice(["Yes.", "No!", "Why? ", "cut off", " \n", "", f"Turn {i}."])) for i, role in enumerate(roles)]


def test_edits_are_the_cheapest_and_first_in_order(spark):
    pick = random.Random(3)
    talks = {i: made_up(pick, i % 6) for i in range(150)} | {500: [("user", "Go."), ("assistant", "Ok.")] * 3}
    rows = [(i, place, role, text) for i, talk in talks.items() for place, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    found = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {i for i, talk in talks.items() if talk}
    turns = {}
    for r in sorted(repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.turn == len(turns[r.conv_id]) - 1
    for i, r in found.items():
        cost, edits, sound = cheapest(talks[i])
        assert (r.cost, r.audit, turns.get(i, [])) == (cost, edits, sound)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in sound).encode()).hexdigest()
        marks, initials = list(faults(talks[i])), "".join(role[0] for role, _ in talks[i])
        assert [r.blank, r.duplicate, r.truncated] == [marks.count(m) for m in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(initials[j:j + 2] not in ("su", "ua", "au") for j in range(len(initials) - 1)) and r.gaps == 0


def test_inserting_pays_where_deleting_is_dear(monkeypatch):
    monkeypatch.setattr(conversation_repair, "DELETE", 50)
    conversation_repair.choose.cache_clear()
    talk = conversation_repair.Conversation("a", {})
    talk.add(None, "u", "")
    assert talk.end()["audit"] == "KI"
    conversation_repair.choose.cache_clear()


def test_giant_conversations_spill_their_choices(monkeypatch):
    def audit():
        talk = conversation_repair.Conversation("a", {})
        for i in range(1000):
            talk.add(1000 - i, "ua"[i % 7 % 2], "bt"[i % 2] if i % 11 == 0 else "")
        return talk.end()

    whole = audit()
    monkeypatch.setattr(conversation_repair, "HELD_CHOICES", 64)
    assert audit() == whole and len(whole["audit"]) == 1000


def test_odd_turns_have_a_defined_result(spark):
    rows = [(1, None, "assistant", "Late."), (1, 5, "user", "Hi."), (1, None, "assistant", "Late."), (1, 9, "assistant", "Yes."), (2, 1, None, None),
            (None, 1, "user", "A."), (None, 2, "assistant", "b" * 1_000_000 + "."), (3, 2 ** 62, "user", "x"), (3, 2 ** 62 + 2, "user", "X.")]
    turns = spark.createDataFrame([r + ("kept out",) for r in rows], SCHEMA + ", audit string")
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].audit) == (3, 1, "DDKK")
    assert (found[2].blank, found[2].audit, found[None].audit, found[3].gaps, found[3].audit) == (1, "D", "KK", 1, "DD")
    kept = [(r.conv_id, r.turn, r.role) for r in repair_conversations(turns).collect()]
    assert sorted(kept, key=str) == [(1, 0, "user"), (1, 1, "assistant"), (None, 0, "user"), (None, 1, "assistant")]
    assert audit_conversations(turns.limit(0)).count() == 0 and repair_conversations(turns.limit(0)).count() == 0
