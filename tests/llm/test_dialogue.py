"""Conversation repair against a trial of all edits; the turns are made up for the test."""

import random
from hashlib import sha256
from itertools import product

import pytest

from epiframe.llm import dialogue
from epiframe.llm.dialogue import Turn, cheapest_edits, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"s": "u", "u": "a", "a": "u"}


def _sound(roles: str) -> bool:
    if not roles:
        return True
    rest = roles[1:] if roles[0] == "s" else roles
    return bool(rest) and rest == "ua" * (len(rest) // 2)


def _all_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost and audit over every choice of edits with at most two insertions in a place."""
    best = None
    choices = [["D"] if t.must_go else ["D", "K", "Ru", "Ra"] for t in turns]
    inserts = ["", "u", "a", "ua", "au"]
    for edits in product(*choices):
        for gaps in product(inserts, repeat=len(turns) + 1):
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), 5 * sum(map(len, gaps))
            for turn, edit, gap in zip(turns, edits, gaps[1:], strict=True):
                roles += {"D": "", "K": turn.role[:1]}.get(edit, edit[1:]) + gap
                audit += edit[0] + "I" * len(gap)
                cost += {"D": 2, "K": 0}.get(edit, 1) + (5 if turn.fault and edit != "D" else 0)
            if _sound(roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(3)
    for _ in range(120):
        turns = [
            Turn(draw.choice(["system", "user", "user", "assistant", "tool"]), "x", draw.choice(["", "", "", "truncated", "blank"]))
            for _ in range(draw.randint(0, 3))
        ]
        assert cheapest_edits(turns) == _all_edits(turns)


def _long_conversation(turns: int) -> list[tuple]:
    draw = random.Random(turns)
    roles = ["system", "user", "assistant", "user", "assistant", "tool"]
    return [(1, i, draw.choice(roles), draw.choice(["Yes.", "No", "", f"Line {i}."])) for i in range(turns)]


@pytest.mark.parametrize("turns", [33, 150])
def test_segments_give_the_edits_of_one_search(spark, monkeypatch, turns):
    rows = spark.createDataFrame(_long_conversation(turns), SCHEMA)
    parts = repair_conversations(rows).first()
    monkeypatch.setattr(dialogue, "SEGMENT", 1000)
    whole = dialogue._Conversation(1)
    seen = set()
    for r in sorted(rows.collect(), key=lambda r: r.turn):
        whole.add(r.turn, r.role, r.text, (r.role, r.text) in seen)
        seen.add((r.role, r.text))
    expected = whole.result()
    assert {k: parts[k] for k in expected if k != "conv"} == {k: v for k, v in expected.items() if k != "conv"}


def test_faults_and_repair_of_a_damaged_conversation(spark):
    rows = [
        (7, 0, "system", "Be kind."), (7, 2, "user", "Where is it?"), (7, 2, "user", "Where is it?"),
        (7, 3, "user", "Over there."), (7, 6, "user", " \n"), (7, None, None, None),
        (None, 1, "assistant", "Alone."),
        (8, 0, "user", "Hello"), (8, 1, "assistant", "Hello."),
    ]
    out = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    damaged = out[7]
    assert (damaged.gaps, damaged.blank, damaged.duplicate, damaged.truncated, damaged.illegal) == (3, 2, 1, 0, 4)
    assert (damaged.cost, damaged.audit) == (7, "DKKDRD")
    lines = "system:Be kind.\nuser:Where is it?\nassistant:Over there."
    assert damaged.repaired_sha256 == sha256(lines.encode()).hexdigest()
    assert (out[None].cost, out[None].audit) == (2, "D")
    assert (out[8].truncated, out[8].cost, out[8].audit) == (1, 4, "DD")


def test_repaired_turns_have_the_digest_of_the_repair(spark):
    rows = [(c, *r[1:]) for c in range(9) for r in _long_conversation(c * 5)] + [(None, 1, "user", "Hi."), (None, 2, "user", "Ho.")]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = repair_conversations(turns)
    texts: dict = {}
    for r in repaired_turns(turns, repairs).orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        assert sha256("\n".join(texts.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256
    assert repair_conversations(turns.limit(0)).count() == 0
