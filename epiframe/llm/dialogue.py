"""Repair of conversations whose turns are missing, broken or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Four edits lead there: Delete, Insert an empty turn,
Keep, and Rerole. The cheapest edits are found by iterative-deepening A*: a
depth-first search that tries edits in alphabetical order under a growing cost
bound and remembers where it failed.

Turns stream through in order. A long conversation is searched in segments that
keep the best edits for each role it may stand at, so a task never holds more
than one segment of texts, however long the conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from math import inf
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
SEGMENT = 32
_SPACES = " \t\n\v\f\r"
_FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
_ROLES = {"u": "user", "a": "assistant"}


@dataclass
class Turn:
    role: str
    text: str
    fault: str = ""

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def wanted(state: str) -> str:
    """The role an inserted or changed turn takes after a turn of role ``state``."""
    return "a" if state == "u" else "u"


def cheapest_edits(turns: list[Turn], state: str = "", goals: Iterable[str] = ("", "a")) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits, the first in ASCII order of several.

    ``state`` is the initial of the role before the first turn, ``""`` at the
    start of a conversation, and ``goals`` where the edits may end. None if no
    edits lead there.
    """
    n, goals = len(turns), set(goals)
    forced = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        forced[i] = forced[i + 1] + (DELETE if turns[i].fault else 0)
    failed: dict[tuple[int, str], int] = {}

    def at_least(i: int, state: str) -> float:
        """Edits from here cost no less; only deletions keep a conversation at its start or system turn."""
        if goals not in ({""}, {"s"}):
            return forced[i]
        if state in goals:
            return DELETE * (n - i)
        return DELETE * (n - i - 1) if not state and i < n else inf

    def search(i: int, state: str, budget: int) -> str | None:
        if budget < at_least(i, state) or failed.get((i, state), -1) >= budget:
            return None
        if i == n and state in goals:
            return ""
        moves = [("I", i, wanted(state), INSERT)]
        if i < n:
            moves.insert(0, ("D", i + 1, state, DELETE))
            if not turns[i].must_go:
                extra, role = UNFINISHED if turns[i].fault else 0, turns[i].role[:1]
                if (state, role) in _FOLLOWS:
                    moves.append(("K", i + 1, role, extra))
                moves.append(("R", i + 1, wanted(state), REROLE + extra))
        for edit, then, after, cost in moves:
            rest = search(then, after, budget - cost)
            if rest is not None:
                return edit + rest
        failed[i, state] = budget
        return None

    if at_least(0, state) == inf:
        return None
    for bound in range(at_least(0, state), DELETE * n + 2 * INSERT + 1):
        audit = search(0, state, bound)
        if audit is not None:
            return bound, audit
    return None


def apply_edits(turns: list[Turn], audit: str, state: str = "") -> Iterator[Turn]:
    """The turns that ``audit`` leaves of ``turns``."""
    left = iter(turns)
    for edit in audit:
        turn = Turn("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn.role if edit == "K" else _ROLES[wanted(state)]
        state = role[:1]
        yield Turn(role, turn.text)


@dataclass
class _Path:
    """The best edits so far that end at a turn of role ``state``."""

    state: str = ""
    cost: int = 0
    audit: str = ""
    digest: Any = field(default_factory=sha256)

    def extended(self, turns: list[Turn], cost: int, audit: str) -> _Path:
        digest, state = self.digest.copy(), self.state
        for turn in apply_edits(turns, audit, state):
            line = f"{turn.role}:{turn.text}"
            digest.update((f"\n{line}" if state else line).encode("utf-8", "surrogatepass"))
            state = turn.role[:1]
        return _Path(state, self.cost + cost, self.audit + audit, digest)


class _Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self, key: Any):
        self.key, self.paths, self.waiting = key, [_Path()], []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last_role = 0, None
        self.first = self.last = None
        self.numbers = 0

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.numbers += 1
        kept = text.strip(_SPACES)
        fault = "blank" if not kept else "duplicate" if repeated else "truncated" if kept[-1] not in ".!?" else ""
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_role = role[:1]
        if len(self.waiting) == SEGMENT:
            self._advance([[""], ["s"], ["u"], ["a"]])
        self.waiting.append(Turn(role, text, fault))

    def _advance(self, ends: list[list[str]]) -> None:
        """Search the waiting turns from every path, and keep the best path to each of ``ends``."""
        best = []
        for goals in ends:
            found = []
            for path in self.paths:
                edits = cheapest_edits(self.waiting, path.state, goals)
                if edits:
                    found.append((path.cost + edits[0], path.audit + edits[1], path, edits))
            if found:
                _, _, path, edits = min(found, key=lambda f: f[:2])
                best.append(path.extended(self.waiting, *edits))
        # What repairs the rest from the start also does so after an assistant turn, but for one deletion.
        limit = min((p.cost for p in best if p.state == "a"), default=inf) + DELETE
        self.paths = [p for p in best if p.state in ("u", "a") or p.cost <= limit]
        self.waiting = []

    def result(self) -> dict[str, Any]:
        self._advance([["", "a"]])
        best = self.paths[0]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return {
            "conv": self.key, "gaps": gaps, **self.counts, "illegal": self.illegal,
            "cost": best.cost, "audit": best.audit, "repaired_sha256": best.digest.hexdigest(),
        }


def _repair_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done, schema = None, [], None
    for batch in batches:
        if schema is None:
            longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
            schema = pa.schema(
                [("conv", batch.schema.field("conv").type), *[(c, pa.int64()) for c in longs],
                 ("audit", pa.string()), ("repaired_sha256", pa.string())]
            )
        for key, *turn in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if current is None or key != current.key:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(key)
            current.add(*turn)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.result()], schema)


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).cast("long").alias("number"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    Turns are ordered by number (NULL first), then role and text; a NULL role or
    text counts as one space, and rows without an identifier form one
    conversation. ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault, ``illegal`` the neighbours whose roles may not follow each
    other, ``gaps`` the missing turn numbers. ``audit`` holds the initials of the
    edits, ``repaired_sha256`` the digest of the repaired turns as ``role:text``
    lines. An empty table gives an empty table.
    """
    same = Window.partitionBy("conv", "role", "text").orderBy("number")
    marked = (
        _turns(turns, id_col, turn_col, role_col, text_col)
        .repartition("conv")
        .withColumn("repeated", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv", F.col("number").asc_nulls_first(), "role", "text", "repeated")
    )
    conv = marked.schema["conv"].dataType.simpleString()
    schema = (
        f"conv {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string"
    )
    return marked.mapInArrow(_repair_stream, schema).withColumnRenamed("conv", id_col)


def repaired_turns(
    turns: DataFrame, repairs: DataFrame,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The turns of the repaired conversations: ``id_col, place, role_col, text_col``, places counted from 0.

    ``repairs`` is what ``repair_conversations`` returned for the same ``turns``.
    """
    conv = Window.partitionBy("conv")
    numbered = _turns(turns, id_col, turn_col, role_col, text_col).withColumn(
        "source", F.row_number().over(conv.orderBy(F.col("number").asc_nulls_first(), "role", "text"))
    )
    steps = repairs.select(F.col(id_col).alias("of"), F.posexplode(F.split("audit", "(?!$)")).alias("step", "edit"))
    of = Window.partitionBy("of").orderBy("step")
    steps = steps.where(F.col("edit") != "").withColumn("uses", F.sum((F.col("edit") != "I").cast("int")).over(of))
    kept = steps.where(F.col("edit") != "D").withColumn("place", F.row_number().over(of) - 1)
    matches = F.col("of").eqNullSafe(F.col("conv")) & (F.col("uses") == F.col("source")) & (F.col("edit") != "I")
    joined = kept.join(numbered, matches, "left")
    # Users stand at even places, after a system turn at odd ones.
    opening = (F.col("edit") == "K") & F.col("role").startswith("s")
    shift = F.max(opening.cast("int")).over(Window.partitionBy("of"))
    by_place = F.when((F.col("place") + shift) % 2 == 0, "user").otherwise("assistant")
    return joined.select(
        F.col("of").alias(id_col),
        "place",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(by_place).alias(role_col),
        F.coalesce("text", F.lit("")).alias(text_col),
    )
