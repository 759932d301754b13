"""Repair of conversations whose turns were lost, repeated or mislabelled.

A conversation is sound when an optional system turn is followed by pairs of a user's
and an assistant's turn.  The cheapest edits to get there are found by dynamic
programming with four states: nothing yet, after a system turn, after a user's, after an
assistant's.  Costs are computed from the last turn back, but only those at checkpoints
are held, about as many as the square root of the turns.  Turns then come again from the
first on; a stretch between two checkpoints is computed anew and walked, taking the
alphabetically first edit of those that keep the total cost.  So a task holds neither a
conversation's texts nor all of its costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.text import batched

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # what edits cost, and keeping a truncated turn

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})  # state after a role's initial
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # state after the turn that can be inserted
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_END = (0, 2 * INSERT, INSERT, 0)

_STEP = pa.schema([
    ("conv_id", pa.int64()), ("step", pa.int64()), ("turn", pa.int64()), ("fault", pa.string()), ("edit", pa.string()),
    ("role", pa.string()), ("repaired_role", pa.string()), ("text", pa.string()),
])
_REPORT = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


def _choices(after: tuple, state: int, initial: str, fault: str | None) -> list[tuple]:
    """(edit, cost of it and all that follows, next state) of the edits that use up a turn."""
    found = [("D", DELETE + after[state], state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        if initial in _KEPT[state]:
            found.append(("K", extra + after[_KEPT[state][initial]], _KEPT[state][initial]))
        found.append(("R", extra + REROLE + after[_NEXT[state]], _NEXT[state]))
    return found


def costs_before(after: tuple, initial: str, fault: str | None) -> tuple:
    """The least cost from each state on, before a turn, given those after it."""
    costs = [min(cost for _, cost, _ in _choices(after, state, initial, fault)) for state in range(4)]
    for state in (_USER, _ASSISTANT, _USER, _START, _SYSTEM):  # turns may be inserted first
        costs[state] = min(costs[state], INSERT + costs[_NEXT[state]])
    return tuple(costs)


class _Checkpoints:
    """Costs before every so manieth turn, counted from the last."""

    def __init__(self) -> None:
        self.turns, self.gap, self.held, self.costs = 0, 1, [_END], _END

    def add(self, initial: str, fault: str | None) -> None:
        self.costs = costs_before(self.costs, initial, fault)
        self.turns += 1
        if self.turns % self.gap == 0:
            self.held.append(self.costs)
            if len(self.held) > 2 * self.gap + 2:
                self.held, self.gap = self.held[::2], 2 * self.gap


def _walk(turns: Iterator[dict], checkpoints: _Checkpoints) -> Iterator[tuple]:
    """(turn or None, edit, role given) of the cheapest edits."""
    state, left = _START, checkpoints.turns
    while left:
        mark = (left - 1) // checkpoints.gap
        block = [next(turns) for _ in range(left - mark * checkpoints.gap)]
        costs = [checkpoints.held[mark]]
        for turn in reversed(block):
            costs.append(costs_before(costs[-1], turn["initial"], turn["fault"]))
        for turn in block:
            now, after = costs.pop(), costs[-1]
            while True:
                choices = _choices(after, state, turn["initial"], turn["fault"]) + [("I", INSERT + now[_NEXT[state]], _NEXT[state])]
                edit, _, to = min(choice for choice in choices if choice[1] == now[state])
                yield (None if edit == "I" else turn), edit, _ROLES.get(to) if edit in "IR" else None
                state = to
                if edit != "I":
                    break
        left = mark * checkpoints.gap
    while _END[state]:
        state = _NEXT[state]
        yield None, "I", _ROLES[state]


def _faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, its role's initial and its first fault."""
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("earlier"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.withColumn("place", place).withColumn("earlier", earlier).select("*", fault.alias("fault"), F.left("role", F.lit(1)).alias("initial"))


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, lambda row: row["conv_id"])


def repair(conversations: DataFrame) -> DataFrame:
    """(conv_id, step, turn, fault, edit, role, repaired_role, text): the cheapest edits
    that make each conversation sound, in order.

    edit is K (kept), R (given another role), D (deleted) or I (an empty turn put in);
    of equally cheap edits the alphabetically first sequence is taken.  fault is blank,
    duplicate (role and text came before) or truncated (no final . ! or ?).  role is null
    for turns put in, repaired_role for those deleted.

    conversations: conv_id, turn, role, text.  Turns without a number come first, those
    with the same number in order of role and text.  Null and empty roles are never
    legal, null texts are blank.  Texts may be of any length; other columns are not read.
    """
    rows = _faults(conversations)
    # Every turn comes twice: without its text from the last to the first, then whole.
    back = F.struct((-F.col("place")).alias("at"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    forth = F.struct(F.col("place").alias("at"), "role", "text")
    both = rows.select("conv_id", "turn", "initial", "fault", F.inline(F.array(back, forth))).sortWithinPartitions("conv_id", "at")

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def steps():
            for conv_id, turns in _by_conversation(batches):
                checkpoints = _Checkpoints()
                for turn in turns:
                    checkpoints.add(turn["initial"], turn["fault"])
                    if turn["at"] == -1:
                        break
                for step, (turn, edit, role) in enumerate(_walk(turns, checkpoints), 1):
                    if turn is None:
                        yield conv_id, step, None, None, edit, None, role, ""
                    else:
                        given = None if edit == "D" else role or turn["role"]
                        yield conv_id, step, turn["turn"], turn["fault"], edit, turn["role"], given, turn["text"]

        yield from batched(steps(), _STEP, 1024)

    return both.mapInArrow(repaired, "conv_id long, step long, turn long, fault string, edit string, role string, repaired_role string, text string")


def report(steps: DataFrame) -> DataFrame:
    """One row per conversation of what `repair` returns: missing turn numbers, faults,
    neighbours whose roles may not follow each other, cost, edits as one string, and the
    SHA-256 of the repaired `role:text` lines.  Texts are hashed as they pass."""

    def reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, found in _by_conversation(batches):
                digest, edits, mark = hashlib.sha256(), [], b""
                counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                first = last = before = None
                distinct = illegal = cost = 0
                for step in found:
                    edits.append(step["edit"])
                    cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[step["edit"]]
                    if step["role"] is not None:
                        initial = step["role"][:1]
                        illegal += before is not None and before + initial not in ("su", "ua", "au")
                        before = initial
                    if step["fault"]:
                        counts[step["fault"]] += 1
                        cost += TRUNCATED if step["fault"] == "truncated" and step["edit"] != "D" else 0
                    if step["turn"] is not None and step["turn"] != last:  # turns come in order
                        first, last, distinct = step["turn"] if first is None else first, step["turn"], distinct + 1
                    if step["repaired_role"] is not None:
                        digest.update(mark + f"{step['repaired_role']}:{step['text']}".encode())
                        mark = b"\n"
                gaps = last - first + 1 - distinct if distinct else 0
                yield conv_id, gaps, *counts.values(), illegal, cost, "".join(edits), digest.hexdigest()

        yield from batched(rows(), _REPORT)

    return steps.mapInArrow(reported, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


ship_by_value(__name__)
