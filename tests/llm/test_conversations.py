"""Conversation repair against a search over all edit sequences."""

import hashlib
import heapq
import random
import re

from cinerank.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, edits, repaired turns) by trying ever costlier edits, of (role, text, fault)."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, edits, k, kept = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if k == len(turns) and SOUND.fullmatch(initials):
            return cost, edits, kept
        if not any(SOUND.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", k, (*kept, (role, ""))))
        if k < len(turns):
            role, text, fault = turns[k]
            heapq.heappush(heap, (cost + 3, edits + "D", k + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = 1 if fault else 0
                heapq.heappush(heap, (cost + extra, edits + "K", k + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 2, edits + "R", k + 1, (*kept, (other, text))))


def expected(conv_id, rows):
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, kept = cheapest(turns)
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (conv_id, gaps, *counts.values(), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_edits_equal_a_full_search(spark):
    # made-up turns, with missing roles, numbers and texts
    rng = random.Random(7)
    rows = {}
    for conv_id in range(250):
        rows[conv_id] = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
                          rng.choice(["Hi.", "Yes!\n", "so", " \t", None, f"Is it {rng.random()}?", "no. "])) for _ in range(rng.randint(1, 6))]
    table = spark.createDataFrame([(conv_id, *row, 1) for conv_id, turns in rows.items() for row in turns],
                                  "conv_id long, turn long, role string, text string, step int").repartition(5)
    got = {tuple(r) for r in conversations.report(conversations.repair(table)).collect()}
    assert got == {expected(conv_id, turns) for conv_id, turns in rows.items()}


def test_checkpoints_give_the_edits_of_the_whole_table(spark):
    rng = random.Random(3)
    turns = [{"initial": rng.choice("uasx"), "fault": rng.choice([None, None, "truncated", "blank"])} for _ in range(3000)]
    held = conversations._Checkpoints()
    for turn in reversed(turns):
        held.add(turn["initial"], turn["fault"])
    assert len(held.held) < 200
    whole = conversations._Checkpoints()
    whole.held, whole.turns = [conversations._END], len(turns)
    for turn in reversed(turns):
        whole.held.append(conversations.costs_before(whole.held[-1], turn["initial"], turn["fault"]))
    assert list(conversations._walk(iter(turns), held)) == list(conversations._walk(iter(turns), whole))


def test_a_long_conversation_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(5000) if k != 777]
    row = conversations.report(conversations.repair(spark.createDataFrame(rows, schema))).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2) and row.audit == "K" * 777 + "I" + "K" * 4222
    assert conversations.report(conversations.repair(spark.createDataFrame([], schema))).collect() == []
