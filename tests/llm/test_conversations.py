"""Conversation repair against a plain search over all edits, on turns made up for the test."""

import hashlib
import random
import sys
from functools import cache

import numpy as np
import pytest

from clinspark.llm import conversation_repair as repair

ROLES = ["system", "user", "assistant", None, "tool"]
#: User and assistant in any order after an optional system turn, so that one letter may lead two ways.
FREE_PAIRS = repair.Grammar(after=((1, 2, 3), (-1, 2, 3), (-1, -1, 4), (-1, 4, -1), (-1, 2, 3)), accepts=(True, False, False, False, True))


def cheapest(turns, grammar):
    """Least (cost, letters) by trying every edit; ``turns`` are (role code, must go, truncated)."""
    sys.setrecursionlimit(20_000)

    @cache
    def best(at, state, inserted):
        options = [(0, "")] if at == len(turns) and grammar.accepts[state] else []
        if inserted < 4:
            options += [(2, "I", at, grammar.after[state][new], inserted + 1) for new in (1, 2)]
        if at < len(turns):
            role, gone, cut = turns[at]
            options.append((3, "D", at + 1, state, 0))
            if not gone:
                options += [(cut, "K", at + 1, grammar.after[state][role], 0)] if role < 3 else []
                options += [(2 + cut, "R", at + 1, grammar.after[state][new], 0) for new in (1, 2)]
        found = []
        for cost, letter, *rest in options:
            if not rest:
                found.append((cost, letter))
            elif rest[1] >= 0:
                more, letters = best(*rest)
                found.append((cost + more, letter + letters))
        return min(found, default=(10**6, ""))

    return best(0, 0, 0)


@pytest.mark.parametrize("grammar", [repair.ALTERNATING, FREE_PAIRS])
def test_plans_are_the_least_of_all_edits(grammar):
    rng = random.Random(5)
    chats = [[(rng.randrange(4), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.choice([1, 2, 3, 6, 12]))] for _ in range(400)]
    flat = [turn for chat in chats for turn in chat]
    role, gone, cut = (np.array([turn[k] for turn in flat]) for k in range(3))
    plan = repair.plan_repairs(role, gone, cut, np.cumsum([0, *map(len, chats)]), grammar)
    assert list(zip(plan.cost.tolist(), plan.audit, strict=True)) == [cheapest(chat, grammar) for chat in chats]


def plain_report(turns):
    """Counts, audit and repaired lines of one conversation, turn by turn."""
    turns = sorted(((t is not None, t or 0), r or " ", " " if x is None else x) for t, r, x in turns)
    seen, marks, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        core = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marks.append(({"s": 0, "u": 1, "a": 2}.get(role[0], 3), fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t[1] for t, _, _ in turns if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest(tuple(marks), repair.ALTERNATING)
    lines, at = [], 0
    for letter in audit:
        expected = "assistant" if lines and lines[-1].startswith("user:") else "user"
        if letter == "I":
            lines.append(f"{expected}:")
            continue
        if letter != "D":
            lines.append(f"{turns[at][1] if letter == 'K' else expected}:{turns[at][2]}")
        at += 1
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_chats():
    rng = random.Random(11)
    texts = ["Yes.", "No", "", " \t", None, "Why?", "é!", "a\nb.", "Cut off, "]
    chats = {c: [(rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(ROLES), rng.choice(texts)) for _ in range(rng.choice([1, 2, 4, 9]))] for c in [None, *range(80)]}
    chats[7] = [(t, ROLES[1 + t % 2], f"Turn {t}.") for t in range(240)]
    return chats


def test_report_on_odd_conversations(spark, monkeypatch):
    """Null ids, numbers, roles and texts, repeated rows, ties, a long conversation over many batches, and an extra column."""
    chats = made_up_chats()
    rows = [(c, *turn, "x") for c, chat in chats.items() for turn in chat]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*chats, 500]], "conv_id long")
    monkeypatch.setattr(repair, "CHUNK_TURNS", 50)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    got = {row.conv_id: tuple(row)[1:] for row in repair.repair_report(turns, ids).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    want = {c: plain_report(chat) for c, chat in chats.items()}
    want[500] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(turns, turns).count() == 0
