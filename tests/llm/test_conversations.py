"""Conversation repair against a search through all edit sequences; all turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from tillroll.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, again string"
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
TEXTS = ["Hello there.", "Hello there.", "And then", "", " \n", "Why?", "No!  ", None, "é" * 9000, "\x85."]


def by_turn(rows):
    """Each conversation's turns in order; nulls count as a space."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, -1 if r[1] is None else r[1], r[2], r[3])
    rows = sorted(((c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows), key=order)
    return {k: [r[1:] for r in g] for k, g in groupby(rows, key=lambda r: r[0])}


def plain_report(turns):
    """Counts as defined, and the least (cost, audit) over every edit sequence by exhaustive steps."""
    counts, seen, faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        wrong = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(wrong)
        if wrong:
            counts[wrong] += 1
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    ways = {"": (0, "", ())}  # roles' initials so far, folded to the last one
    step = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, audit, out) in list(ways.items()):
                then = step[last][-1]
                new = (cost + 2, audit + "I", (*out, ("user:" if then == "u" else "assistant:")))
                ways[then] = min(ways.get(then, new), new)
        return ways

    for (_, role, text), wrong in zip(turns, faults):
        after = {}
        for last, (cost, audit, out) in with_inserts(ways).items():
            moves = [(last, (cost + 3, audit + "D", out))]
            if wrong in (None, "truncated"):
                extra, then = wrong is not None, step[last][-1]
                moves.append((then, (cost + 2 + extra, audit + "R", (*out, ("user:" if then == "u" else "assistant:") + text))))
                if role and role[0] in step[last]:
                    moves.append((role[0], (cost + extra, audit + "K", (*out, f"{role}:{text}"))))
            for then, way in moves:
                after[then] = min(after.get(then, way), way)
        ways = after
    cost, audit, out = min(way for last, way in with_inserts(ways).items() if last in ("", "a"))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [1000, 3, 1])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "TURNS", stretch)
    pick = random.Random(stretch)
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(pick.choice([1, 2, 3, 5, 8, 40])):
            row = (conv, None if pick.random() < 0.05 else turn * pick.choice([1, 1, 1, 3]), pick.choice(ROLES), pick.choice(TEXTS), "x", "x")
            rows += [row] * pick.choice([1] * 9 + [2])
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = {c: plain_report(t) for c, t in by_turn(rows).items()}
    found = conversations.repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == want
    lines = {c: [] for c in want}
    for r in conversations.repaired_turns(turns, found).orderBy("conv_id", "place").collect():
        assert r.place == len(lines[r.conv_id])
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()} == {c: w[-1] for c, w in want.items()}


def test_long_and_missing_conversations(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Part {i}.") for i in range(20_001)] + [(1, 30_000, "assistant", "cut")]
    turns = spark.createDataFrame(long, "conv_id long, turn long, role string, text string")
    (got,) = conversations.repairs(turns).collect()
    assert (got.gaps, got.truncated, got.cost, got.audit) == (9_999, 1, 1, "K" * 20_002)
    assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for _, _, r, x in long).encode()).hexdigest()
    assert conversations.repairs(turns.limit(0)).count() == 0
