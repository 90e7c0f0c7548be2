"""Repair conversations whose turns were lost, emptied, cut, repeated or given to the wrong speaker.

A conversation is in order if it may start with a system turn and then goes
back and forth between user and assistant, the assistant having the last
word.  Every turn is kept, given another speaker or deleted, and empty turns
may be inserted; the edits with the lowest cost win.

The search is Knuth's for the lightest derivation.  An item says that some
turns are dealt with and who spoke last.  It is derived from an earlier item
and one edit, at no lower cost.  The agenda hands out items by cost, then by
the edits' letters, so the first time that an item comes up is its best
derivation, and the search ends when the goal comes up.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
ENDS = (".", "!", "?")

#: Who may speak next, by who spoke last; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Who may have spoken last in a conversation that is in order.
CLOSED = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a cut text costs if it stays.
CUT = 1

#: Turns, or characters, of a long conversation that are searched at a time.
TURNS = 1000
CHARS = 4_000_000

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def fault(text: str, again: bool) -> str | None:
    """The first fault of a turn: without text, said before, or cut off."""
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    if again:
        return "duplicate"
    return None if said.endswith(ENDS) else "truncated"


def lightest(turns: list[tuple[str, str | None]], last: str, goals: tuple[str, ...] | None) -> dict[str, tuple[int, str]]:
    """The cheapest edits of ``turns`` (each an initial and a fault) after speaker ``last``, by who then spoke last.

    With ``goals`` the search ends at the first of these speakers; without, it goes on to every possible one.
    """
    agenda, settled, found = [(0, "", 0, last)], set(), {}
    while agenda:
        cost, audit, done, last = heapq.heappop(agenda)
        if (done, last) in settled:
            continue
        settled.add((done, last))
        if done == len(turns) and (goals is None or last in goals):
            found[last] = (cost, audit)
            if goals:
                break
        speaker = NEXT[last][-1]
        derived = [(INSERT, 0, speaker)]
        if done < len(turns):
            initial, wrong = turns[done]
            derived.append((DELETE, 0, last))
            if wrong not in ("blank", "duplicate"):
                extra = CUT if wrong else 0
                derived.append((REROLE, extra, speaker))
                if initial and initial in NEXT[last]:
                    derived.append((KEEP, extra, initial))
        for edit, extra, then in derived:
            item = (done + (edit != INSERT), then)
            if item not in settled:
                heapq.heappush(agenda, (cost + COSTS[edit] + extra, audit + edit, *item))
    return found


def edited(turns: Iterator[tuple[str, str]], audit: str, last: str) -> Iterator[tuple[str, str, str]]:
    """``edit, role, text`` of every turn that ``audit`` leaves or adds, after speaker ``last``."""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = SPEAKERS[NEXT[last][-1]]
        last = role[0]
        yield edit, role, text


class Repair:
    """Edits of one conversation, whose turns arrive in order and are searched in stretches of bounded size."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.before = None
        self.numbers = self.illegal = self.chars = 0
        self.turns: list[tuple[str, str]] = []
        self.marks: list[tuple[str, str | None]] = []
        #: Edits that are certain, and for each speaker the cost, further edits and digest of the best way so far.
        self.certain: list[str] = []
        self.ways = {"": (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if len(self.turns) >= TURNS or self.chars > CHARS:
            self._search(None)
        wrong, initial = fault(text, again), role[:1]
        if wrong:
            self.counts[wrong] += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.numbers += turn != self.turn
            self.turn = turn
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.turns.append((role, text))
        self.marks.append((initial, wrong))
        self.chars += len(text)

    def _search(self, goals: tuple[str, ...] | None) -> None:
        best: dict[str, tuple[int, str, str, str]] = {}
        for last, (cost, audit, _) in self.ways.items():
            for then, (more, edits) in lightest(self.marks, last, goals).items():
                way = (cost + more, audit + edits, last, edits)
                best[then] = min(best.get(then, way), way)
        if goals:  # one way is left
            then = min(best, key=best.get)
            best = {then: best[then]}
        settled = commonprefix([audit for _, audit, *_ in best.values()])
        self.certain.append(settled)
        ways = {}
        for then, (cost, audit, last, edits) in best.items():
            digest, started = self.ways[last][2].copy(), bool(last)
            for _, role, text in edited(iter(self.turns), edits, last):
                digest.update(("\n" * started + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                started = True
            ways[then] = (cost, audit[len(settled) :], digest)
        self.ways, self.turns, self.marks, self.chars = ways, [], [], 0

    def report(self) -> tuple:
        """The values of ``REPORT``."""
        self._search(CLOSED)
        ((cost, audit, digest),) = self.ways.values()
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.numbers
        return gaps, *self.counts.values(), self.illegal, cost, "".join([*self.certain, audit]), digest.hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, again``: each conversation in one task, by turn, role and text.

    ``again`` tells whether the same was said before by the same role.
    """
    said = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = turns.select("conv_id", "turn", *said).repartition("conv_id").withColumn("again", F.row_number().over(before) > 1)
    return numbered.sortWithinPartitions("conv_id", "turn", "role", "text", "again")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, TURNS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, TURNS).columns))


def _repairs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    reports = []
    for key, rows in groupby(_rows(batches), key=lambda row: row[0]):
        repair = Repair()
        for _, *turn in rows:
            repair.add(*turn)
        reports.append((key, *repair.report()))
        if len(reports) == TURNS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*reports), schema)], schema=schema)
            reports = []
    if reports:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*reports), schema)], schema=schema)


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, and the cheapest edits that bring it in order.

    ``gaps`` counts the missing turn numbers between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that first
    fault, and ``illegal`` the neighbours whose roles may not follow each
    other.  ``audit`` has a letter for every edit: Keep, Rerole, Delete or
    Insert; of equally cheap ones the first in ASCII order.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``
    lines.  A NULL role or text counts as one space, turns without a number
    come first, those with the same number are ordered by role and text, and
    rows with a NULL ``conv_id`` are one conversation.

    A conversation is read by one task, as its digest needs every turn in
    order, but only some turns at a time are held.
    """
    columns = [("conv_id", pa.int64()), *((n, pa.string() if t == "string" else pa.int64()) for n, t in map(str.split, REPORT.split(", ")))]
    return in_order(turns).mapInArrow(lambda b: _repairs(b, pa.schema(columns)), f"conv_id long, {REPORT}")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def some(turns: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*turns), types)], ["conv_id", "place", "edit", "role", "text"])

    turns: list[tuple] = []
    for key, rows in groupby(_rows(batches), key=lambda row: row[0]):
        audit = next(rows)[1]
        for place, turn in enumerate(edited(((role, text) for *_, role, text, _ in rows), audit, "")):
            turns.append((key, place, *turn))
            if len(turns) == TURNS:
                yield some(turns)
                turns = []
    if turns:
        yield some(turns)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the turns after the edits that ``repairs`` found for them."""
    edits = found.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("again", "boolean"))))
    said = in_order(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long"), "role", "text", "again")
    together = edits.unionByName(said).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text", "again")
    return ordered.mapInArrow(_repaired, "conv_id long, place long, edit string, role string, text string")
