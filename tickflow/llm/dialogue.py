"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  A broken one is mended by edits, each with its cost: keep a turn,
give it another role, delete it or insert an empty one.

The cheapest edits are a lightest derivation.  An item says that the first turns are
dealt with and what the last one left standing is; each edit deduces an item from
another and adds to its weight, a cost and then the edits so far as text.
No edit makes a weight smaller or changes the order of two, so an
agenda that always pops the lightest item finds each item's lightest derivation first.

Conversations are read as sorted streams.  As soon as all items agree on the edits of the
first turns, those are applied, so even an endless conversation is never held whole.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickflow.llm.tables import map_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\x0b\f\r"

# What the last turn left standing can be ("" at the start), and which turns may follow it.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# Turns for which edits are deduced at once.
SPAN = 64

Weight = tuple[int, str]


@lru_cache(maxsize=1 << 14)
def lightest_edits(turns: tuple[tuple[str, str | None], ...],
                   begin: tuple[tuple[str, Weight], ...] = (("", (0, "")),)) -> dict[str, Weight]:
    """The least cost and its edits for ``turns`` (initial of the role, fault), by the last turn left standing.

    ``begin`` gives the same for the turns before.
    """
    agenda = [(weight, 0, last) for last, weight in begin]
    heapq.heapify(agenda)
    settled: set[tuple[int, str]] = set()
    found: dict[str, Weight] = {}
    while agenda:
        (cost, edits), place, last = heapq.heappop(agenda)
        if (place, last) in settled:
            continue
        settled.add((place, last))
        if place == len(turns):
            found[last] = cost, edits

        def deduce(edit: str, steps: int, new_last: str, extra: int = 0) -> None:
            heapq.heappush(agenda, ((cost + COSTS[edit] + extra, edits + edit), place + steps, new_last))

        for initial in FOLLOWERS[last]:
            if initial in ROLES:
                deduce(INSERT, 0, initial)
        if place < len(turns):
            role, fault = turns[place]
            deduce(DELETE, 1, last)
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                for initial in FOLLOWERS[last]:
                    if initial == role:
                        deduce(KEEP, 1, initial, extra)
                    if initial in ROLES:
                        deduce(REROLE, 1, initial, extra)
    return found


class Repair:
    """Edits one conversation as its turns (role, text, fault) arrive in order."""

    def __init__(self):
        self.weights: dict[str, Weight] = {"": (0, "")}
        self.undecided: deque[tuple[str, str]] = deque()
        self.edits: list[str] = []
        self.last = ""

    def _decide(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """Apply ``edits``: (edit, role, text) of each turn left standing."""
        self.edits.append(edits)
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.undecided.popleft()
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if self.last == "u" else "u"]
            self.last = role[0]
            yield edit, role, text

    def read(self, turns: list[tuple[str, str, str | None]]) -> Iterator[tuple[str, str, str]]:
        """Go on with ``turns``; yields the repaired turns that no later one can change."""
        self.undecided.extend((role, text) for role, text, _ in turns)
        self.weights = lightest_edits(tuple((role[:1], fault) for role, _, fault in turns), tuple(self.weights.items()))
        agreed = os.path.commonprefix([edits for _, edits in self.weights.values()])
        self.weights = {last: (cost, edits[len(agreed):]) for last, (cost, edits) in self.weights.items()}
        yield from self._decide(agreed)

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """The remaining repaired turns; afterwards ``cost`` and ``edits`` are complete."""
        self.cost, edits = min(self.weights[last] for last in COMPLETE if last in self.weights)
        yield from self._decide(edits)


def _sorted_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their first fault, each conversation in order within one task."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text.alias("text"),
                        F.sha2(text, 256).alias("text_hash"))
    ending = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_hash").orderBy("turn")) > 1
    fault = F.when(ending == "", BLANK).when(seen, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED)
    return rows.repartition("conv_id").select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions(
        "conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[list[tuple]]]]:
    """Each conversation's id and its rows (turn, role, text, fault) in runs of at most ``SPAN``."""
    rows = (row for batch in batches for at in range(0, len(batch), 1024)
            for row in zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns)))
    ahead = next(rows, None)

    def runs(conversation: int | None) -> Iterator[list[tuple]]:
        nonlocal ahead
        while ahead and ahead[0] == conversation:
            run = []
            while ahead and ahead[0] == conversation and len(run) < SPAN:
                run.append(ahead[1:])
                ahead = next(rows, None)
            yield run

    while ahead:
        yield ahead[0], runs(ahead[0])


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns of every conversation after its cheapest repair: conv_id, place (from 0), edit, role and text.

    Rows are taken by turn, nulls first, ties by role and text.  A null role or text is empty.  Rows without a
    conversation form one of their own.  Extra columns are ignored; a conversation of which nothing is left has no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def standing() -> Iterator[tuple]:
            for conversation, runs in _conversations(batches):
                own, place = Repair(), 0
                for step in (*(own.read([row[1:] for row in run]) for run in runs), own.finish()):
                    for edit, role, text in step:
                        yield conversation, place, edit, role, text
                        place += 1

        rows = standing()
        while some := list(islice(rows, 1024)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*some), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                ["conv_id", "place", "edit", "role", "text"])

    return map_batches(_sorted_turns(turns, conv_col, turn_col, role_col, text_col), repair,
                       "conv_id long, place long, edit string, role string, text string")


class _Counts:
    """What is wrong with a conversation, counted over its rows in order."""

    def __init__(self):
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.last_initial = None

    def read(self, turn: int | None, role: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def conversation_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last; the rows whose first fault is to
    be blank, duplicate (role and text as in an earlier row) or truncated (no ``.!?`` at the end); illegal, the
    neighbours that must not follow each other; cost and audit, the initials of the edits in order; and
    repaired_sha256, the digest of the repaired turns as lines of ``role:text``.  Odd rows are treated as in ``repaired_turns``.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, runs in _conversations(batches):
                own, counts, digest, line_end = Repair(), _Counts(), hashlib.sha256(), ""

                def take(step: Iterable[tuple[str, str, str]]) -> None:
                    nonlocal line_end
                    for _, role, text in step:
                        digest.update(f"{line_end}{role}:{text}".encode())
                        line_end = "\n"

                for run in runs:
                    for turn, role, _, fault in run:
                        counts.read(turn, role, fault)
                    take(own.read([row[1:] for row in run]))
                take(own.finish())
                yield (conversation, counts.gaps, *counts.faults.values(), counts.illegal, own.cost, "".join(own.edits),
                       digest.hexdigest())

        found = rows()
        while some := list(islice(found, 1024)):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64() if k < 7 else pa.string())
                                              for k, column in enumerate(zip(*some))], names)

    return map_batches(_sorted_turns(turns, conv_col, turn_col, role_col, text_col), report,
                       "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                       "audit string, repaired_sha256 string")
