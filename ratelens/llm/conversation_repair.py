"""Repairs conversations at the least cost, so that users and assistants take turns after at most one system turn.

Each conversation is read once in order of its turns. For every role that it may end with, the repairer keeps the cheapest
edits so far; all that it notes for a turn are two bytes that say how it got there. When the conversation ends it follows
them back and gives the turns out again with their edits. What a very long conversation notes goes to a file of the task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off adds if it stays.
TRUNCATED_COST = 3
#: Text of one conversation, in characters, that a task holds in memory.
HELD = 16 << 20
#: Turns given out at once.
ROWS = 10_000

#: What a conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: A path this much dearer than the best one can't win: two insertions and a deletion lead from there to the same end.
_HOPELESS = 2 * COSTS[INSERT] + COSTS[DELETE]


class Planner:
    """Cheapest edits by what the conversation ends with, worked out once for each situation and then looked up.

    A situation is the cost of each end, relative to the cheapest, and the alphabetical order of the edits that lead there.
    Situations are few, so nearly every turn is a lookup.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.situations: list[tuple] = []
        self.known: list[dict[tuple[str, str | None], tuple[int, int]]] = []
        self.steps: list[dict[int, tuple[int, tuple[str, ...], str, str | None]]] = []
        self.start = self._number(((0, 0), None, None, None))

    def _number(self, situation: tuple) -> int:
        if situation not in self.numbers:
            self.numbers[situation] = len(self.situations)
            self.situations.append(situation)
            self.known.append({})
        return self.numbers[situation]

    def advance(self, number: int, turn: tuple[str, str | None]) -> tuple[int, int]:
        """The situation after a turn with this initial of its role and this fault, and the step that leads there."""
        found = self.known[number].get(turn)
        if found is None:
            found = self.known[number][turn] = self._advance(self.situations[number], *turn)
        return found

    def _advance(self, situation: tuple, initial: str, fault: str | None) -> tuple[int, int]:
        best = {}
        for before, entry in enumerate(situation):
            inserted, end = (), before
            while entry and len(inserted) < 3:
                for edit, after, role in self._edits(end, initial, fault):
                    cost = entry[0] + len(inserted) * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                    option = (cost, entry[1], INSERT * len(inserted) + edit)
                    if after not in best or option < best[after][0]:
                        best[after] = option, (before, inserted, edit, role)
                end, role = _NEXT[end]
                inserted += (role,)
        least = min(option[0] for option, _ in best.values())
        best = {end: x for end, x in best.items() if x[0][0] - least <= _HOPELESS}
        order = sorted(best, key=lambda end: best[end][0][1:])
        self.steps.append({end: step for end, (_, step) in best.items()})
        return self._number(tuple((best[end][0][0] - least, order.index(end)) if end in best else None for end in range(4))), len(self.steps) - 1

    @staticmethod
    def _edits(end: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, str | None]]:
        """Edits of a turn that follows ``end``: the edit, what the conversation ends with then, and a new role."""
        yield DELETE, end, None
        if fault in ("blank", "duplicate"):
            return
        after, role = _NEXT[end]
        yield REROLE, after, role
        if initial == role[0]:
            yield KEEP, after, None
        elif initial == "s" and end == NOTHING:
            yield KEEP, SYSTEM, None

    def finish(self, number: int) -> tuple[int, tuple[str, ...]]:
        """The end that the cheapest edits lead to, and the roles to insert after it."""
        options = []
        for end, entry in enumerate(self.situations[number]):
            inserted, at = (), end
            while at not in (NOTHING, ASSISTANT):
                at, role = _NEXT[at]
                inserted += (role,)
            if entry:
                options.append((entry[0] + len(inserted) * COSTS[INSERT], entry[1], end, inserted))
        return min(options)[2:]


class _Conversation:
    """The turns of one conversation and the steps taken, which go to files when they become many."""

    def __init__(self, planner: Planner, held: int):
        self.planner, self.held, self.number = planner, held, planner.start
        self.turns, self.size, self.file, self.steps, self.noted, self.initial = [], 0, None, array("H"), None, None

    def add(self, turn: tuple) -> None:
        """A turn is (conv_id, turn, role, text, fault)."""
        initial = turn[2][:1]
        misplaced = self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.number, step = self.planner.advance(self.number, (initial if initial in ("s", "u", "a") else "", turn[4]))
        self.steps.append(step)
        self.turns.append((*turn, misplaced))
        self.size += len(turn[3]) + 100
        if self.size > self.held:
            if self.file is None:
                self.file, self.noted = tempfile.TemporaryFile(), tempfile.TemporaryFile()
            pickle.dump((len(self.turns), self.turns), self.file)
            self.steps.tofile(self.noted)
            self.turns, self.size, self.steps = [], 0, array("H")

    def _blocks(self) -> Iterator[list[tuple]]:
        if self.file is not None:
            self.file.seek(0)
            while True:
                try:
                    yield pickle.load(self.file)[1]
                except EOFError:
                    break
        yield self.turns

    def _back(self, steps: array, end: int) -> tuple[array, int]:
        """What the conversation ended with after each of these steps, and before the first."""
        ends = array("B", bytes(len(steps)))
        for k in range(len(steps) - 1, -1, -1):
            ends[k] = end
            end = self.planner.steps[steps[k]][end][0]
        return ends, end

    def _choices(self, end: int) -> Iterator[tuple[int, int]]:
        """The step and the end of each turn from the first on. Steps in the file are followed back in blocks of ``ROWS``."""
        last, end = self._back(self.steps, end)
        if self.noted is not None:
            count = self.noted.tell() // 2
            with tempfile.TemporaryFile() as ends:
                for low in range((count - 1) // ROWS * ROWS, -1, -ROWS):
                    block, end = self._back(self._noted(low, count), end)
                    ends.seek(low)
                    ends.write(block)
                for low in range(0, count, ROWS):
                    ends.seek(low)
                    yield from zip(self._noted(low, count), ends.read(ROWS))
        yield from zip(self.steps, last)

    def _noted(self, low: int, count: int) -> array:
        self.noted.seek(2 * low)
        return array("H", self.noted.read(2 * min(ROWS, count - low)))

    def repaired(self) -> Iterator[tuple]:
        """Each turn with its edit, and the inserted ones."""
        end, trailing = self.planner.finish(self.number)
        place, conv_id, choices = 0, None, self._choices(end)
        for turns in self._blocks():
            for conv_id, turn, role, text, fault, misplaced in turns:
                step, end = next(choices)
                _, inserted, edit, new_role = self.planner.steps[step][end]
                for new in inserted:
                    yield conv_id, place, None, new, "", INSERT, None, False
                    place += 1
                yield conv_id, place, turn, new_role or role, text, edit, fault, misplaced
                place += 1
        for k, new in enumerate(trailing):
            yield conv_id, place + k, None, new, "", INSERT, None, False


_REPAIRED = "conv_id string, place long, turn string, role string, text string, edit string, fault string, misplaced boolean"


def _frames(rows: Iterator[tuple], names: list[str], held: int = HELD) -> Iterator[pd.DataFrame]:
    """Rows as frames of at most ``ROWS`` rows and about ``held`` characters of text."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[4])
        if len(block) >= ROWS or size > held:
            yield pd.DataFrame(block, columns=names)
            block, size = [], 0
    if block:
        yield pd.DataFrame(block, columns=names)


def _repairer(held: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        planner, conversation, current = Planner(), None, None
        for frame in frames:
            for turn in zip(*(frame[name].tolist() for name in ("conv_id", "turn", "role", "text", "fault"))):
                if conversation is None or turn[0] != current:
                    if conversation is not None:
                        yield from conversation.repaired()
                    conversation, current = _Conversation(planner, held), turn[0]
                conversation.add(turn)
        if conversation is not None:
            yield from conversation.repaired()

    return lambda frames: _frames(rows(frames), [column.split()[0] for column in _REPAIRED.split(", ")])


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and the first ``fault`` of each turn.

    A turn is blank without any character but white space, a duplicate if an earlier turn of the conversation has its role
    and text, and truncated if it doesn't end in a full stop, question mark or exclamation mark.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return turns.withColumn("fault", F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "?", "!"), "truncated"))


def repair_conversations(rows: DataFrame, held: int = HELD) -> DataFrame:
    """Every turn of ``rows`` with its ``edit``, and the turns that are inserted.

    Kept (K) and reroled (R) turns and the inserted (I) empty ones, in order of ``place``, form the repaired conversation: a
    system turn or none, then user and assistant in alternation, or nothing at all. Deleted ones (D) are given too. Blank
    and repeated turns are always deleted. Of the edits that cost least, those that come first in the alphabet are made.
    ``fault`` is the first fault of a turn, and ``misplaced`` says that its role couldn't follow that of the turn before.

    Turns are taken in order of ``turn``, nulls first, and equal ones by role and text. Only the first letter of a role counts.
    Null roles and texts are empty, and rows without a ``conv_id`` form one conversation. Other columns are ignored. The
    turns of a conversation follow one another in one partition of the result.
    """
    ordered = find_faults(rows).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == "duplicate")
    repaired = ordered.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")}).mapInPandas(_repairer(held), _REPAIRED)
    return repaired.withColumns({name: F.col(name).cast("long") for name in ("conv_id", "turn")})


_REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def finished() -> tuple:
        gaps = int(last) - int(first) + 1 - distinct if distinct else 0
        return current, gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest()

    current, edits, rows = None, None, []
    for frame in frames:
        for conv_id, turn, role, text, edit, fault, misplaced in zip(*(frame[name].tolist() for name in (
                "conv_id", "turn", "role", "text", "edit", "fault", "misplaced"))):
            if edits is None or conv_id != current:
                if edits is not None:
                    rows.append(finished())
                current, edits, digest, kept, cost, illegal = conv_id, [], hashlib.sha256(), 0, 0, 0
                first, last, distinct, faults = None, None, 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            if turn is not None and turn != last:
                first, last, distinct = first or turn, turn, distinct + 1
            if fault is not None:
                faults[fault] += 1
            edits.append(edit)
            illegal += misplaced
            cost += COSTS[edit]
            if edit != DELETE:
                cost += TRUNCATED_COST * (fault == "truncated")
                digest.update(f"{'\n' * (kept > 0)}{role}:{text}".encode())
                kept += 1
        if rows:
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in _REPORT.split(", ")])
            rows = []
    if edits is not None:
        yield pd.DataFrame([finished()], columns=[column.split()[0] for column in _REPORT.split(", ")])


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation in a result of ``repair_conversations``, straight from there.

    ``gaps`` counts missing turn numbers, ``illegal`` misplaced turns; ``audit`` has all edits in order, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    rows = repaired.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")})
    return rows.mapInPandas(_report, _REPORT).withColumn("conv_id", F.col("conv_id").cast("long"))
