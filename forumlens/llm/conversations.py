"""Cheapest repair of damaged conversations, found in one pass over their turns.

A conversation should be an optional system turn followed by pairs of a user
and an assistant turn. Every turn is kept (K), given the other role (R) or
deleted (D), and empty turns can be inserted (I). The pass keeps the cheapest
way to reach each state of that pattern. The ways form a tree of steps that
know how many later steps build on them; as soon as all ways share their first
steps, those are final and the turns leave memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of a new role, of an inserted turn and of a turn kept although its text breaks off.
REROLE = INSERT = CUT_OFF = 3
DELETE = 4
#: White space that a text may end with.
_SPACE = " \t\n\x0b\x0c\r"
#: For each state, the role initials that may follow and the state they lead to.
#: 0: nothing yet, 1: after a system turn, 2: after a user turn, 3: after an assistant turn.
_FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
#: Turns to insert at the end of a conversation in each state.
_MISSING = {0: 0, 1: 2, 2: 1, 3: 0}
#: What it costs at most to go on from state 3 as one could from each state: drop a system turn, or insert a user turn.
_DETOUR = {0: DELETE, 1: 0, 2: INSERT, 3: 0}
_ROLES = {"u": "user", "a": "assistant"}
_EDIT_FIELDS = [("edit", pa.string()), ("old_role", pa.string()), ("cost", pa.int32())]
_REPORT_FIELDS = [*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                  ("audit", pa.string()), ("repaired_sha256", pa.string())]
#: Rows that leave a task together.
_BATCH_ROWS = 2000


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per turn and inserted turn: conv_id, turn, role, text, fault, edit, old_role, cost.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Its
    turns are taken by ``turn``, nulls first, then by role and text. ``fault`` is
    ``blank`` (no text but white space), ``duplicate`` (role and text of an
    earlier turn), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or null.
    Blank and duplicate turns are always deleted. Of equally cheap repairs the
    one whose edits come first in the alphabet is taken. Null roles and texts
    count as empty; turns without a conv_id form one conversation.

    Each conversation is read as a stream by one task, in rows that Spark sorts
    on disk if need be; only turns whose edit is still open are held.
    """
    text = F.coalesce("text", F.lit(""))
    shown = F.rtrim(text, F.lit(_SPACE))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
              .repartition("conv_id").withColumn("__copy", F.row_number().over(seen))
              .withColumn("fault", F.when(shown == "", "blank").when(F.col("__copy") > 1, "duplicate")
                          .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated"))
              .drop("__copy").sortWithinPartitions("conv_id", "turn", "role", "text"))
    kinds = dict(marked.dtypes)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _streamed(batches, ["conv_id", "turn", "role", "text", "fault"], _EDIT_FIELDS, _repaired)

    return marked.mapInArrow(repair, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, "
                                     "fault string, edit string, old_role string, cost int")


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the digest of its repair.

    Columns: conv_id, gaps (turn numbers missing between the first and last),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow
    each other), cost, audit (the edits' initials in order) and repaired_sha256
    (of the repaired turns as ``role:text``, one per line).
    """
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _streamed(batches, ["conv_id"], _REPORT_FIELDS, _summaries)

    # Repaired turns leave each task conversation by conversation, so they need no further shuffle.
    return repaired_turns(turns).mapInArrow(
        report, f"conv_id {dict(turns.dtypes)['conv_id']}, gaps long, blank long, duplicate long, truncated long, "
                "illegal long, cost long, audit string, repaired_sha256 string")


class _Step:
    """Edits up to and including one turn, as a node of the tree of ways still in the race."""

    __slots__ = ("before", "edits", "followers")

    def __init__(self, before: _Step | None = None, edits: str = "") -> None:
        self.before, self.edits, self.followers = before, edits, set()
        if before:
            before.followers.add(self)


class _Race:
    """The cheapest way to each state, given all turns so far.

    ``ways`` maps a state to (cost, rank, last step). Ranks order the ways'
    whole edit strings: no such string begins another, since all cover the same
    turns and end with the last one, so the order of two ways never changes and
    ties need no look at earlier edits.
    """

    def __init__(self) -> None:
        self.root = _Step()
        self.ways = {0: (0, 0, self.root)}

    def advance(self, role: str, fault: str | None) -> Iterator[str]:
        """Take one more turn and yield the edits that are final now."""
        best: dict[int, tuple] = {}
        options = _options(role[:1], fault)
        for state, (cost, rank, step) in self.ways.items():
            for edits, price, then in options[state]:
                way = (cost + price, rank, edits, step)
                if then not in best or way[:3] < best[then][:3]:
                    best[then] = way
        spare = min(way[0] + INSERT * _MISSING[state] for state, way in best.items())
        best = {state: way for state, way in best.items() if way[0] <= spare + _DETOUR[state]}
        old = [step for _, _, step in self.ways.values()]
        order = sorted(best, key=lambda state: best[state][1:3])
        self.ways = {state: (best[state][0], rank, _Step(best[state][3], best[state][2])) for rank, state in enumerate(order)}
        for step in old:
            self._forget(step)
        yield from self._settled()

    def finish(self) -> str:
        """The edits that were still open, with turns inserted where the end lacks them."""
        ends = [(cost + INSERT * _MISSING[state], rank, "I" * _MISSING[state], step) for state, (cost, rank, step) in self.ways.items()]
        _, _, tail, step = min(ends, key=lambda end: end[:3])
        edits = [tail]
        while step is not self.root:
            edits.append(step.edits)
            step = step.before
        return "".join(reversed(edits))

    def _forget(self, step: _Step) -> None:
        while not step.followers and step is not self.root:
            step.before.followers.discard(step)
            step = step.before

    def _settled(self) -> Iterator[str]:
        while len(self.root.followers) == 1:
            self.root = self.root.followers.pop()
            self.root.before = None
            yield self.root.edits


@lru_cache(maxsize=None)
def _options(initial: str, fault: str | None) -> dict[int, list[tuple[str, int, int]]]:
    """For each state, all (edits, cost, next state) that deal with one turn, turns inserted before it included."""
    kept = CUT_OFF if fault == "truncated" else 0
    options = {}
    for start in _FOLLOWS:
        options[start] = []
        state, edits = start, ""
        for _ in range(3):
            price = INSERT * len(edits)
            options[start].append((edits + "D", price + DELETE, state))
            if fault not in ("blank", "duplicate"):
                for role, then in _FOLLOWS[state].items():
                    if role == initial:
                        options[start].append((edits + "K", price + kept, then))
                    elif role in _ROLES:
                        options[start].append((edits + "R", price + REROLE + kept, then))
            state, edits = 3 if state == 2 else 2, edits + "I"
    return options


def _repaired(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, turns in groupby(rows, lambda row: row["conv_id"]):
        race, waiting, last = _Race(), deque(), ""

        def applied(edits: str) -> Iterator[dict]:
            nonlocal last
            for edit in edits:
                row = {"conv_id": conv_id, "text": ""} if edit == "I" else waiting.popleft()
                role, price = row.get("role"), {"I": INSERT, "D": DELETE, "R": REROLE, "K": 0}[edit]
                new = _ROLES["a" if last == "u" else "u"] if edit in "IR" else role
                if edit != "D":
                    last = new[:1]
                    price += CUT_OFF if row.get("fault") == "truncated" else 0
                yield row | {"role": new, "old_role": role, "edit": edit, "cost": price}

        for turn in turns:
            waiting.append(turn)
            for edits in race.advance(turn["role"], turn["fault"]):
                yield from applied(edits)
        yield from applied(race.finish())


def _summaries(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, turns in groupby(rows, lambda row: row["conv_id"]):
        yield {"conv_id": conv_id} | _summary(turns)


def _summary(rows: Iterator[dict]) -> dict:
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, line_end = [], hashlib.sha256(), ""
    first = last = before = None
    distinct = 0
    for row in rows:
        audit.append(row["edit"])
        found["cost"] += row["cost"]
        if row["edit"] != "D":
            digest.update(f"{line_end}{row['role']}:{row['text']}".encode())
            line_end = "\n"
        if row["edit"] == "I":
            continue
        if row["fault"]:
            found[row["fault"]] += 1
        initial, turn = row["old_role"][:1], row["turn"]
        found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    return found | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _streamed(batches: Iterable[pa.RecordBatch], kept: list[str], added: list[tuple[str, pa.DataType]],
              work: Callable[[Iterator[dict]], Iterator[dict]]) -> Iterator[pa.RecordBatch]:
    """Pass the rows of a task through ``work``; its rows have the ``kept`` columns of the input and the ``added`` ones."""
    batches = iter(batches)
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([*(first.schema.field(name).with_nullable(True) for name in kept), *added])
    rows = work(row for batch in chain([first], batches) for row in batch.to_pylist())
    while held := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(held, schema)
