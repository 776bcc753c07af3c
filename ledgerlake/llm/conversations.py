"""Conversation repair: the cheapest edits that make turns alternate as a chat should.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
alternation. Spark deals out rows by conversation and sorts each one from its last turn to its
first. One pass over these rows then works out, for every turn and for each of four places in
the pattern, the least cost of all that follows and the edit that leads there. What is kept of
a turn for the way back is its text and a few letters; a long conversation moves them to a
temporary file of its task block by block, so that memory stays bounded at any length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
PUNCTUATION = ".!?"

# Places in the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)  # where an inserted or renamed turn leads
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, RENAME = "DIKR"
INSERT_COST, RENAME_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
NEVER = 1 << 40

SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LEGAL_PAIRS = ("su", "ua", "au")

AUDIT = {
    "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
    "audit": "string", "repaired_sha256": "string",
}


def _with_inserts(costs: list[int], edits: list[str]) -> tuple[tuple[int, ...], str]:
    """Let a turn be inserted before what follows, where that is cheaper or comes first in order."""
    for _ in range(len(NEXT)):
        for place, after in enumerate(NEXT):
            cost = costs[after] + INSERT_COST
            if cost < costs[place] or cost == costs[place] and INSERT < edits[place]:
                costs[place], edits[place] = cost, INSERT
    return tuple(costs), "".join(edits)


AT_END = _with_inserts([0 if place in ENDS else NEVER for place in range(4)], ["\0" if place in ENDS else "~" for place in range(4)])


def _kept(place: int, initial: str) -> int | None:
    """Where a turn leads from a place if it stays as it is; None if it can't."""
    if place == START and initial == "s":
        return SYSTEM
    return NEXT[place] if ROLE[NEXT[place]][0] == initial else None


def step(follow: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], str]:
    """Least cost from each place on, and its first edit, for a turn before known costs.

    Of equally cheap edits the first in the alphabet is taken, which makes the whole string
    of edits the least one: from one place, each edit leads to one place only.
    """
    costs, edits, flaw = [], [], TRUNCATED_COST if fault == TRUNCATED else 0
    for place in range(4):
        options = [(follow[place] + DELETE_COST, DELETE)]
        if fault in (SOUND, TRUNCATED):
            options.append((follow[NEXT[place]] + RENAME_COST + flaw, RENAME))
            if (after := _kept(place, initial)) is not None:
                options.append((follow[after] + flaw, KEEP))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    return _with_inserts(costs, edits)


class WayBack:
    """Turns and their edits, added from the last to the first and read from the first on.

    Blocks of more than `block_chars` characters go to a temporary file.
    """

    def __init__(self, block_chars: int):
        self.block_chars, self.held, self.chars = block_chars, [], 0
        self.file, self.starts = None, []

    def add(self, edits: str, role: str, text: str) -> None:
        self.held.append((edits, role, text))
        self.chars += len(text) + 100
        if self.chars > self.block_chars:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.held, self.file)
            self.held, self.chars = [], 0

    def __iter__(self) -> Iterator[tuple[str, str, str]]:
        yield from reversed(self.held)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class Repair:
    """The state of one conversation while its turns arrive from the last to the first."""

    def __init__(self, known: dict, block_chars: int):
        self.known, self.way = known, WayBack(block_chars)
        self.follow, self.base = AT_END[0], 0  # costs from each place on, less `base`
        self.faults, self.illegal, self.later = [0, 0, 0, 0], 0, None
        self.highest = self.lowest = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        end = text.rstrip(SPACE)
        fault = BLANK if not end else DUPLICATE if seen else SOUND if end[-1] in PUNCTUATION else TRUNCATED
        self.faults[fault] += 1
        initial = role[:1]
        if self.later is not None and initial + self.later not in LEGAL_PAIRS:
            self.illegal += 1
        self.later = initial
        if turn is not None and turn != self.lowest:
            self.highest = turn if self.highest is None else self.highest
            self.lowest, self.turns = turn, self.turns + 1
        key = self.follow, initial, fault
        if key not in self.known:
            costs, edits = step(*key)
            least = min(costs)  # differences stay small, so few keys ever occur
            self.known[key] = tuple(cost - least for cost in costs), least, edits
        self.follow, least, edits = self.known[key]
        self.base += least
        self.way.add(edits, role, text)

    def result(self) -> tuple:
        place, audit, digest, line = START, [], hashlib.sha256(), ""

        def say(role: str, text: str) -> str:
            digest.update(f"{line}{role}:{text}".encode())
            return "\n"

        def inserted(edits: str) -> None:
            nonlocal place, line
            while edits[place] == INSERT:
                place = NEXT[place]
                audit.append(INSERT)
                line = say(ROLE[place], "")

        for edits, role, text in self.way:
            inserted(edits)
            edit = edits[place]
            audit.append(edit)
            if edit != DELETE:
                place = _kept(place, role[:1]) if edit == KEEP else NEXT[place]
                line = say(role if edit == KEEP else ROLE[place], text)
        inserted(AT_END[1])
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return (
            gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal,
            self.base + self.follow[START], "".join(audit), digest.hexdigest(),
        )


def repair_conversations(turns: DataFrame, present: Column | None = None, block_chars: int = 8_000_000) -> DataFrame:
    """Faults of every conversation and its cheapest repair: one row for each ``conv_id``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not looked at. Turns
    are taken in order, nulls first, those of one number by role and text. A null role or text
    counts as one space. Rows where `present` is not true count as lost: they are left out, but
    their conversation is still reported.

    A turn is ``blank`` (nothing but white space), else ``duplicate`` (role and text occurred
    before), else ``truncated`` (doesn't end in a full stop, question or exclamation mark).
    ``gaps`` are missing numbers, ``illegal`` are neighbours whose roles may not follow one
    another. ``audit`` has a letter for each edit: keep (free), rename the role (2), delete (3;
    the only choice for blank and duplicate turns), insert an empty turn (2). A truncated turn
    that stays costs 1. Of equally cheap repairs the first in the alphabet is taken.
    ``repaired_sha256`` is the digest of the lines ``role:text`` after the repair.
    """
    here = F.coalesce(present, F.lit(False)) if present is not None else F.lit(True)
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"), here.alias("here"), F.col("turn").cast("long").alias("turn"),
        *[F.when(here, F.coalesce(F.col(c), F.lit(" "))).alias(c) for c in ("role", "text")],
    )
    # Both orders are sorted within the conversation's own partition: one shuffle serves them.
    same = Window.partitionBy("conv", "role", "text").orderBy("turn")
    rows = rows.repartition("conv").withColumn("seen", F.row_number().over(same) > 1)
    order = [F.col("turn").desc_nulls_last(), F.col("role").desc(), F.col("text").desc(), F.col("seen").desc()]
    rows = rows.sortWithinPartitions("conv", *order)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, name, state, done = {}, None, None, []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv", *AUDIT])

        for batch in batches:
            for conv, present, turn, role, text, seen in zip(*[batch.column(i).to_pylist() for i in range(6)]):
                if state is None or conv != name:
                    if state:
                        done.append((name, *state.result()))
                    name, state = conv, Repair(known, block_chars)
                if present:
                    state.add(turn, role, text, seen)
            if len(done) > 1000:
                yield packed()
                done.clear()
        if state:
            done.append((name, *state.result()))
            yield packed()

    audited = rows.mapInArrow(repair, ", ".join(["conv string", *[f"{c} {kind}" for c, kind in AUDIT.items()]]))
    return audited.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *AUDIT)
