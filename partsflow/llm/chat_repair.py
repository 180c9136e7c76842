"""Cheapest repair of damaged conversations, by dynamic programming over their turns.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.  Every turn is
kept, given another role or deleted, and empty turns can be inserted; the cheapest such edits win.

Turns are dealt out by conversation and sorted once.  Tasks stream through them and carry the state of the current
conversation from batch to batch.  Each turn leaves one byte, its class, and the way back over these bytes leaves one more,
the best edit in each of the four states of the grammar.  Bytes and texts of a conversation that outgrows ``MEMORY`` go to a
file of the task's own, so a conversation of any length needs bounded memory; the file is gone when the task ends.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of one conversation that a task holds in memory before it uses a file.
MEMORY = 32 << 20
BLOCK = 1 << 16

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
NEVER = 1 << 30
#: States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The turn that may be inserted, or given as a new role, in each state.
WANTED = ("user", "user", "assistant", "user")
FAULTS = (None, "blank", "duplicate", "truncated")
LETTERS = ("", "s", "u", "a")
EDITS = "DIKR"

EDIT_SCHEMA = "step long, edit string, fault string, turn long, old_role string, role string, text string"


@cache
def best_edits(kind: int, later: tuple[int, ...]) -> tuple[int, tuple[int, ...], int]:
    """``(edits, costs, added)`` before a turn of class ``kind``, given the costs after it.

    ``edits`` has two bits for each state: the cheapest edit, the first in the alphabet among equals.  ``costs`` are
    relative to the least of them, ``added``, so few different arguments occur however long a conversation is.
    """
    letter, fault = LETTERS[kind >> 2], FAULTS[kind & 3]
    extra = UNFINISHED if fault == "truncated" else 0
    options = []
    for state in range(4):
        costs = {"D": DELETE + later[state]}
        if fault in (None, "truncated"):
            costs["R"] = REROLE + extra + later[AFTER[state][WANTED[state][0]]]
            if letter in AFTER[state]:
                costs["K"] = KEEP + extra + later[AFTER[state][letter]]
        options.append(costs)
    return _with_inserts(options)


@cache
def last_edits() -> tuple[int, tuple[int, ...], int]:
    """The same after the last turn, where a conversation may end empty or after an assistant turn."""
    return _with_inserts([{"K": 0}, {}, {}, {"K": 0}])


def _with_inserts(options: list[dict[str, int]]) -> tuple[int, tuple[int, ...], int]:
    costs = [min(o.values(), default=NEVER) for o in options]
    for _ in range(2):  # at most two inserted turns lead to any state
        costs = [min(c, INSERT + costs[AFTER[s][WANTED[s][0]]]) for s, c in enumerate(costs)]
    edits = 0
    for state, found in enumerate(options):
        found["I"] = INSERT + costs[AFTER[state][WANTED[state][0]]]
        edits |= EDITS.index(min(e for e, c in found.items() if c == costs[state])) << 2 * state
    least = min(costs)
    return edits, tuple(c - least for c in costs), least


class Conversation:
    """The turns of one conversation, as they stream by, and their repair."""

    def __init__(self, conv_id):
        self.conv_id, self.n = conv_id, 0
        self.kinds, self.turns, self.edits = (tempfile.SpooledTemporaryFile(MEMORY) for _ in range(3))

    def add(self, kind: int, turn: int | None, role: str, text: str) -> None:
        self.kinds.write(bytes((kind,)))
        self.turns.write(json.dumps((turn, role, text)).encode() + b"\n")
        self.n += 1

    def plan(self) -> None:
        """Write the best edits of every turn, last turn first."""
        edits, costs, _ = last_edits()
        self.edits.write(bytes((edits,)))
        for end in range(self.n, 0, -BLOCK):
            start = max(0, end - BLOCK)
            self.kinds.seek(start)
            back = bytearray()
            for kind in reversed(self.kinds.read(end - start)):
                edits, costs, _ = best_edits(kind, costs)
                back.append(edits)
            self.edits.write(back)

    def best(self) -> Iterator[int]:
        """The edits that ``plan`` wrote, first turn first."""
        for end in range(self.n + 1, 0, -BLOCK):
            start = max(0, end - BLOCK)
            self.edits.seek(start)
            yield from reversed(self.edits.read(end - start))

    def repaired(self) -> Iterator[tuple]:
        """``step, edit, fault, turn, old_role, role, text`` of every edit in order."""
        self.plan()
        self.kinds.seek(0)
        self.turns.seek(0)
        state, step = BEGIN, 0
        for at, edits in enumerate(self.best()):
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                yield step, edit, None, None, None, WANTED[state], ""
                state, step = AFTER[state][WANTED[state][0]], step + 1
            if at == self.n:
                break
            kind = self.kinds.read(1)[0]
            turn, old, text = json.loads(self.turns.readline())
            if edit == "D":
                yield step, edit, FAULTS[kind & 3], turn, old, None, text
            else:
                role = old if edit == "K" else WANTED[state]
                yield step, edit, FAULTS[kind & 3], turn, old, role, text
                state = AFTER[state][role[0]]
            step += 1

    def close(self) -> None:
        for file in (self.kinds, self.turns, self.edits):
            file.close()


def classified(turns: DataFrame) -> DataFrame:
    """Turns with their ``kind``, each conversation in one partition, sorted by turn, role and text.

    A turn has one fault at most: it is blank, or repeats the role and text of an earlier one, or its last character that
    isn't blank ends no sentence.  Null roles and texts count as one space.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # One shuffle: rows dealt out by conversation also lie right for the window.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    numbered = rows.repartition("conv_id").withColumn("nth", F.row_number().over(earlier))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 1).when(F.col("nth") > 1, 2)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    letter = F.when(F.col("role").startswith("s"), 1).when(F.col("role").startswith("u"), 2).when(F.col("role").startswith("a"), 3).otherwise(0)
    return (numbered.select("conv_id", "turn", "role", "text", (letter * 4 + fault).cast("int").alias("kind"))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def repair(turns: DataFrame) -> DataFrame:
    """``conv_id`` and one row per edit of the cheapest repair: ``step, edit, fault, turn, old_role, role, text``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.  ``edit`` is K (kept, cost 0), R (another role,
    1), D (deleted, 2) or I (inserted, 5); a turn that breaks off costs 5 more unless deleted, and blank or repeated turns
    must go.  Among equally cheap repairs, the first one by its letters counts.  ``role`` is the new role, null for deleted
    turns.  Rows of a conversation come out together and in order.  A null ``conv_id`` is a conversation of its own; turns
    with equal numbers are put in order of role and text; null turns come first.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(conversation: Conversation) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for row in conversation.repaired():
                rows.append((conversation.conv_id, *row))
                size += len(row[-1]) + 100
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
            conversation.close()

        names, current, types = ["conv_id", *(c.split()[0] for c in EDIT_SCHEMA.split(", "))], None, None
        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            for conv_id, turn, role, text, kind in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield from written(current)
                    current = Conversation(conv_id)
                current.add(kind, turn, role, text)
        if current:
            yield from written(current)

    return classified(turns).mapInArrow(run, f"conv_id {id_type}, {EDIT_SCHEMA}")


def reports(edits: DataFrame) -> DataFrame:
    """One row per conversation, from the output of ``repair`` in its order.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``, ``duplicate`` and ``truncated`` the
    faults; ``illegal`` neighbours whose roles can't follow each other; ``cost`` the repair.  ``audit`` has its edits'
    letters, ``repaired_sha256`` a checksum of the repaired turns.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    id_type = edits.schema["conv_id"].dataType.simpleString()
    prices = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(done: list[list]) -> pa.RecordBatch:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)

        def finished() -> list:
            gaps = last - first + 1 - numbers if numbers else 0
            return [conv, gaps, *(faults[f] for f in FAULTS[1:]), illegal, cost, "".join(audit), digest.hexdigest()]

        audit = None
        for batch in batches:
            done = []
            for conv_id, step, edit, fault, turn, old, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step == 0:
                    if audit is not None:
                        done.append(finished())
                    conv, audit, digest, faults, cost, illegal = conv_id, [], hashlib.sha256(), dict.fromkeys(FAULTS, 0), 0, 0
                    first = last = before = None
                    numbers = lines = 0
                audit.append(edit)
                faults[fault] += 1
                cost += prices[edit] + (UNFINISHED if fault == "truncated" and edit != "D" else 0)
                if role is not None:
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if edit != "I":
                    illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                    before = old[:1]
                    if turn is not None and turn != last:
                        first, last, numbers = turn if first is None else first, turn, numbers + 1
            if done:
                yield closed(done)
        if audit is not None:
            yield closed([finished()])

    return edits.mapInArrow(run, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
