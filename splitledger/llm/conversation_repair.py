"""Repairs the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  A turn may be kept, given another role or deleted, and an
empty turn may be inserted; each has its cost, and the cheapest edits win.

Conversations are dealt to tasks and sorted by turn, and a task keeps only the
state of the conversation that it reads.  It first reads every conversation
backwards and notes beside each turn, in 16 bits, the best edit for each state
the turns before may have left; then it reads forwards and follows these notes.
The notes are a column, so Spark spills those of a giant conversation to disk
like its other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free
WHITE = " \t\n\x0b\x0c\r"
ENDS = ".!?"
FAULTS = ("blank", "duplicate", "truncated")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
INSERTED = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
LAST_INSERTS = (0, 2, 1, 0)  # empty turns that end a conversation properly, by the state that it is in
STEPS = ["I" * inserts + edit for inserts, edit in product(range(3), "DKR")]  # what may happen at one turn, none a prefix of another


def _insert(state: int, times: int) -> int:
    for _ in range(times):
        state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return state


def _after(state: int, step: str, initial: str) -> int | None:
    """The state after a step at a turn with this role initial, or None where the step isn't possible."""
    state = _insert(state, len(step) - 1)
    if step[-1] == "D":
        return state
    return NEXT.get((state, initial)) if step[-1] == "K" else _insert(state, 1)


def _price(step: str, fault: str | None) -> int | None:
    price = INSERT * (len(step) - 1) + {"D": DELETE, "K": 0, "R": REROLE}[step[-1]]
    if step[-1] == "D":
        return price
    return None if fault in ("blank", "duplicate") else price + (TRUNCATED if fault == "truncated" else 0)


class Notes:
    """Best steps by the costs of what follows a turn.  Few cost differences ever arise, so each is worked out once."""

    def __init__(self) -> None:
        self.known: dict[tuple, tuple[tuple, int]] = {}

    def before(self, costs: tuple, initial: str, fault: str | None) -> tuple[tuple, int]:
        """Costs from each state before a turn, less their minimum, and the turn's note."""
        found = self.known.get((costs, initial, fault))
        if found is None:
            best, note = [], 0
            for state in range(4):
                options = [(price + costs[after], step) for step in STEPS
                           if (price := _price(step, fault)) is not None and (after := _after(state, step, initial)) is not None]
                cost, step = min(options)
                best.append(cost)
                note |= STEPS.index(step) << 4 * state
            found = self.known[costs, initial, fault] = tuple(c - min(best) for c in best), note
        return found


LAST_COSTS = tuple(INSERT * n for n in LAST_INSERTS)


def _annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add notes to turns that come last turn first."""
    notes, current, costs = Notes(), object(), LAST_COSTS
    for batch in batches:
        out = np.empty(batch.num_rows, np.int32)
        for i, (key, initial, fault) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "initial", "fault")), strict=True)):
            if key != current:
                current, costs = key, LAST_COSTS
            costs, out[i] = notes.before(costs, initial, fault)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, "note"])


EDITS = "key {key}, turn bigint, role string, text string, fault string, edit string, repaired_role string"


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of turns that come first turn first; inserted turns have no turn number."""
    current, state = None, None  # no conversation yet

    for batch in batches:
        keys, initials, notes = (batch.column(c).to_pylist() for c in ("key", "initial", "note"))
        rows, edits, roles, owners = [], [], [], []

        def insert(key, times: int) -> None:
            nonlocal state
            for _ in range(times):
                rows.append(None)
                edits.append("I")
                roles.append(INSERTED[state])
                owners.append(key)
                state = _insert(state, 1)

        for i, (key, initial, note) in enumerate(zip(keys, initials, notes, strict=True)):
            if state is None or key != current:
                if state is not None:
                    insert(current, LAST_INSERTS[state])
                current, state = key, START
            step = STEPS[note >> 4 * state & 15]
            insert(key, len(step) - 1)
            rows.append(i)
            edits.append(step[-1])
            roles.append(INSERTED[state] if step[-1] == "R" else None)
            owners.append(key)
            state = _after(state, step[-1], initial)
        yield _edit_rows(batch, rows, edits, roles, owners)
    if state:
        rows, edits, roles = [None] * LAST_INSERTS[state], ["I"] * LAST_INSERTS[state], []
        for _ in rows:
            roles.append(INSERTED[state])
            state = _insert(state, 1)
        yield _edit_rows(batch, rows, edits, roles, [current] * len(rows))


def _edit_rows(batch: pa.RecordBatch, rows: list, edits: list[str], roles: list, owners: list) -> pa.RecordBatch:
    at, edit = pa.array(rows, pa.int64()), pa.array(edits, pa.string())
    role = batch.column("role").take(at)
    repaired = pc.if_else(pc.equal(edit, "K"), role, pa.array(roles, pa.string()))
    return pa.RecordBatch.from_arrays(
        [pa.array(owners, batch.column("key").type), batch.column("turn").take(at), role, pc.fill_null(batch.column("text").take(at), ""),
         batch.column("fault").take(at), edit, repaired], names=["key", "turn", "role", "text", "fault", "edit", "repaired_role"])


def _edits(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every edit of every conversation; those of one conversation stand together and in order in one partition."""
    turns = df.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text")))).repartition("key")
    seen = Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(said == "", FAULTS[0]).when(F.col("copy") > 1, FAULTS[1])
             .when(~F.right(said, F.lit(1)).isin(*ENDS), FAULTS[2]))
    turns = (turns.withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault)
             .withColumn("initial", F.substring("role", 1, 1)))
    order = ("turn", "role", "text", "copy")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    noted = (turns.sortWithinPartitions("key", *(F.col(c).desc_nulls_last() for c in order))
             .mapInArrow(_annotate, f"{schema}, note int"))
    return (noted.sortWithinPartitions("key", *(F.col(c).asc_nulls_first() for c in order))
            .mapInArrow(_follow, EDITS.format(key=turns.schema["key"].dataType.simpleString())))


def repair_conversations(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every repaired conversation: ``key``, ``place`` (from 1), ``role``, ``text`` and the ``edit`` that each took.

    Edits are K (kept), R (new role) and I (inserted, with an empty text);
    deleted turns are gone, and so is a conversation of which none is left.
    Turns are taken in their order, those without a number first, equal
    numbers by role and text.  Turns that are blank or repeat an earlier one
    with the same role and text are always deleted.  A null role or text
    counts as one space.  Conversations without a key form one.
    """
    kept = _edits(df, key, turn, role, text).where("edit != 'D'")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = object(), 0
        for batch in batches:
            places = []
            for owner in batch.column("key").to_pylist():
                current, place = owner, place + 1 if owner == current else 1
                places.append(place)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(places, pa.int64()), *(
                batch.column(c) for c in ("repaired_role", "text", "edit"))], names=["key", "place", "role", "text", "edit"])

    owner = df.schema[key].dataType.simpleString()
    return kept.mapInArrow(number, f"key {owner}, place bigint, role string, text string, edit string").withColumnRenamed("key", key)


REPORT = ("key {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


class _Report:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self, key) -> None:
        self.key, self.first, self.last, self.numbers = key, None, None, 0
        self.faults, self.illegal, self.cost, self.initial = dict.fromkeys(FAULTS, 0), 0, 0, None
        self.edits: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, repaired: str | None) -> None:
        self.edits.append(edit)
        if edit == "I":
            self.cost += INSERT
        else:
            self.cost += _price(edit, fault)
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{repaired}:{text}".encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"key": self.key, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest()}


def report_repairs(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    ``gaps`` are missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` counts
    neighbouring turns whose roles cannot follow each other.  ``audit`` is the
    repair as one letter per edit (see ``repair_conversations``; D is a
    deletion), the first in byte order among equally cheap ones.
    """
    owner = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, schema = None, None
        for batch in batches:
            done = []
            schema = pa.schema([("key", batch.column("key").type), *((c, pa.int64()) for c in ("gaps", *FAULTS, "illegal", "cost")),
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for owner_, *turn_ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or owner_ != report.key:
                    if report:
                        done.append(report.row())
                    report = _Report(owner_)
                report.add(*turn_)
            yield pa.RecordBatch.from_pylist(done, schema)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], schema)

    return _edits(df, key, turn, role, text).mapInArrow(run, REPORT.format(key=owner)).withColumnRenamed("key", key)
