"""Repairs the order of speakers in conversations with the cheapest edits.

A sound conversation has an optional system turn, then pairs of a user's and an assistant's turn. Every turn is kept, gets
another role or is deleted; empty turns may be inserted. The cheapest edits are a shortest path through four states, one for
each kind of turn that may come last. A long conversation is cut into chunks that are solved at once: a chunk starts from a
guess of the costs behind it and runs again once the chunk behind it has told the true ones. As paths soon agree, costs that
differ by a constant only need no further run. Edits are then traced through the chunks by these costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.llm.tables import stored
from ballotlake.session import ship_package

#: Kinds of turns by the first letter of their role, and what can be wrong with one.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Costs of edits, and of a truncated turn that stays.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: States: nothing yet, then the kind of the last turn. What a turn of each kind leads to, and the only turn to add in a state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEPT = {SYSTEM: {START: AFTER_SYSTEM}, USER: dict.fromkeys((START, AFTER_SYSTEM, AFTER_ASSISTANT), AFTER_USER), ASSISTANT: {AFTER_USER: AFTER_ASSISTANT}, OTHER: {}}
ADDED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
UNFINISHED = (AFTER_SYSTEM, AFTER_USER)
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
#: Kinds of turns that may follow each other.
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
Costs = tuple[int, int, int, int]
#: Costs behind the last turn: what has to be inserted for a sound end.
END: Costs = (0, 2 * INSERT_COST, INSERT_COST, 0)

CHUNKS = "conv_id long, chunk long, edge boolean, turns array<long>, kinds array<int>, copies array<long>, roles array<string>, texts array<string>"
SPACE = r"\x20\x09-\x0D"


def _options(after: Costs, kind: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost up to the end of the conversation, next state) for a turn, in the order of the edits' initials."""
    fault, role = divmod(kind, 4)
    found = [("D", DELETE_COST + after[state], state)]
    if fault < BLANK:
        stays = TRUNCATED_COST * (fault == TRUNCATED)
        if state in KEPT[role]:
            found.append(("K", stays + after[KEPT[role][state]], KEPT[role][state]))
        found.append(("R", stays + REROLE_COST + after[ADDED[state]], ADDED[state]))
    return found


@lru_cache(maxsize=100_000)
def costs_before(after: Costs, kind: int) -> Costs:
    """The least costs from each state, given those behind the turn; the smallest of them is set to zero."""
    own = [min(cost for _, cost, _ in _options(after, kind, state)) for state in range(4)]
    own = [min(own[s], INSERT_COST + own[ADDED[s]], 2 * INSERT_COST + own[ADDED[ADDED[s]]]) for s in range(4)]
    return tuple(cost - min(own) for cost in own)


@lru_cache(maxsize=100_000)
def edits_at(after: Costs, kind: int, state: int) -> tuple[str, int]:
    """Cheapest edits up to and with this turn, first in the order of their initials, and the state behind them."""
    ways = [("I" * n, n * INSERT_COST, s) for n, s in enumerate((state, ADDED[state], ADDED[ADDED[state]]))]
    found = [(cost + more, before + edit, to) for before, cost, s in ways for edit, more, to in _options(after, kind, s)]
    _, edits, to = min(found)
    return edits, to


def first_costs(kinds: list[int], after: Costs) -> Costs:
    """Costs before the first of these turns."""
    for kind in reversed(kinds):
        after = costs_before(after, kind)
    return after


def corrected_costs(kinds: list[int], guessed: Costs, true: Costs, first: Costs) -> Costs:
    """first_costs for the true costs behind the turns, where `first` came from guessed ones: stops when both runs agree."""
    for kind in reversed(kinds):
        if guessed == true:
            return first
        guessed, true = costs_before(guessed, kind), costs_before(true, kind)
    return true


def traced(kinds: list[int], after: Costs, state: int) -> tuple[list[str], int]:
    """The edits at each turn, and the state behind the last one."""
    behind = [after]
    for kind in reversed(kinds[1:]):
        behind.append(costs_before(behind[-1], kind))
    edits = []
    for kind, costs in zip(kinds, reversed(behind), strict=True):
        edit, state = edits_at(costs, kind, state)
        edits.append(edit)
    return edits, state


def _entries(turns: DataFrame) -> DataFrame:
    """Turns as entries (conv_id, turn, role, mark, fault, copies, text), with equal faulty turns counted in one.

    A text that a role repeats is kept once, at its first turn. Its copies need no text, since they are always deleted.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    filled = F.col("text").rlike(f"[^{SPACE}]")
    ends = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    where, mark = ["conv_id", "turn", "role", "mark"], F.md5(F.encode("text", "UTF-8")).alias("mark")
    nulls_first = F.when(~F.bool_or(F.isnull("turn")), F.min("turn")).alias("turn")
    firsts = rows.filter(filled).groupBy("conv_id", "role", "text").agg(nulls_first).withColumn("mark", mark)
    each = rows.filter(filled).select("conv_id", "turn", "role", mark, F.lit(1).alias("n")).unionAll(firsts.select(*where, F.lit(-1)))
    again = each.groupBy(*where).agg(F.sum("n").alias("copies")).filter("copies > 0")
    blank = rows.filter(~filled).groupBy("conv_id", "turn", "role").agg(F.count("*").alias("copies")).withColumn("mark", F.lit(""))
    none = F.lit(None).cast("string").alias("text")
    return (
        firsts.select(*where, F.when(ends, SOUND).otherwise(TRUNCATED).alias("fault"), F.lit(1).cast("long").alias("copies"), "text")
        .unionAll(again.select(*where, F.lit(DUPLICATE), "copies", none))
        .unionAll(blank.select(*where, F.lit(BLANK), "copies", none))
    )


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation of a batch as one row; those at the edge of a batch may go on in another."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"]
        keys = np.stack([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)])
        starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1])
        offsets = pa.array(np.append(starts, len(batch)), pa.int32())
        edge = np.zeros(len(starts), bool)
        edge[[0, -1]] = True
        lists = [pa.ListArray.from_arrays(offsets, batch[name]) for name in ("turn", "kind", "copies", "role", "text")]
        chunks = pa.array(number + np.arange(len(starts)))
        number += len(starts)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), chunks, pa.array(edge), *lists], ["conv_id", "chunk", "edge", "turns", "kinds", "copies", "roles", "texts"])


def _per_row(columns: list[str], schema: pa.Schema, work):
    """A function for mapInArrow that gives `work` the values of these columns, row by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [work(*values) for values in zip(*(batch[c].to_pylist() for c in columns), strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    return run


_COSTS = pa.list_(pa.int32())
_PASS = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("kinds", _COSTS), ("behind", _COSTS), ("first", _COSTS)])
PASS = "conv_id long, chunk long, kinds array<int>, behind array<int>, first array<int>"


def _agreed(edges: DataFrame) -> DataFrame:
    """True costs behind and before each of the chunks (conv_id, chunk, kinds), and whether it closes its conversation."""

    def guess(conv_id, chunk, kinds):
        return conv_id, chunk, kinds, END, first_costs(kinds, END)

    def correct(conv_id, chunk, kinds, behind, first, true):
        return conv_id, chunk, kinds, true, corrected_costs(kinds, tuple(behind), tuple(true), tuple(first))

    chunks = stored(edges.mapInArrow(_per_row(["conv_id", "chunk", "kinds"], _PASS, guess), PASS), "costs")
    following = F.lead("first").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while True:
        told = chunks.withColumn("told", F.coalesce(following, "behind"))
        if told.filter("told != behind").isEmpty():
            return chunks.withColumn("closes", F.isnull(F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk"))))
        chunks = stored(told.mapInArrow(_per_row([*_PASS.names, "told"], _PASS, correct), PASS), "costs")


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before each chunk, for chunks sorted by conversation and place."""
    last, state = (), START
    for batch in batches:
        states = []
        for conv_id, kinds, behind in zip(*(batch[c].to_pylist() for c in ("conv_id", "kinds", "behind")), strict=True):
            state = state if (conv_id,) == last else START
            states.append(state)
            last, state = (conv_id,), traced(kinds, tuple(behind), state)[1]
        yield pa.RecordBatch.from_arrays([batch["chunk"], batch["behind"], batch["closes"], pa.array(states, pa.int32())], ["chunk", "behind", "closes", "state"])


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_REPAIR = pa.schema(
    [("conv_id", pa.int64()), ("chunk", pa.int64()), ("edge", pa.bool_()), ("turns", pa.list_(pa.int64())), ("kinds", _COSTS), ("copies", pa.list_(pa.int64())), ("audit", pa.string()), ("cost", pa.int64()), ("repaired", pa.list_(_TURN))]
)
REPAIR = "conv_id long, chunk long, edge boolean, turns array<long>, kinds array<int>, copies array<long>, audit string, cost long, repaired array<struct<role: string, text: string>>"


def _repaired(conv_id, chunk, edge, turns, kinds, copies, roles, texts, behind, state, closes):
    edits, _ = traced(kinds, tuple(behind), state)
    audit, repaired, cost = [], [], 0
    for edit, kind, count, role, text in zip(edits, kinds, copies, roles, texts, strict=True):
        for _ in range(edit.count("I")):
            state = ADDED[state]
            repaired.append({"role": ROLES[state], "text": ""})
        cost += INSERT_COST * edit.count("I")
        audit.append(edit)
        if edit[-1] == "D":
            audit.append("D" * (count - 1))
            cost += DELETE_COST * count
            continue
        cost += REROLE_COST * (edit[-1] == "R") + TRUNCATED_COST * (kind // 4 == TRUNCATED)
        state = ADDED[state] if edit[-1] == "R" else KEPT[kind % 4][state]
        repaired.append({"role": ROLES[state] if edit[-1] == "R" else role, "text": text})
    while closes and state in UNFINISHED:
        state = ADDED[state]
        repaired.append({"role": ROLES[state], "text": ""})
        cost += INSERT_COST
        audit.append("I")
    return conv_id, chunk, edge, turns, kinds, copies, "".join(audit), cost, repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repairs of turns (conv_id, turn, role, text), a row for each chunk of a conversation.

    Columns: conv_id, chunk (ascending within a conversation), edge (whether other chunks may belong to it), turns, kinds and
    copies of what was found, audit (initials of Keep, Rerole, Delete and Insert in order), cost, and repaired, the turns
    (role, text) of the result. `repaired_turns` and `repair_report` turn these rows into turns and totals.

    Turns stand in the order of `turn`, nulls first, then in a fixed order of role and text. Blank turns, and those whose role
    and text came up before, are deleted. Null roles and texts are empty; turns without a conv_id form one conversation.
    """
    ship_package(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER) + 4 * F.col("fault")
    place = ["conv_id", "turn", "role", "mark", "fault"]
    ordered = _entries(turns).repartitionByRange(*place).sortWithinPartitions(*place)
    chunks = stored(ordered.select("conv_id", "turn", kind.cast("int").alias("kind"), "copies", "role", "text").mapInArrow(_chunked, CHUNKS), "chunks")
    costs = _agreed(chunks.filter("edge").select("conv_id", "chunk", "kinds"))
    entered = costs.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(_entered, "chunk long, behind array<int>, closes boolean, state int")
    alone = chunks.filter("NOT edge").withColumns({"behind": F.lit(list(END)), "state": F.lit(START), "closes": F.lit(True)})
    ready = alone.unionByName(chunks.filter("edge").join(entered, "chunk"))
    columns = [*_REPAIR.names[:6], "roles", "texts", "behind", "state", "closes"]
    return ready.select(columns).mapInArrow(_per_row(columns, _REPAIR, _repaired), REPAIR)


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, turns counted from 0."""
    before = F.sum(F.size("repaired")).over(Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    placed = repairs.select("conv_id", "repaired", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.select("conv_id", "before", F.posexplode("repaired")).select("conv_id", (F.col("before") + F.col("pos")).alias("turn"), "col.role", "col.text")


class _Totals:
    """Sums up one conversation, chunk by chunk."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts, self.illegal, self.cost, self.audit = conv_id, [0] * 4, 0, 0, []
        self.first = self.last = self.role = None
        self.distinct, self.digest, self.lead = 0, hashlib.sha256(), b""

    def add(self, turns, kinds, copies, audit, cost, repaired) -> None:
        for turn, kind, count in zip(turns, kinds, copies, strict=True):
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            fault, role = divmod(kind, 4)
            self.counts[fault] += count
            self.illegal += (self.role is not None and (self.role, role) not in LEGAL) + (count - 1)
            self.role = role
        for turn in repaired:
            self.digest.update(self.lead + f"{turn['role']}:{turn['text']}".encode())
            self.lead = b"\n"
        self.audit.append(audit)
        self.cost += cost

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[TRUNCATED], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


_NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _NUMBERS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT = f"conv_id long, {', '.join(f'{name} long' for name in _NUMBERS)}, audit string, repaired_sha256 string"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation, for chunks sorted by conversation and place."""
    current = None
    for batch in batches:
        done = []
        for conv_id, *values in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns", "kinds", "copies", "audit", "cost", "repaired")), strict=True):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Totals(conv_id)
            current.add(*values)
        yield pa.RecordBatch.from_pylist([dict(zip(_REPORT.names, row, strict=True)) for row in done], _REPORT)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(_REPORT.names, current.row(), strict=True))], _REPORT)


def repair_report(repairs: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation (conv_id), with the digest of its repaired turns.

    gaps: turn numbers missing between the first and last; blank, duplicate and truncated: turns by their first fault;
    illegal: neighbouring turns whose roles do not follow each other in a sound conversation; cost and audit: the cheapest
    edits; repaired_sha256: `role:text` of the repaired turns, joined by newlines. Conversations without turns get zeros and
    empty texts. The chunks of a long conversation pass one after the other through one task, as the digest needs.
    """
    split = repairs.filter("edge").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    totals = repairs.filter("NOT edge").mapInArrow(_summed, REPORT).unionAll(split.mapInArrow(_summed, REPORT)).withColumnRenamed("conv_id", "found")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    nothing = {**dict.fromkeys(_NUMBERS, F.lit(0)), "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(totals, F.col("conv_id").eqNullSafe(F.col("found")), "left").select("conv_id", *(F.coalesce(name, value).alias(name) for name, value in nothing.items()))
