"""Conversation repairs against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from ballotlake.llm.conversation_repair import repair_conversations, repair_report, repaired_turns

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
EMPTY = hashlib.sha256().hexdigest()


def fixed_order(row):
    """Turns without a number first; rows of one number in the operator's fixed order."""
    turn, role, text = row
    return turn is not None, turn or 0, role or "", hashlib.md5(text.encode()).hexdigest() if text and text.strip() else ""


def cheapest(rows):
    """Faults, cost, edits and repaired turns by a search over all edits, cheapest first, then in the order of their initials."""
    rows = [(turn, role or "", text or "") for turn, role, text in sorted(rows, key=fixed_order)]
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append(2 if not text.strip() else 3 if (role, text) in seen else 0 if re.search(r"[.!?]\s*\Z", text) else 1)
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a[1][:1], b[1][:1]) not in FOLLOWS - {("", "s"), ("", "u")} for a, b in zip(rows, rows[1:], strict=False))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return (gaps, *(faults.count(f) for f in (2, 3, 1)), illegal, cost, edits), out
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(2, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
            if faults[at] < 2:
                steps += [(faults[at] + 2 * (edit == "R"), edit, at + 1, role, rows[at][2]) for edit, role in (("K", rows[at][1]), ("R", "user"), ("R", "assistant"))]
        for more, edit, then, role, text in steps:
            if (last, role[:1]) in FOLLOWS:
                heapq.heappush(heap, (cost + more, edits + edit, then, role[:1], (*out, (role, text))))
    raise AssertionError("no way out")


def conversations(count: int, longest: int) -> list[tuple]:
    dice = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \t", None, "Why? ", "Well.\n", "é"]
    rows = []
    for conv_id in range(count):
        for turn in range(dice.randint(1, longest)):
            role = dice.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = dice.choice(texts) if dice.random() < 0.5 else f"Turn {turn}."
            rows += [(conv_id, dice.choice([turn, turn, turn, turn + 3, None]), role, text)] * dice.choice([1, 1, 1, 1, 2, 3])
    return rows + [(None, 1, "user", "no number."), (None, 2, "assistant", "right.")]


@pytest.mark.parametrize(("batch", "count", "longest"), [(10_000, 60, 9), (3, 12, 40)])
def test_repairs_equal_a_search_over_all_edits(spark, batch, count, longest):
    rows, grouped = conversations(count, longest), defaultdict(list)
    for conv_id, *turn in rows:
        grouped[conv_id].append(tuple(turn))
    turns = spark.createDataFrame([(*row, 7) for row in rows], "conv_id long, turn long, role string, text string, kind int")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        repairs = repair_conversations(turns).cache()
        report = {r.conv_id: tuple(r)[1:] for r in repair_report(repairs, turns.select("conv_id").unionAll(spark.range(900, 901))).collect()}
        repaired = repaired_turns(repairs).collect()
    finally:
        spark.conf.set(setting, before)
    assert report.pop(900) == (0,) * 6 + ("", EMPTY)
    assert set(report) == set(grouped)
    for conv_id, own in grouped.items():
        totals, out = cheapest(own)
        assert report[conv_id] == (*totals, hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()), conv_id
        assert [(r.role, r.text) for r in sorted((r for r in repaired if r.conv_id == conv_id), key=lambda r: r.turn)] == list(out)


def test_no_turns_need_no_repair(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(none), none).count() == 0
