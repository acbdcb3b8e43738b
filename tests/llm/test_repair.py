"""Conversation repair against a plain shortest-path search over all edits.

The conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from starwright.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of the cheapest repair of ordered (role, text) rows."""
    faults, seen = [], set()
    for row in rows:
        bare = row[1].strip(repair.WHITE_SPACE)
        faults.append("b" if not bare else "d" if row in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add(row)
    done, heap = set(), [(0, "", 0, "", ())]
    while heap:
        cost, edits, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return tuple(map(faults.count, "bdt")) + (cost, edits, digest)
        others = [r for r in NEXT[last] if r in NAMES]
        steps = [(2, "I", i, r, (f"{NAMES[r]}:",)) for r in others]
        if i < len(rows):
            role, text = rows[i]
            steps.append((3, "D", i + 1, last, ()))
            if faults[i] in ("", "t"):
                late = faults[i] == "t"
                steps += [(2 + late, "R", i + 1, r, (f"{NAMES[r]}:{text}",)) for r in others]
                if role[:1] in NEXT[last] and role[:1]:
                    steps.append((late, "K", i + 1, role[:1], (f"{role}:{text}",)))
        for more, edit, at, now, line in steps:
            heapq.heappush(heap, (cost + more, edits + edit, at, now, lines + line))


def repaired(spark, rows):
    numbered = repair.numbered_rows(spark.createDataFrame(rows, SCHEMA))
    repairs = repair.diagnose(numbered).checkpoint()
    messages = repair.repaired_messages(numbered, repairs)
    digests = dict(repair.conversation_digests(messages).collect())
    empty = hashlib.sha256(b"").hexdigest()
    return {r["conv_id"]: (r["blank"], r["duplicate"], r["truncated"], r["cost"], r["edits"],
                           digests.get(r["conv_id"], empty)) for r in repairs.collect()}


@pytest.mark.parametrize("span", [2, 256])
def test_cheapest_repair_of_random_conversations(spark, monkeypatch, span):
    monkeypatch.setattr(repair, "SPAN", span)
    draw = random.Random(5)
    rows, wanted = [], {}
    for conv in range(60):
        turns = [(draw.choice(["system", "user", "assistant", "tool"]), draw.choice(["Yes.", "no", "Why?", " ", "ok!"]))
                 for _ in range(draw.randrange(1, 12))]
        rows += [(conv, turn, role, text, "x") for turn, (role, text) in enumerate(turns)]
        wanted[conv] = expected(turns)
    draw.shuffle(rows)
    assert repaired(spark, rows) == wanted


def test_long_conversation_is_parsed_in_several_spans(spark):
    turns = [(("user", "assistant")[i % 2], f"line {i}.") for i in range(1000) if i % 97]
    rows = [(1, turn, role, text, "x") for turn, (role, text) in enumerate(turns)]
    assert repaired(spark, rows) == {1: expected(turns)}


def test_nulls_repeated_rows_and_gaps(spark):
    long_text = "word " * 200_000 + "end."
    rows = [(1, None, "user", "First.", "x"), (1, 2, "assistant", long_text, "x"), (1, 2, "assistant", long_text, "x"),
            (1, 6, None, "Whose?", "x"), (2, None, None, None, None), (None, 1, "user", "Nobody's.", "x")]
    numbered = repair.numbered_rows(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: r.asDict() for r in repair.diagnose(numbered).collect()}
    assert {k: found[1][k] for k in ("gaps", "blank", "duplicate", "illegal", "cost", "edits")} == {
        "gaps": 3, "blank": 0, "duplicate": 1, "illegal": 2, "cost": 6, "edits": "KKDD"}
    assert (found[2]["gaps"], found[2]["blank"], found[2]["edits"]) == (0, 1, "D")


def test_empty_table(spark):
    assert repaired(spark, []) == {}
