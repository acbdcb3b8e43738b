"""Repair of conversations whose turns are missing, repeated, empty or under the wrong role.

A repaired conversation is empty, or alternates between user and assistant, user first and
assistant last, after at most one system message.  Each row is kept, given another role or
deleted, and empty messages may be inserted; the cheapest such edits are looked for.

The search is a weighted interval parse.  What a span of rows can be repaired into is one of
eight categories, named by its first and its last role, and a grammar in Chomsky normal form
says which two neighbours make up a longer span.  A cell holds the least (cost, edits) of each
category.  Cells of single rows are closed under insertion, so an inserted message always
belongs to a row beside it.  Since a category fixes all that matters about a span's inside,
any split of a span gives the same cell: neighbours are joined pairwise, in a tree.

Rows are numbered over the whole table and dealt into spans of bounded length, so that a
conversation with very many rows is parsed in many tasks.  Only its list of edits, which is one
value of the result, and the stream of its repaired messages meet in one place.

Rows with a NULL ``conv_id`` are left out.  A NULL role or text counts as one space, rows with a
NULL ``turn`` come first, and rows of one turn are ordered by role and by a digest of their text.
Repeated rows are duplicates.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.relational import global_row_number

#: Rows of one span, and spans that are joined into one of the next level.
SPAN = 256
WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Neighbouring roles of a repaired conversation, by initial.
NEIGHBOURS = ("su", "ua", "au")
#: What a span can become: nothing, or a run of roles named by its first and last one.
CATEGORIES = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
#: Categories of a whole repaired conversation.
COMPLETE = ("", "ua", "sa")
#: The grammar: the category that two neighbouring spans make up together.
RULES = {(x, y): x[:1] + y[1:] if x and y else x + y for x in CATEGORIES for y in CATEGORIES
         if not x or not y or x[1] + y[0] in NEIGHBOURS}
#: Parsed spans that a task remembers.
KNOWN_SPANS = 20_000
_SPANS: dict[str, tuple] = {}
_INSERTED = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}

_SPAN_TYPE = ("struct<first: string, last: string, illegal: long, "
              "cell: array<struct<cost: long, edits: string>>>")


def _least(*cells: dict) -> dict:
    """The cheaper entry of each category, and of equally cheap ones the first in ASCII order."""
    found: dict = {}
    for cell in cells:
        for category, entry in cell.items():
            if category not in found or entry < found[category]:
                found[category] = entry
    return found


def _joined(left: dict, right: dict) -> dict:
    """The cell of two neighbouring spans.

    Edits of one span with equal costs are never a prefix of each other, as each further
    insertion costs something.  So the least halves make up the least whole.
    """
    return _least(*({RULES[x, y]: (left[x][0] + right[y][0], left[x][1] + right[y][1])}
                    for x in left for y in right if (x, y) in RULES))


def row_cell(role: str, fault: str) -> dict:
    """The cell of one row: ``role`` is its initial, ``fault`` that of its first fault or a dot."""
    cell = {"": (DELETE, "D")}
    if fault not in "bd":
        late = TRUNCATED if fault == "t" else 0
        cell |= {to * 2: (late, "K") if to == role else (late + REROLE, "R") for to in "ua"}
        if role == "s":
            cell["ss"] = (late, "K")
    while True:
        grown = _least(cell, _joined(_INSERTED, cell), _joined(cell, _INSERTED))
        if grown == cell:
            return cell
        cell = grown


def parse(cells: list[dict]) -> dict:
    """The cell of a run of neighbouring spans, bottom-up by span length."""
    while len(cells) > 1:
        pairs = [_joined(*cells[i:i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


def _illegal(roles: str) -> int:
    return sum(x + y not in NEIGHBOURS for x, y in zip(roles, roles[1:]))


def _packed(cell: dict) -> list:
    return [cell.get(category) for category in CATEGORIES]


def _parsed(marks: str) -> tuple:
    """The span of some rows, each given by its role and fault.  Most conversations look like another one."""
    if marks not in _SPANS:
        if len(_SPANS) >= KNOWN_SPANS:
            _SPANS.clear()
        roles, cells = marks[::2], [row_cell(*row) for row in zip(marks[::2], marks[1::2])]
        _SPANS[marks] = roles[0], roles[-1], _illegal(roles), _packed(parse(cells))
    return _SPANS[marks]


def _united(spans: list) -> tuple:
    """One span made up of neighbouring ones."""
    if len(spans) == 1:
        return tuple(spans[0])
    cells = [{name: tuple(entry) for name, entry in zip(CATEGORIES, span["cell"]) if entry} for span in spans]
    between = sum(x["last"] + y["first"] not in NEIGHBOURS for x, y in zip(spans, spans[1:]))
    return (spans[0]["first"], spans[-1]["last"], between + sum(span["illegal"] for span in spans),
            _packed(parse(cells)))


def _bare(text: Column) -> Column:
    return F.rtrim(text, F.lit(WHITE_SPACE))


def numbered_rows(messages: DataFrame) -> DataFrame:
    """The rows in order under a number ``at`` that is unique in the table, with their ``fault``."""
    rows = messages.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")))
    rows = global_row_number(rows.withColumn("digest", F.sha2("text", 256)),
                             ["conv_id", "turn", "role", "digest"], "at")
    same = ["conv_id", "role", "digest"]
    repeated = (rows.groupBy(*same).agg(F.min("at").alias("seen"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").drop("copies"))
    fault = (F.when(_bare(F.col("text")) == "", "blank")
             .when(F.col("at") > F.col("seen"), "duplicate")
             .when(~F.right(_bare(F.col("text")), F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.join(repeated, same, "left").select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def diagnose(rows: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`numbered_rows`: its faults and its cheapest repair.

    ``edits`` has a letter for each row and each inserted message, in order: K(eep), R(erole),
    D(elete) or I(nsert).  ``system`` tells whether the repaired conversation starts with a
    system message, and ``start`` is the number of its first row.
    """
    parsed = F.udf(_parsed, _SPAN_TYPE, useArrow=True)
    united = F.udf(_united, _SPAN_TYPE, useArrow=True)
    initial = F.left("role", F.lit(1))
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                    F.coalesce(F.left("fault", F.lit(1)), F.lit(".")))
    in_order = F.array_sort(F.collect_list(F.struct("at", mark.alias("mark"))))
    spans = (rows.groupBy("conv_id", F.expr(f"at div {SPAN}").alias("part")).agg(in_order.alias("marks"))
             .select("conv_id", "part", parsed(F.array_join("marks.mark", "")).alias("span")))
    joined = united(F.transform(F.array_sort(F.collect_list(F.struct("part", "span"))), lambda x: x["span"]))
    left = (rows.agg(F.max("at")).first()[0] or 0) // SPAN
    while left > SPAN:
        spans = spans.groupBy("conv_id", F.expr(f"part div {SPAN}").alias("part")).agg(joined.alias("span"))
        left //= SPAN
    # At most SPAN + 1 spans are left in the table, so a conversation has no more either.
    whole = spans.groupBy("conv_id").agg(joined.alias("span"))
    entry = {name: F.col("span.cell")[CATEGORIES.index(name)] for name in COMPLETE}
    best = F.array_min(F.filter(F.array(*(
        F.when(cell.isNotNull(), F.struct(cell["cost"].alias("cost"), cell["edits"].alias("edits"),
                                          F.lit(name[:1] == "s").alias("system")))
        for name, cell in entry.items())), F.isnotnull))
    counts = rows.groupBy("conv_id").agg(
        F.min("at").alias("start"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")))
    return (counts.join(whole.select("conv_id", "span.illegal", best.alias("best")), "conv_id")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "best.*", "start"))


def _steps(batches):
    """Each message of the repaired conversations: its place, the row it comes from and a new role."""
    for batch in batches:
        edits = batch.column("edits").to_pylist()
        letters = np.frombuffer("".join(edits).encode(), dtype=np.uint8)
        lengths = np.array([len(e) for e in edits], dtype=np.int64)
        begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
        inserted, left = letters == ord("I"), letters != ord("D")
        of_row = np.append(0, np.cumsum(~inserted))
        of_place = np.append(0, np.cumsum(left))
        row = np.repeat(batch.column("start").to_numpy(), lengths) + of_row[:-1] - of_row[begin]
        place = of_place[:-1] - of_place[begin]
        system = np.repeat(batch.column("system").to_numpy(zero_copy_only=False), lengths)
        role = np.array(["user", "assistant"], dtype=object)[(place - system) % 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("conv_id").to_numpy(), lengths)[left]), pa.array(place[left]),
             pa.array(row[left], mask=inserted[left]), pa.array(role[left], pa.string(), mask=letters[left] == ord("K"))],
            ["conv_id", "place", "at", "new_role"])


def repaired_messages(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 0, ``role`` and ``text`` of the repaired conversations."""
    steps = repairs.select("conv_id", "start", "edits", "system").mapInArrow(
        _steps, "conv_id long, place long, at long, new_role string")
    return (steps.join(rows.select("at", "role", "text"), "at", "left")
            .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def _digests(batches):
    """SHA-256 of each conversation in a sorted stream of messages, one message at a time."""
    lines = (line for batch in batches
             for line in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))))
    for conv, messages in groupby(lines, key=itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(messages):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv, digest.hexdigest()


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation, in order of ``place``.

    A digest reads its conversation from end to end, so that streams through one task, which
    holds one message at a time.
    """
    def rows(batches):
        found = _digests(batches)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], ["conv_id", "sha256"])

    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(rows, "conv_id long, sha256 string"))
