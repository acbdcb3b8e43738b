"""Reply trees of conversations from the passages that messages quote.

Mail and forum replies carry the messages they answer as lines behind ``>`` marks, one mark
for each level.  Quoted passages are normalised, hashed and joined to the message of the same
conversation that first said them.  The replies then point to their originals and lose
their quotes.  Messages whose originals lead back to the same first one are a thread.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.relational import rank_within_group

_MARKS = re.compile(r"^\s*((?:>\s?)+)")
#: Lines such as "On Monday Ann wrote:" that only introduce a quote.
_INTRODUCTION = re.compile(r"^\s*[^>\n]{0,200}\bwrote:\s*$", re.IGNORECASE)

_PARSED = "struct<own:string, lines:array<string>, quoted:array<struct<level:int, line:string>>>"
_PARSED_TYPE = pa.struct([("own", pa.string()), ("lines", pa.list_(pa.string())),
                          ("quoted", pa.list_(pa.struct([("level", pa.int32()), ("line", pa.string())])))])


def parse_quotes(text: str | None) -> dict:
    """A message's own text, its normalised own lines, and its quoted lines with their level."""
    own: list[str] = []
    quoted = []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        if marks is None:
            own.append(line)
            continue
        while own and not own[-1].strip():
            own.pop()
        if own and _INTRODUCTION.match(own[-1]):
            own.pop()
        if passage := normalise(line[marks.end():]):
            quoted.append({"level": marks.group(1).count(">"), "line": passage})
    lines = list(dict.fromkeys(filter(None, map(normalise, own))))
    return {"own": "\n".join(own).strip("\n"), "lines": lines, "quoted": quoted}


def normalise(line: str) -> str:
    """Lower case with single blanks, so that re-wrapped or re-spaced quotes still match."""
    return " ".join(line.lower().split())


def _parsed(text: Column) -> Column:
    @F.arrow_udf(_PARSED)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([parse_quotes(t) for t in texts.to_pylist()], _PARSED_TYPE)

    return parse(text)


def thread_starts(replies: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and the first turn ``thread`` to which the originals of a reply lead back.

    Each pass doubles the distance covered, so a thread of n replies takes about log2(n) passes.
    """
    while True:
        earlier = replies.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("before"))
        replies = (replies.select("conv_id", "turn", "thread").join(earlier, ["conv_id", "thread"], "left")
                   .select("conv_id", "turn", F.coalesce("before", "thread").alias("thread"),
                           F.isnotnull("before").alias("moved")).checkpoint())
        if replies.where("moved").isEmpty():
            return replies.drop("moved")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations in reply order without quotes.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A message answers the earlier
    one that first said its quoted lines of the lowest level; where several did, the one with
    most of them, then the latest.  ``reply_to`` is that turn, or NULL without a known original.
    ``position`` numbers the messages of a conversation by thread, and by turn within a thread,
    so that answers follow their originals and threads that alternate are told apart.  Rows that repeat are numbered apart; NULL and empty texts stay as
    empty messages.
    """
    parsed = messages.select("conv_id", "turn", "role", _parsed(F.col("text")).alias("m")).checkpoint()
    said = (parsed.select("conv_id", "turn", F.explode("m.lines").alias("line"))
            .groupBy("conv_id", F.xxhash64("line").alias("passage")).agg(F.min("turn").alias("original")))
    asked = (parsed.select("conv_id", "turn", F.explode("m.quoted").alias("q"))
             .select("conv_id", "turn", "q.level", F.xxhash64("q.line").alias("passage")).distinct())
    votes = (asked.join(said, ["conv_id", "passage"]).where("original < turn")
             .groupBy("conv_id", "turn", "level", "original").agg(F.count(F.lit(1)).alias("n")))
    parents = votes.groupBy("conv_id", "turn").agg(
        F.max_by("original", F.struct(-F.col("level"), F.col("n"), F.col("original"))).alias("reply_to"))
    parents = parents.checkpoint()
    threads = thread_starts(parents.withColumnRenamed("reply_to", "thread"))
    linked = (parsed.join(parents, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
              .select("conv_id", "turn", "role", "reply_to", F.col("m.own").alias("text"),
                      F.size("m.quoted").cast("long").alias("quoted_lines"),
                      F.coalesce("thread", "turn").alias("thread")))
    return rank_within_group(linked, ["conv_id"], ["thread", "turn"], "position").drop("thread")
