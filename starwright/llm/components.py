"""Connected components of a large undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges that one task holds between two passes.
TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``edges(a, b)``.

    Alternates two steps until the edges stop changing: each node links its larger
    neighbours to its least neighbour, then its smaller neighbours to it.  Every step is a
    partial minimum and an equi-join, so a node with very many neighbours is not gathered in
    one place.  Self-loops and repeated edges do no harm.
    """
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint())
    mark = _fingerprint(edges)
    while mark[0]:
        tasks = mark[0] // TASK_EDGES + 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).coalesce(tasks)
        # Now a > b everywhere, so the least of a node's smaller neighbours is its minimum.
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (large.join(down, "a").select(F.explode(F.array(
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                    F.struct(F.col("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
                 .where("a <> b").coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        new = _fingerprint(edges)
        if new == mark:
            break
        mark = new
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("component")))).alias("e")).select("e.*").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
