"""Product analyses against SQL, and on small made-up cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starwright.operators.relational import as_of_join, lookup


def test_as_of_join_equals_a_search_through_the_history(spark):
    """One key holds most rows, so that its history reaches over many buckets."""
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    key = lambda: rng.choice([1, 1, 1, 1, 1, 1, 2, 3, None])
    time = lambda: rng.choice([None] + [start + dt.timedelta(hours=rng.randrange(300)) for _ in range(30)])
    states = {(key(), time()): rng.choice([None, *range(50)]) for _ in range(40)}
    rows = [(i, rng.choice([key(), 9]), time()) for i in range(600)]
    history = spark.createDataFrame([(k, t, v) for (k, t), v in states.items()] * 2, "k int, since timestamp_ntz, v int")
    df = spark.createDataFrame(rows, "id int, k int, at timestamp_ntz")
    got = {r["id"]: r["state"] and r["state"]["v"] for r in
           as_of_join(df, history, "k", "at", "since", ["v"], "state").collect()}

    def expected(k, at):
        known = [(t, v) for (own, t), v in states.items() if k is not None and own == k and t and at and t <= at]
        return max(known, key=lambda s: s[0])[1] if known else None

    assert got == {i: expected(k, at) for i, k, at in rows}


def test_lookup_of_unique_keys_splits_a_hot_key(spark):
    """One of 100 keys holds nine tenths of the rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = spark.range(0, 400_000, 1, 8).selectExpr("id", "if(id % 10 > 0, 7, id % 100) AS product")
        keys = spark.range(100).selectExpr("id AS alt", "id + 1000 AS key")
        found = lookup(lines, keys, "product", "alt", "key", "found", unique=True)
        rows = found.toPandas()
        assert len(rows) == 400_000 and (rows["found"] == rows["product"] + 1000).all()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
