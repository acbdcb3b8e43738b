"""Relational operators against brute-force answers, with odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.relational import (conditional_split, global_row_number,
                                             latest_versions, rank_within_group)


def test_global_row_number_is_gap_free_in_order(spark):
    rng = random.Random(7)
    ids = rng.sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(13)
    out = global_row_number(df, ["id"], "n", offset=41, buckets=7).collect()
    got = sorted((r["n"], r["id"]) for r in out)
    assert [n for n, _ in got] == list(range(42, 42 + len(ids)))
    assert [i for _, i in got] == sorted(ids)


def test_global_row_number_of_empty_frame(spark):
    df = spark.createDataFrame([], "id bigint")
    assert global_row_number(df, ["id"], "n").count() == 0


def test_rank_within_group_matches_window(spark):
    rng = random.Random(3)
    # One hot group holding most rows, a NULL group and many small groups.
    rows = [(None if i % 17 == 0 else (1 if i % 3 else rng.randint(2, 40)), i)
            for i in rng.sample(range(100_000), 3000)]
    df = spark.createDataFrame(rows, "g bigint, id bigint")
    ours = rank_within_group(df, ["g"], ["id"], "pos")
    brute = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert sorted(map(tuple, ours.select("g", "id", "pos").collect()), key=str) == sorted(
        map(tuple, brute.select("g", "id", "pos").collect()), key=str)


def test_latest_versions_picks_greatest_time(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t), (1, "b", t + dt.timedelta(days=1)), (1, "b", t + dt.timedelta(days=1)),
            (2, None, t), (None, "x", t), (None, "y", t + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, "k bigint, v string, modified_date timestamp_ntz")
    got = {r["k"]: r["v"] for r in latest_versions(df, ["k"]).collect()}
    assert got == {1: "b", 2: None, None: "y"}


def test_conditional_split_first_match_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (10,), (None,)], "x int")
    out = conditional_split(df, [("small", F.col("x") < 6), ("even", F.col("x") % 2 == 0)],
                            "other").collect()
    assert {r["x"]: r["route"] for r in out} == {1: "small", 5: "small", 10: "even",
                                                  None: "other"}


def test_expand_rows_caps_and_skips(spark):
    from starwright.operators.relational import expand_rows
    df = spark.createDataFrame([(1, 3), (2, 20), (3, 0), (4, -2)], "id int, cap int")
    got = sorted((r["id"], r["n"]) for r in expand_rows(df, 16, "cap").collect())
    assert got == [(1, 1), (1, 2), (1, 3)] + [(2, j) for j in range(1, 17)]


def test_round_robin_assignment(spark):
    from starwright.operators.relational import assign_round_robin
    rows = spark.createDataFrame([(i,) for i in range(1, 11)], "n bigint")
    pool = spark.createDataFrame([(30,), (10,), (20,)], "customer_id bigint")
    got = {r["n"]: r["customer_id"] for r in
           assign_round_robin(rows, ["n"], pool, ["customer_id"], ["customer_id"]).collect()}
    assert got == {1: 10, 2: 20, 3: 30, 4: 10, 5: 20, 6: 30, 7: 10, 8: 20, 9: 30, 10: 10}


def test_row_uuid_format_and_uniqueness(spark):
    from starwright.functions.scalar import row_uuid
    ids = [r[0] for r in spark.range(2000).select(row_uuid()).collect()]
    assert len(set(ids)) == 2000
    assert all(len(i) == 36 and i[14] == "4" for i in ids)


def test_apply_defaults(spark):
    from starwright.functions.scalar import apply_defaults
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, v string")
    out = {r["id"]: (r["v"], r["w"]) for r in apply_defaults(df, {"v": "-", "w": 0}).collect()}
    assert out == {1: ("-", 0), 2: ("x", 0)}
