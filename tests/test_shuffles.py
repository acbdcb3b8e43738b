"""Wide rows are shuffled once, and no task's share grows with the table."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from starwright.operators import relational
from starwright.operators.dimensions import customer_source
from starwright.operators.facts import facts_with_customer, latest_lines_by_order, windowed_lines
from starwright.operators.relational import ROWS_PER_TASK, gathered, packed, unpacked
from starwright.sources.schemas import ( SOURCE_SCHEMAS,
                                        STAGING_SCHEMAS)

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, "-1")
    yield
    spark.conf.set(THRESHOLD, before)


def _shuffles(df, capsys) -> list[str]:
    """The columns of each hash exchange in the plan."""
    df.explain("formatted")
    return re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning", capsys.readouterr().out)


def test_a_moved_line_counts_in_its_newest_order_only(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    lines = spark.createDataFrame(
        [(1, 10, 5, day[0]), (1, 20, 6, day[1]), (1, 30, 7, day[2]), (2, 10, 1, day[0]), (2, 10, 2, day[3]),
         (3, 10, 8, day[0]), (3, 20, 8, day[1]), (3, 10, 9, day[2])],
        "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, modified_date timestamp_ntz")
    got = {tuple(r)[:3] for r in latest_lines_by_order(lines).collect()}
    assert got == {(1, 30, 7), (2, 10, 2), (3, 10, 9)}


def test_a_large_table_gets_more_partitions(spark):
    rows = spark.range(10)
    assert gathered(rows, "id", 100 * ROWS_PER_TASK).rdd.getNumPartitions() == 101


def test_lines_meet_their_headers_without_another_shuffle(spark, large_tables, capsys, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        headers = spark.createDataFrame([], SOURCE_SCHEMAS["order_header"])
        one = Decimal(1)
        lines = spark.createDataFrame([(i, 1, 1, one, one, one, one, dt.datetime(2024, 1, 1)) for i in range(10)],
                                      SOURCE_SCHEMAS["order_detail"])
        joined = windowed_lines(headers, lines, dt.datetime(1900, 1, 1), dt.datetime(2030, 1, 1))
        wide = [c for c in _shuffles(joined, capsys) if "price" in c or "_latest" in c]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(wide) == 1, wide


def test_packed_amounts_come_back_whole(spark):
    amounts = [Decimal("1.2345"), None, Decimal("-99999999999999.9999"), Decimal("999999999999999.9999")]
    rows = [(i, a, b) for i, a in enumerate(amounts) for b in amounts]
    df = spark.createDataFrame(rows, "id int, a decimal(19,4), b decimal(19,4)")
    narrow = packed(df)
    assert dict(narrow.dtypes)["a"] == "decimal(18,4)"
    assert unpacked(narrow).schema == df.schema and [tuple(r) for r in unpacked(narrow).collect()] == rows


def test_facts_keep_their_partitions_when_they_meet_their_customers(spark, large_tables, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        facts = spark.createDataFrame([(i, i % 3, i) for i in range(20)],
                                      "sales_order_id bigint, customer_key bigint, quantity int")
        customers = spark.createDataFrame([(0, "A"), (1, "B")], "customer_key bigint, country string")
        joined = facts_with_customer(facts, facts, customers, "country")
        assert joined.rdd.getNumPartitions() == 5
        got = {r["sales_order_id"]: r["country"] for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {i: ("A", "B", None)[i % 3] for i in range(20)}


def test_customers_are_not_broadcast(spark, capsys):
    none = spark.sparkContext.emptyRDD()
    batch, links, addresses = (spark.createDataFrame(none, STAGING_SCHEMAS[t]) for t in (
        "stg_shop_customer", "stg_customer_address", "stg_address"))
    customers = spark.createDataFrame([(1, 1)], "customer_key bigint, customer_alt_key bigint")
    facts = spark.createDataFrame([(1, 1)], "sales_order_id bigint, customer_key bigint")
    customer_source(batch, links, addresses).explain()
    facts_with_customer(facts, facts, customers, "customer_alt_key").explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and plans.count("BroadcastHashJoin") <= 1, plans
