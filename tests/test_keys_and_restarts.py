"""Surrogate numbering at size, key checks before publishing, restarts and missing tables."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starwright.operators.quality import star_key_problems
from starwright.operators.relational import global_row_number
from starwright.plans.loads import LoadStopped, load_run
from starwright.sources.tables import SourceTables
from starwright.sources.warehouse import MissingTable, Warehouse


@pytest.mark.parametrize("partitions", [8, 16])
def test_numbers_are_gapless_when_written(spark, tmp_path, partitions):
    rows = spark.range(200_000).select((F.col("id") * 7 % 200_003).alias("k"),
                                       F.repeat(F.lit("x"), 100).alias("wide"))
    global_row_number(rows, ["k"], "n", buckets=partitions).write.parquet(str(tmp_path / "out"))
    numbered = spark.read.parquet(str(tmp_path / "out"))
    wrong = numbered.where("n < 1 OR n > 200000")
    assert wrong.isEmpty() and numbered.select("n").distinct().count() == 200_000
    assert [r.n for r in numbered.orderBy("k").limit(100).collect()] == list(range(1, 101))


def test_broken_star_keys_are_named(spark):
    customers = spark.createDataFrame([(1,), (1,), (2,)], "customer_key long")
    products = spark.createDataFrame([(1,), (None,)], "product_key long")
    days = spark.createDataFrame([(20200101,)], "date_key int")
    facts = spark.createDataFrame([(1, 1, 20200101, 20200101), (3, 1, 20200101, 20200102)],
                                  "customer_key long, product_key long, order_date_key int, ship_date_key int")
    assert star_key_problems(facts, customers, products, days) == {
        "repeated or NULL customer_key": 1, "repeated or NULL product_key": 1,
        "fact customer_key without its row": 1, "fact ship_date_key without its row": 1}


def test_a_restart_replaces_facts_whose_batch_year_moved(spark, sf_small, tmp_path):
    sources = SourceTables.load(spark, sf_small)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    job_time = dt.datetime(2022, 12, 30)
    with pytest.raises(LoadStopped):
        load_run(spark, warehouse, sources, initial_load=True, job_time=job_time, stop_after="facts")
    moved = dataclasses.replace(sources, order_header=sources.order_header.withColumn(
        "batch_year", (F.col("batch_year") + 1).cast("int")))
    load_run(spark, warehouse, moved, initial_load=True, job_time=job_time)
    facts = warehouse.fact_sales()
    assert facts.count() == facts.select("sales_order_id", "sales_order_detail_id").distinct().count() > 0


def test_a_missing_table_is_no_empty_table(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.join(tmp_path, "wh"))
    assert warehouse.dim_customer().isEmpty()
    with pytest.raises(MissingTable):
        warehouse.dim_customer("run000001-lost")
    with pytest.raises(MissingTable):
        warehouse.calendar()
