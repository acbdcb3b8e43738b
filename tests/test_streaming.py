"""Streaming jobs equal their batch counterparts, also across restarts.

Input arrives in waves written as separate files into one folder; the query
is restarted with the same checkpoint after each wave.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starwright.operators.dimensions import current_versions, customer_source, scd2_violations
from starwright.operators.relational import latest_versions
from starwright.plans import jobs
from starwright.plans.scenario import RUN_I_TIME, RUN_II_TIME, two_run_warehouse
from starwright.sources import extracts as X
from starwright.sources.schemas import SOURCE_SCHEMAS
from starwright.sources.tables import SourceTables
from starwright.streaming import dimensions as SD
from starwright.streaming import facts as SF
from starwright.streaming import jobs as stream_jobs
from starwright.streaming.common import batch_versions
from starwright.streaming.jobs import stream_sales_report
from starwright.streaming.staging import stream_stage_order_detail

SPLIT = dt.datetime(2024, 6, 1)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _waves(spark, table_df, later_first: bool):
    """Folder that receives the table in two waves; yields after each wave."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = table_df.where(F.col("modified_date") < F.lit(SPLIT))
    late = table_df.where(F.col("modified_date") >= F.lit(SPLIT))
    for wave in ((late, early) if later_first else (early, late)):
        wave.repartition(2).write.mode("append").parquet(folder)
        yield folder
    yield folder


def _stream(spark, folder, table):
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def test_extract_survives_restarts(spark, sf_small):
    src = SourceTables.load(spark, sf_small)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = None
    for folder in _waves(spark, src.order_detail, later_first=False):
        result = stream_stage_order_detail(spark, _stream(spark, folder, "order_detail"),
                                           f"{work}/sink", f"{work}/ck", RUN_I_TIME,
                                           RUN_II_TIME)
    expected = X.stage_order_detail(src.order_detail, RUN_I_TIME, RUN_II_TIME)
    assert _rows(result) == _rows(expected)


def test_fact_stream_matches_run_ii(spark, sf_small):
    src = SourceTables.load(spark, sf_small)
    warehouse = two_run_warehouse(spark, sf_small)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for folder in _waves(spark, src.order_detail, later_first=True):
        SF.stream_fact_append(spark, _stream(spark, folder, "order_detail"),
                              warehouse.staging("stg_order_header"), warehouse.dim_customer(),
                              current_versions(warehouse.dim_product()), warehouse.calendar(),
                              f"{work}/out", f"{work}/ck", RUN_I_TIME, RUN_II_TIME)
    run_ii = warehouse.state().current_run()
    assert _rows(SF.published_facts(spark, f"{work}/out")) == _rows(
        warehouse.fact_sales([run_ii]))
    reject_cols = ["sales_order_id", "sales_order_detail_id", "customer_id", "product_id",
                   "order_date", "ship_date", "error_description"]
    assert _rows(SF.published_rejects(spark, f"{work}/out").select(*reject_cols)) == _rows(
        warehouse.fact_sales_bad_rows([run_ii]).select(*reject_cols))


def test_report_stream_matches_batch_report(spark, sf_small):
    streamed = stream_sales_report(spark, sf_small)
    batch = jobs.sales_report_star(spark, sf_small)
    assert [tuple(r) for r in streamed.collect()] == [tuple(r) for r in batch.collect()]


def test_newer_version_without_header_withdraws_a_fact(spark, sf_small):
    """A made-up later version of a loaded line names an order that does not exist."""
    src, w = SourceTables.load(spark, sf_small), two_run_warehouse(spark, sf_small)
    line = w.fact_sales([w.state().current_run()]).first()["sales_order_detail_id"]
    rows = src.order_detail.where(F.col("sales_order_detail_id") == line)
    later = rows.withColumn("order_id", F.lit(-1).cast("long")).withColumn(
        "modified_date", F.lit(RUN_II_TIME).cast("timestamp_ntz"))
    work, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for wave, facts in ((rows, 1), (later, 0)):
        wave.coalesce(1).write.mode("append").parquet(folder)
        SF.stream_fact_append(spark, _stream(spark, folder, "order_detail"), w.staging("stg_order_header"),
                              w.dim_customer(), current_versions(w.dim_product()), w.calendar(),
                              f"{work}/out", f"{work}/ck", RUN_I_TIME, RUN_II_TIME)
        assert SF.published_facts(spark, f"{work}/out").count() == facts
    assert SF.published_rejects(spark, f"{work}/out").isEmpty()


def test_customer_stream_keeps_latest_and_stable_keys(spark, sf_small):
    src = SourceTables.load(spark, sf_small)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bridge = X.stage_customer_address(src.customer_address)
    addresses = X.stage_address(src.address)
    keys_after_first = None
    for i, folder in enumerate(_waves(spark, src.shop_customer, later_first=True)):
        SD.stream_customer_upsert(spark, _stream(spark, folder, "shop_customer"), bridge,
                                  addresses, f"{work}/dim", f"{work}/ck", RUN_II_TIME)
        current = SD.published_customers(spark, f"{work}/dim")
        keys = {r["customer_alt_key"]: r["customer_key"] for r in current.collect()}
        if i == 0:
            keys_after_first = keys
    assert all(keys[k] == v for k, v in keys_after_first.items())
    assert len(set(keys.values())) == len(keys) and min(keys.values()) >= 1
    expected = customer_source(latest_versions(X.as_of(src.shop_customer, RUN_II_TIME),
                                               ["customer_id"]), bridge, addresses)
    got = current.select(F.col("customer_alt_key").alias("customer_id"), "title", "name",
                         "company_name", "email", "phone", "office_address", "city", "state",
                         "country")
    assert _rows(got) == _rows(expected)


def test_small_files_share_a_batch(spark, monkeypatch):
    """Four made-up customers that arrive in four files are merged into the dimension at once."""
    source, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for table, columns in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], columns).write.parquet(f"{source}/{table}.parquet")
    columns = SOURCE_SCHEMAS["shop_customer"]
    made_up = {"first_name": "Ann", "modified_date": dt.datetime(2024, 1, 1)}
    for i in range(1, 5):
        row = tuple(i if f.name == "customer_id" else made_up.get(f.name) for f in columns.fields)
        spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(f"{source}/shop_customer.parquet")
    monkeypatch.setattr(stream_jobs, "new_work_folder", lambda *_: work)
    found = stream_jobs.stream_customer_upsert(spark, source)
    assert sorted(r["customer_alt_key"] for r in found.collect()) == [1, 2, 3, 4]
    assert batch_versions(spark, f"{work}/dim_customer") == [0]


def test_product_versions_do_not_depend_on_arrival(spark, sf_small):
    src = SourceTables.load(spark, sf_small)
    found = []
    for later_first in (True, False):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for folder in _waves(spark, src.product, later_first):
            SD.stream_product_scd2(spark, _stream(spark, folder, "product"), src.product_model, src.product_category,
                                   src.model_description, src.product_description, f"{work}/dim", f"{work}/ck")
        found.append(SD.published_products(spark, f"{work}/dim").checkpoint())
    at_once = SD.versions_of_states(SD.product_states(src.product, src.product_model, src.product_category,
                                                      src.model_description, src.product_description, "en"))
    assert _rows(found[0]) == _rows(found[1]) == _rows(at_once)
    assert found[0].count() > found[0].select("product_alt_key").distinct().count()
    assert scd2_violations(found[0]).isEmpty()


def test_product_history_of_late_states(spark):
    """Made-up states of one product: a late price splits its first version, and the end of sale moves twice."""
    day = {d: dt.datetime(2024, 1, d) for d in range(1, 10)}
    states = [(day[1], "1.0", None), (day[5], "3.0", None), (day[6], "3.0", day[8]), (day[3], "2.0", None),
              (day[4], "2.0", day[7]), (day[5], "3.0", None), (day[9], "4.0", day[9])]
    frame = spark.createDataFrame(
        [(saved, price, end) for saved, price, end in states],
        f"{SD.SOURCE_TIME} timestamp_ntz, price string, sell_end_date timestamp_ntz")
    full = frame.select(*((F.lit(7) if f.name == "product_alt_key" else F.col(f.name) if f.name in frame.columns
                           else F.lit(None)).cast(f.dataType).alias(f.name) for f in SD.PRODUCT_STATE.fields))
    got = SD.versions_of_states(full).orderBy("effective_start_date").collect()
    assert [(float(r.price), r.effective_start_date, r.effective_end_date, r.sell_end_date) for r in got] == [
        (1, day[1], day[3], day[8]), (2, day[3], day[5], day[8]), (3, day[5], day[9], day[8]), (4, day[9], None, day[9])]
    assert scd2_violations(SD.versions_of_states(full)).isEmpty()
