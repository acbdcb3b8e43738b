"""Load-run guarantees: restarts, refusals, resets, and the line balance law."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.plans import jobs
from starwright.plans import loads as L
from starwright.plans.scenario import RUN_I_TIME, RUN_II_TIME, fresh_warehouse, two_run_warehouse
from starwright.sources.tables import SourceTables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("step", ["staging", "customer", "product", "rejects", "facts"])
def test_restart_after_any_step_equals_one_run(spark, sf_small, step):
    sources = SourceTables.load(spark, sf_small)
    reference = two_run_warehouse(spark, sf_small)
    warehouse = fresh_warehouse(spark, "restart-test")
    L.load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME)
    with pytest.raises(L.LoadStopped):
        L.load_run(spark, warehouse, sources, initial_load=False, job_time=RUN_II_TIME,
                   stop_after=step)
    assert warehouse.state().watermark == RUN_I_TIME
    assert _rows(warehouse.fact_sales()) == _rows(reference.as_of(1).fact_sales())
    L.load_run(spark, warehouse, sources, initial_load=False, job_time=RUN_II_TIME)
    assert _rows(warehouse.fact_sales()) == _rows(reference.fact_sales())
    assert _rows(warehouse.dim_customer()) == _rows(reference.dim_customer())
    assert _rows(warehouse.dim_product()) == _rows(reference.dim_product())
    reject_cols = [c for c in reference.fact_sales_bad_rows().columns if c != "error_timestamp"]
    assert _rows(warehouse.fact_sales_bad_rows().select(*reject_cols)) == _rows(
        reference.fact_sales_bad_rows().select(*reject_cols))
    assert warehouse.state().watermark == RUN_II_TIME


def test_earlier_job_time_is_refused_before_writing(spark, sf_small):
    sources = SourceTables.load(spark, sf_small)
    warehouse = fresh_warehouse(spark, "refuse-test")
    L.load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME)
    before = warehouse.state().commits
    with pytest.raises(L.LoadRefused):
        L.load_run(spark, warehouse, sources, initial_load=False,
                   job_time=RUN_I_TIME - dt.timedelta(days=1))
    assert warehouse.state().commits == before


def test_rerun_after_success_adds_nothing(spark, sf_small):
    sources = SourceTables.load(spark, sf_small)
    warehouse = fresh_warehouse(spark, "rerun-test")
    L.load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME)
    facts = _rows(warehouse.fact_sales())
    L.load_run(spark, warehouse, sources, initial_load=False, job_time=RUN_I_TIME)
    assert _rows(warehouse.fact_sales()) == facts


def test_reset_then_initial_load_restarts_keys(spark, sf_small):
    sources = SourceTables.load(spark, sf_small)
    warehouse = fresh_warehouse(spark, "reset-test")
    L.load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME)
    rejects = warehouse.fact_sales_bad_rows().count()
    L.reset_warehouse(warehouse)
    assert warehouse.fact_sales().count() == 0 and warehouse.dim_customer().count() == 0
    assert warehouse.fact_sales_bad_rows().count() == rejects
    assert warehouse.state().watermark == dt.datetime(1900, 1, 1)
    L.load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME)
    assert warehouse.dim_customer().agg(F.min("customer_key")).first()[0] == 1
    assert warehouse.fact_sales_bad_rows().count() == 2 * rejects


def test_line_balance_law_and_disjoint_outcomes(spark, sf_small):
    balance = {r["run"]: r for r in jobs.line_balance_check(spark, sf_small).collect()}
    for row in balance.values():
        assert row["windowed_lines"] == row["loaded"] + row["rejected"]
        assert row["staged_lines"] == row["windowed_lines"] + row["excluded"]
    warehouse = two_run_warehouse(spark, sf_small)
    both = warehouse.fact_sales().join(warehouse.fact_sales_bad_rows(),
                                       ["sales_order_id", "sales_order_detail_id"])
    assert both.count() == 0
    excluded = jobs.excluded_lines_audit(spark, sf_small).count()
    assert excluded == balance["II"]["excluded"]


def test_watermark_and_log_after_two_runs(spark, sf_small):
    assert [r[0] for r in jobs.watermark_advance(spark, sf_small).collect()] == [RUN_II_TIME]
    assert [r[0] for r in jobs.watermark_read(spark, sf_small).collect()] == [RUN_I_TIME]
    assert sorted(r[0] for r in jobs.run_log_entry(spark, sf_small).collect()) == [
        "IL=False; LJ=2022-12-30 00:00:00", "IL=True; LJ=1900-01-01 00:00:00"]


def test_year_report_reads_only_its_partition(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # or filters are cut off in the plan's text
    plan = jobs.sales_report_star_year(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert any("batch_year" in f and "2025" in f for f in filters), filters


def test_fact_partitions_hold_few_sorted_files(spark, sf_small):
    """Small years are merged before the write: one file per year and run, sorted by order id."""
    import glob
    import os

    import pyarrow.parquet as pq

    root = two_run_warehouse(spark, sf_small).path("fact_sales")
    partitions = [d for d in glob.glob(os.path.join(root, "batch_year=*", "load_run=*"))
                  if os.path.isdir(d)]
    assert partitions
    for folder in partitions:
        files = glob.glob(os.path.join(folder, "*.parquet"))
        assert len(files) == 1, folder
        ids = pq.read_table(files[0], columns=["sales_order_id"]).column(0).to_pylist()
        assert ids == sorted(ids), folder


def test_difference_explanation_covers_every_reconciled_difference(spark, sf_small):
    explained = jobs.report_difference_explain(spark, sf_small)
    per_metric = {r["metric"]: r["n"] for r in explained.select(
        "year", "month", "country", "category", "metric").distinct()
        .groupBy("metric").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {r["metric"]: r["value"] for r in jobs.report_reconcile(spark, sf_small).collect()}
    one_sided = counts["only_source"] + counts["only_star"]
    for metric in ("order_count", "total_sales", "gross_sales", "avg_discount_per_unit",
                   "avg_days_to_ship", "tax_ratio", "freight_ratio"):
        assert per_metric.get(metric, 0) == counts[metric] + one_sided
    assert explained.where(F.col("orders") < 1).count() == 0
