"""Warehouse load runs: initial and incremental.

One run fixes its job time, reads the watermark, logs the run, stages the
ten sources, merges the customer and then the product dimension, loads the
facts and rejects, and finally commits the job time as the new watermark.
Every output goes to a location owned by the run, so a run that stops
part-way is invisible and its restart (same parameters) replaces its
partial output; see :mod:`starwright.sources.warehouse`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starwright.operators import dimensions as D
from starwright.operators import facts as FX
from starwright.operators.quality import star_key_problems
from starwright.operators.relational import latest_versions
from starwright.sources.extracts import fail_on_violation, staging_extracts
from starwright.sources.schemas import (DIM_CUSTOMER_LIMITS, DIM_CUSTOMER_SCHEMA,
                                        DIM_PRODUCT_LIMITS, DIM_PRODUCT_SCHEMA)
from starwright.sources.tables import SourceTables
from starwright.sources.warehouse import (KIND_LOAD, KIND_RESET, SEED_WATERMARK, Warehouse,
                                          run_concurrently, run_name)

STEPS = ("staging", "customer", "product", "rejects", "facts")


class LoadRefused(RuntimeError):
    """The run was refused before anything was written."""


class LoadStopped(RuntimeError):
    """The run was stopped on purpose after a step (restart drills)."""


class LoadValidationError(RuntimeError):
    """A validation failed, so the run published nothing."""


def read_watermark(warehouse: Warehouse, initial_load: bool, state=None) -> dt.datetime:
    """The extract's lower bound: 1900-01-01 on an initial load or empty state."""
    if initial_load:
        return SEED_WATERMARK
    return (state or warehouse.state()).watermark


def run_log_message(initial_load: bool, watermark: dt.datetime) -> str:
    """``IL=<True|False>; LJ=<watermark as yyyy-MM-dd HH:mm:ss>``."""
    return f"IL={'True' if initial_load else 'False'}; LJ={watermark:%Y-%m-%d %H:%M:%S}"


def stage_sources(warehouse: Warehouse, sources: SourceTables, since: dt.datetime,
                  until: dt.datetime) -> None:
    """Empty all ten staging tables, then load each from its extract.

    The ten loads are independent, so they are submitted as concurrent Spark
    jobs; the step returns when all have finished and fails if any failed.
    """
    warehouse.empty_staging()
    extracts = staging_extracts(sources, since, until)
    run_concurrently([(warehouse.write_staging, (table, fail_on_violation(df, table)))
                      for table, df in extracts.items()])


def customer_batch(warehouse: Warehouse) -> DataFrame:
    """Latest staged row per customer, shaped for the dimension."""
    staged = latest_versions(warehouse.staging("stg_shop_customer"), ["customer_id"])
    return D.customer_source(staged, warehouse.staging("stg_customer_address"),
                             warehouse.staging("stg_address"))


def product_batch(warehouse: Warehouse, language: str) -> DataFrame:
    """Latest staged row per product, flattened for the dimension."""
    staged = latest_versions(warehouse.staging("stg_product"), ["product_id"])
    return D.product_source(staged, warehouse.staging("stg_product_model"),
                            warehouse.staging("stg_product_category"),
                            warehouse.staging("stg_model_description"),
                            warehouse.staging("stg_product_description"), language)


def load_run(spark: SparkSession, warehouse: Warehouse, sources: SourceTables, *,
             initial_load: bool, job_time: dt.datetime | None = None,
             language: str = "en", stop_after: str | None = None) -> str:
    """Run one load and return its run name.

    ``stop_after`` names a step of :data:`STEPS` after which the run stops
    without committing, to rehearse a restart.
    """
    job_time = job_time or dt.datetime.now().replace(microsecond=0)
    state = warehouse.state()
    watermark = read_watermark(warehouse, initial_load, state)
    if not initial_load and job_time < state.watermark:
        raise LoadRefused(f"job time {job_time} is earlier than the watermark "
                          f"{state.watermark}")
    seq = state.next_seq
    # The commit names the attempt, so nothing of a stopped one can come into view.
    run = f"{run_name(seq)}-{uuid.uuid4().hex[:8]}"
    epoch = seq if (initial_load or state.epoch is None) else state.epoch
    prior_run = None if initial_load else state.current_run()

    def checkpoint(step: str) -> None:
        if stop_after == step:
            raise LoadStopped(f"stopped after {step}")

    if not state.commits:
        warehouse.ensure_calendar()  # later runs find it built by the first run or a reset
    warehouse.write_run_log(run_name(seq), run_log_message(initial_load, watermark))
    stage_sources(warehouse, sources, watermark, job_time)
    checkpoint("staging")

    old_customers = (warehouse.dim_customer(prior_run) if prior_run
                     else spark.createDataFrame([], DIM_CUSTOMER_SCHEMA))
    customers = D.scd1_upsert(old_customers, customer_batch(warehouse))
    warehouse.write_dim_customer(run, D.length_guard(customers, DIM_CUSTOMER_LIMITS,
                                                     "dim_customer"))
    checkpoint("customer")

    old_products = (warehouse.dim_product(prior_run) if prior_run
                    else spark.createDataFrame([], DIM_PRODUCT_SCHEMA))
    classified = D.scd2_classify(D.current_versions(old_products),
                                 product_batch(warehouse, language))
    products = D.scd2_apply(old_products, classified, job_time)
    warehouse.write_dim_product(run, D.length_guard(products, DIM_PRODUCT_LIMITS,
                                                    "dim_product"))
    checkpoint("product")

    members = warehouse.dim_customer(run)
    staged = warehouse.staging("stg_order_detail")
    lines = FX.windowed_lines(warehouse.staging("stg_order_header"), staged, watermark, job_time, members)
    resolved = FX.resolve_lines(lines, members,
                                D.current_versions(warehouse.dim_product(run)),
                                warehouse.calendar())
    resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        facts = FX.fact_rows(resolved)
        rows = facts.count()  # Spark knows where the stored lines of an order are, but only from now on.
        loaded = warehouse.fact_sales([] if initial_load else None)
        problems = FX.fact_key_violations(resolved, loaded, staged.count())
        if any(problems.values()):
            raise LoadValidationError(f"fact validation failed: {problems}")
        warehouse.write_rejects(run, FX.reject_rows(resolved, dt.datetime.now()))
        checkpoint("rejects")
        warehouse.write_facts(run, facts, rows=rows)
        checkpoint("facts")
    finally:
        resolved.unpersist()
    problems = star_key_problems(warehouse.fact_sales([run]), warehouse.dim_customer(run),
                                 warehouse.dim_product(run), warehouse.calendar())
    if problems:
        raise LoadValidationError(f"star keys are broken: {problems}")

    warehouse.commit(seq, last_successful_run=job_time, load_run=run, kind=KIND_LOAD,
                     initial_load=initial_load, watermark_read=watermark, epoch=epoch)
    return run


def reset_warehouse(warehouse: Warehouse) -> None:
    """Known start state: staging empty, facts and dimensions gone from view,
    calendar rebuilt, watermark reseeded; rejects are kept."""
    warehouse.empty_staging()
    warehouse.write_calendar()
    seq = warehouse.state().next_seq
    warehouse.commit(seq, last_successful_run=SEED_WATERMARK, load_run=None,
                     kind=KIND_RESET, initial_load=False, watermark_read=None, epoch=seq)

