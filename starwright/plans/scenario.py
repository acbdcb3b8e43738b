"""The two-run load scenario the warehouse jobs are defined on.

Run I is an initial load at 2022-12-30 00:00:00; run II an incremental load
at 2026-12-30 12:00:00 that starts from run I's watermark.  Building it once
per Spark application and source folder lets every report and check read the
same committed warehouse, the way a team queries its warehouse after the
nightly load instead of reloading it for each report.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import SparkSession

from starwright.plans.loads import load_run
from starwright.session import new_work_folder
from starwright.sources.tables import SourceTables
from starwright.sources.warehouse import Warehouse

RUN_I_TIME = dt.datetime(2022, 12, 30, 0, 0, 0)
RUN_II_TIME = dt.datetime(2026, 12, 30, 12, 0, 0)
SEED_TIME = dt.datetime(1900, 1, 1)
LANGUAGE = "en"

RUN_I_SEQ = 1
RUN_II_SEQ = 2

_BUILT: dict[tuple[str, str], str] = {}
_LOCK = threading.Lock()


def fresh_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a new folder below the shared folder."""
    return Warehouse(spark, new_work_folder(spark, purpose))


def run_two_runs(spark: SparkSession, warehouse: Warehouse, sources: SourceTables,
                 after_run=None) -> Warehouse:
    """Run I then run II into ``warehouse``; ``after_run(warehouse, name)`` runs
    after each committed run."""
    load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME,
             language=LANGUAGE)
    if after_run:
        after_run(warehouse, "I")
    load_run(spark, warehouse, sources, initial_load=False, job_time=RUN_II_TIME,
             language=LANGUAGE)
    if after_run:
        after_run(warehouse, "II")
    return warehouse


def two_run_warehouse(spark: SparkSession, src_dir: str) -> Warehouse:
    """The warehouse after both runs over ``src_dir``, built once per application."""
    key = (spark.sparkContext.applicationId, os.path.abspath(src_dir))
    with _LOCK:
        root = _BUILT.get(key)
        if root is not None:
            warehouse = Warehouse(spark, root)
            if len(warehouse.state().commits) == RUN_II_SEQ:
                return warehouse
        warehouse = fresh_warehouse(spark, "two-run")
        run_two_runs(spark, warehouse, SourceTables.load(spark, src_dir))
        _BUILT[key] = warehouse.root
        return warehouse
