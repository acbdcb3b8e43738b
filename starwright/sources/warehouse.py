"""Storage layout of a warehouse on plain Parquet, safe to retry.

Parquet offers no row-level update or atomic multi-table commit, so every
load run writes into locations of its own and becomes visible only through
one small commit record written last::

    <root>/staging/stg_<source>/                 replaced by every run
    <root>/dim_date/                             calendar, rebuilt on reset
    <root>/dim_customer/load_run=<run>/          full snapshot per run
    <root>/dim_product/load_run=<run>/           full snapshot per run
    <root>/fact_sales/batch_year=<y>/load_run=<run>/   facts appended per run
    <root>/fact_sales_bad_rows/load_run=<run>/   rejects appended per run
    <root>/run_log/load_run=<run>/               one log line per run
    <root>/watermark/seq=<n>/                    one commit record per run

The newest commit record holds the watermark.  A run that stops before its
commit leaves outputs nobody reads; its restart gets the same run name and
replaces them (dynamic partition overwrite).  An initial load or a reset
starts a new epoch: facts and dimensions of earlier epochs are no longer
visible, while rejects of every committed run stay.  A repair writes the batch years
that it touches anew, and its commit record hides the earlier facts of these years.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starwright.functions.calendar import dim_date
from starwright.sources.schemas import (DIM_CUSTOMER_SCHEMA, DIM_DATE_SCHEMA,
                                        DIM_PRODUCT_SCHEMA, FACT_REJECTS_SCHEMA,
                                        FACT_SALES_SCHEMA, RUN_LOG_SCHEMA, STAGING_SCHEMAS,
                                        WATERMARK_SCHEMA, schema)

SEED_WATERMARK = dt.datetime(1900, 1, 1)

#: Staged rows and facts are written once and read by many jobs, and zstd makes them a third smaller than snappy.
CODEC = "zstd"

#: Facts that one task writes; they are sorted in its memory, about 300 bytes each.
FACTS_PER_TASK = 1_000_000

COMMIT_SCHEMA = schema(
    "last_successful_run timestamp_ntz, load_run string, kind string, "
    "initial_load boolean, watermark_read timestamp_ntz, epoch int, "
    "committed_at timestamp_ntz", required=("last_successful_run",)).add(
        "replaced_years", T.ArrayType(T.IntegerType()))

KIND_LOAD = "load"
KIND_RESET = "reset"
KIND_REPAIR = "repair"


@dataclass(frozen=True)
class Commit:
    seq: int
    last_successful_run: dt.datetime
    load_run: str | None
    kind: str
    initial_load: bool
    epoch: int
    #: Batch years whose earlier facts this commit replaces; -1 stands for NULL.
    replaced_years: tuple[int, ...] = ()


@dataclass
class WarehouseState:
    """The committed history of a warehouse, oldest first."""

    commits: list[Commit] = field(default_factory=list)

    @property
    def latest(self) -> Commit | None:
        return self.commits[-1] if self.commits else None

    @property
    def next_seq(self) -> int:
        return self.latest.seq + 1 if self.commits else 1

    @property
    def epoch(self) -> int | None:
        return self.latest.epoch if self.commits else None

    @property
    def watermark(self) -> dt.datetime:
        return self.latest.last_successful_run if self.commits else SEED_WATERMARK

    def visible_runs(self) -> list[str]:
        """Runs whose facts are visible in the current epoch: loads and repairs."""
        return [c.load_run for c in self.commits
                if c.kind in (KIND_LOAD, KIND_REPAIR) and c.epoch == self.epoch]

    def replaced_facts(self) -> Column:
        """Partitions of visible runs that a later repair wrote anew."""
        runs, replaced = [], F.lit(False)
        for commit in self.commits:
            if commit.epoch == self.epoch and commit.load_run:
                if commit.replaced_years and runs:
                    replaced |= (F.col("load_run").isin(runs)
                                 & F.coalesce("batch_year", F.lit(-1)).isin(*commit.replaced_years))
                runs.append(commit.load_run)
        return replaced

    def all_load_runs(self) -> list[str]:
        return [c.load_run for c in self.commits if c.kind == KIND_LOAD]

    def current_run(self) -> str | None:
        """The load whose dimensions are current."""
        runs = [c.load_run for c in self.commits if c.kind == KIND_LOAD and c.epoch == self.epoch]
        return runs[-1] if runs else None


def run_name(seq: int) -> str:
    return f"run{seq:06d}"


def run_concurrently(calls) -> None:
    """Run independent ``(function, args)`` calls as concurrent Spark jobs.

    Spark schedules jobs submitted from several threads side by side, so
    small independent writes share the cluster instead of queueing.  Every
    call is waited for; the first failure is raised afterwards.
    """
    calls = list(calls)
    if len(calls) <= 1:
        for fn, args in calls:
            fn(*args)
        return
    with ThreadPoolExecutor(max_workers=min(len(calls), 10)) as pool:
        futures = [pool.submit(fn, *args) for fn, args in calls]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error


class MissingTable(RuntimeError):
    """A table that should exist cannot be read; it must not pass for an empty one."""


class Warehouse:
    """A warehouse under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str, as_of_seq: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of_seq = as_of_seq

    # ----------------------------------------------------------------- paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def as_of(self, seq: int) -> "Warehouse":
        """A read-only view of the warehouse right after commit ``seq``."""
        return Warehouse(self.spark, self.root, as_of_seq=seq)

    # ---------------------------------------------------------------- helpers
    def _read(self, path: str, schema_: T.StructType) -> DataFrame | None:
        """The table at ``path``, or None where nothing was ever written."""
        try:
            return self.spark.read.schema(schema_).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _of_run(self, table: str, schema_: T.StructType, run: str) -> DataFrame:
        """A table that every committed run writes; a missing folder is an error."""
        df = self._read(self.path(table, f"load_run={run}"), schema_)
        if df is None:
            raise MissingTable(f"{table} of run {run} is missing")
        return df

    def _empty(self, schema_: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema_)

    def _partitioned(self, table: str, schema_: T.StructType, runs: list[str],
                     hidden: Column | None = None) -> DataFrame:
        """Rows of ``table`` written by ``runs``, but for ``hidden`` partitions; pruned by partition."""
        read_schema = T.StructType([*schema_.fields, T.StructField("load_run", T.StringType())])
        if not runs:
            return self._empty(schema_)
        df = self._read(self.path(table), read_schema)
        if df is None:
            return self._empty(schema_)
        if hidden is not None:
            df = df.where(~hidden)
        return df.where(F.col("load_run").isin(runs)).select(*schema_.fieldNames())

    # ------------------------------------------------------------------ state
    def state(self) -> WarehouseState:
        """Commit records, read whole: one small row per run."""
        read_schema = T.StructType([*COMMIT_SCHEMA.fields, T.StructField("seq", T.IntegerType())])
        df = self._read(self.path("watermark"), read_schema)
        if df is None:
            return WarehouseState()
        if self.as_of_seq is not None:
            df = df.where(F.col("seq") <= self.as_of_seq)
        rows = df.orderBy("seq").collect()
        return WarehouseState([Commit(r["seq"], r["last_successful_run"], r["load_run"],
                                      r["kind"], bool(r["initial_load"]), r["epoch"],
                                      tuple(r["replaced_years"] or ()))
                               for r in rows])

    def commit(self, seq: int, *, last_successful_run: dt.datetime, load_run: str | None,
               kind: str, initial_load: bool, watermark_read: dt.datetime | None,
               epoch: int, replaced_years: list[int] | None = None) -> None:
        """Write the commit record of ``seq``: the last write of a run."""
        row = (last_successful_run, load_run, kind, initial_load, watermark_read, epoch,
               dt.datetime.now().replace(microsecond=0), replaced_years)
        (self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write
         .mode("overwrite").parquet(self.path("watermark", f"seq={seq}")))

    # ---------------------------------------------------------------- readers
    def watermark(self) -> DataFrame:
        """The stored watermark: one row with the newest committed value."""
        state = self.state()
        if not state.commits:
            return self._empty(WATERMARK_SCHEMA)
        return self.spark.createDataFrame([(state.watermark,)], WATERMARK_SCHEMA)

    def staging(self, table: str) -> DataFrame:
        df = self._read(self.path("staging", table), STAGING_SCHEMAS[table])
        return df if df is not None else self._empty(STAGING_SCHEMAS[table])

    def calendar(self) -> DataFrame:
        df = self._read(self.path("dim_date"), DIM_DATE_SCHEMA)
        if df is None:
            raise MissingTable("the calendar is missing; ensure_calendar builds it")
        return df

    def dim_customer(self, run: str | None = None) -> DataFrame:
        run = run or self.state().current_run()
        if run is None:
            return self._empty(DIM_CUSTOMER_SCHEMA)
        return self._of_run("dim_customer", DIM_CUSTOMER_SCHEMA, run)

    def dim_product(self, run: str | None = None) -> DataFrame:
        run = run or self.state().current_run()
        if run is None:
            return self._empty(DIM_PRODUCT_SCHEMA)
        return self._of_run("dim_product", DIM_PRODUCT_SCHEMA, run)

    def fact_sales(self, runs: list[str] | None = None) -> DataFrame:
        """Visible facts; filter on ``batch_year`` to read only those partitions."""
        if runs is not None:
            return self._partitioned("fact_sales", FACT_SALES_SCHEMA, runs)
        state = self.state()
        return self._partitioned("fact_sales", FACT_SALES_SCHEMA, state.visible_runs(), state.replaced_facts())

    def fact_sales_bad_rows(self, runs: list[str] | None = None) -> DataFrame:
        """Rejects of every committed run, across initial loads and resets."""
        runs = self.state().all_load_runs() if runs is None else runs
        return self._partitioned("fact_sales_bad_rows", FACT_REJECTS_SCHEMA, runs)

    def run_log(self) -> DataFrame:
        df = self._read(self.path("run_log"), T.StructType(
            [*RUN_LOG_SCHEMA.fields, T.StructField("load_run", T.StringType())]))
        if df is None:
            return self._empty(RUN_LOG_SCHEMA)
        if self.as_of_seq is not None:
            df = df.where(F.col("load_run") <= run_name(self.as_of_seq))
        return df.select("message")

    # ---------------------------------------------------------------- writers
    def write_staging(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", CODEC).parquet(self.path("staging", table))

    def empty_staging(self) -> None:
        run_concurrently([(self.write_staging, (table, self._empty(schema_)))
                          for table, schema_ in STAGING_SCHEMAS.items()])

    def write_calendar(self, df: DataFrame | None = None) -> None:
        df = df if df is not None else dim_date(self.spark)
        df.coalesce(1).write.mode("overwrite").parquet(self.path("dim_date"))

    def ensure_calendar(self) -> None:
        """Build the calendar when the table is missing or empty."""
        stored = self._read(self.path("dim_date"), DIM_DATE_SCHEMA)
        if stored is None or stored.limit(1).count() == 0:
            self.write_calendar()

    def _write_run_partition(self, table: str, run: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", CODEC).parquet(self.path(table, f"load_run={run}"))

    def write_dim_customer(self, run: str, df: DataFrame) -> None:
        self._write_run_partition("dim_customer", run, df)

    def write_dim_product(self, run: str, df: DataFrame) -> None:
        self._write_run_partition("dim_product", run, df)

    def write_rejects(self, run: str, df: DataFrame) -> None:
        self._write_run_partition("fact_sales_bad_rows", run, df)

    def write_run_log(self, run: str, message: str) -> None:
        (self.spark.createDataFrame([(message,)], RUN_LOG_SCHEMA).coalesce(1).write
         .mode("overwrite").parquet(self.path("run_log", f"load_run={run}")))

    def write_facts(self, run: str, df: DataFrame, rows: int | None = None) -> None:
        """Append a run's facts partitioned by batch year.

        Each attempt of a run has a name of its own, so facts that a stopped
        attempt wrote stay invisible, whatever batch years they had.
        ``rows`` is the number of facts in a persisted ``df``.  Its partitions are then merged
        as they are, up to ``FACTS_PER_TASK`` in a task, so that each task writes a few large
        files and no fact is shuffled.  Without it rows are rebalanced on the batch year: AQE
        splits a year larger than the advisory partition size over several tasks and merges
        small years.  Rows are sorted by order id inside each
        file, which keeps Parquet row-group statistics tight for key-range
        pruning.
        """
        df = df.withColumn("load_run", F.lit(run))
        df = df.hint("rebalance", "batch_year") if rows is None else df.coalesce(1 + rows // FACTS_PER_TASK)
        (df.sortWithinPartitions("batch_year", "sales_order_id", "sales_order_detail_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", CODEC).partitionBy("batch_year", "load_run").parquet(self.path("fact_sales")))
