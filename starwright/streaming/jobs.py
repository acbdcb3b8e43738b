"""Named streaming jobs, each a function of ``(spark, src_dir)`` returning a DataFrame.

Each job reads its table as a file stream, runs until the stream is drained
and returns the published result.  Checkpoints and outputs live in a new
folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators.dimensions import current_versions
from starwright.plans.scenario import LANGUAGE, RUN_I_TIME, RUN_II_TIME, two_run_warehouse
from starwright.session import new_work_folder
from starwright.sources import extracts as X
from starwright.sources.schemas import FACT_SALES_SCHEMA
from starwright.sources.tables import BATCH_BYTES, SourceTables, read_source_stream
from starwright.streaming import dimensions as SD
from starwright.streaming import facts as SF
from starwright.streaming import report as SR
from starwright.streaming.staging import stream_stage_order_detail


def stream_order_detail_extract(spark: SparkSession, src_dir: str) -> DataFrame:
    """Order lines of run II's extract window, staged continuously from a stream."""
    work = new_work_folder(spark, "stream-extract")
    lines = read_source_stream(spark, src_dir, "order_detail")
    return stream_stage_order_detail(spark, lines, f"{work}/stg_order_detail",
                                     f"{work}/_checkpoint", RUN_I_TIME, RUN_II_TIME)


def _fact_store(spark: SparkSession, src_dir: str) -> str:
    warehouse = two_run_warehouse(spark, src_dir)
    work = new_work_folder(spark, "stream-facts")
    lines = read_source_stream(spark, src_dir, "order_detail")
    SF.stream_fact_append(
        spark, lines, warehouse.staging("stg_order_header"), warehouse.dim_customer(),
        current_versions(warehouse.dim_product()), warehouse.calendar(), f"{work}/outcomes",
        f"{work}/_checkpoint", RUN_I_TIME, RUN_II_TIME)
    return f"{work}/outcomes"


def stream_fact_append(spark: SparkSession, src_dir: str) -> DataFrame:
    """Facts of run II built continuously from arriving order lines."""
    return SF.published_facts(spark, _fact_store(spark, src_dir))


def stream_fact_rejects(spark: SparkSession, src_dir: str) -> DataFrame:
    """The reject side output of :func:`stream_fact_append`."""
    return SF.published_rejects(spark, _fact_store(spark, src_dir))


def stream_sales_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """The star report kept up to date while the warehouse's facts stream in."""
    warehouse = two_run_warehouse(spark, src_dir)
    runs = warehouse.state().visible_runs()
    stream_schema = T.StructType([*FACT_SALES_SCHEMA.fields,
                                  T.StructField("load_run", T.StringType())])
    facts = (spark.readStream.schema(stream_schema).option("maxBytesPerTrigger", BATCH_BYTES)
             .parquet(warehouse.path("fact_sales"))
             .where(F.col("load_run").isin(runs)).drop("load_run"))
    work = new_work_folder(spark, "stream-report")
    SR.stream_sales_report(spark, facts, warehouse.dim_customer(), warehouse.dim_product(),
                           warehouse.calendar(), f"{work}/report", f"{work}/_checkpoint")
    return SR.published_report(spark, f"{work}/report")


def stream_customer_upsert(spark: SparkSession, src_dir: str) -> DataFrame:
    """The type-1 customer dimension merged continuously from arriving customer rows."""
    src = SourceTables.load(spark, src_dir)
    work = new_work_folder(spark, "stream-customers")
    rows = read_source_stream(spark, src_dir, "shop_customer")
    SD.stream_customer_upsert(spark, rows, X.stage_customer_address(src.customer_address),
                              X.stage_address(src.address), f"{work}/dim_customer",
                              f"{work}/_checkpoint", RUN_II_TIME)
    return SD.published_customers(spark, f"{work}/dim_customer")


def stream_product_scd2(spark: SparkSession, src_dir: str) -> DataFrame:
    """The hybrid type-2 product dimension versioned continuously from product rows."""
    src = SourceTables.load(spark, src_dir)
    work = new_work_folder(spark, "stream-products")
    rows = X.as_of(read_source_stream(spark, src_dir, "product"),
                   RUN_II_TIME)
    SD.stream_product_scd2(spark, rows, src.product_model, src.product_category,
                           src.model_description, src.product_description,
                           f"{work}/dim_product", f"{work}/_checkpoint", LANGUAGE)
    return SD.published_products(spark, f"{work}/dim_product")
