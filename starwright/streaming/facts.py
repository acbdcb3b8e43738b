"""Continuous fact load: arriving order lines become facts or rejects.

Each micro-batch resolves its lines against reference data (staged headers,
dimensions and calendar) and stores the outcome under its batch id.  The
published tables keep, per line id, only the latest version that arrived, so
re-extracted lines replace their earlier outcome whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators import facts as FX
from starwright.operators.relational import latest_versions
from starwright.sources.extracts import extract_incremental
from starwright.sources.schemas import FACT_REJECTS_SCHEMA, FACT_SALES_SCHEMA
from starwright.streaming.common import read_batches, run_until_drained, write_version

#: Reason of a line whose order has no header in the window: neither a fact nor a reject.
EXCLUDED = "excluded"

RESOLVED_SCHEMA = T.StructType([
    *FACT_SALES_SCHEMA.fields,
    T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("modified_date", T.TimestampNTZType()),
    T.StructField("error_timestamp", T.TimestampNTZType()),
])


def resolve_batch(lines: DataFrame, headers: DataFrame, dim_customer: DataFrame,
                  open_products: DataFrame, calendar: DataFrame, since: dt.datetime,
                  until: dt.datetime, written_at: dt.datetime) -> DataFrame:
    """Resolve one micro-batch of lines into the stored outcome rows.

    A line without a header in the window is stored as excluded, so that it replaces the
    outcome of its earlier versions.
    """
    joined = FX.windowed_lines(headers, extract_incremental(lines, since, until), since, until,
                               dim_customer, keep_unmatched=True)
    out = FX.resolve_lines(joined, dim_customer, open_products, calendar).withColumn(
        "reason", F.when(F.col("order_date").isNull(), F.lit(EXCLUDED)).otherwise(F.col("reason")))
    return out.select(
        "sales_order_id", "sales_order_detail_id", "batch_month", "batch_year",
        "order_date_key", "ship_date_key", "sub_total", "freight",
        F.col("tax_amt").alias("tax"), F.col("total_due").alias("total_amount"),
        "customer_key", "product_key", "unit_price", F.col("order_qty").alias("quantity"),
        F.col("unit_price_discount").alias("discount"), "line_total", "customer_id",
        "product_id", "order_date", "ship_date", "reason", "modified_date",
        F.lit(written_at).cast("timestamp_ntz").alias("error_timestamp"),
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESOLVED_SCHEMA.fields])


def stream_fact_append(spark: SparkSession, lines: DataFrame, headers: DataFrame,
                       dim_customer: DataFrame, open_products: DataFrame,
                       calendar: DataFrame, store: str, checkpoint: str,
                       since: dt.datetime, until: dt.datetime) -> None:
    """Run the continuous fact load until the line stream is drained."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_batch(batch, headers, dim_customer, open_products, calendar,
                                 since, until, dt.datetime.now().replace(microsecond=0))
        write_version(resolved, store, batch_id)

    run_until_drained(lines.writeStream.foreachBatch(per_batch), checkpoint)


def latest_outcomes(spark: SparkSession, store: str, columns: list[str]) -> DataFrame:
    """Per line id, ``columns`` and reason of the outcome of its latest arrived version."""
    stored = read_batches(spark, store, RESOLVED_SCHEMA)
    return latest_versions(stored.select(*columns, "reason", "modified_date"), ["sales_order_detail_id"])


def published_facts(spark: SparkSession, store: str) -> DataFrame:
    columns = FACT_SALES_SCHEMA.fieldNames()
    return latest_outcomes(spark, store, columns).where(F.col("reason").isNull()).select(*columns)


def published_rejects(spark: SparkSession, store: str) -> DataFrame:
    columns = [c for c in FACT_REJECTS_SCHEMA.fieldNames() if c != "error_description"]
    out = latest_outcomes(spark, store, columns).where(F.col("reason") != EXCLUDED)
    return out.withColumnRenamed("reason", "error_description").select(
        *FACT_REJECTS_SCHEMA.fieldNames())
