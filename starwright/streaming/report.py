"""Continuously maintained monthly star report.

Each micro-batch of facts is stored, and the orders that it touches are summed up twice with
the expressions of the batch report: with all of their facts, and with those of earlier batches
only.  The difference goes into a small table of additive report sums.  So a late fact updates
the order that it belongs to, and other orders are neither read nor summed again.  Facts and
sums are written under the batch id, so a batch that runs again replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.scalar import integral_divide, truncated_ratio
from starwright.plans.sales import REPORT_KEYS, order_category_rows
from starwright.sources.schemas import FACT_SALES_SCHEMA, schema
from starwright.streaming.common import read_batches, read_version, run_until_drained, write_version

SUMS_SCHEMA = schema(
    "year int, month int, country string, category string, order_count bigint, "
    "total decimal(38,4), gross decimal(38,4), disc decimal(38,4), qty bigint, "
    "ship_sum bigint, ship_count bigint, tax decimal(38,4), freight decimal(38,4)")
_SUMS = [name for name in SUMS_SCHEMA.fieldNames() if name not in REPORT_KEYS]


def _sums(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SUMS_SCHEMA.fields])


def report_sums(order_rows: DataFrame) -> DataFrame:
    """What the orders add to each row of the report."""
    return _sums(order_rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                                    "country", "category").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total"),
        F.sum("gross_amount").alias("gross"), F.sum("total_discount").alias("disc"), F.sum("total_qty").alias("qty"),
        F.sum("ship_days").alias("ship_sum"), F.count("ship_days").alias("ship_count"),
        F.sum("tax").alias("tax"), F.sum("freight").alias("freight")))


def updated_sums(previous: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The sums once some orders, which added ``before``, add ``after`` instead; empty rows drop out."""
    taken = before.select(*REPORT_KEYS, *[(-F.col(c)).alias(c) for c in _SUMS])
    return _sums(previous.unionByName(after).unionByName(taken).groupBy(*REPORT_KEYS)
                 .agg(*[F.sum(c).alias(c) for c in _SUMS]).where("order_count <> 0"))


def stream_sales_report(spark: SparkSession, facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                        calendar: DataFrame, store: str, checkpoint: str) -> None:
    """Maintain the report sums under ``store`` until the fact stream is drained."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(*FACT_SALES_SCHEMA.fieldNames()).sortWithinPartitions("sales_order_id"),
                      f"{store}/facts", batch_id)
        new = read_version(spark, f"{store}/facts", FACT_SALES_SCHEMA, before=batch_id + 1)
        ids = new.select("sales_order_id").distinct()
        lo, hi = ids.agg(F.min("sales_order_id"), F.max("sales_order_id")).first()
        # Each file is sorted by order, so the range skips the parts of it that hold other orders.
        earlier = (read_batches(spark, f"{store}/facts", FACT_SALES_SCHEMA).where(F.col("batch") < batch_id).drop("batch")
                   .where(F.col("sales_order_id").between(lo, hi)).join(ids, "sales_order_id", "left_semi"))
        before, after = (report_sums(order_category_rows(facts, dim_customer, dim_product, calendar))
                         for facts in (earlier, earlier.unionByName(new)))
        previous = read_version(spark, f"{store}/sums", SUMS_SCHEMA, before=batch_id)
        if previous is None:
            previous = spark.createDataFrame([], SUMS_SCHEMA)
        write_version(updated_sums(previous, before, after).coalesce(1), f"{store}/sums", batch_id)

    run_until_drained(facts.writeStream.foreachBatch(per_batch), checkpoint)


def published_report(spark: SparkSession, store: str) -> DataFrame:
    """The report from the newest sums, with the same columns as the batch report."""
    sums = read_version(spark, f"{store}/sums", SUMS_SCHEMA)
    if sums is None:
        sums = spark.createDataFrame([], SUMS_SCHEMA)
    return sums.select(
        "year", "month", "country", "category", F.col("order_count").cast("bigint"),
        F.col("total").cast("decimal(38,4)").alias("total_sales"),
        F.col("gross").cast("decimal(38,4)").alias("gross_sales"),
        truncated_ratio(F.col("disc"), F.col("qty")).alias("avg_discount_per_unit"),
        integral_divide(F.col("ship_sum"), F.nullif(F.col("ship_count"), F.lit(0)))
        .cast("int").alias("avg_days_to_ship"),
        truncated_ratio(F.col("tax"), F.col("total")).alias("tax_ratio"),
        truncated_ratio(F.col("freight"), F.col("total")).alias("freight_ratio"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in REPORT_KEYS])
