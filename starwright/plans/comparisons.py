"""Differences between two states of the same data: table copies, and facts against their source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.facts import facts_with_customer, latest_headers, latest_lines_by_order
from starwright.plans.scenario import RUN_I_TIME, RUN_II_TIME, two_run_warehouse
from starwright.sources.extracts import as_of
from starwright.sources.schemas import SOURCE_SCHEMAS
from starwright.sources.tables import read_source, source_path

ADDRESS_VALUES = ["address_line1", "city", "state_province", "country_region"]
ORDER, LINE = "sales_order_id", "sales_order_detail_id"


def changes_between(addresses: DataFrame, history: DataFrame, first: dt.datetime, second: dt.datetime) -> DataFrame:
    """Addresses added, changed and removed between the copies of two times.

    A copy has the latest state of each address up to its time.  Both come from one pass over
    the saved states.  An address that is only left in ``history`` is missing from the second copy.
    """
    states = (addresses.select("*", F.lit(1).alias("listed"))
              .unionByName(history.select("*", F.lit(0).alias("listed"))))

    def copy(until: dt.datetime) -> Column:
        in_time = F.col("modified_date") <= F.lit(until)
        return F.max_by(F.when(in_time, F.struct(*ADDRESS_VALUES)),
                        F.when(in_time, F.struct("modified_date", "listed")))

    both = (states.groupBy("address_id").agg(copy(first).alias("old"), copy(second).alias("new"),
                                             F.max("listed").alias("listed"))
            .withColumn("new", F.when(F.col("listed") == 1, F.col("new")))
            .where(~F.col("old").eqNullSafe(F.col("new"))))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("address_id", kind.alias("change_type"), *(
        F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("old", "new") for name in ADDRESS_VALUES))


def address_changes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Address changes between the times of the two load runs."""
    history = spark.read.schema(SOURCE_SCHEMAS["address"]).parquet(source_path(src_dir, "address_history"))
    return changes_between(read_source(spark, src_dir, "address"), history, RUN_I_TIME, RUN_II_TIME)


#: What a source line and its fact must agree in.
COMPARED = ["customer", "product", "batch_year", "batch_month", "order_day", "ship_day", "sub_total", "tax",
            "freight", "total", "unit_price", "quantity", "discount", "line_total"]


def source_side(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines with their header in the columns that are compared."""
    def day(moment: Column) -> Column:
        return F.date_format(moment, "yyyyMMdd").cast("int")

    rows = lines.count()
    h = latest_headers(headers.select(ORDER, "customer_id", "order_date", "ship_date", "batch_year", "batch_month",
                                      "sub_total", "tax_amt", "freight", "total_due", "modified_date"), rows)
    line = latest_lines_by_order(lines.select(LINE, F.col("order_id").alias(ORDER), "product_id", "order_qty",
                                              "unit_price", "unit_price_discount", "line_total", "modified_date"), rows)
    return line.join(h.drop("modified_date"), ORDER).select(
        ORDER, LINE, F.col("customer_id").alias("customer"), F.col("product_id").alias("product"), "batch_year",
        "batch_month", day(F.col("order_date")).alias("order_day"),
        day(F.coalesce("ship_date", "order_date")).alias("ship_day"), "sub_total", F.col("tax_amt").alias("tax"),
        "freight", F.col("total_due").alias("total"), "unit_price", F.col("order_qty").alias("quantity"),
        F.col("unit_price_discount").alias("discount"), "line_total")


def fact_side(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts with the source ids of their customer and product in the columns that are compared."""
    customers = dim_customer.withColumnRenamed("customer_alt_key", "customer")
    products = dim_product.select("product_key", F.col("product_alt_key").alias("product"))
    named = facts_with_customer(facts.join(F.broadcast(products), "product_key", "left"), facts, customers, "customer")
    return (named.select(
        ORDER, LINE, "customer", "product", "batch_year", "batch_month", F.col("order_date_key").alias("order_day"),
        F.col("ship_date_key").alias("ship_day"), "sub_total", "tax", "freight", F.col("total_amount").alias("total"),
        "unit_price", F.col("quantity").cast("decimal(19,4)").alias("quantity"), "discount", "line_total"))


def differing_orders(source: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders whose facts differ from the source, with their missing, extra and changed lines.

    Each side is first summed up to one digest for each order.  Only orders whose digests differ
    are compared line by line, so lines that agree are never joined.
    """
    def digests(side: DataFrame) -> DataFrame:
        row = F.xxhash64(LINE, *COMPARED)
        return side.groupBy(ORDER).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"),
                                       F.sum(F.shiftright(row, 24)).alias("s"))

    both = digests(source).unionAll(digests(facts))
    suspects = (both.groupBy(ORDER).agg(F.count(F.lit(1)).alias("sides"), *(
        F.count_distinct(c).alias(c) for c in ("n", "x", "s"))).where("sides < 2 OR n > 1 OR x > 1 OR s > 1").select(ORDER))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(suspects, ORDER, "left_semi").select(ORDER, LINE, F.struct(*COMPARED).alias(name))

    is_source, is_fact = F.col("source").isNotNull(), F.col("fact").isNotNull()
    lines = side(source, "source").join(side(facts, "fact"), [ORDER, LINE], "full_outer")
    amount = [F.coalesce(F.sum(f"{name}.line_total"), F.lit(0)).cast("decimal(38,4)").alias(out)
              for name, out in (("source", "source_sales"), ("fact", "star_sales"))]
    return lines.groupBy(ORDER).agg(
        F.count(F.when(~is_fact, 1)).alias("missing_lines"), F.count(F.when(~is_source, 1)).alias("extra_lines"),
        F.count(F.when(is_source & is_fact & ~F.col("source").eqNullSafe(F.col("fact")), 1)).alias("changed_lines"),
        *amount).where("missing_lines + extra_lines + changed_lines > 0")


def order_reconcile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Orders whose loaded facts differ from the source as of the second load run."""
    w = two_run_warehouse(spark, src_dir)
    source = source_side(*(as_of(read_source(spark, src_dir, t), RUN_II_TIME) for t in ("order_header", "order_detail")))
    return differing_orders(source, fact_side(w.fact_sales(), w.dim_customer(), w.dim_product()))
