"""Analyses over the loaded star: margins, a sales cube, office history and key checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.scalar import truncated_ratio
from starwright.operators.dimensions import equals_ignoring_case_and_trailing_blanks
from starwright.operators.quality import star_key_checks
from starwright.operators.relational import global_row_number
from starwright.plans.scenario import RUN_I_SEQ, RUN_II_SEQ, RUN_II_TIME, two_run_warehouse
from starwright.session import new_work_folder
from starwright.sources.schemas import SOURCE_SCHEMAS
from starwright.sources.tables import read_source, source_path


def margin_by_quarter(facts: DataFrame, dim_product: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales, cost and margin per quarter, category and sub-category.

    Each fact is valued at the cost of the product version that it names.  Facts whose
    version has no cost count in ``net_sales`` only.  They are summed per version and day
    before the joins, so that a best seller does not burden one task.
    """
    daily = facts.groupBy("product_key", "order_date_key").agg(
        F.sum("line_total").alias("sales"), F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"))
    versions = dim_product.select("product_key", "category", "sub_category", "cost")
    days = calendar.select(F.col("date_key").alias("order_date_key"), "calendar_year", "calendar_quarter")
    costed = F.col("cost").isNotNull()
    sums = (daily.join(versions, "product_key").join(F.broadcast(days), "order_date_key")
            .groupBy("calendar_year", "calendar_quarter", "category", "sub_category").agg(
                F.sum("sales").cast("decimal(38,4)").alias("net_sales"),
                F.sum(F.col("cost") * F.col("quantity")).cast("decimal(38,4)").alias("total_cost"),
                F.sum(F.when(costed, F.col("sales"))).cast("decimal(38,4)").alias("costed_sales"),
                F.sum(F.when(costed, 0).otherwise(F.col("lines"))).alias("lines_without_cost")))
    margin = (F.col("costed_sales") - F.col("total_cost")).cast("decimal(38,4)")
    return sums.select(
        "calendar_year", "calendar_quarter", "category", "sub_category", "net_sales", "total_cost",
        margin.alias("margin"),
        truncated_ratio(margin, F.col("costed_sales")).cast("decimal(38,6)").alias("margin_ratio"),
        "lines_without_cost")


def _cells(month: Column, place: Column, category: Column, kind: Column) -> Column:
    """The cells that a finest member lies in, one for each combination of levels, as numbers.

    A number holds the month as year, quarter and two digits of the month, the place and the
    product member.  Coarser levels have zeros in their stead, and a category is an even number.
    """
    times = [F.lit(0).cast("long"), month - month % 1000, month - month % 100, month]
    return F.array(*[F.shiftleft(t, 42) + F.shiftleft(p, 22) + q for t in times
                     for p in (F.lit(0).cast("long"), place) for q in (F.lit(0).cast("long"), 2 * category, 2 * kind + 1)])


def _numbered(df: DataFrame, columns: list[str], out: str, bits: int) -> DataFrame:
    """The different members of a dimension with numbers from 1 that fit ``bits``."""
    numbered = global_row_number(df.select(columns).distinct(), columns, out)
    return numbered.withColumn(out, F.when(F.col(out) < 1 << bits, F.col(out)).otherwise(
        F.raise_error(F.lit(f"a cube has fewer than {1 << bits} members of {', '.join(columns)}")).cast("long")))


def cube(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
         calendar: DataFrame) -> DataFrame:
    """Sales at every combination of the time, place and product levels.

    Amounts add up from the finest members.  An order or a customer counts once in each of its
    cells, so its different finest members are gathered first, and the cells follow from them
    within the task.  No row is repeated for its levels before a shuffle.
    """
    places = _numbered(dim_customer, ["country"], "place", 20)
    kinds = _numbered(dim_product, ["category", "sub_category"], "kind", 21).withColumn(
        "category_number", F.min("kind").over(Window.partitionBy("category")))
    customers = dim_customer.select("customer_key", F.col("country").alias("c")).join(
        F.broadcast(places), F.col("c").eqNullSafe(F.col("country"))).select("customer_key", "place")
    products = dim_product.select("product_key", F.col("category").alias("c"), F.col("sub_category").alias("s")).join(
        F.broadcast(kinds), F.col("c").eqNullSafe(F.col("category")) & F.col("s").eqNullSafe(F.col("sub_category"))
    ).select("product_key", "category_number", "kind")
    month = F.expr("calendar_year * 1000L + calendar_quarter * 100 + month_number_of_year")
    days = calendar.select(F.col("date_key").alias("order_date_key"), month.alias("month"))
    finest = ["month", "place", "category_number", "kind"]
    folder = new_work_folder(facts.sparkSession, "cube-sales")
    (facts.join(products, "product_key").join(F.broadcast(days), "order_date_key").join(customers, "customer_key")
     .select("sales_order_id", "customer_key", *finest, "quantity", "line_total", "total_amount")
     .write.parquet(folder))
    sold = facts.sparkSession.read.parquet(folder)

    members = F.sort_array(F.collect_set(F.struct(*finest))).alias("members")
    cell = F.explode(F.array_distinct(F.flatten(F.transform("members", lambda m: _cells(*(m[c] for c in finest)))))).alias("cell")
    # Orders with the same members are summed up first, so that their cells are listed once.
    orders = (sold.groupBy("sales_order_id").agg(members, F.max("total_amount").alias("total"))
              .groupBy("members").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("order_total"))
              .select(cell, "order_count", "order_total"))
    buyers = sold.groupBy("customer_key").agg(members).select(cell, F.lit(1).alias("customer_count"))
    amounts = (sold.groupBy(*finest).agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("net_sales"))
               .select(F.explode(_cells(*map(F.col, finest))).alias("cell"), "quantity", "net_sales"))
    sums = {"order_count": "bigint", "customer_count": "bigint", "quantity": "bigint",
            "net_sales": "decimal(38,4)", "order_total": "decimal(38,4)"}
    cells = (reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), (
        part.groupBy("cell").agg(*[F.sum(c).alias(c) for c in part.columns[1:]]) for part in (orders, buyers, amounts)))
        .groupBy("cell").agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()])
        .withColumn("t", F.shiftright("cell", 42)).withColumn("p", F.shiftright("cell", 22) % (1 << 20))
        .withColumn("q", F.col("cell") % (1 << 22)))
    t, p, q = F.col("t"), F.col("p"), F.col("q")
    named = (cells.join(F.broadcast(places), p == F.col("place"), "left")
             .join(F.broadcast(kinds), F.shiftright(q, 1) == F.col("kind"), "left"))
    return named.select(
        F.when(t == 0, "all").when(t % 1000 == 0, "year").when(t % 100 == 0, "quarter").otherwise("month").alias("time_level"),
        F.when(p == 0, "all").otherwise("country").alias("place_level"),
        F.when(q == 0, "all").when(q % 2 == 0, "category").otherwise("sub_category").alias("product_level"),
        F.when(t > 0, F.expr("int(t div 1000)")).alias("calendar_year"),
        F.when(t % 1000 > 0, F.expr("int(t % 1000 div 100)")).alias("calendar_quarter"),
        F.when(t % 100 > 0, (t % 100).cast("int")).alias("month_number_of_year"),
        "country", "category", F.when(q % 2 == 1, F.col("sub_category")).alias("sub_category"), *sums)


def address_versions(addresses: DataFrame, history: DataFrame, until: dt.datetime) -> DataFrame:
    """The versions of each address with their start and end, from its states up to ``until``.

    A state opens a version if any of its values differs from the state before, NULL being
    equal to NULL only.  Of states saved at the same time, the one in ``addresses`` counts.
    """
    values = F.struct(F.col("address_line1").alias("office_address"), "city",
                      F.col("state_province").alias("state"), F.col("country_region").alias("country"))
    states = (history.select("address_id", "modified_date", values.alias("now"), F.lit(0).alias("current"))
              .unionByName(addresses.select("address_id", "modified_date", values.alias("now"),
                                            F.lit(1).alias("current")))
              .where(F.col("modified_date") <= F.lit(until))
              .groupBy("address_id", "modified_date").agg(F.max_by("now", "current").alias("now")))
    in_time = Window.partitionBy("address_id").orderBy("modified_date")
    return (states.withColumn("before", F.lag("now").over(in_time))
            .where(~F.col("now").eqNullSafe(F.col("before")))
            .select("address_id", "now.*", F.col("modified_date").alias("effective_start_date"),
                    F.lead("modified_date").over(in_time).alias("effective_end_date")))


def dim_customer_history(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every version of each customer's main-office address, which the dimension overwrites."""
    history = spark.read.schema(SOURCE_SCHEMAS["address"]).parquet(source_path(src_dir, "address_history"))
    versions = address_versions(read_source(spark, src_dir, "address"), history, RUN_II_TIME)
    offices = (read_source(spark, src_dir, "customer_address")
               .where(equals_ignoring_case_and_trailing_blanks(F.col("address_type"), "Main Office"))
               .groupBy(F.col("customer_id").alias("customer_alt_key"))
               .agg(F.min("address_id").alias("address_id")))
    customers = two_run_warehouse(spark, src_dir).dim_customer().select("customer_key", "customer_alt_key")
    return (customers.join(offices, "customer_alt_key").join(versions, "address_id")
            .select("customer_key", "customer_alt_key", "office_address", "city", "state", "country",
                    "effective_start_date", "effective_end_date"))


def product_margin_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Quarterly sales, cost and margin by category, at the cost in force when a line was loaded."""
    w = two_run_warehouse(spark, src_dir)
    return margin_by_quarter(w.fact_sales(), w.dim_product(), w.calendar())


def sales_cube(spark: SparkSession, src_dir: str) -> DataFrame:
    """Sales at every subtotal level of calendar, country and product category."""
    w = two_run_warehouse(spark, src_dir)
    return cube(w.fact_sales(), w.dim_customer(), w.dim_product(), w.calendar())


def warehouse_key_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rows and violations of each key of the star, as it stood after each load run."""
    both = two_run_warehouse(spark, src_dir)
    checks = []
    for name, seq in (("I", RUN_I_SEQ), ("II", RUN_II_SEQ)):
        w = both.as_of(seq)
        checks.append(star_key_checks(w.fact_sales(), w.dim_customer(), w.dim_product(), w.calendar())
                      .select(F.lit(name).alias("run"), "*"))
    return reduce(DataFrame.unionByName, checks)
