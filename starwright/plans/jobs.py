"""Named warehouse jobs, each a function of ``(spark, src_dir)`` returning a DataFrame.

``src_dir`` is the folder holding the operational source tables.  Jobs that
need the loaded warehouse share the two-run scenario of
:mod:`starwright.plans.scenario`; jobs that change warehouse state (resets,
restarts, run series) work on a warehouse of their own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import scalar as S
from starwright.functions.calendar import (CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY,
                                           calendar_days_missing, dim_date)
from starwright.operators import dimensions as D
from starwright.operators import quality as Q
from starwright.operators.relational import (gathered, latest_versions, rank_within_group,
                                             semi_join, top_n)
from starwright.plans import loads as L
from starwright.plans import sales as R
from starwright.plans.scenario import (LANGUAGE, RUN_I_SEQ, RUN_I_TIME, RUN_II_SEQ,
                                       RUN_II_TIME, SEED_TIME, fresh_warehouse,
                                       run_two_runs, two_run_warehouse)
from starwright.sources import extracts as X
from starwright.sources.schemas import (STAGING_SCHEMAS, WAREHOUSE_SCHEMAS)
from starwright.sources.tables import SourceTables, read_source
from starwright.sources.warehouse import Warehouse

# ------------------------------------------------------------------- helpers


def _sources(spark: SparkSession, src_dir: str) -> SourceTables:
    return SourceTables.load(spark, src_dir)


def _latest_as_of(df: DataFrame, key: str, until: dt.datetime) -> DataFrame:
    return latest_versions(X.as_of(df, until), [key])


def _select(df: DataFrame, columns: str) -> DataFrame:
    return df.select(*[c.strip() for c in columns.split(",")])


DIM_CUSTOMER_COLUMNS = ("customer_key, customer_alt_key, company_name, name, title, phone, "
                        "email, office_address, city, state, country")

# ------------------------------------------------------------------ calendar


def dim_date_build(spark: SparkSession, src_dir: str) -> DataFrame:
    """Write the calendar table (2000-01-01..2030-12-31) and read it back.

    Every order day inside the range must find exactly one row; the run fails
    otherwise.  Order dates never widen the range.
    """
    warehouse = fresh_warehouse(spark, "calendar")
    warehouse.write_calendar(dim_date(spark, CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY))
    calendar = warehouse.calendar()
    orders = read_source(spark, src_dir, "order_header")
    missing = calendar_days_missing(calendar, orders, "order_date", CALENDAR_FIRST_DAY,
                                    CALENDAR_LAST_DAY).limit(1).count()
    if missing:
        raise L.LoadValidationError("calendar misses order days inside its range")
    repeated = calendar.groupBy("full_date_alternate_key").count().where("count > 1")
    if repeated.limit(1).count():
        raise L.LoadValidationError("calendar has a day twice")
    return calendar

# ---------------------------------------------------------------- dimensions


def customer_source(spark: SparkSession, src_dir: str) -> DataFrame:
    """The initial customer batch (modified by run I's job time), shaped for the dimension."""
    src = _sources(spark, src_dir)
    batch = _latest_as_of(src.shop_customer, "customer_id", RUN_I_TIME)
    return D.customer_source(batch, X.stage_customer_address(src.customer_address),
                             X.stage_address(src.address))


def product_source(spark: SparkSession, src_dir: str) -> DataFrame:
    """The initial product batch flattened with model, categories and description."""
    src = _sources(spark, src_dir)
    batch = _latest_as_of(src.product, "product_id", RUN_I_TIME)
    return D.product_source(batch, src.product_model, src.product_category,
                            src.model_description, src.product_description, LANGUAGE)


def dim_customer_upsert(spark: SparkSession, src_dir: str) -> DataFrame:
    """The type-1 customer dimension after both runs."""
    return _select(two_run_warehouse(spark, src_dir).dim_customer(), DIM_CUSTOMER_COLUMNS)


def product_change_classify(spark: SparkSession, src_dir: str) -> DataFrame:
    """Change type of each product of run II's batch against run I's open versions."""
    src = _sources(spark, src_dir)
    warehouse = two_run_warehouse(spark, src_dir)
    batch = latest_versions(X.extract_incremental(src.product, RUN_I_TIME, RUN_II_TIME),
                            ["product_id"])
    shaped = D.product_source(batch, src.product_model, src.product_category,
                              src.model_description, src.product_description, LANGUAGE)
    reference = D.current_versions(warehouse.as_of(RUN_I_SEQ).dim_product())
    return D.scd2_classify(reference, shaped).select("product_id", "change_type")


def dim_product_scd2(spark: SparkSession, src_dir: str) -> DataFrame:
    """All versions of the hybrid type-2 product dimension after both runs."""
    return two_run_warehouse(spark, src_dir).dim_product()


def current_product_versions(spark: SparkSession, src_dir: str) -> DataFrame:
    """The open version of every product after both runs."""
    return D.current_versions(two_run_warehouse(spark, src_dir).dim_product())


def scd2_invariants_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Versioning invariants of the product dimension; empty when all hold."""
    return D.scd2_violations(two_run_warehouse(spark, src_dir).dim_product())


def flatten_category_hierarchy(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each category with its own name as sub-category and its parent's as category."""
    cats = read_source(spark, src_dir, "product_category")
    parent = cats.select(F.col("product_category_id").alias("_pid"),
                         F.col("name").alias("category"))
    return (cats.join(parent, cats["parent_product_category_id"] == parent["_pid"], "left")
            .select("product_category_id", F.col("name").alias("sub_category"), "category"))


def localized_model_description(spark: SparkSession, src_dir: str,
                                language: str = LANGUAGE) -> DataFrame:
    """Each model's description in one language, lowest description id, no fallback."""
    src = _sources(spark, src_dir)
    chosen = (src.model_description
              .where(D.equals_ignoring_case_and_trailing_blanks(F.col("culture"), language))
              .groupBy("product_model_id")
              .agg(F.min("product_description_id").alias("product_description_id")))
    text = chosen.join(src.product_description, "product_description_id", "left")
    return (src.product_model.join(text, "product_model_id", "left")
            .select("product_model_id", F.col("name").alias("model_name"), "description"))

# --------------------------------------------------------------------- facts


def fact_sales_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """Facts of both runs."""
    return two_run_warehouse(spark, src_dir).fact_sales()


def fact_sales_rejects(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rejected lines of both runs with the first failed lookup."""
    return two_run_warehouse(spark, src_dir).fact_sales_bad_rows()


def fact_partitioned_write(spark: SparkSession, src_dir: str) -> DataFrame:
    """The batch-year partitioned fact table, read back from storage."""
    return two_run_warehouse(spark, src_dir).fact_sales()


def excluded_lines(warehouse: Warehouse) -> DataFrame:
    """Lines staged by the latest run that it neither loaded nor rejected."""
    state = warehouse.state()
    run = state.latest.load_run
    since = state.commits[-2].last_successful_run if len(state.commits) > 1 else SEED_TIME
    until = state.latest.last_successful_run
    lines = latest_versions(warehouse.staging("stg_order_detail"), ["sales_order_detail_id"])
    headers = latest_versions(warehouse.staging("stg_order_header"), ["sales_order_id"])
    facts = warehouse.fact_sales([run]).select("sales_order_detail_id")
    rejects = warehouse.fact_sales_bad_rows([run]).select("sales_order_detail_id")
    left = (lines.join(facts, "sales_order_detail_id", "left_anti")
            .join(rejects, "sales_order_detail_id", "left_anti"))
    h = headers.select(F.col("sales_order_id").alias("order_id"), "order_date",
                       F.lit(True).alias("_staged"))
    out = left.join(h, "order_id", "left")
    reason = (F.when(F.col("_staged").isNull(), F.lit("no staged header"))
              .when((F.col("order_date") <= F.lit(since)) | (F.col("order_date") > F.lit(until)),
                    F.lit("order date outside window")))
    return out.select("sales_order_detail_id", "order_id", reason.alias("reason"))


def excluded_lines_audit(spark: SparkSession, src_dir: str) -> DataFrame:
    """Lines staged by run II that were neither loaded nor rejected, with why."""
    return excluded_lines(two_run_warehouse(spark, src_dir))


def line_balance_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per run: staged, windowed, loaded, rejected and excluded line counts."""
    src = _sources(spark, src_dir)
    warehouse = two_run_warehouse(spark, src_dir)
    frames = []
    for label, seq, since, until in (("I", RUN_I_SEQ, SEED_TIME, RUN_I_TIME),
                                     ("II", RUN_II_SEQ, RUN_I_TIME, RUN_II_TIME)):
        lines = latest_versions(X.extract_incremental(src.order_detail, since, until),
                                ["sales_order_detail_id"])
        headers = latest_versions(X.extract_incremental(src.order_header, since, until),
                                  ["sales_order_id"])
        windowed = lines.join(
            headers.where((F.col("order_date") > F.lit(since))
                          & (F.col("order_date") <= F.lit(until)))
            .select(F.col("sales_order_id").alias("order_id")), "order_id", "left_semi")
        run = warehouse.as_of(seq).state().current_run()
        staged_n = lines.agg(F.count(F.lit(1)).alias("staged_lines"))
        windowed_n = windowed.agg(F.count(F.lit(1)).alias("windowed_lines"))
        loaded_n = warehouse.fact_sales([run]).agg(F.count(F.lit(1)).alias("loaded"))
        rejected_n = warehouse.fact_sales_bad_rows([run]).agg(F.count(F.lit(1)).alias("rejected"))
        frames.append(_one_row_join([staged_n, windowed_n, loaded_n, rejected_n], label))
    out = frames[0].unionByName(frames[1])
    return out.select("run", "staged_lines", "windowed_lines", "loaded", "rejected",
                      (F.col("staged_lines") - F.col("windowed_lines")).alias("excluded"))


def _one_row_join(frames: list[DataFrame], label: str) -> DataFrame:
    """Put several one-row aggregates side by side on a constant key."""
    out = frames[0].withColumn("run", F.lit(label))
    for df in frames[1:]:
        out = out.join(df.withColumn("run", F.lit(label)), "run")
    return out

# -------------------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """NULL or repeated source keys, telling exact repeats from conflicting versions."""
    src = _sources(spark, src_dir)
    return Q.check_primary_keys({
        "order_header": (src.order_header, "sales_order_id"),
        "order_detail": (src.order_detail, "sales_order_detail_id"),
        "shop_customer": (src.shop_customer, "customer_id"),
        "product": (src.product, "product_id"),
        "address": (src.address, "address_id"),
    })


def check_foreign_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """Non-NULL references among the source tables that point to no parent row."""
    s = _sources(spark, src_dir)
    return Q.check_foreign_keys([
        ("order_header.customer_id", s.order_header, "customer_id", s.shop_customer,
         "customer_id"),
        ("order_detail.order_id", s.order_detail, "order_id", s.order_header,
         "sales_order_id"),
        ("order_detail.product_id", s.order_detail, "product_id", s.product, "product_id"),
        ("customer_address.customer_id", s.customer_address, "customer_id", s.shop_customer,
         "customer_id"),
        ("customer_address.address_id", s.customer_address, "address_id", s.address,
         "address_id"),
        ("product.product_category_id", s.product, "product_category_id",
         s.product_category, "product_category_id"),
        ("product_category.parent_product_category_id", s.product_category,
         "parent_product_category_id", s.product_category, "product_category_id"),
        ("product.product_model_id", s.product, "product_model_id", s.product_model,
         "product_model_id"),
        ("model_description.product_model_id", s.model_description, "product_model_id",
         s.product_model, "product_model_id"),
        ("model_description.product_description_id", s.model_description,
         "product_description_id", s.product_description, "product_description_id"),
    ])


def conform_schema_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Source values beyond the staging limits: over-long text, fractional quantities."""
    src = _sources(spark, src_dir)
    frames = [Q.text_limit_violations(src.get(table), table)
              for table in ("shop_customer", "address", "customer_address", "product",
                            "product_category", "product_model", "product_description",
                            "model_description")]
    frames.append(Q.fractional_violations(src.order_detail, "order_detail", "order_qty"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def line_total_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Order line versions whose stored total is not price x (1 - discount) x quantity.

    Lines are compared first and only mismatches are de-duplicated, so exact
    repeats count once without shuffling the whole table.
    """
    lines = read_source(spark, src_dir, "order_detail")
    expected = R.expected_line_total(F.col("unit_price"), F.col("unit_price_discount"),
                                     F.col("order_qty"))
    present = (F.col("unit_price").isNotNull() & F.col("unit_price_discount").isNotNull()
               & F.col("order_qty").isNotNull() & F.col("line_total").isNotNull())
    wrong = lines.where(present).withColumn("expected_line_total", expected).where(
        F.col("line_total") != F.col("expected_line_total"))
    return wrong.distinct().select("sales_order_detail_id", "modified_date", "line_total",
                                   "expected_line_total")


def order_totals_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Orders whose header totals disagree with their lines or with each other."""
    src = _sources(spark, src_dir)
    return Q.order_total_mismatches(src.order_header, src.order_detail)


def order_line_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per order of the lines: distinct line ids, rows, header present."""
    src = _sources(spark, src_dir)
    # Nearly every line is a group of its own, so lines go to their order before they are counted.
    lines = gathered(src.order_detail.select("order_id", "sales_order_detail_id"), "order_id",
                     src.order_detail.count())
    per_line = lines.groupBy("order_id", "sales_order_detail_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_order = per_line.groupBy("order_id").agg(
        F.count(F.col("sales_order_detail_id")).alias("line_count"),
        F.sum("_rows").alias("row_count"))
    headers = (src.order_header.select(F.col("sales_order_id").alias("order_id")).distinct()
               .withColumn("has_header", F.lit(True)))
    return per_order.join(headers, "order_id", "left").select(
        "order_id", F.col("line_count").cast("bigint"), F.col("row_count").cast("bigint"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"))


def customers_with_main_office(spark: SparkSession, src_dir: str) -> DataFrame:
    """Customers (modified by run II's job time) with at least one main-office link."""
    src = _sources(spark, src_dir)
    customers = X.as_of(src.shop_customer, RUN_II_TIME).select("customer_id").distinct()
    offices = src.customer_address.where(D.equals_ignoring_case_and_trailing_blanks(
        F.col("address_type"), "Main Office")).select("customer_id")
    return semi_join(customers, offices, "customer_id")

# ------------------------------------------------------------------ products


def _child_categories(categories: DataFrame, top: int) -> DataFrame:
    return categories.where(F.col("parent_product_category_id") == F.lit(top)).select(
        "product_category_id")


def products_in_categories(spark: SparkSession, src_dir: str, top: int = 1) -> DataFrame:
    """Products on sale whose category lies directly under top-level category ``top``."""
    src = _sources(spark, src_dir)
    products = _latest_as_of(src.product, "product_id", RUN_II_TIME).where(
        F.col("sell_end_date").isNull())
    return semi_join(products, _child_categories(src.product_category, top),
                     "product_category_id").select("product_id", "product_category_id")


def rank_products_in_category(spark: SparkSession, src_dir: str) -> DataFrame:
    """Number on-sale products within each category by product id."""
    products = _latest_as_of(read_source(spark, src_dir, "product"), "product_id",
                             RUN_II_TIME).where(F.col("sell_end_date").isNull())
    ranked = rank_within_group(products.select("product_category_id", "product_id"),
                               ["product_category_id"], ["product_id"], "category_position")
    return ranked.select("product_category_id", "product_id", "category_position")


BULK_UPDATE_TIME = dt.datetime(2027, 1, 5)


def bulk_update(df: DataFrame, condition, assignments: dict, stamp: dt.datetime,
                stamp_col: str = "modified_date") -> DataFrame:
    """Set-based update: where ``condition`` holds, apply ``assignments`` and stamp."""
    changes = dict(assignments)
    changes[stamp_col] = F.lit(stamp).cast("timestamp_ntz")
    return df.select(*[
        F.when(condition, changes[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in changes else F.col(c) for c in df.columns])


def bulk_price_update(spark: SparkSession, src_dir: str, top: int = 2,
                      stamp: dt.datetime = BULK_UPDATE_TIME) -> DataFrame:
    """Raise cost and list price by 10% for products under top-level category ``top``."""
    src = _sources(spark, src_dir)
    latest = latest_versions(src.product, ["product_id"])
    chosen = _child_categories(src.product_category, top).withColumn("_selected", F.lit(True))
    marked = latest.join(chosen, "product_category_id", "left")
    factor = F.lit(1.1).cast("decimal(2,1)")
    updated = bulk_update(marked, F.col("_selected").isNotNull(), {
        "list_price": S.round_half_away(F.col("list_price") * factor, 4),
        "standard_cost": S.round_half_away(F.col("standard_cost") * factor, 4),
    }, stamp)
    return updated.select(*src.product.columns)

# ----------------------------------------------------------------- functions


def fn_string(spark: SparkSession, src_dir: str) -> DataFrame:
    """Display name, its length, a zero-padded code and a NULL-tolerant label."""
    customers = latest_versions(read_source(spark, src_dir, "shop_customer"), ["customer_id"])
    name = S.trimmed_name("first_name", "last_name")
    return customers.select(
        "customer_id", name.alias("name"), S.char_length(name).cast("int").alias("name_length"),
        S.zero_padded(F.col("customer_id"), 4).alias("code4"),
        S.concat_null_as_empty(F.col("company_name"), F.lit(" / "), F.col("phone"))
        .alias("label"))


def fn_date(spark: SparkSession, src_dir: str) -> DataFrame:
    """Date key, weekday, week, names, month end, ship days and formatting of orders."""
    headers = latest_versions(read_source(spark, src_dir, "order_header"), ["sales_order_id"])
    order = F.col("order_date")
    month_end = S.month_end(F.col("batch_year"), F.col("batch_month"))
    return headers.select(
        "sales_order_id", S.date_key(order).alias("order_date_key"),
        S.day_of_week(order).alias("day_of_week"), S.week_of_year(order).alias("week_of_year"),
        S.day_name(order).alias("day_name"), S.month_name(order).alias("month_name"),
        month_end.alias("batch_month_end"),
        S.days_between(month_end, F.col("ship_date")).alias("days_to_ship"),
        order.cast("date").alias("order_day"), S.timestamp_text(order).alias("order_text"))


def fn_math(spark: SparkSession, src_dir: str) -> DataFrame:
    """Exact gross, rounded net, discount amount and integer quantity of lines.

    The job fails when a quantity has a fractional part.
    """
    lines = latest_versions(read_source(spark, src_dir, "order_detail"),
                            ["sales_order_detail_id"])
    qty = F.col("order_qty")
    gross = (F.col("unit_price").cast("decimal(18,4)") * qty.cast("decimal(18,4)"))
    net = S.round_half_away(R.exact_net_amount(F.col("unit_price"),
                                               F.col("unit_price_discount"), qty), 4)
    integer_qty = F.when(qty != F.floor(qty), F.raise_error(F.lit(
        "order_qty has a fractional part"))).otherwise(qty).cast("int")
    return lines.select(
        "sales_order_detail_id", gross.cast("decimal(38,8)").alias("gross"),
        net.cast("decimal(38,4)").alias("net"),
        (gross - net.cast("decimal(30,4)")).cast("decimal(38,8)").alias("discount_amount"),
        integer_qty.alias("quantity"))


def fn_conditional(spark: SparkSession, src_dir: str) -> DataFrame:
    """NULL-defaulted ship date, guarded tax ratio and calendar semester of orders."""
    headers = latest_versions(read_source(spark, src_dir, "order_header"), ["sales_order_id"])
    return headers.select(
        "sales_order_id",
        S.null_default(F.col("ship_date"), F.col("order_date")).alias("ship_date_clean"),
        S.truncated_ratio(F.col("tax_amt"), F.col("total_due")).alias("tax_ratio"),
        S.semester(F.month("order_date")).alias("semester"))

# ------------------------------------------------------------------- reports


def star_report_of(warehouse: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    facts = warehouse.fact_sales() if facts is None else facts
    return R.sales_report_star(facts, warehouse.dim_customer(), warehouse.dim_product(),
                               warehouse.calendar())


def sales_report_star(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly sales by order month, country and parent category, from the star."""
    return star_report_of(two_run_warehouse(spark, src_dir))


def sales_report_source(spark: SparkSession, src_dir: str) -> DataFrame:
    """The same report from the source tables as of run II's job time."""
    return R.sales_report_source(_sources(spark, src_dir), RUN_II_TIME)


def order_category_rows(spark: SparkSession, src_dir: str) -> DataFrame:
    """The order x category grain behind the star report, with whole-order totals."""
    w = two_run_warehouse(spark, src_dir)
    return R.with_whole_order_total(R.order_category_rows(
        w.fact_sales(), w.dim_customer(), w.dim_product(), w.calendar()))


def sales_report_star_year(spark: SparkSession, src_dir: str, year: int = 2025) -> DataFrame:
    """The star report over one batch year's facts; reads only that partition."""
    warehouse = two_run_warehouse(spark, src_dir)
    facts = warehouse.fact_sales().where(F.col("batch_year") == F.lit(year))
    return star_report_of(warehouse, facts)


def report_reconcile(spark: SparkSession, src_dir: str, tolerance: float = 0.0) -> DataFrame:
    """Source report against star report: row counts, one-sided keys, mismatches."""
    return R.reconcile(sales_report_source(spark, src_dir), sales_report_star(spark, src_dir),
                       tolerance=tolerance)


def report_difference_explain(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each differing report key and metric, with the causes found in its orders."""
    from starwright.plans.differences import explain_differences
    return explain_differences(_sources(spark, src_dir), two_run_warehouse(spark, src_dir),
                               RUN_II_TIME)


def top_n_products(spark: SparkSession, src_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest gross sales over all their versions."""
    w = two_run_warehouse(spark, src_dir)
    gross = (w.fact_sales().join(w.dim_product().select("product_key", "product_alt_key"),
                                 "product_key")
             .groupBy("product_alt_key")
             .agg(F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,4)")
                  .alias("gross_sales")))
    best = top_n(gross, n, [F.col("gross_sales").desc(), F.col("product_alt_key").asc()])
    # At most n rows remain, so numbering them in one place is bounded.
    from pyspark.sql import Window
    order = Window.orderBy(F.col("gross_sales").desc(), F.col("product_alt_key").asc())
    return best.select(F.row_number().over(order).cast("int").alias("sales_rank"),
                       "product_alt_key", "gross_sales")


def load_audit_of(warehouse: Warehouse) -> DataFrame:
    """Labelled counts of a loaded warehouse, values as text."""
    facts = warehouse.fact_sales()
    rejects = warehouse.fact_sales_bad_rows()
    products = warehouse.dim_product()
    fact_counts = facts.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(F.col("order_date_key") > F.lit(20221230), 1)).alias("facts_run_ii"))
    reject_counts = rejects.agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        *[F.count(F.when(F.col("error_description") == F.lit(reason), 1)).alias(
            f"rejected_{reason.replace(' ', '_')}")
          for reason in ("customer", "product", "order date", "ship date")])
    product_counts = products.agg(
        F.count(F.lit(1)).alias("dim_product_rows"),
        F.count(F.when(F.col("effective_end_date").isNull(), 1)).alias("dim_product_open"),
        F.count(F.when(F.col("effective_end_date").isNotNull(), 1)).alias("dim_product_closed"))
    customer_counts = warehouse.dim_customer().agg(F.count(F.lit(1)).alias("dim_customer_rows"))
    excluded = excluded_lines(warehouse).agg(F.count(F.lit(1)).alias("excluded_lines_run_ii"))
    watermark = warehouse.watermark().select(
        S.timestamp_text(F.col("last_successful_run")).alias("watermark"))
    frames = []
    for df in (fact_counts, reject_counts, customer_counts, product_counts, excluded):
        names = df.columns
        stacked = ", ".join(f"'{n}', cast(`{n}` as string)" for n in names)
        frames.append(df.selectExpr(f"stack({len(names)}, {stacked}) as (label, value)"))
    frames.append(watermark.select(F.lit("watermark").alias("label"),
                                   F.col("watermark").alias("value")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def load_audit(spark: SparkSession, src_dir: str) -> DataFrame:
    """Facts, rejects by reason, dimension versions, excluded lines and watermark."""
    return load_audit_of(two_run_warehouse(spark, src_dir))


def verified_two_runs(spark: SparkSession, src_dir: str) -> Warehouse:
    """Run I, verify, run II, verify; each verification is written after its run."""
    sources = _sources(spark, src_dir)
    warehouse = fresh_warehouse(spark, "verified")

    def verify(w: Warehouse, label: str) -> None:
        as_of_time = RUN_I_TIME if label == "I" else RUN_II_TIME
        result = R.reconcile(R.sales_report_source(sources, as_of_time), star_report_of(w))
        (result.withColumn("run", F.lit(label)).coalesce(1).write.mode("overwrite")
         .parquet(w.path("verification", f"run={label}")))

    return run_two_runs(spark, warehouse, sources, after_run=verify)


def two_run_verification(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reconciliation of source and star reports after each of the two runs."""
    warehouse = verified_two_runs(spark, src_dir)
    return (spark.read.parquet(warehouse.path("verification"))
            .select("run", "metric", F.col("value").cast("bigint")))

# ---------------------------------------------------------------- load runs


def warehouse_initial_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """An initial load into an empty warehouse; its fact table afterwards."""
    warehouse = fresh_warehouse(spark, "initial")
    L.load_run(spark, warehouse, _sources(spark, src_dir), initial_load=True,
               job_time=RUN_I_TIME, language=LANGUAGE)
    return warehouse.fact_sales()


def warehouse_incremental_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """The incremental run after the initial load; the fact table afterwards."""
    return two_run_warehouse(spark, src_dir).fact_sales()


def load_restart_after_failure(spark: SparkSession, src_dir: str,
                               stop_after: str = "facts") -> DataFrame:
    """Run II stopped after a step, then restarted with the same parameters."""
    sources = _sources(spark, src_dir)
    warehouse = fresh_warehouse(spark, "restart")
    L.load_run(spark, warehouse, sources, initial_load=True, job_time=RUN_I_TIME)
    try:
        L.load_run(spark, warehouse, sources, initial_load=False, job_time=RUN_II_TIME,
                   stop_after=stop_after)
    except L.LoadStopped:
        pass
    L.load_run(spark, warehouse, sources, initial_load=False, job_time=RUN_II_TIME)
    return warehouse.fact_sales()


SERIES_TIMES = (dt.datetime(2019, 12, 31), *[dt.datetime(y, 12, 31) for y in range(2020, 2026)],
                dt.datetime(2026, 12, 30, 12))


def load_run_series(spark: SparkSession, src_dir: str) -> DataFrame:
    """One initial run, then yearly incremental runs, each from the last watermark."""
    sources = _sources(spark, src_dir)
    warehouse = fresh_warehouse(spark, "series")
    for i, job_time in enumerate(SERIES_TIMES):
        L.load_run(spark, warehouse, sources, initial_load=(i == 0), job_time=job_time)
    return warehouse.fact_sales()


def watermark_read(spark: SparkSession, src_dir: str, initial_load: bool = False) -> DataFrame:
    """The watermark just before run II: run I's job time (1900 on an initial load)."""
    warehouse = two_run_warehouse(spark, src_dir).as_of(RUN_I_SEQ)
    value = L.read_watermark(warehouse, initial_load)
    return spark.createDataFrame([(value,)], WAREHOUSE_SCHEMAS["watermark"])


def watermark_advance(spark: SparkSession, src_dir: str) -> DataFrame:
    """The stored watermark after both runs: run II's job time."""
    return two_run_warehouse(spark, src_dir).watermark()


def run_log_entry(spark: SparkSession, src_dir: str) -> DataFrame:
    """The run log after both runs: one line per run."""
    return two_run_warehouse(spark, src_dir).run_log()


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _staged_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table: warehouse.staging(table) for table in STAGING_SCHEMAS}


def reset_warehouse(spark: SparkSession, src_dir: str) -> DataFrame:
    """Row counts of every table after resetting a loaded warehouse."""
    warehouse = run_two_runs(spark, fresh_warehouse(spark, "reset"), _sources(spark, src_dir))
    L.reset_warehouse(warehouse)
    return _row_counts({
        **_staged_tables(warehouse), "fact_sales": warehouse.fact_sales(),
        "dim_customer": warehouse.dim_customer(), "dim_product": warehouse.dim_product(),
        "dim_date": warehouse.calendar(), "watermark": warehouse.watermark(),
        "fact_sales_bad_rows": warehouse.fact_sales_bad_rows()})


# ------------------------------------------------------------------- staging


def _staged(spark: SparkSession, src_dir: str, table: str,
            since: dt.datetime = RUN_I_TIME, until: dt.datetime = RUN_II_TIME) -> DataFrame:
    """Replace one staging table with its extract and read it back."""
    warehouse = fresh_warehouse(spark, "staging")
    extract = X.staging_extracts(_sources(spark, src_dir), since, until)[table]
    warehouse.write_staging(table, X.fail_on_violation(extract, table))
    return warehouse.staging(table)


def stage_all_sources(spark: SparkSession, src_dir: str) -> DataFrame:
    """Row counts of the ten staging tables after the staging step of run II."""
    warehouse = fresh_warehouse(spark, "staging")
    L.stage_sources(warehouse, _sources(spark, src_dir), RUN_I_TIME, RUN_II_TIME)
    return _row_counts(_staged_tables(warehouse))


def stage_order_header(spark: SparkSession, src_dir: str) -> DataFrame:
    """Order headers modified in run II's window."""
    return _staged(spark, src_dir, "stg_order_header")


def stage_order_detail(spark: SparkSession, src_dir: str) -> DataFrame:
    """Order lines modified in run II's window."""
    return _staged(spark, src_dir, "stg_order_detail")


def stage_shop_customer(spark: SparkSession, src_dir: str) -> DataFrame:
    """Customers modified in run II's window."""
    return _staged(spark, src_dir, "stg_shop_customer")


def stage_product(spark: SparkSession, src_dir: str) -> DataFrame:
    """Products modified in run II's window."""
    return _staged(spark, src_dir, "stg_product")


def stage_address(spark: SparkSession, src_dir: str) -> DataFrame:
    """All addresses under the staging column names."""
    return _staged(spark, src_dir, "stg_address")


def stage_customer_address(spark: SparkSession, src_dir: str) -> DataFrame:
    """The whole customer-to-address bridge."""
    return _staged(spark, src_dir, "stg_customer_address")


def stage_product_category(spark: SparkSession, src_dir: str) -> DataFrame:
    """The whole category tree."""
    return _staged(spark, src_dir, "stg_product_category")


def stage_product_model(spark: SparkSession, src_dir: str) -> DataFrame:
    """All product models."""
    return _staged(spark, src_dir, "stg_product_model")


def stage_product_description(spark: SparkSession, src_dir: str) -> DataFrame:
    """All product descriptions."""
    return _staged(spark, src_dir, "stg_product_description")


def stage_model_description(spark: SparkSession, src_dir: str) -> DataFrame:
    """The whole model-to-description bridge, every culture."""
    return _staged(spark, src_dir, "stg_model_description")
