"""Data-quality checks that stand in for database constraints.

Parquet enforces no keys, lengths or references, so each rule is a query
whose result lists the violations; an empty result means the rule holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.relational import latest_versions, not_broadcast
from starwright.sources.schemas import TEXT_LIMITS


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys that are NULL or carried by several rows, with row and distinct-row counts.

    Rows are first counted per key (combined map side, so a key carried by a
    large share of the table never sends its rows to one task).  Only rows of
    the keys that break the rule are then grouped as whole rows to count
    distinct versions, so the wide shuffle is limited to the violations.
    ``distinct_rows`` of 1 means exact repeats only.
    """
    per_key = (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
               .where(F.col(key).isNull() | (F.col("row_count") > 1)))
    flagged = per_key.select(F.col(key).alias("_sw_key"))
    suspects = df.join(flagged, F.col(key).eqNullSafe(F.col("_sw_key")), "left_semi")
    per_row = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    versions = per_row.groupBy(F.col(key).alias("_sw_key")).agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    out = per_key.join(versions, F.col(key).eqNullSafe(F.col("_sw_key")), "inner")
    return out.select(
        F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
        F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """:func:`key_violations` of several tables, keyed ``table -> (frame, key)``."""
    return _union_all([key_violations(df, name, key) for name, (df, key) in tables.items()])


def missing_references(child: DataFrame, child_col: str, parent: DataFrame,
                       parent_col: str, reference: str) -> DataFrame:
    """Non-NULL child values that match no parent row, with the rows carrying them.

    Child values are counted before the anti-join, so a hot value is
    combined map side and the join sees one row per distinct value.
    """
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("missing_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_col).alias("missing_value")).distinct()
    return values.join(parents, "missing_value", "left_anti").select(
        F.lit(reference).alias("reference"), F.col("missing_value").cast("bigint"),
        F.col("row_count").cast("bigint"))


def check_foreign_keys(references: Sequence[tuple[str, DataFrame, str, DataFrame, str]]
                       ) -> DataFrame:
    """:func:`missing_references` for ``(name, child, column, parent, column)`` rules."""
    return _union_all([missing_references(c, cc, p, pc, name)
                       for name, c, cc, p, pc in references])


def star_key_checks(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """``constraint_name``, ``rows_checked`` and ``violations`` of the eight keys of a star.

    All rows of a repeated or partly NULL primary key violate it.  A fact violates a foreign
    key whose value has no dimension row; a NULL date key is allowed.
    """
    primary = {"dim_customer": (dim_customer, ["customer_key"]),
               "dim_product": (dim_product, ["product_key"]), "dim_date": (calendar, ["date_key"]),
               "fact_sales": (facts, ["sales_order_id", "sales_order_detail_id"])}
    foreign = {"customer_key": dim_customer.select("customer_key"),
               "product_key": dim_product.select("product_key"),
               "order_date_key": calendar.select(F.col("date_key").alias("order_date_key")),
               "ship_date_key": calendar.select(F.col("date_key").alias("ship_date_key"))}

    def totals(counts: DataFrame, name: str, broken: Column) -> DataFrame:
        return counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
            F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias("violations")
        ).select(F.lit(name).alias("constraint_name"), "rows_checked", "violations")

    checks = []
    for table, (df, key) in primary.items():
        has_null = reduce(Column.__or__, [F.col(k).isNull() for k in key])
        checks.append(totals(df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), f"pk {table}",
                             has_null | (F.col("n") > 1)))
    for key, parent in foreign.items():
        found = (facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                 .join(parent.distinct().withColumn("found", F.lit(True)), key, "left"))
        broken = F.col("found").isNull()
        if key.endswith("date_key"):
            broken &= F.col(key).isNotNull()
        checks.append(totals(found, f"fk {key}", broken))
    return _union_all(checks)


def star_key_problems(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      calendar: DataFrame) -> dict[str, int]:
    """Broken keys of a star by name, with their number; empty when all is well.

    Dimension keys must be present and unique, and each fact key must have its dimension row.
    """
    dimensions = {"customer_key": dim_customer, "product_key": dim_product}
    checks = []
    for key, dim in dimensions.items():
        counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        checks.append(counts.where(F.col(key).isNull() | (F.col("n") > 1))
                      .select(F.lit(f"repeated or NULL {key}").alias("problem")))
    parents = [(key, not_broadcast(dim.select(key))) for key, dim in dimensions.items()] + [
        (key, calendar.select(F.col("date_key").alias(key))) for key in ("order_date_key", "ship_date_key")]
    for key, parent in parents:
        checks.append(facts.groupBy(key).count().join(parent, key, "left_anti")
                      .select(F.lit(f"fact {key} without its row").alias("problem")))
    return {r["problem"]: r["n"] for r in _union_all(checks).groupBy("problem")
            .agg(F.count(F.lit(1)).alias("n")).collect()}


def text_limit_violations(df: DataFrame, table: str,
                          limits: dict[str, int] | None = None) -> DataFrame:
    """Texts longer than their limit (characters), one row per distinct breach."""
    limits = TEXT_LIMITS[table] if limits is None else limits
    key = df.columns[0]
    frames = []
    for col, n in limits.items():
        frames.append(df.where(F.char_length(col) > n).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(key).cast("bigint").alias("key_value"), F.col(col).alias("value"),
            F.lit("too long").alias("reason")))
    return _union_all(frames).distinct()


def fractional_violations(df: DataFrame, table: str, col: str) -> DataFrame:
    """Values of a decimal column with a non-zero fractional part."""
    key = df.columns[0]
    return df.where(F.col(col) != F.floor(col)).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col(col).cast("string").alias("value"),
        F.lit("fractional").alias("reason")).distinct()


def order_total_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose sub-total disagrees with their lines or whose total due is
    not sub-total + tax + freight; latest versions of both sides."""
    h = latest_versions(headers, ["sales_order_id"])
    line = latest_versions(lines, ["sales_order_detail_id"])
    sums = (line.groupBy(F.col("order_id").alias("sales_order_id"))
            .agg(F.sum("line_total").alias("lines_sub_total")))
    out = h.join(sums, "sales_order_id", "left").select(
        "sales_order_id", "sub_total",
        F.col("lines_sub_total").cast("decimal(19,4)").alias("lines_sub_total"),
        "total_due",
        (F.col("sub_total") + F.col("tax_amt") + F.col("freight")).cast("decimal(19,4)")
        .alias("expected_total_due"))
    return out.where(F.col("lines_sub_total").isNull()
                     | (F.col("lines_sub_total") != F.col("sub_total"))
                     | (F.col("total_due") != F.col("expected_total_due")))
