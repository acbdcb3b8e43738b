"""Line-grain sales facts: resolve, split into facts and rejects, validate.

A staged line becomes a fact when its customer, its product's open version
and both calendar days resolve.  Otherwise it is quarantined once, with the
first failed lookup as its reason.  Header amounts repeat on every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.relational import (gathered, latest_versions, load_window, lookup,
                                             lookup_date_key, not_broadcast, packed, unpacked)
from starwright.sources.schemas import FACT_REJECTS_SCHEMA, FACT_SALES_SCHEMA

REASON_CUSTOMER = "customer"
REASON_PRODUCT = "product"
REASON_ORDER_DATE = "order date"
REASON_SHIP_DATE = "ship date"

FACT_KEY = ("sales_order_id", "sales_order_detail_id")


#: Line ids that differ only in their last bits are compared in one partition.
BLOCK_BITS = 10


def latest_lines_by_order(lines: DataFrame, rows: int | None = None) -> DataFrame:
    """The latest version of each line, with the lines of an order in one partition.

    ``rows`` is the number of ``lines``, if known.  Whole lines are shuffled once, by their order, where the
    join with the headers needs them.  The versions of a line are compared there too.  Only a line
    that moved to another order has versions elsewhere: the orders that it left are found from the
    ids and times alone, and a row without values tells each of them that the line is gone.  Lines
    with near ids go to the same place for that, as ids and times in a row take little space.
    """
    order, line = FACT_KEY
    rows = lines.count() if rows is None else rows
    ids = lines.select(*FACT_KEY, "modified_date", F.shiftright(line, BLOCK_BITS).alias("_block"))
    newest = F.max_by(order, "modified_date").over(Window.partitionBy("_block", line))
    gone = (gathered(ids, "_block", rows).withColumn("_newest", newest)
            .where(~F.col(order).eqNullSafe(F.col("_newest"))).select(*FACT_KEY, F.lit(True).alias("_gone")))
    narrow = packed(lines)
    others = [c for c in narrow.columns if c not in FACT_KEY]
    states = narrow.withColumn("_gone", F.lit(False)).unionByName(gone, allowMissingColumns=True)
    latest = (gathered(states, order, rows).groupBy(*FACT_KEY)
              .agg(F.max_by(F.struct(*others), "modified_date").alias("_latest"), F.bool_or("_gone").alias("_gone"))
              .where(~F.col("_gone"))
              .select(*(c if c in FACT_KEY else F.col(f"_latest.{c}").alias(c) for c in narrow.columns)))
    return unpacked(latest)


def latest_headers(headers: DataFrame, rows: int) -> DataFrame:
    """The latest version of each order header, in the partition of the order's lines.

    ``rows`` is the number of lines, as for :func:`latest_lines_by_order`.
    """
    order = FACT_KEY[0]
    return unpacked(latest_versions(gathered(packed(headers), order, rows), [order]))


def facts_with_customer(facts: DataFrame, stored: DataFrame, dim_customer: DataFrame, value: str) -> DataFrame:
    """``facts`` with one column of their customer, and all facts of an order in one partition.

    The customers are looked up for each order of ``stored``, the facts as they were read, by two
    ids, so a fact is shuffled only once.  ``dim_customer`` has one row for each customer.
    The orders are gathered like the facts: otherwise Spark would deal the facts over as few
    partitions as it has for the orders, however many there are.
    """
    order, key = FACT_KEY[0], "customer_key"
    rows = stored.count()
    customers = not_broadcast(dim_customer.select(key, F.col(value).alias("value")))
    buyers = (gathered(stored.select(order, key).distinct().join(customers, key), order, rows)
              .groupBy(order).agg(F.collect_list(F.struct(key, "value")).alias("_buyers")))
    buyer = F.get(F.filter("_buyers", lambda b: b[key] == F.col(key)), F.lit(0))
    return unpacked(gathered(packed(facts), order, rows).join(buyers, order, "left")
                    .withColumn(value, buyer["value"]).drop("_buyers"))


def windowed_lines(headers: DataFrame, lines: DataFrame, since: dt.datetime,
                   until: dt.datetime, dim_customer: DataFrame | None = None,
                   keep_unmatched: bool = False) -> DataFrame:
    """Latest staged lines joined to their latest staged header, order date in window.

    The window is half open: ``since < order_date <= until``.  With ``dim_customer``, which
    has one row per customer, each order's ``customer_key`` is looked up before its lines
    join, so that a large dimension is matched with the orders and not with every line.
    ``keep_unmatched`` also keeps the lines that have no header in the window, with a NULL
    ``order_date``, and the time when each line was modified.
    """
    rows = lines.count()
    h = latest_headers(headers.select(
        "sales_order_id", "customer_id", "order_date", "ship_date", "batch_year",
        "batch_month", "sub_total", "tax_amt", "freight", "total_due", "modified_date"),
        rows).drop("modified_date")
    h = load_window(h, "order_date", since, until)
    if dim_customer is not None:
        # Only two ids of an order travel to its customer and back.
        h = h.join(_with_customer_key(h.select("sales_order_id", "customer_id"), dim_customer).drop("customer_id"),
                   "sales_order_id")
    line = latest_lines_by_order(lines.select(
        "sales_order_detail_id", F.col("order_id").alias("sales_order_id"), "product_id",
        "order_qty", "unit_price", "unit_price_discount", "line_total", "modified_date"), rows)
    if keep_unmatched:
        return line.join(h, "sales_order_id", "left")
    return line.drop("modified_date").join(h, "sales_order_id")


def _with_customer_key(df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return lookup(df, not_broadcast(dim_customer), "customer_id", "customer_alt_key", "customer_key",
                  "customer_key", unique=True)


def resolve_lines(lines: DataFrame, dim_customer: DataFrame, open_products: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Attach the four keys to windowed lines and name the first failed lookup.

    A NULL ship date is read as the order date.  ``reason`` is NULL for a
    line that becomes a fact.  ``dim_customer`` and ``open_products`` have one
    row per customer and product, so a best seller's lines can be split.  Lines that
    have their ``customer_key`` from :func:`windowed_lines` keep it.  The two keys of each open
    product are broadcast: a catalogue is small beside its sales, which stay where they are.
    """
    out = lines.withColumn("ship_date_clean", F.coalesce("ship_date", "order_date"))
    if "customer_key" not in lines.columns:
        out = _with_customer_key(out, dim_customer)
    out = lookup(out, F.broadcast(open_products), "product_id", "product_alt_key", "product_key",
                 "product_key", unique=True)
    out = lookup_date_key(out, "order_date", calendar, "order_date_key")
    out = lookup_date_key(out, "ship_date_clean", calendar, "ship_date_key")
    reason = (F.when(F.col("customer_key").isNull(), F.lit(REASON_CUSTOMER))
              .when(F.col("product_key").isNull(), F.lit(REASON_PRODUCT))
              .when(F.col("order_date_key").isNull(), F.lit(REASON_ORDER_DATE))
              .when(F.col("ship_date_key").isNull(), F.lit(REASON_SHIP_DATE)))
    return out.withColumn("reason", reason)


def fact_rows(resolved: DataFrame, *others: str) -> DataFrame:
    """Resolved lines that pass every lookup, in the fact table's columns, followed by ``others``."""
    facts = resolved.where(F.col("reason").isNull()).select(
        "sales_order_id", "sales_order_detail_id", "batch_month", "batch_year",
        "order_date_key", "ship_date_key", "sub_total", "freight",
        F.col("tax_amt").alias("tax"), F.col("total_due").alias("total_amount"),
        "customer_key", "product_key", "unit_price",
        F.col("order_qty").alias("quantity"),
        F.col("unit_price_discount").alias("discount"), "line_total", *others)
    return facts.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in FACT_SALES_SCHEMA.fields], *others)


def reject_rows(resolved: DataFrame, written_at: dt.datetime) -> DataFrame:
    """Resolved lines that failed a lookup, with the original header ship date."""
    rejects = resolved.where(F.col("reason").isNotNull()).select(
        "sales_order_id", "sales_order_detail_id", "customer_id", "product_id",
        "order_date", "ship_date", F.col("reason").alias("error_description"),
        F.lit(written_at).cast("timestamp_ntz").alias("error_timestamp"))
    return rejects.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in FACT_REJECTS_SCHEMA.fields])


def fact_key_violations(resolved: DataFrame, loaded_facts: DataFrame, rows: int) -> dict[str, int]:
    """Counts that must all be zero before facts are appended.

    * NULL fact keys and keys repeated within the run,
    * keys already present among loaded facts,
    * fractional quantities, which an integer column cannot hold.

    Loaded facts are pruned to the run's range of order ids before the
    semi-join, so Parquet row-group statistics skip most of the table.  They go
    to where the resolved lines of their order are; ``rows`` is what these were gathered by.
    """
    facts = resolved.where(F.col("reason").isNull())
    per_key = facts.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("order_qty") != F.floor("order_qty"), 1)).alias("_frac"))
    stats = per_key.agg(
        F.count(F.when(F.col("sales_order_id").isNull()
                       | F.col("sales_order_detail_id").isNull(), 1)).alias("null_keys"),
        F.coalesce(F.sum("_frac"), F.lit(0)).alias("fractional"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated"),
        F.min("sales_order_id").alias("lo"), F.max("sales_order_id").alias("hi"),
    ).first()
    clashes = 0
    if stats["lo"] is not None:
        order, line = FACT_KEY
        existing = gathered(loaded_facts.where(F.col(order).between(stats["lo"], stats["hi"]))
                            .select(F.col(order).alias("_order"), F.col(line).alias("_line")), "_order", rows)
        # With the order as the only join key, Spark leaves the resolved lines where they are.
        same = (F.col(order) == F.col("_order")) & F.col(line).between(F.col("_line"), F.col("_line"))
        clashes = facts.select(*FACT_KEY).join(existing, same, "left_semi").limit(1).count()
    return {"null_keys": int(stats["null_keys"]), "fractional": int(stats["fractional"]),
            "repeated_keys": int(stats["repeated"]), "loaded_keys": int(clashes)}
