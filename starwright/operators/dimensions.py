"""Slowly changing dimensions on immutable Parquet snapshots.

Parquet has no row-level update, so every merge is a join that produces the
complete next snapshot of the dimension; the caller writes it to a new
location.  Surrogate keys of existing members are carried over unchanged and
new members are numbered after the current largest key, by natural key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.scalar import trimmed_name
from starwright.operators.relational import differs_null_as_default, global_row_number, not_broadcast
from starwright.sources.schemas import DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA

NULL_DATE_DEFAULT = dt.datetime(1900, 1, 1)

CUSTOMER_ATTRIBUTES = ("title", "name", "company_name", "email", "phone",
                       "office_address", "city", "state", "country")

PRODUCT_ATTRIBUTES = ("product_number", "product_name", "product_model", "category",
                      "sub_category", "description", "sell_start_date", "sell_end_date",
                      "size", "color", "weight", "cost", "price")

# Columns whose change opens a new product version.
PRODUCT_TRACKED = ("product_name", "price", "cost", "category", "sub_category",
                   "color", "size")

CHANGE_NEW = "New"
CHANGE_CHANGED = "Changed"
CHANGE_SELL_END = "SellEndDateChanged"
CHANGE_NONE = "Unchanged"


def equals_ignoring_case_and_trailing_blanks(text: Column, value: str) -> Column:
    """Text comparison that ignores letter case and trailing blanks."""
    return F.lower(F.rtrim(text)) == F.lit(value.rstrip().lower())


def customer_source(customers: DataFrame, bridge: DataFrame, addresses: DataFrame,
                    office_type: str = "Main Office") -> DataFrame:
    """Shape a customer batch for the dimension.

    ``customers`` holds one row per customer (staging columns), ``bridge``
    the staged customer/address links and ``addresses`` the staged
    addresses.  The display name is the trimmed first and last name joined
    by a blank.  The office is the lowest address id among the customer's
    links typed as a main office; its address columns stay NULL when there
    is none or the address row is missing.
    """
    offices = (bridge.where(equals_ignoring_case_and_trailing_blanks(
        F.col("address_type"), office_type))
        .groupBy("customer_id").agg(F.min("address_id").alias("office_id")))
    addr = addresses.select(F.col("address_id").alias("office_id"),
                            F.col("address").alias("office_address"), "city", "state",
                            "country")
    return (customers.join(not_broadcast(offices), "customer_id", "left")
            .join(not_broadcast(addr), "office_id", "left")
            .select("customer_id", "title",
                    trimmed_name("first_name", "last_name").alias("name"),
                    "company_name", F.col("email_address").alias("email"), "phone",
                    "office_address", "city", "state", "country"))


def product_source(products: DataFrame, models: DataFrame, categories: DataFrame,
                   model_descriptions: DataFrame, descriptions: DataFrame,
                   language: str = "en") -> DataFrame:
    """Flatten a product batch with model, two-level category and description.

    The product's own category row gives ``sub_category`` and that row's
    parent gives ``category`` (exactly two levels).  The description is the
    lowest description id among the model's links in ``language``, compared
    ignoring case and trailing blanks, with no fallback language.
    """
    own = categories.select(F.col("product_category_id"),
                            F.col("parent_product_category_id").alias("_parent_id"),
                            F.col("name").alias("sub_category"))
    parent = categories.select(F.col("product_category_id").alias("_parent_id"),
                               F.col("name").alias("category"))
    model = models.select("product_model_id", F.col("name").alias("product_model"))
    chosen = (model_descriptions
              .where(equals_ignoring_case_and_trailing_blanks(F.col("culture"), language))
              .groupBy("product_model_id")
              .agg(F.min("product_description_id").alias("product_description_id")))
    text = chosen.join(descriptions, "product_description_id", "left").select(
        "product_model_id", "description")
    return (products
            .join(own, "product_category_id", "left")
            .join(parent, "_parent_id", "left")
            .join(model, "product_model_id", "left")
            .join(text, "product_model_id", "left")
            .select("product_id", F.col("name").alias("product_name"), "product_number",
                    "color", "size", "weight", F.col("standard_cost").alias("cost"),
                    F.col("list_price").alias("price"), "sell_start_date",
                    "sell_end_date", "product_model", "category", "sub_category",
                    "description"))


def _max_key(dim: DataFrame, key: str) -> int:
    value = dim.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def _with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scd1_upsert(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Next customer snapshot: overwrite matched members, append new ones.

    ``batch`` has one row per customer in the customer_source shape.  A
    member found in the batch takes all nine attributes from it, NULLs
    included, and keeps its key; members absent from the batch are copied;
    batch customers not yet in the dimension get keys after the largest one,
    in ascending customer id order.  Nothing is deleted.
    """
    incoming = batch.select(F.col("customer_id").alias("customer_alt_key"),
                            *CUSTOMER_ATTRIBUTES)
    hit = incoming.select("customer_alt_key", *[F.col(a).alias(f"_new_{a}")
                                                for a in CUSTOMER_ATTRIBUTES],
                          F.lit(True).alias("_hit"))
    existing = dim.join(not_broadcast(hit), "customer_alt_key", "left").select(
        "customer_key", "customer_alt_key",
        *[F.when(F.col("_hit"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
          for a in CUSTOMER_ATTRIBUTES])
    fresh = incoming.join(not_broadcast(dim.select("customer_alt_key")), "customer_alt_key", "left_anti")
    fresh = global_row_number(fresh, ["customer_alt_key"], "customer_key",
                              offset=_max_key(dim, "customer_key"))
    return _with_schema(existing.unionByName(fresh), DIM_CUSTOMER_SCHEMA)


def scd2_classify(open_versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Label each batch product New, Changed, SellEndDateChanged or Unchanged.

    The batch has one row per product in the product_source shape; the
    reference is the open version of each product.  Tracked text compares
    with NULL read as '' and tracked numbers with NULL read as 0; the end of
    sale compares with NULL read as 1900-01-01.  The first matching label wins.
    """
    old = open_versions.select(
        F.col("product_alt_key").alias("product_id"), F.lit(True).alias("_has_open"),
        *[F.col(c).alias(f"_old_{c}") for c in (*PRODUCT_TRACKED, "sell_end_date")])
    joined = batch.join(old, "product_id", "left")
    changed = None
    for c in PRODUCT_TRACKED:
        dtype = batch.schema[c].dataType
        default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(Decimal(0))
        diff = differs_null_as_default(F.col(c), F.col(f"_old_{c}"), default)
        changed = diff if changed is None else (changed | diff)
    sell_end = differs_null_as_default(F.col("sell_end_date"), F.col("_old_sell_end_date"),
                                       F.lit(NULL_DATE_DEFAULT).cast("timestamp_ntz"))
    change = (F.when(F.col("_has_open").isNull(), F.lit(CHANGE_NEW))
              .when(changed, F.lit(CHANGE_CHANGED))
              .when(sell_end, F.lit(CHANGE_SELL_END))
              .otherwise(F.lit(CHANGE_NONE)))
    return joined.select(*batch.columns, change.alias("change_type"))


def scd2_apply(dim: DataFrame, classified: DataFrame, job_time: dt.datetime) -> DataFrame:
    """Next product snapshot from one classification of the current snapshot.

    Changed: the open version ends at the job time and a new version starts
    then.  SellEndDateChanged: the new end of sale is written on every
    version, and no version is added.  New: a first version starting at the
    job time.  New versions are keyed after the largest key by product id.
    """
    effects = classified.where(F.col("change_type").isin(CHANGE_CHANGED, CHANGE_SELL_END)).select(
        F.col("product_id").alias("product_alt_key"), F.col("change_type").alias("_change"),
        F.col("sell_end_date").alias("_new_sell_end"))
    stamp = F.lit(job_time).cast("timestamp_ntz")
    kept = dim.join(effects, "product_alt_key", "left").select(
        *[c for c in DIM_PRODUCT_SCHEMA.fieldNames()
          if c not in ("sell_end_date", "effective_end_date")],
        F.when(F.col("_change") == CHANGE_SELL_END, F.col("_new_sell_end"))
         .otherwise(F.col("sell_end_date")).alias("sell_end_date"),
        F.when((F.col("_change") == CHANGE_CHANGED) & F.col("effective_end_date").isNull(),
               stamp).otherwise(F.col("effective_end_date")).alias("effective_end_date"))
    inserted = classified.where(F.col("change_type").isin(CHANGE_NEW, CHANGE_CHANGED)).select(
        F.col("product_id").alias("product_alt_key"), *PRODUCT_ATTRIBUTES,
        stamp.alias("effective_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("effective_end_date"))
    inserted = global_row_number(inserted, ["product_alt_key"], "product_key",
                                 offset=_max_key(dim, "product_key"))
    return _with_schema(kept.unionByName(inserted), DIM_PRODUCT_SCHEMA)


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of each product (NULL effective end)."""
    return dim.where(F.col("effective_end_date").isNull())


def length_guard(df: DataFrame, limits: dict[str, int], table: str) -> DataFrame:
    """Fail the writing job when a text column is longer than its limit."""
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in limits:
            c = F.when(F.char_length(c) > limits[name], F.raise_error(F.lit(
                f"{table}.{name} is longer than {limits[name]} characters"))
            ).otherwise(c).cast(df.schema[name].dataType)
        cols.append(c.alias(name))
    return df.select(*cols)


def scd2_violations(dim: DataFrame) -> DataFrame:
    """Invariant breaks of a versioned dimension, one row per (member, violation)."""
    opens = dim.groupBy("product_alt_key").agg(
        F.count(F.when(F.col("effective_end_date").isNull(), 1)).alias("_open"))
    several = opens.where(F.col("_open") > 1).select(
        "product_alt_key", F.lit("several open versions").alias("violation"))
    none_open = opens.where(F.col("_open") == 0).select(
        "product_alt_key", F.lit("no open version").alias("violation"))
    backwards = dim.where(F.col("effective_end_date") < F.col("effective_start_date")).select(
        "product_alt_key", F.lit("end before start").alias("violation"))
    by_start = Window.partitionBy("product_alt_key").orderBy("effective_start_date",
                                                            "product_key")
    nxt = dim.withColumn("_next_start", F.lead("effective_start_date").over(by_start))
    gaps = nxt.where(F.col("effective_end_date").isNotNull()
                     & F.col("_next_start").isNotNull()
                     & (F.col("effective_end_date") != F.col("_next_start"))).select(
        "product_alt_key", F.lit("gap or overlap").alias("violation"))
    dup_keys = dim.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dups = dim.join(dup_keys, "product_key", "left_semi").select(
        "product_alt_key", F.lit("duplicate key").alias("violation"))
    return (several.unionByName(none_open).unionByName(backwards).unionByName(gaps)
            .unionByName(dups).distinct())
