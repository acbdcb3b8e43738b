"""Continuous dimension merges from streams of customer and product rows.

Customers: each micro-batch reduces its rows to the latest per customer, shapes them
with the static reference tables, merges them into the newest snapshot of
the dimension and writes the next snapshot under the batch id.  Snapshots
carry the source modification time of each member, so a row that arrives
late with an older time never overwrites newer values.

Products: each micro-batch stores the shaped states that it brings.  The versions follow
from all stored states in order of their modification times, so they do not depend on how
the rows were dealt over batches or in which order they came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators import dimensions as D
from starwright.operators.relational import global_row_number, latest_versions
from starwright.sources.extracts import as_of
from starwright.sources.schemas import DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA
from starwright.streaming.common import read_batches, read_version, run_until_drained, write_version

SOURCE_TIME = "source_modified_date"

CUSTOMER_SNAPSHOT = T.StructType([*DIM_CUSTOMER_SCHEMA.fields,
                                  T.StructField(SOURCE_TIME, T.TimestampNTZType())])
PRODUCT_STATE = T.StructType([
    *(f for f in DIM_PRODUCT_SCHEMA.fields if f.name in ("product_alt_key", *D.PRODUCT_ATTRIBUTES)),
    T.StructField(SOURCE_TIME, T.TimestampNTZType())])


def _max_key(df: DataFrame, key: str) -> int:
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def merge_customers(previous: DataFrame, rows: DataFrame, bridge: DataFrame,
                    addresses: DataFrame) -> DataFrame:
    """Next customer snapshot from one batch of customer rows.

    A member is overwritten (all nine attributes) only by a strictly newer
    row; new customers get keys after the largest one, by customer id.
    """
    latest = latest_versions(rows, ["customer_id"])
    shaped = D.customer_source(latest, bridge, addresses).join(
        latest.select("customer_id", F.col("modified_date").alias("_mod")), "customer_id")
    incoming = shaped.withColumnRenamed("customer_id", "customer_alt_key")
    newer = incoming.join(previous.select("customer_alt_key", SOURCE_TIME), "customer_alt_key",
                          "left").where(F.col(SOURCE_TIME).isNull()
                                        | (F.col("_mod") > F.col(SOURCE_TIME)))
    hit = newer.select("customer_alt_key", *[F.col(a).alias(f"_new_{a}")
                                             for a in D.CUSTOMER_ATTRIBUTES],
                       F.col("_mod").alias("_new_mod"), F.lit(True).alias("_hit"))
    kept = previous.join(hit, "customer_alt_key", "left").select(
        "customer_key", "customer_alt_key",
        *[F.when(F.col("_hit"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
          for a in D.CUSTOMER_ATTRIBUTES],
        F.when(F.col("_hit"), F.col("_new_mod")).otherwise(F.col(SOURCE_TIME)).alias(SOURCE_TIME))
    fresh = incoming.join(previous.select("customer_alt_key"), "customer_alt_key", "left_anti")
    fresh = global_row_number(fresh.withColumnRenamed("_mod", SOURCE_TIME), ["customer_alt_key"],
                              "customer_key", offset=_max_key(previous, "customer_key"))
    out = kept.unionByName(fresh.select(*kept.columns))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMER_SNAPSHOT.fields])


def stream_customer_upsert(spark: SparkSession, rows: DataFrame, bridge: DataFrame,
                           addresses: DataFrame, store: str, checkpoint: str,
                           until: dt.datetime) -> None:
    """Merge a customer row stream (modified up to ``until``) into snapshots."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(spark, store, CUSTOMER_SNAPSHOT, before=batch_id)
        if previous is None:
            previous = spark.createDataFrame([], CUSTOMER_SNAPSHOT)
        write_version(merge_customers(previous, as_of(batch, until), bridge, addresses),
                      store, batch_id)

    run_until_drained(rows.writeStream.foreachBatch(per_batch), checkpoint)


def published_customers(spark: SparkSession, store: str) -> DataFrame:
    snapshot = read_version(spark, store, CUSTOMER_SNAPSHOT)
    if snapshot is None:
        snapshot = spark.createDataFrame([], CUSTOMER_SNAPSHOT)
    return snapshot.select(*DIM_CUSTOMER_SCHEMA.fieldNames())


def product_states(rows: DataFrame, models: DataFrame, categories: DataFrame, model_descriptions: DataFrame,
                   descriptions: DataFrame, language: str) -> DataFrame:
    """Product rows in the columns of the dimension, with the time when each state was saved."""
    # The shaping looks up each row by itself and passes the id on, here together with the time.
    saved = rows.withColumn("product_id", F.struct("product_id", "modified_date"))
    shaped = D.product_source(saved, models, categories, model_descriptions, descriptions, language)
    states = shaped.withColumn("product_alt_key", F.col("product_id.product_id")).withColumn(
        SOURCE_TIME, F.col("product_id.modified_date"))
    return states.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_STATE.fields])


def versions_of_states(states: DataFrame) -> DataFrame:
    """The product dimension that a set of saved states amounts to, in whatever order they arrived.

    A state opens a version when a tracked column differs from the state before.  One that only
    moves the end of sale writes it on all versions so far.  A version starts when its first
    state was saved and ends where the next one starts, so a late state splits the version into
    whose time it falls.  Keys are hashes of the product and the start, which need no counter.
    """
    def known(column: str, default) -> Column:
        return F.coalesce(F.col(column), F.lit(default).cast(PRODUCT_STATE[column].dataType))

    tracked = F.struct(*(known(c, "" if isinstance(PRODUCT_STATE[c].dataType, T.StringType) else 0).alias(c)
                         for c in D.PRODUCT_TRACKED))
    end = known("sell_end_date", D.NULL_DATE_DEFAULT)
    product = Window.partitionBy("product_alt_key")
    in_time = product.orderBy(SOURCE_TIME)
    events = (states.dropDuplicates(["product_alt_key", SOURCE_TIME])
              .withColumn("opens", F.coalesce(F.lag(tracked).over(in_time) != tracked, F.lit(True)))
              .withColumn("moves_end", ~F.col("opens") & (F.lag(end).over(in_time) != end))
              .withColumn("moved", F.max(F.when(F.col("moves_end"), F.struct(SOURCE_TIME, "sell_end_date"))).over(product)))
    versions = (events.where("opens")
                .withColumn("sell_end_date", F.when(F.col(f"moved.{SOURCE_TIME}") > F.col(SOURCE_TIME),
                                                    F.col("moved.sell_end_date")).otherwise(F.col("sell_end_date")))
                .withColumn("effective_start_date", F.col(SOURCE_TIME))
                .withColumn("effective_end_date", F.lead(SOURCE_TIME).over(in_time))
                .withColumn("product_key", F.shiftrightunsigned(F.xxhash64("product_alt_key", SOURCE_TIME), 1)))
    return versions.select(*[F.col(f.name).cast(f.dataType) for f in DIM_PRODUCT_SCHEMA.fields])


def stream_product_scd2(spark: SparkSession, rows: DataFrame, models: DataFrame,
                        categories: DataFrame, model_descriptions: DataFrame,
                        descriptions: DataFrame, store: str, checkpoint: str,
                        language: str = "en") -> None:
    """Collect the saved states of products from a row stream; a batch writes only its own rows."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(product_states(batch, models, categories, model_descriptions, descriptions, language),
                      store, batch_id)

    run_until_drained(rows.writeStream.foreachBatch(per_batch), checkpoint)


def published_products(spark: SparkSession, store: str) -> DataFrame:
    """The versioned product dimension as of the batches written so far."""
    return versions_of_states(read_batches(spark, store, PRODUCT_STATE))
