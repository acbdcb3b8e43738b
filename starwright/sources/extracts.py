"""Full and incremental extracts that feed the staging tables.

Four sources are extracted incrementally by ``modified_date`` (strictly after
the watermark, up to and including the job time); the other six are copied
whole on every run.  Staging is keyless: repeats and versions are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.sources.schemas import STAGING_SCHEMAS, TEXT_LIMITS
from starwright.sources.tables import SourceTables


def modified_in_window(modified: Column, since: dt.datetime, until: dt.datetime) -> Column:
    """``since < modified <= until``: strict at the watermark, inclusive at the job time."""
    return (modified > F.lit(since)) & (modified <= F.lit(until))


def extract_incremental(df: DataFrame, since: dt.datetime, until: dt.datetime,
                        modified_col: str = "modified_date") -> DataFrame:
    """Rows modified inside the extract window; pushed down to the Parquet scan."""
    return df.where(modified_in_window(F.col(modified_col), since, until))


def as_of(df: DataFrame, until: dt.datetime, modified_col: str = "modified_date") -> DataFrame:
    """The source as a reader at ``until`` saw it: rows modified up to then."""
    return df.where(F.col(modified_col) <= F.lit(until))


def project_rename(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Select source columns under target names; a source may feed several targets."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def _conform(df: DataFrame, target: str) -> DataFrame:
    schema = STAGING_SCHEMAS[target]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_address(address: DataFrame) -> DataFrame:
    """Staged addresses: ``address_line1`` as address, state, and the country twice."""
    return _conform(project_rename(address, [
        ("address_id", "address_id"), ("address_line1", "address"), ("city", "city"),
        ("state_province", "state"), ("country_region", "region"),
        ("country_region", "country")]), "stg_address")


def stage_customer_address(bridge: DataFrame) -> DataFrame:
    return _conform(bridge, "stg_customer_address")


def stage_product_category(category: DataFrame) -> DataFrame:
    return _conform(category, "stg_product_category")


def stage_product_model(model: DataFrame) -> DataFrame:
    return _conform(model, "stg_product_model")


def stage_product_description(description: DataFrame) -> DataFrame:
    return _conform(description, "stg_product_description")


def stage_model_description(bridge: DataFrame) -> DataFrame:
    return _conform(bridge, "stg_model_description")


def stage_shop_customer(customer: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Customer rows of the window; only the ten staged columns leave the source."""
    return _conform(extract_incremental(customer, since, until), "stg_shop_customer")


def stage_product(product: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    return _conform(extract_incremental(product, since, until), "stg_product")


def stage_order_header(header: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    return _conform(extract_incremental(header, since, until), "stg_order_header")


def stage_order_detail(detail: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    return _conform(extract_incremental(detail, since, until), "stg_order_detail")


# Staging table -> (source table, staged column -> source column for length checks)
STAGING_SOURCES = {
    "stg_address": "address",
    "stg_shop_customer": "shop_customer",
    "stg_customer_address": "customer_address",
    "stg_product": "product",
    "stg_product_category": "product_category",
    "stg_product_model": "product_model",
    "stg_product_description": "product_description",
    "stg_model_description": "model_description",
    "stg_order_header": "order_header",
    "stg_order_detail": "order_detail",
}

_STAGED_NAME = {("address", "address_line1"): "address",
                ("address", "state_province"): "state",
                ("address", "country_region"): "country"}


def staging_extracts(sources: SourceTables, since: dt.datetime,
                     until: dt.datetime) -> dict[str, DataFrame]:
    """The ten staging extracts of one run, by staging table name."""
    return {
        "stg_address": stage_address(sources.address),
        "stg_shop_customer": stage_shop_customer(sources.shop_customer, since, until),
        "stg_customer_address": stage_customer_address(sources.customer_address),
        "stg_product": stage_product(sources.product, since, until),
        "stg_product_category": stage_product_category(sources.product_category),
        "stg_product_model": stage_product_model(sources.product_model),
        "stg_product_description": stage_product_description(sources.product_description),
        "stg_model_description": stage_model_description(sources.model_description),
        "stg_order_header": stage_order_header(sources.order_header, since, until),
        "stg_order_detail": stage_order_detail(sources.order_detail, since, until),
    }


def fail_on_violation(df: DataFrame, staging_table: str) -> DataFrame:
    """Guard a staged frame: an over-long text or fractional quantity fails the write.

    The check runs inside the writing job itself (``raise_error``), so it
    costs no extra pass over the data.
    """
    source = STAGING_SOURCES[staging_table]
    limits = {_STAGED_NAME.get((source, col), col): n
              for col, n in TEXT_LIMITS.get(source, {}).items()}
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in limits:
            c = F.when(F.char_length(c) > limits[name], F.raise_error(F.lit(
                f"{staging_table}.{name} is longer than {limits[name]} characters"))
            ).otherwise(c)
        elif staging_table == "stg_order_detail" and name == "order_qty":
            c = F.when(c != F.floor(c), F.raise_error(F.lit(
                "stg_order_detail.order_qty has a fractional part"))).otherwise(c)
        cols.append(c.cast(df.schema[name].dataType).alias(name))
    return df.select(*cols)


def sink_append(df: DataFrame, target: str, mapping: list[tuple[str, str]] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table, renaming source columns to target columns."""
    out = project_rename(df, mapping) if mapping else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
