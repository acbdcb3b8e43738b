"""Declared schemas of the source, staging and warehouse tables.

Nothing is inferred: every table is read and written with the schema below,
so a changed upstream type fails at the boundary instead of deep in a load.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name in _SIMPLE:
        return _SIMPLE[name]
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if not match:
        raise ValueError(f"unknown type {name}")
    return T.DecimalType(int(match.group(1)), int(match.group(2)))


def schema(spec: str, required: tuple[str, ...] = ()) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."``.

    Columns named in ``required`` are not nullable.
    """
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), name not in required))
    return T.StructType(fields)


# Source tables, as the operational database exports them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "address": schema(
        "address_id bigint, address_line1 string, city string, state_province string, "
        "country_region string, modified_date timestamp_ntz"),
    "shop_customer": schema(
        "customer_id bigint, title string, first_name string, middle_name string, "
        "last_name string, suffix string, company_name string, email_address string, "
        "phone string, modified_date timestamp_ntz"),
    "customer_address": schema(
        "customer_id bigint, address_id bigint, address_type string, "
        "modified_date timestamp_ntz"),
    "product": schema(
        "product_id bigint, name string, product_number string, color string, "
        "standard_cost decimal(19,4), list_price decimal(19,4), size string, "
        "weight decimal(8,2), product_category_id bigint, product_model_id bigint, "
        "sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
        "modified_date timestamp_ntz"),
    "product_category": schema(
        "product_category_id bigint, parent_product_category_id bigint, name string"),
    "product_model": schema("product_model_id bigint, name string"),
    "product_description": schema("product_description_id bigint, description string"),
    "model_description": schema(
        "product_model_id bigint, product_description_id bigint, culture string"),
    "order_header": schema(
        "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz, "
        "ship_date timestamp_ntz, batch_year int, batch_month int, "
        "sub_total decimal(19,4), tax_amt decimal(19,4), freight decimal(19,4), "
        "total_due decimal(19,4), modified_date timestamp_ntz"),
    "order_detail": schema(
        "sales_order_detail_id bigint, order_id bigint, product_id bigint, "
        "order_qty decimal(19,4), unit_price decimal(19,4), "
        "unit_price_discount decimal(19,4), line_total decimal(19,4), "
        "modified_date timestamp_ntz"),
}

# Which sources are extracted incrementally (by modified_date) and which whole.
INCREMENTAL_SOURCES = ("shop_customer", "product", "order_header", "order_detail")
FULL_SOURCES = ("address", "customer_address", "product_category", "product_model",
                "product_description", "model_description")

# Staging tables: keyless, all columns nullable.
STAGING_SCHEMAS: dict[str, T.StructType] = {
    "stg_address": schema(
        "address_id bigint, address string, city string, state string, region string, "
        "country string"),
    "stg_shop_customer": SOURCE_SCHEMAS["shop_customer"],
    "stg_customer_address": schema(
        "customer_id bigint, address_id bigint, address_type string"),
    "stg_product": SOURCE_SCHEMAS["product"],
    "stg_product_category": SOURCE_SCHEMAS["product_category"],
    "stg_product_model": SOURCE_SCHEMAS["product_model"],
    "stg_product_description": SOURCE_SCHEMAS["product_description"],
    "stg_model_description": SOURCE_SCHEMAS["model_description"],
    "stg_order_header": SOURCE_SCHEMAS["order_header"],
    "stg_order_detail": SOURCE_SCHEMAS["order_detail"],
}

DIM_DATE_COLUMNS = (
    "date_key", "full_date_alternate_key", "day_number_of_week", "day_name_of_week",
    "day_number_of_month", "day_number_of_year", "week_number_of_year", "month_name",
    "month_number_of_year", "calendar_quarter", "calendar_year", "calendar_semester")

DIM_DATE_SCHEMA = schema(
    "date_key int, full_date_alternate_key date, day_number_of_week int, "
    "day_name_of_week string, day_number_of_month int, day_number_of_year int, "
    "week_number_of_year int, month_name string, month_number_of_year int, "
    "calendar_quarter int, calendar_year int, calendar_semester int",
    required=DIM_DATE_COLUMNS)

DIM_CUSTOMER_SCHEMA = schema(
    "customer_key bigint, customer_alt_key bigint, company_name string, name string, "
    "title string, phone string, email string, office_address string, city string, "
    "state string, country string",
    required=("customer_key", "customer_alt_key"))

DIM_PRODUCT_SCHEMA = schema(
    "product_key bigint, product_alt_key bigint, product_number string, "
    "product_name string, product_model string, category string, sub_category string, "
    "description string, sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
    "size string, color string, weight decimal(18,4), cost decimal(19,4), "
    "price decimal(19,4), effective_start_date timestamp_ntz, "
    "effective_end_date timestamp_ntz",
    required=("product_key", "product_alt_key", "sell_start_date", "effective_start_date"))

FACT_SALES_SCHEMA = schema(
    "sales_order_id bigint, sales_order_detail_id bigint, batch_month int, "
    "batch_year int, order_date_key int, ship_date_key int, sub_total decimal(19,4), "
    "freight decimal(19,4), tax decimal(19,4), total_amount decimal(19,4), "
    "customer_key bigint, product_key bigint, unit_price decimal(19,4), quantity int, "
    "discount decimal(19,4), line_total decimal(19,4)",
    required=("sales_order_id", "sales_order_detail_id", "customer_key", "product_key"))

FACT_REJECTS_SCHEMA = schema(
    "sales_order_id bigint, sales_order_detail_id bigint, customer_id bigint, "
    "product_id bigint, order_date timestamp_ntz, ship_date timestamp_ntz, "
    "error_description string, error_timestamp timestamp_ntz",
    required=("error_timestamp",))

WATERMARK_SCHEMA = schema("last_successful_run timestamp_ntz",
                          required=("last_successful_run",))

RUN_LOG_SCHEMA = schema("message string")

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "fact_sales": FACT_SALES_SCHEMA,
    "fact_sales_bad_rows": FACT_REJECTS_SCHEMA,
    "watermark": WATERMARK_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}

# Longest text, in characters, that each staged column may hold.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "shop_customer": {"title": 8, "first_name": 50, "middle_name": 50, "last_name": 50,
                      "suffix": 10, "company_name": 128, "email_address": 50, "phone": 25},
    "address": {"address_line1": 60, "city": 30, "state_province": 50,
                "country_region": 50},
    "customer_address": {"address_type": 50},
    "product": {"name": 50, "product_number": 25, "color": 15, "size": 5},
    "product_category": {"name": 50},
    "product_model": {"name": 50},
    "product_description": {"description": 400},
    "model_description": {"culture": 6},
}

# Dimension text limits enforced when a dimension is written.
DIM_CUSTOMER_LIMITS = {"name": 50, "company_name": 128}
DIM_PRODUCT_LIMITS = {col: 400 for col in (
    "product_number", "product_name", "product_model", "category", "sub_category",
    "description", "size", "color")}
