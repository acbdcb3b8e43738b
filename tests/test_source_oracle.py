"""Source-level jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from starwright.plans import jobs, source_sql
from tests.compare import assert_same_rows

CASES = [
    ("dim_date_build", source_sql.CALENDAR_2000_TO_2030),
    ("customer_source", source_sql.INITIAL_CUSTOMER_BATCH),
    ("product_source", source_sql.INITIAL_PRODUCT_BATCH),
    ("flatten_category_hierarchy", source_sql.CATEGORY_WITH_PARENT_NAME),
    ("localized_model_description", source_sql.ENGLISH_MODEL_DESCRIPTIONS),
    ("check_primary_keys", source_sql.REPEATED_OR_NULL_SOURCE_KEYS),
    ("check_foreign_keys", source_sql.DANGLING_SOURCE_REFERENCES),
    ("conform_schema_check", source_sql.VALUES_BEYOND_STAGING_LIMITS),
    ("line_total_check", source_sql.LINES_WITH_WRONG_TOTAL),
    ("order_totals_check", source_sql.ORDERS_WITH_WRONG_TOTALS),
    ("products_in_categories", source_sql.ON_SALE_PRODUCTS_UNDER_CATEGORY_1),
    ("order_line_counts", source_sql.LINE_COUNTS_PER_ORDER),
    ("bulk_price_update", source_sql.PRODUCTS_AFTER_REPRICING_CATEGORY_2),
    ("fn_string", source_sql.CUSTOMER_STRING_FUNCTIONS),
    ("fn_date", source_sql.ORDER_DATE_FUNCTIONS),
    ("fn_math", source_sql.LINE_DECIMAL_ARITHMETIC),
    ("fn_conditional", source_sql.ORDER_CONDITIONAL_FUNCTIONS),
    ("customers_with_main_office", source_sql.CUSTOMERS_WITH_A_MAIN_OFFICE),
    ("rank_products_in_category", source_sql.ON_SALE_PRODUCT_POSITIONS),
    ("stage_order_header", source_sql.STAGED_ORDER_HEADERS),
    ("stage_order_detail", source_sql.STAGED_ORDER_LINES),
    ("stage_shop_customer", source_sql.STAGED_CUSTOMERS),
    ("stage_product", source_sql.STAGED_PRODUCTS),
    ("stage_address", source_sql.STAGED_ADDRESSES),
    ("stage_customer_address", source_sql.STAGED_CUSTOMER_ADDRESSES),
    ("stage_product_category", source_sql.STAGED_CATEGORIES),
    ("stage_product_model", source_sql.STAGED_MODELS),
    ("stage_product_description", source_sql.STAGED_DESCRIPTIONS),
    ("stage_model_description", source_sql.STAGED_MODEL_DESCRIPTIONS),
    ("stage_all_sources", source_sql.STAGING_ROW_COUNTS_OF_RUN_II),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, sql):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same_rows(df, sf_small, sql)
