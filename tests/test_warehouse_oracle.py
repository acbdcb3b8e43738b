"""The two-run warehouse and its reports against independent DuckDB statements."""

from __future__ import annotations

import pytest

from starwright.plans import jobs, sales_sql
from tests.compare import assert_same_rows

CASES = [
    ("dim_customer_upsert", sales_sql.CUSTOMER_DIMENSION_AFTER_TWO_RUNS, False),
    ("dim_product_scd2", sales_sql.PRODUCT_DIMENSION_AFTER_TWO_RUNS, False),
    ("current_product_versions", sales_sql.OPEN_PRODUCT_VERSIONS_AFTER_TWO_RUNS, False),
    ("product_change_classify", sales_sql.PRODUCT_CHANGE_TYPES_OF_RUN_II, False),
    ("fact_sales_load", sales_sql.SALES_FACTS_OF_TWO_RUNS, False),
    ("fact_sales_rejects", sales_sql.REJECTED_LINES_OF_TWO_RUNS, False),
    ("top_n_products", sales_sql.TOP_TEN_PRODUCTS_BY_GROSS_SALES, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same_rows(df, sf_small, sql, ordered=ordered)
