"""Plain SQL (DuckDB dialect) statements of the source-level jobs, used as test oracles.

Each constant is one complete statement over the source tables registered as
views under their own names, named for what it returns.
"""

from __future__ import annotations

from starwright.plans.sales_sql import J1, J2, TWO_RUN_CTES, _latest, _window
from starwright.sources.schemas import TEXT_LIMITS

CALENDAR_2000_TO_2030 = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date_alternate_key,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_number_of_week,
       strftime(d, '%A') AS day_name_of_week,
       CAST(day(d) AS INTEGER) AS day_number_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_number_of_year,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS INTEGER)
         AS week_number_of_year,
       strftime(d, '%B') AS month_name, CAST(month(d) AS INTEGER) AS month_number_of_year,
       CAST(quarter(d) AS INTEGER) AS calendar_quarter, CAST(year(d) AS INTEGER) AS calendar_year,
       CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS calendar_semester
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)"""

INITIAL_CUSTOMER_BATCH = f"""
WITH b AS ({_latest('shop_customer', 'customer_id', f'modified_date <= {J1}')}),
office AS (
  SELECT customer_id, min(address_id) AS office_id FROM customer_address
  WHERE lower(rtrim(address_type)) = 'main office' GROUP BY customer_id)
SELECT b.customer_id, b.title, trim(b.first_name) || ' ' || trim(b.last_name) AS name,
       b.company_name, b.email_address AS email, b.phone, a.address_line1 AS office_address,
       a.city, a.state_province AS state, a.country_region AS country
FROM b LEFT JOIN office o ON o.customer_id = b.customer_id
LEFT JOIN address a ON a.address_id = o.office_id"""

INITIAL_PRODUCT_BATCH = TWO_RUN_CTES + "SELECT * FROM ps1"

CATEGORY_WITH_PARENT_NAME = """
SELECT c.product_category_id, c.name AS sub_category, p.name AS category
FROM product_category c
LEFT JOIN product_category p ON p.product_category_id = c.parent_product_category_id"""

ENGLISH_MODEL_DESCRIPTIONS = """
SELECT m.product_model_id, m.name AS model_name, d.description
FROM product_model m
LEFT JOIN (SELECT product_model_id, min(product_description_id) AS did FROM model_description
           WHERE lower(rtrim(culture)) = 'en' GROUP BY product_model_id) x
  ON x.product_model_id = m.product_model_id
LEFT JOIN product_description d ON d.product_description_id = x.did"""


def _pk(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM {table} t GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""


REPEATED_OR_NULL_SOURCE_KEYS = " UNION ALL ".join(
    _pk(t, k) for t, k in (("order_header", "sales_order_id"),
                           ("order_detail", "sales_order_detail_id"),
                           ("shop_customer", "customer_id"), ("product", "product_id"),
                           ("address", "address_id")))


def _fk(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}.{col}' AS reference, {col} AS missing_value, count(*) AS row_count
FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent}
                                                       WHERE {pcol} IS NOT NULL)
GROUP BY {col}"""


DANGLING_SOURCE_REFERENCES = " UNION ALL ".join(_fk(*r) for r in (
    ("order_header", "customer_id", "shop_customer", "customer_id"),
    ("order_detail", "order_id", "order_header", "sales_order_id"),
    ("order_detail", "product_id", "product", "product_id"),
    ("customer_address", "customer_id", "shop_customer", "customer_id"),
    ("customer_address", "address_id", "address", "address_id"),
    ("product", "product_category_id", "product_category", "product_category_id"),
    ("product_category", "parent_product_category_id", "product_category",
     "product_category_id"),
    ("product", "product_model_id", "product_model", "product_model_id"),
    ("model_description", "product_model_id", "product_model", "product_model_id"),
    ("model_description", "product_description_id", "product_description",
     "product_description_id")))

_FIRST_COLUMN = {"shop_customer": "customer_id", "address": "address_id",
                 "customer_address": "customer_id", "product": "product_id",
                 "product_category": "product_category_id",
                 "product_model": "product_model_id",
                 "product_description": "product_description_id",
                 "model_description": "product_model_id"}

VALUES_BEYOND_STAGING_LIMITS = " UNION ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_FIRST_COLUMN[t]} AS key_value, "
     f"{c} AS value, 'too long' AS reason FROM {t} WHERE length({c}) > {n}"
     for t, cols in TEXT_LIMITS.items() for c, n in cols.items()]
    + ["SELECT 'order_detail', 'order_qty', sales_order_detail_id, CAST(order_qty AS VARCHAR), "
       "'fractional' FROM order_detail WHERE order_qty <> floor(order_qty)"])

LINES_WITH_WRONG_TOTAL = """
SELECT DISTINCT sales_order_detail_id, modified_date, line_total,
       CAST(round(unit_price * (1 - unit_price_discount) * order_qty, 4) AS DECIMAL(19,4))
         AS expected_line_total
FROM order_detail
WHERE unit_price IS NOT NULL AND unit_price_discount IS NOT NULL AND order_qty IS NOT NULL
  AND line_total IS NOT NULL
  AND line_total <> round(unit_price * (1 - unit_price_discount) * order_qty, 4)"""

ORDERS_WITH_WRONG_TOTALS = f"""
WITH h AS ({_latest('order_header', 'sales_order_id')}),
l AS ({_latest('order_detail', 'sales_order_detail_id')}),
s AS (SELECT order_id, sum(line_total) AS lines_sub_total FROM l GROUP BY order_id)
SELECT h.sales_order_id, h.sub_total, CAST(s.lines_sub_total AS DECIMAL(19,4)) AS lines_sub_total,
       h.total_due, CAST(h.sub_total + h.tax_amt + h.freight AS DECIMAL(19,4))
         AS expected_total_due
FROM h LEFT JOIN s ON s.order_id = h.sales_order_id
WHERE s.lines_sub_total IS NULL OR s.lines_sub_total <> h.sub_total
   OR h.total_due <> h.sub_total + h.tax_amt + h.freight"""

ON_SALE_PRODUCTS_UNDER_CATEGORY_1 = f"""
WITH p AS ({_latest('product', 'product_id', f'modified_date <= {J2}')})
SELECT product_id, product_category_id FROM p
WHERE sell_end_date IS NULL AND product_category_id IN (
  SELECT product_category_id FROM product_category WHERE parent_product_category_id = 1)"""

LINE_COUNTS_PER_ORDER = """
SELECT order_id, count(DISTINCT sales_order_detail_id) AS line_count, count(*) AS row_count,
       order_id IN (SELECT sales_order_id FROM order_header) AS has_header
FROM order_detail GROUP BY order_id"""

PRODUCTS_AFTER_REPRICING_CATEGORY_2 = f"""
WITH p AS ({_latest('product', 'product_id')}),
sel AS (SELECT product_category_id FROM product_category WHERE parent_product_category_id = 2)
SELECT product_id, name, product_number, color,
       CASE WHEN s THEN CAST(round(standard_cost * 1.1, 4) AS DECIMAL(19,4))
            ELSE standard_cost END AS standard_cost,
       CASE WHEN s THEN CAST(round(list_price * 1.1, 4) AS DECIMAL(19,4))
            ELSE list_price END AS list_price,
       size, weight, product_category_id, product_model_id, sell_start_date, sell_end_date,
       CASE WHEN s THEN TIMESTAMP '2027-01-05 00:00:00' ELSE modified_date END AS modified_date
FROM (SELECT *, coalesce(product_category_id IN (SELECT product_category_id FROM sel), FALSE)
        AS s FROM p)"""

CUSTOMER_STRING_FUNCTIONS = f"""
WITH c AS ({_latest('shop_customer', 'customer_id')})
SELECT customer_id, trim(first_name) || ' ' || trim(last_name) AS name,
       CAST(length(trim(first_name) || ' ' || trim(last_name)) AS INTEGER) AS name_length,
       right('0000' || CAST(customer_id AS VARCHAR), 4) AS code4,
       coalesce(company_name, '') || ' / ' || coalesce(phone, '') AS label
FROM c"""

ORDER_DATE_FUNCTIONS = f"""
WITH h AS ({_latest('order_header', 'sales_order_id')})
SELECT sales_order_id,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER)
         AS order_date_key,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       CAST((dayofyear(order_date) + dayofweek(date_trunc('year', order_date)) + 1 - 2) // 7 + 1
            AS INTEGER) AS week_of_year,
       strftime(order_date, '%A') AS day_name, strftime(order_date, '%B') AS month_name,
       last_day(make_date(batch_year, batch_month, 1)) AS batch_month_end,
       CAST(datediff('day', last_day(make_date(batch_year, batch_month, 1)),
                     CAST(ship_date AS DATE)) AS INTEGER) AS days_to_ship,
       CAST(order_date AS DATE) AS order_day,
       strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_text
FROM h"""

LINE_DECIMAL_ARITHMETIC = f"""
WITH l AS ({_latest('order_detail', 'sales_order_detail_id')})
SELECT sales_order_detail_id, CAST(unit_price * order_qty AS DECIMAL(38,8)) AS gross,
       CAST(round(unit_price * (1 - unit_price_discount) * order_qty, 4) AS DECIMAL(38,4)) AS net,
       CAST(unit_price * order_qty
            - round(unit_price * (1 - unit_price_discount) * order_qty, 4) AS DECIMAL(38,8))
         AS discount_amount,
       CAST(order_qty AS INTEGER) AS quantity
FROM l"""

ORDER_CONDITIONAL_FUNCTIONS = f"""
WITH h AS ({_latest('order_header', 'sales_order_id')})
SELECT sales_order_id, coalesce(ship_date, order_date) AS ship_date_clean,
       (CAST((CAST(tax_amt * 10000 AS HUGEINT) * 1000000)
             // NULLIF(CAST(total_due * 10000 AS HUGEINT), 0) AS DECIMAL(38,0))
        * CAST(0.000001 AS DECIMAL(7,6))) AS tax_ratio,
       CASE WHEN month(order_date) <= 6 THEN 1 ELSE 2 END AS semester
FROM h"""

CUSTOMERS_WITH_A_MAIN_OFFICE = f"""
SELECT DISTINCT customer_id FROM shop_customer
WHERE modified_date <= {J2} AND customer_id IN (
  SELECT customer_id FROM customer_address WHERE lower(rtrim(address_type)) = 'main office')"""

ON_SALE_PRODUCT_POSITIONS = f"""
WITH p AS ({_latest('product', 'product_id', f'modified_date <= {J2}')})
SELECT product_category_id, product_id,
       CAST(row_number() OVER (PARTITION BY product_category_id ORDER BY product_id) AS INTEGER)
         AS category_position
FROM p WHERE sell_end_date IS NULL"""

_RUN_II = _window(J1, J2)

STAGED_ORDER_HEADERS = f"SELECT * FROM order_header WHERE {_RUN_II}"
STAGED_ORDER_LINES = f"SELECT * FROM order_detail WHERE {_RUN_II}"
STAGED_CUSTOMERS = f"SELECT * FROM shop_customer WHERE {_RUN_II}"
STAGED_PRODUCTS = f"SELECT * FROM product WHERE {_RUN_II}"
STAGED_ADDRESSES = """
SELECT address_id, address_line1 AS address, city, state_province AS state,
       country_region AS region, country_region AS country FROM address"""
STAGED_CUSTOMER_ADDRESSES = "SELECT customer_id, address_id, address_type FROM customer_address"
STAGED_CATEGORIES = "SELECT * FROM product_category"
STAGED_MODELS = "SELECT * FROM product_model"
STAGED_DESCRIPTIONS = "SELECT * FROM product_description"
STAGED_MODEL_DESCRIPTIONS = "SELECT * FROM model_description"

STAGING_ROW_COUNTS_OF_RUN_II = " UNION ALL ".join(
    f"SELECT 'stg_{t}' AS table_name, count(*) AS row_count FROM {t}"
    + (f" WHERE {_RUN_II}" if t in ("shop_customer", "product", "order_header",
                                    "order_detail") else "")
    for t in ("address", "shop_customer", "customer_address", "product", "product_category",
              "product_model", "product_description", "model_description", "order_header",
              "order_detail"))
