"""SQL (DuckDB dialect) of the product analyses, to check the Spark jobs against.

Each constant is one complete statement over the source tables, named for what it returns.
"""

from __future__ import annotations

from starwright.plans.sales_sql import (J2, PRODUCT_DIMENSION_AFTER_TWO_RUNS, SALES_FACTS_OF_TWO_RUNS,
                                        _latest)

LINES_CHARGED_OFF_LIST = f"""
WITH h AS ({_latest('order_header', 'sales_order_id', f'modified_date <= {J2}')}),
l AS ({_latest('order_detail', 'sales_order_detail_id', f'modified_date <= {J2}')}),
priced AS (
  SELECT l.sales_order_detail_id, l.order_id, l.product_id, h.order_date, l.unit_price, p.list_price, l.order_qty
  FROM l JOIN h ON h.sales_order_id = l.order_id
  JOIN product p ON p.product_id = l.product_id AND p.modified_date <= h.order_date
  QUALIFY row_number() OVER (PARTITION BY l.sales_order_detail_id ORDER BY p.modified_date DESC) = 1)
SELECT * EXCLUDE (order_qty),
       round(CAST(unit_price - list_price AS DECIMAL(19,4)) * CAST(order_qty AS DECIMAL(18,4)), 4) AS difference
FROM priced WHERE unit_price <> list_price"""

TEN_CLOSEST_COMPANIONS = f"""
WITH bought AS (
  SELECT DISTINCT f.sales_order_id AS n, p.product_alt_key AS product_id
  FROM ({SALES_FACTS_OF_TWO_RUNS}) f JOIN ({PRODUCT_DIMENSION_AFTER_TWO_RUNS}) p USING (product_key)),
sold AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.n = b.n AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, companion_id, orders_together,
       orders_together / (a.orders + b.orders - orders_together) AS similarity,
       row_number() OVER (PARTITION BY p.product_id ORDER BY similarity DESC, companion_id) AS position
FROM pairs p JOIN sold a ON a.product_id = p.product_id JOIN sold b ON b.product_id = companion_id
QUALIFY position <= 10"""
