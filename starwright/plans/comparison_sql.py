"""SQL (DuckDB dialect) of the comparisons and repairs, to check the Spark jobs against.

Each constant is one complete statement over the source tables, named for what it returns.
"""

from __future__ import annotations

from starwright.plans.sales_sql import J1, J2, TWO_RUN_CTES, _facts, _latest

_VALUES = ("address_line1", "city", "state_province", "country_region")
_FACT_VALUES = ("sales_order_id", "batch_month", "batch_year", "order_date_key", "ship_date_key", "sub_total",
                "freight", "tax", "total_amount", "customer_key", "unit_price", "quantity", "discount", "line_total")


def _copy(until: str) -> str:
    return f"""
  SELECT address_id, {", ".join(_VALUES)} FROM (
    SELECT *, 1 AS listed FROM address UNION ALL BY NAME SELECT *, 0 AS listed FROM address_history)
  WHERE modified_date <= {until}
  QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY modified_date DESC, listed DESC) = 1"""


ADDRESS_CHANGES_BETWEEN_RUNS = f"""
WITH a AS ({_copy(J1)}), b AS (SELECT * FROM ({_copy(J2)}) WHERE address_id IN (SELECT address_id FROM address))
SELECT coalesce(a.address_id, b.address_id) AS address_id,
       CASE WHEN a.address_id IS NULL THEN 'added' WHEN b.address_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       {", ".join(f"{t}.{c} AS {n}_{c}" for t, n in (("a", "old"), ("b", "new")) for c in _VALUES)}
FROM a FULL JOIN b ON a.address_id = b.address_id
WHERE a.address_id IS NULL OR b.address_id IS NULL
   OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _VALUES)}"""

ORDERS_AT_CURRENT_LIST_PRICES = f"""
WITH h AS ({_latest('order_header', 'sales_order_id', f'modified_date <= {J2}')}),
l AS ({_latest('order_detail', 'sales_order_detail_id', f'modified_date <= {J2}')}),
p AS ({_latest('product', 'product_id', f'modified_date <= {J2}')}),
placed AS (
  SELECT l.order_id, l.order_qty, coalesce(p.list_price, l.unit_price) AS price,
         row_number() OVER (PARTITION BY l.order_id ORDER BY l.sales_order_detail_id) AS j
  FROM l LEFT JOIN p ON p.product_id = l.product_id),
totals AS (
  SELECT order_id AS n, sum(round(CAST(price AS DECIMAL(16,4)) * CAST(order_qty AS DECIMAL(9,0))
           * CASE WHEN j % 11 = 0 THEN 0.80 WHEN j % 6 = 0 THEN 0.90 ELSE 1.00 END, 4)) AS sub_total
  FROM placed GROUP BY order_id),
taxed AS (
  SELECT n, CAST(sub_total AS DECIMAL(19,4)) AS sub_total,
         round(CAST(sub_total AS DECIMAL(19,4)) * CAST(0.075 + 0.001 * (n % 15) AS DECIMAL(6,3)), 4) AS tax_amt,
         CAST(2 + n % 40 + CAST(3 * n % 100 AS DECIMAL(4,0)) * 0.01 AS DECIMAL(19,4)) AS freight
  FROM totals)
SELECT n AS sales_order_id, t.sub_total, t.tax_amt, t.freight, t.sub_total + t.tax_amt + t.freight AS total_due,
       h.total_due AS previous_total_due
FROM taxed t JOIN h ON h.sales_order_id = n"""

ORDERS_DIFFERING_FROM_SOURCE = TWO_RUN_CTES + f""",
h AS ({_latest('order_header', 'sales_order_id', f'modified_date <= {J2}')}),
l AS ({_latest('order_detail', 'sales_order_detail_id', f'modified_date <= {J2}')}),
s AS (
  SELECT h.sales_order_id, l.sales_order_detail_id, l.line_total,
         [h.customer_id::VARCHAR, l.product_id::VARCHAR, h.batch_year::VARCHAR, h.batch_month::VARCHAR,
          strftime(h.order_date, '%Y%m%d'), strftime(coalesce(h.ship_date, h.order_date), '%Y%m%d'),
          h.sub_total::VARCHAR, h.tax_amt::VARCHAR, h.freight::VARCHAR, h.total_due::VARCHAR,
          l.unit_price::VARCHAR, l.order_qty::DECIMAL(19,4)::VARCHAR, l.unit_price_discount::VARCHAR,
          l.line_total::VARCHAR] AS seen
  FROM l JOIN h ON h.sales_order_id = l.order_id),
f AS (
  SELECT f.sales_order_id, f.sales_order_detail_id, f.line_total,
         [c.customer_alt_key::VARCHAR, p.product_alt_key::VARCHAR, f.batch_year::VARCHAR, f.batch_month::VARCHAR,
          f.order_date_key::VARCHAR, f.ship_date_key::VARCHAR, f.sub_total::VARCHAR, f.tax::VARCHAR,
          f.freight::VARCHAR, f.total_amount::VARCHAR, f.unit_price::VARCHAR, f.quantity::DECIMAL(19,4)::VARCHAR,
          f.discount::VARCHAR, f.line_total::VARCHAR] AS seen
  FROM facts f LEFT JOIN dimc2 c ON c.customer_key = f.customer_key
  LEFT JOIN dimp2 p ON p.product_key = f.product_key)
SELECT coalesce(s.sales_order_id, f.sales_order_id) AS sales_order_id,
       count(*) FILTER (f.seen IS NULL) AS missing_lines, count(*) FILTER (s.seen IS NULL) AS extra_lines,
       count(*) FILTER (s.seen IS NOT NULL AND f.seen IS NOT NULL AND s.seen IS DISTINCT FROM f.seen) AS changed_lines,
       coalesce(sum(s.line_total), 0) AS source_sales, coalesce(sum(f.line_total), 0) AS star_sales
FROM s FULL JOIN f ON s.sales_order_id = f.sales_order_id AND s.sales_order_detail_id = f.sales_order_detail_id
GROUP BY 1 HAVING missing_lines + extra_lines + changed_lines > 0"""

FACTS_AFTER_REPAIR = TWO_RUN_CTES + f""",
{_facts('Source', "TIMESTAMP '0001-01-01 00:00:00'", J2, 'dimc2', 'dimp2').strip()},
r AS (SELECT * FROM resolvedSource WHERE reason IS NULL),
own AS (
  SELECT f.*, p.product_alt_key FROM facts f LEFT JOIN dimp2 p ON p.product_key = f.product_key)
SELECT r.sales_order_detail_id, {", ".join(f"r.{c}" for c in _FACT_VALUES)},
       CASE WHEN f.product_alt_key = r.product_id THEN f.product_key ELSE r.product_key END AS product_key,
       CASE WHEN f.sales_order_detail_id IS NULL THEN 'added'
            WHEN f.product_alt_key = r.product_id
             AND {" AND ".join(f"f.{c} IS NOT DISTINCT FROM r.{c}" for c in _FACT_VALUES)} THEN 'kept'
            ELSE 'corrected' END AS action
FROM r LEFT JOIN own f ON f.sales_order_detail_id = r.sales_order_detail_id
UNION ALL
SELECT sales_order_detail_id, {", ".join(_FACT_VALUES)}, product_key, 'kept' FROM facts
WHERE sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM r)"""
