"""Plain SQL (DuckDB dialect) statements of the warehouse jobs, used as test oracles.

They state what the Spark jobs compute in set-based SQL over the source
tables, registered as views under their own names.  They are written
independently of the DataFrame code: window functions pick latest versions,
and the two load runs are spelled out as CTEs.  Each top-level constant is
one complete statement named for what it returns.
"""

from __future__ import annotations

J1 = "TIMESTAMP '2022-12-30 00:00:00'"
J2 = "TIMESTAMP '2026-12-30 12:00:00'"
W0 = "TIMESTAMP '1900-01-01 00:00:00'"


def _ratio(num: str, den: str) -> str:
    """Truncated 6-decimal ratio of decimals with up to 8 places, NULL on a zero divisor."""
    return (f"(CAST((CAST(({num}) * 100000000 AS HUGEINT) * 1000000) "
            f"// NULLIF(CAST(({den}) * 100000000 AS HUGEINT), 0) AS DECIMAL(38,0)) "
            f"* CAST(0.000001 AS DECIMAL(7,6)))")


def _latest(table: str, key: str, where: str = "TRUE") -> str:
    return (f"SELECT * FROM {table} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY modified_date DESC) = 1")


def _window(lo: str, hi: str) -> str:
    return f"modified_date > {lo} AND modified_date <= {hi}"


CALENDAR_CTE = """
calendar AS (
  SELECT CAST(d AS DATE) AS day,
         CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key
  FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
)"""

OFFICE_CTE = """
office AS (
  SELECT customer_id, min(address_id) AS office_id FROM customer_address
  WHERE lower(rtrim(address_type)) = 'main office' GROUP BY customer_id
)"""


def _customer_shape(batch: str) -> str:
    return f"""
  SELECT c.customer_id, c.title, trim(c.first_name) || ' ' || trim(c.last_name) AS name,
         c.company_name, c.email_address AS email, c.phone,
         a.address_line1 AS office_address, a.city, a.state_province AS state,
         a.country_region AS country
  FROM {batch} c LEFT JOIN office o ON o.customer_id = c.customer_id
  LEFT JOIN address a ON a.address_id = o.office_id"""


DESCRIPTION_CTE = """
model_text AS (
  SELECT md.product_model_id, pd.description FROM (
    SELECT product_model_id, min(product_description_id) AS product_description_id
    FROM model_description WHERE lower(rtrim(culture)) = 'en' GROUP BY product_model_id
  ) md LEFT JOIN product_description pd
    ON pd.product_description_id = md.product_description_id
)"""


def _product_shape(batch: str) -> str:
    return f"""
  SELECT p.product_id, p.name AS product_name, p.product_number, p.color, p.size, p.weight,
         p.standard_cost AS cost, p.list_price AS price, p.sell_start_date, p.sell_end_date,
         m.name AS product_model, pc.name AS category, c.name AS sub_category, t.description
  FROM {batch} p
  LEFT JOIN product_category c ON c.product_category_id = p.product_category_id
  LEFT JOIN product_category pc ON pc.product_category_id = c.parent_product_category_id
  LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
  LEFT JOIN model_text t ON t.product_model_id = p.product_model_id"""


def _facts(run: str, lo: str, hi: str, dimc: str, dimp: str) -> str:
    return f"""
h{run} AS ({_latest('order_header', 'sales_order_id', _window(lo, hi))}),
l{run} AS ({_latest('order_detail', 'sales_order_detail_id', _window(lo, hi))}),
resolved{run} AS (
  SELECT h.sales_order_id, l.sales_order_detail_id, h.batch_month, h.batch_year,
         od.date_key AS order_date_key, sd.date_key AS ship_date_key, h.sub_total, h.freight,
         h.tax_amt AS tax, h.total_due AS total_amount, c.customer_key, p.product_key,
         l.unit_price, CAST(l.order_qty AS INTEGER) AS quantity,
         l.unit_price_discount AS discount, l.line_total,
         h.customer_id, l.product_id, h.order_date, h.ship_date,
         CASE WHEN c.customer_key IS NULL THEN 'customer'
              WHEN p.product_key IS NULL THEN 'product'
              WHEN od.date_key IS NULL THEN 'order date'
              WHEN sd.date_key IS NULL THEN 'ship date' END AS reason,
         '{run}' AS run
  FROM l{run} l JOIN h{run} h ON l.order_id = h.sales_order_id
  LEFT JOIN {dimc} c ON c.customer_alt_key = h.customer_id
  LEFT JOIN (SELECT * FROM {dimp} WHERE effective_end_date IS NULL) p
    ON p.product_alt_key = l.product_id
  LEFT JOIN calendar od ON CAST(od.day AS TIMESTAMP) = h.order_date
  LEFT JOIN calendar sd ON CAST(sd.day AS TIMESTAMP) = coalesce(h.ship_date, h.order_date)
  WHERE h.order_date > {lo} AND h.order_date <= {hi}
)"""


_CHANGED = " OR ".join(
    f"coalesce(b.{c}, {d}) <> coalesce(o.{c}, {d})"
    for c, d in (("product_name", "''"), ("price", "0"), ("cost", "0"), ("category", "''"),
                 ("sub_category", "''"), ("color", "''"), ("size", "''")))

_CUSTOMER_ATTRS = ("title", "name", "company_name", "email", "phone", "office_address",
                   "city", "state", "country")

_PRODUCT_COLS = ("product_number, product_name, product_model, category, sub_category, "
                 "description, sell_start_date, sell_end_date, size, color, "
                 "CAST(weight AS DECIMAL(18,4)) AS weight, cost, price")

TWO_RUN_CTES = f"""
WITH {CALENDAR_CTE.strip()},
{OFFICE_CTE.strip()},
{DESCRIPTION_CTE.strip()},
cb1 AS ({_latest('shop_customer', 'customer_id', _window(W0, J1))}),
cs1 AS ({_customer_shape('cb1')}),
dimc1 AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
         customer_id AS customer_alt_key, * EXCLUDE (customer_id) FROM cs1
),
cb2 AS ({_latest('shop_customer', 'customer_id', _window(J1, J2))}),
cs2 AS ({_customer_shape('cb2')}),
dimc2 AS (
  SELECT d.customer_key, d.customer_alt_key,
         {", ".join(f"CASE WHEN b.customer_id IS NOT NULL THEN b.{a} ELSE d.{a} END AS {a}"
                    for a in _CUSTOMER_ATTRS)}
  FROM dimc1 d LEFT JOIN cs2 b ON b.customer_id = d.customer_alt_key
  UNION ALL
  SELECT (SELECT coalesce(max(customer_key), 0) FROM dimc1)
           + row_number() OVER (ORDER BY b.customer_id), b.customer_id,
         {", ".join(f"b.{a}" for a in _CUSTOMER_ATTRS)}
  FROM cs2 b WHERE b.customer_id NOT IN (SELECT customer_alt_key FROM dimc1)
),
pb1 AS ({_latest('product', 'product_id', _window(W0, J1))}),
ps1 AS ({_product_shape('pb1')}),
dimp1 AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id AS product_alt_key,
         {_PRODUCT_COLS}, {J1} AS effective_start_date,
         CAST(NULL AS TIMESTAMP) AS effective_end_date
  FROM ps1
),
pb2 AS ({_latest('product', 'product_id', _window(J1, J2))}),
ps2 AS ({_product_shape('pb2')}),
classified AS (
  SELECT b.*, CASE WHEN o.product_key IS NULL THEN 'New'
                   WHEN {_CHANGED} THEN 'Changed'
                   WHEN coalesce(b.sell_end_date, {W0}) <> coalesce(o.sell_end_date, {W0})
                     THEN 'SellEndDateChanged'
                   ELSE 'Unchanged' END AS change_type
  FROM ps2 b LEFT JOIN (SELECT * FROM dimp1 WHERE effective_end_date IS NULL) o
    ON o.product_alt_key = b.product_id
),
dimp2 AS (
  SELECT d.product_key, d.product_alt_key, d.product_number, d.product_name, d.product_model,
         d.category, d.sub_category, d.description, d.sell_start_date,
         CASE WHEN k.change_type = 'SellEndDateChanged' THEN k.sell_end_date
              ELSE d.sell_end_date END AS sell_end_date,
         d.size, d.color, d.weight, d.cost, d.price, d.effective_start_date,
         CASE WHEN k.change_type = 'Changed' AND d.effective_end_date IS NULL THEN {J2}
              ELSE d.effective_end_date END AS effective_end_date
  FROM dimp1 d LEFT JOIN classified k ON k.product_id = d.product_alt_key
  UNION ALL
  SELECT (SELECT max(product_key) FROM dimp1) + row_number() OVER (ORDER BY product_id),
         product_id, {_PRODUCT_COLS}, {J2}, CAST(NULL AS TIMESTAMP)
  FROM classified WHERE change_type IN ('New', 'Changed')
),
{_facts('I', W0, J1, 'dimc1', 'dimp1').strip()},
{_facts('II', J1, J2, 'dimc2', 'dimp2').strip()},
resolved AS (SELECT * FROM resolvedI UNION ALL SELECT * FROM resolvedII),
facts AS (
  SELECT sales_order_id, sales_order_detail_id, batch_month, batch_year, order_date_key,
         ship_date_key, sub_total, freight, tax, total_amount, customer_key, product_key,
         unit_price, quantity, discount, line_total, run
  FROM resolved WHERE reason IS NULL
)
"""


CUSTOMER_DIMENSION_AFTER_TWO_RUNS = TWO_RUN_CTES + "SELECT * FROM dimc2"

PRODUCT_DIMENSION_AFTER_TWO_RUNS = TWO_RUN_CTES + "SELECT * FROM dimp2"

OPEN_PRODUCT_VERSIONS_AFTER_TWO_RUNS = (
    TWO_RUN_CTES + "SELECT * FROM dimp2 WHERE effective_end_date IS NULL")

PRODUCT_CHANGE_TYPES_OF_RUN_II = TWO_RUN_CTES + "SELECT product_id, change_type FROM classified"

SALES_FACTS_OF_TWO_RUNS = TWO_RUN_CTES + "SELECT * EXCLUDE (run) FROM facts"

REJECTED_LINES_OF_TWO_RUNS = TWO_RUN_CTES + """
SELECT sales_order_id, sales_order_detail_id, customer_id, product_id, order_date, ship_date,
       reason AS error_description
FROM resolved WHERE reason IS NOT NULL"""

TOP_TEN_PRODUCTS_BY_GROSS_SALES = TWO_RUN_CTES + """
SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC, product_alt_key) AS INTEGER)
         AS sales_rank, product_alt_key, gross_sales
FROM (
  SELECT p.product_alt_key, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(38,4)) AS gross_sales
  FROM facts f JOIN dimp2 p ON p.product_key = f.product_key GROUP BY p.product_alt_key
) ORDER BY gross_sales DESC, product_alt_key LIMIT 10"""

FACTS_OF_RUN_I = TWO_RUN_CTES + "SELECT * EXCLUDE (run) FROM facts WHERE run = 'I'"

FACTS_OF_RUN_II = TWO_RUN_CTES + "SELECT * EXCLUDE (run) FROM facts WHERE run = 'II'"

REJECTS_OF_RUN_II = TWO_RUN_CTES + """
SELECT sales_order_id, sales_order_detail_id, customer_id, product_id, order_date, ship_date,
       reason AS error_description
FROM resolvedII WHERE reason IS NOT NULL"""

LINES_EXCLUDED_FROM_RUN_II = TWO_RUN_CTES + """
SELECT l.sales_order_detail_id, l.order_id,
       CASE WHEN l.order_id NOT IN (SELECT sales_order_id FROM hII) THEN 'no staged header'
            ELSE 'order date outside window' END AS reason
FROM lII l
WHERE l.sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM resolvedII)"""

LINE_BALANCE_PER_RUN = TWO_RUN_CTES + """
SELECT run, staged_lines, windowed_lines, loaded, rejected, staged_lines - windowed_lines AS excluded
FROM (
  SELECT 'I' AS run, (SELECT count(*) FROM lI) AS staged_lines,
         (SELECT count(*) FROM resolvedI) AS windowed_lines,
         (SELECT count(*) FROM resolvedI WHERE reason IS NULL) AS loaded,
         (SELECT count(*) FROM resolvedI WHERE reason IS NOT NULL) AS rejected
  UNION ALL
  SELECT 'II', (SELECT count(*) FROM lII), (SELECT count(*) FROM resolvedII),
         (SELECT count(*) FROM resolvedII WHERE reason IS NULL),
         (SELECT count(*) FROM resolvedII WHERE reason IS NOT NULL)
)"""

WAREHOUSE_AUDIT_COUNTS = TWO_RUN_CTES + """,
excluded AS (
  SELECT sales_order_detail_id FROM lII
  WHERE sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM resolvedII)
)
SELECT label, value FROM (
  SELECT 'fact_rows' AS label, CAST((SELECT count(*) FROM facts) AS VARCHAR) AS value
  UNION ALL SELECT 'facts_run_ii',
    CAST((SELECT count(*) FROM facts WHERE order_date_key > 20221230) AS VARCHAR)
  UNION ALL SELECT 'rejected_rows',
    CAST((SELECT count(*) FROM resolved WHERE reason IS NOT NULL) AS VARCHAR)
  UNION ALL SELECT 'rejected_customer',
    CAST((SELECT count(*) FROM resolved WHERE reason = 'customer') AS VARCHAR)
  UNION ALL SELECT 'rejected_product',
    CAST((SELECT count(*) FROM resolved WHERE reason = 'product') AS VARCHAR)
  UNION ALL SELECT 'rejected_order_date',
    CAST((SELECT count(*) FROM resolved WHERE reason = 'order date') AS VARCHAR)
  UNION ALL SELECT 'rejected_ship_date',
    CAST((SELECT count(*) FROM resolved WHERE reason = 'ship date') AS VARCHAR)
  UNION ALL SELECT 'dim_customer_rows', CAST((SELECT count(*) FROM dimc2) AS VARCHAR)
  UNION ALL SELECT 'dim_product_rows', CAST((SELECT count(*) FROM dimp2) AS VARCHAR)
  UNION ALL SELECT 'dim_product_open',
    CAST((SELECT count(*) FROM dimp2 WHERE effective_end_date IS NULL) AS VARCHAR)
  UNION ALL SELECT 'dim_product_closed',
    CAST((SELECT count(*) FROM dimp2 WHERE effective_end_date IS NOT NULL) AS VARCHAR)
  UNION ALL SELECT 'excluded_lines_run_ii', CAST((SELECT count(*) FROM excluded) AS VARCHAR)
  UNION ALL SELECT 'watermark', '2026-12-30 12:00:00'
)"""

PRODUCT_VERSIONING_VIOLATIONS = TWO_RUN_CTES + """,
ordered AS (
  SELECT *, lead(effective_start_date) OVER (PARTITION BY product_alt_key
                                             ORDER BY effective_start_date, product_key) AS nxt
  FROM dimp2
)
SELECT DISTINCT product_alt_key, violation FROM (
  SELECT product_alt_key, 'several open versions' AS violation FROM dimp2
  GROUP BY product_alt_key HAVING count(*) FILTER (WHERE effective_end_date IS NULL) > 1
  UNION ALL SELECT product_alt_key, 'no open version' FROM dimp2
  GROUP BY product_alt_key HAVING count(*) FILTER (WHERE effective_end_date IS NULL) = 0
  UNION ALL SELECT product_alt_key, 'end before start' FROM dimp2
  WHERE effective_end_date < effective_start_date
  UNION ALL SELECT product_alt_key, 'gap or overlap' FROM ordered
  WHERE effective_end_date IS NOT NULL AND nxt IS NOT NULL AND effective_end_date <> nxt
  UNION ALL SELECT product_alt_key, 'duplicate key' FROM dimp2 WHERE product_key IN (
    SELECT product_key FROM dimp2 GROUP BY product_key HAVING count(*) > 1)
)"""

TABLE_ROW_COUNTS_AFTER_RESET = TWO_RUN_CTES + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT unnest(['stg_address', 'stg_shop_customer', 'stg_customer_address', 'stg_product',
                 'stg_product_category', 'stg_product_model', 'stg_product_description',
                 'stg_model_description', 'stg_order_header', 'stg_order_detail',
                 'fact_sales', 'dim_customer', 'dim_product']) AS table_name, 0 AS row_count
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar)
  UNION ALL SELECT 'watermark', 1
  UNION ALL SELECT 'fact_sales_bad_rows', (SELECT count(*) FROM resolved WHERE reason IS NOT NULL)
)"""

def _run_series_ctes(times: list[str]) -> str:
    """CTEs of consecutive load runs: run 1 initial, each later run from the previous one.

    Run ``k`` stages rows modified after run ``k-1``'s job time (1900 for the
    first run), merges both dimensions into run ``k-1``'s and resolves its
    facts against run ``k``'s dimensions.
    """
    parts = [CALENDAR_CTE.strip(), OFFICE_CTE.strip(), DESCRIPTION_CTE.strip()]
    facts = []
    for k, hi in enumerate(times, start=1):
        lo = W0 if k == 1 else times[k - 2]
        parts.append(f"cb{k} AS ({_latest('shop_customer', 'customer_id', _window(lo, hi))})")
        parts.append(f"cs{k} AS ({_customer_shape(f'cb{k}')})")
        parts.append(f"pb{k} AS ({_latest('product', 'product_id', _window(lo, hi))})")
        parts.append(f"ps{k} AS ({_product_shape(f'pb{k}')})")
        if k == 1:
            parts.append(f"""dimc1 AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
         customer_id AS customer_alt_key, * EXCLUDE (customer_id) FROM cs1)""")
            parts.append(f"""dimp1 AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id AS product_alt_key,
         {_PRODUCT_COLS}, {hi} AS effective_start_date,
         CAST(NULL AS TIMESTAMP) AS effective_end_date
  FROM ps1)""")
        else:
            p = k - 1
            parts.append(f"""dimc{k} AS (
  SELECT d.customer_key, d.customer_alt_key,
         {", ".join(f"CASE WHEN b.customer_id IS NOT NULL THEN b.{a} ELSE d.{a} END AS {a}"
                    for a in _CUSTOMER_ATTRS)}
  FROM dimc{p} d LEFT JOIN cs{k} b ON b.customer_id = d.customer_alt_key
  UNION ALL
  SELECT (SELECT coalesce(max(customer_key), 0) FROM dimc{p})
           + row_number() OVER (ORDER BY b.customer_id), b.customer_id,
         {", ".join(f"b.{a}" for a in _CUSTOMER_ATTRS)}
  FROM cs{k} b WHERE b.customer_id NOT IN (SELECT customer_alt_key FROM dimc{p}))""")
            parts.append(f"""cls{k} AS (
  SELECT b.*, CASE WHEN o.product_key IS NULL THEN 'New'
                   WHEN {_CHANGED} THEN 'Changed'
                   WHEN coalesce(b.sell_end_date, {W0}) <> coalesce(o.sell_end_date, {W0})
                     THEN 'SellEndDateChanged'
                   ELSE 'Unchanged' END AS change_type
  FROM ps{k} b LEFT JOIN (SELECT * FROM dimp{p} WHERE effective_end_date IS NULL) o
    ON o.product_alt_key = b.product_id)""")
            parts.append(f"""dimp{k} AS (
  SELECT d.product_key, d.product_alt_key, d.product_number, d.product_name, d.product_model,
         d.category, d.sub_category, d.description, d.sell_start_date,
         CASE WHEN c.change_type = 'SellEndDateChanged' THEN c.sell_end_date
              ELSE d.sell_end_date END AS sell_end_date,
         d.size, d.color, d.weight, d.cost, d.price, d.effective_start_date,
         CASE WHEN c.change_type = 'Changed' AND d.effective_end_date IS NULL THEN {hi}
              ELSE d.effective_end_date END AS effective_end_date
  FROM dimp{p} d LEFT JOIN cls{k} c ON c.product_id = d.product_alt_key
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM dimp{p})
           + row_number() OVER (ORDER BY product_id),
         product_id, {_PRODUCT_COLS}, {hi}, CAST(NULL AS TIMESTAMP)
  FROM cls{k} WHERE change_type IN ('New', 'Changed'))""")
        parts.append(_facts(str(k), lo, hi, f"dimc{k}", f"dimp{k}").strip())
        facts.append(f"SELECT * FROM resolved{k}")
    parts.append("resolved AS (" + " UNION ALL ".join(facts) + ")")
    return "WITH " + ",\n".join(parts) + "\n"


SERIES_TIMES = [f"TIMESTAMP '{y}-12-31 00:00:00'" for y in range(2019, 2026)] + [J2]

FACTS_OF_YEARLY_RUN_SERIES = _run_series_ctes(SERIES_TIMES) + """
SELECT sales_order_id, sales_order_detail_id, batch_month, batch_year, order_date_key,
       ship_date_key, sub_total, freight, tax, total_amount, customer_key, product_key,
       unit_price, quantity, discount, line_total
FROM resolved WHERE reason IS NULL"""
