"""Small made-up stars with known margins, cube cells, address versions and broken keys."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as Dec

import pytest

from starwright.functions.calendar import dim_date
from starwright.operators.quality import star_key_checks
from starwright.plans import analyses as A

FACTS = ("sales_order_id bigint, sales_order_detail_id bigint, customer_key bigint, product_key bigint, "
         "order_date_key int, ship_date_key int, quantity int, line_total decimal(19,4), "
         "total_amount decimal(19,4)")


@pytest.fixture(scope="module")
def star(spark):
    """Order 1 spans two categories, one without a cost, and its total was edited."""
    facts = spark.createDataFrame([
        (1, 10, 1, 1, 20240105, 20240106, 2, Dec(50), Dec(100)),
        (1, 11, 1, 2, 20240105, 20240106, 1, Dec(30), Dec(110)),
        (2, 12, 2, 1, 20240210, None, 1, Dec(20), Dec(25))], FACTS)
    customers = spark.createDataFrame([(1, "France"), (2, None)], "customer_key bigint, country string")
    products = spark.createDataFrame(
        [(1, "Bikes", "Road", Dec(22)), (2, None, None, None)],
        "product_key bigint, category string, sub_category string, cost decimal(19,4)")
    return facts, customers, products, dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def test_margin_uses_only_lines_with_a_cost(star):
    facts, _, products, calendar = star
    rows = {r["category"]: r for r in A.margin_by_quarter(facts, products, calendar).collect()}
    assert tuple(rows["Bikes"])[4:] == (Dec(70), Dec(66), Dec(4), Dec("0.057142"), 0)
    assert tuple(rows[None])[4:] == (Dec(30), None, None, None, 1)


def test_cube_counts_each_order_total_once_per_cell(star):
    rows = A.cube(*star).collect()
    cells = {tuple(r)[:9]: tuple(r)[9:] for r in rows}
    assert len(cells) == len(rows)
    nothing = (None,) * 6
    assert cells[("all", "all", "all", *nothing)] == (2, 2, 4, Dec(100), Dec(135))
    assert cells[("all", "country", "all", *nothing)] == (1, 1, 1, Dec(20), Dec(25))
    assert cells[("all", "all", "category", None, None, None, None, "Bikes", None)] == (
        2, 2, 3, Dec(70), Dec(135))
    assert cells[("all", "all", "category", *nothing)] == (1, 1, 1, Dec(30), Dec(110))
    assert cells[("month", "all", "all", 2024, 1, 1, None, None, None)] == (1, 1, 3, Dec(80), Dec(110))


def test_cube_repeats_no_customer_for_each_cell_in_a_shuffle(star):
    plan = A.cube(*star)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert any("customer_key" in k for k in keys)
    assert all("," not in k for k in keys if "customer_key" in k or "sales_order_id" in k)


def test_address_versions_open_on_any_change_and_abut(spark):
    columns = ("address_id bigint, address_line1 string, city string, state_province string, "
               "country_region string, modified_date timestamp_ntz")
    day = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    history = spark.createDataFrame([
        (1, "A", "X", None, "FR", day[0]), (1, "A", "X", None, "FR", day[0]),
        (1, "A", "X", None, "FR", day[1]), (1, "a", "X", None, "FR", day[2]),
        (1, "old", "X", None, "FR", day[3])], columns)
    current = spark.createDataFrame([(1, "A", "X", None, "FR", day[3]), (2, "B", "Y", None, None, day[6])],
                                    columns)
    found = sorted((r["office_address"], r["effective_start_date"], r["effective_end_date"])
                   for r in A.address_versions(current, history, day[5]).collect())
    assert found == sorted([("A", day[0], day[2]), ("a", day[2], day[3]), ("A", day[3], None)],
                           key=lambda r: r[:2])


def test_key_checks_count_every_broken_row(star):
    facts, customers, products, calendar = star
    broken = star_key_checks(facts.unionAll(facts.where("sales_order_id = 2")),
                             customers.where("customer_key = 1"), products.unionAll(products), calendar)
    assert {r[0]: tuple(r)[1:] for r in broken.collect()} == {
        "pk dim_customer": (1, 0), "pk dim_product": (4, 4), "pk dim_date": (366, 0),
        "pk fact_sales": (4, 2), "fk customer_key": (4, 2), "fk product_key": (4, 0),
        "fk order_date_key": (4, 0), "fk ship_date_key": (4, 0)}
