"""Hand-computed cases for the report arithmetic, the change rules and the lookups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from starwright.functions.calendar import dim_date
from starwright.functions.scalar import integer_mean, truncated_ratio, week_of_year
from starwright.operators import dimensions as D
from starwright.operators import facts as FX
from starwright.sources.extracts import extract_incremental
from starwright.sources.schemas import DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA

J = dt.datetime(2026, 12, 30, 12)


def _product_row(pid, **over):
    row = dict(product_id=pid, product_name="Road Frame", product_number=f"FR-{pid}",
               color="Red", size="58", weight=Dec("1.50"), cost=Dec("60.0000"),
               price=Dec("100.0000"), sell_start_date=dt.datetime(2020, 1, 1),
               sell_end_date=None, product_model="Road", category="Bikes",
               sub_category="Road Bikes", description="A frame.")
    row.update(over)
    return row


PRODUCT_BATCH = ("product_id bigint, product_name string, product_number string, color string, "
                 "size string, weight decimal(8,2), cost decimal(19,4), price decimal(19,4), "
                 "sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
                 "product_model string, category string, sub_category string, "
                 "description string")


def _dim_row(key, pid, start, end=None, **over):
    base = _product_row(pid, **over)
    return (key, pid, base["product_number"], base["product_name"], base["product_model"],
            base["category"], base["sub_category"], base["description"],
            base["sell_start_date"], base["sell_end_date"], base["size"], base["color"],
            Dec(str(base["weight"])) if base["weight"] is not None else None, base["cost"],
            base["price"], start, end)


def _classify(spark, dim_rows, batch_rows):
    dim = spark.createDataFrame(dim_rows, DIM_PRODUCT_SCHEMA)
    batch = spark.createDataFrame([tuple(r.values()) for r in batch_rows], PRODUCT_BATCH)
    classified = D.scd2_classify(D.current_versions(dim), batch)
    return dim, classified


START = dt.datetime(2022, 12, 30)


@pytest.mark.parametrize("change,expected", [
    (dict(price=Dec("110.0000")), "Changed"),
    (dict(color=""), "Unchanged"),
    (dict(weight=Dec("2.00"), description="Another text."), "Unchanged"),
    (dict(product_number="FR-X", product_model="Other"), "Unchanged"),
    (dict(sell_end_date=dt.datetime(2026, 6, 1)), "SellEndDateChanged"),
    (dict(price=Dec("110.0000"), sell_end_date=dt.datetime(2026, 6, 1)), "Changed"),
    (dict(name_case=True), "Changed"),
])
def test_change_rules(spark, change, expected):
    old = dict(color=None) if change == dict(color="") else {}
    if change.pop("name_case", False):
        change = dict(product_name="ROAD FRAME")
    dim, classified = _classify(spark, [_dim_row(1, 7, START, **old)],
                                [_product_row(7, **{**old, **change})])
    assert classified.first()["change_type"] == expected


def test_null_cost_equals_zero(spark):
    _, classified = _classify(spark, [_dim_row(1, 7, START, cost=None)],
                              [_product_row(7, cost=Dec("0.0000"))])
    assert classified.first()["change_type"] == "Unchanged"


def test_new_product_and_keys_after_largest(spark):
    dim, classified = _classify(spark, [_dim_row(5, 7, START)], [_product_row(9), _product_row(8)])
    out = D.scd2_apply(dim, classified, J)
    keys = {r["product_alt_key"]: r["product_key"] for r in out.collect()}
    assert keys == {7: 5, 8: 6, 9: 7}


def test_changed_closes_and_opens_at_job_time(spark):
    dim, classified = _classify(spark, [_dim_row(1, 7, START)], [_product_row(7, price=Dec("110"))])
    rows = sorted(D.scd2_apply(dim, classified, J).collect(), key=lambda r: r["product_key"])
    assert [(r["product_key"], r["price"], r["effective_start_date"], r["effective_end_date"])
            for r in rows] == [(1, Dec("100.0000"), START, J), (2, Dec("110.0000"), J, None)]


def test_sell_end_overwrites_every_version(spark):
    dim, classified = _classify(
        spark, [_dim_row(1, 7, START, dt.datetime(2024, 1, 1)),
                _dim_row(2, 7, dt.datetime(2024, 1, 1), price=Dec("110.0000"))],
        [_product_row(7, price=Dec("110.0000"), sell_end_date=dt.datetime(2026, 6, 1))])
    rows = D.scd2_apply(dim, classified, J).collect()
    assert len(rows) == 2
    assert {r["sell_end_date"] for r in rows} == {dt.datetime(2026, 6, 1)}


def test_price_and_sell_end_together_only_new_version_ends(spark):
    dim, classified = _classify(
        spark, [_dim_row(1, 7, START)],
        [_product_row(7, price=Dec("110.0000"), sell_end_date=dt.datetime(2026, 6, 1))])
    rows = {r["product_key"]: r for r in D.scd2_apply(dim, classified, J).collect()}
    assert rows[1]["sell_end_date"] is None
    assert rows[2]["sell_end_date"] == dt.datetime(2026, 6, 1)


CUSTOMERS = "customer_id bigint, title string, first_name string, last_name string, " \
            "company_name string, email_address string, phone string"
BRIDGE = "customer_id bigint, address_id bigint, address_type string"
ADDRESSES = "address_id bigint, address string, city string, state string, region string, " \
            "country string"


def test_customer_source_offices(spark):
    # Names, phones and addresses are made up for the test.
    customers = spark.createDataFrame([
        (1, None, "  Ann ", "Lee", "A Co", "a@x.test", "555-0100"),
        (2, None, "Bob", None, None, None, None),
        (3, "Mr.", "Cai", "Wu", None, None, None),
        (4, None, "Dee", "Ng", None, None, None)], CUSTOMERS)
    bridge = spark.createDataFrame([
        (1, 12, "Main Office"), (1, 11, "main office "), (2, 21, "Shipping"),
        (3, 31, "MAIN OFFICE"), (4, 99, "Main Office"), (4, 41, "Home")], BRIDGE)
    addresses = spark.createDataFrame([
        (11, "1 First St", "Town ", "ST", "CountryA", "CountryA"),
        (12, "2 Second St", "City", None, "CountryB", "CountryB"),
        (31, "3 Third St", "Ville", None, None, None)], ADDRESSES)
    out = {r["customer_id"]: r for r in D.customer_source(customers, bridge, addresses).collect()}
    assert out[1]["name"] == "Ann Lee" and out[1]["office_address"] == "1 First St"
    assert out[1]["city"] == "Town "
    assert out[2]["name"] is None and out[2]["office_address"] is None
    assert out[3]["office_address"] == "3 Third St"
    assert out[4]["office_address"] is None


def test_scd1_overwrites_nulls_and_keeps_keys(spark):
    # Customer values are made up for the test.
    # In dimension column order: company, name, title, phone, email, address, city, state, country.
    attrs = ("A Co", "Ann Lee", "Mr.", "555-0100", "a@x.test", "1 First St", "Town", "ST", "X")
    dim = spark.createDataFrame([(3, 10, *attrs), (4, 11, *attrs)], DIM_CUSTOMER_SCHEMA)
    batch = spark.createDataFrame(
        [(10, "Mr.", "Ann Lee", "A Co", "a@x.test", None, "1 First St", "Town", "ST", "X"),
         (12, None, "New One", None, None, None, None, None, None, None)],
        "customer_id bigint, title string, name string, company_name string, email string, "
        "phone string, office_address string, city string, state string, country string")
    out = {r["customer_alt_key"]: r for r in D.scd1_upsert(dim, batch).collect()}
    assert out[10]["customer_key"] == 3 and out[10]["phone"] is None
    assert out[11]["phone"] == "555-0100"
    assert out[12]["customer_key"] == 5


def test_extract_window_is_strict_at_watermark(spark):
    w, j = dt.datetime(2022, 12, 30), dt.datetime(2026, 12, 30, 12)
    df = spark.createDataFrame([(1, w), (2, w + dt.timedelta(seconds=1)), (3, j),
                                (4, j + dt.timedelta(seconds=1))],
                               "id bigint, modified_date timestamp_ntz")
    assert sorted(r["id"] for r in extract_incremental(df, w, j).collect()) == [2, 3]


HEADERS = ("sales_order_id bigint, customer_id bigint, order_date timestamp_ntz, "
           "ship_date timestamp_ntz, batch_year int, batch_month int, sub_total decimal(19,4), "
           "tax_amt decimal(19,4), freight decimal(19,4), total_due decimal(19,4), "
           "modified_date timestamp_ntz")
LINES = ("sales_order_detail_id bigint, order_id bigint, product_id bigint, "
         "order_qty decimal(19,4), unit_price decimal(19,4), unit_price_discount decimal(19,4), "
         "line_total decimal(19,4), modified_date timestamp_ntz")


def test_fact_lookups_and_reject_reasons(spark):
    day = dt.datetime(2024, 3, 1)
    one = Dec("1.0000")
    headers = spark.createDataFrame([
        (1, 100, day, None, 2024, 3, one, one, one, one, day),           # NULL ship date
        (2, 999, day, day, 2024, 3, one, one, one, one, day),            # unknown customer
        (3, 100, day + dt.timedelta(hours=2), day, 2024, 3, one, one, one, one, day),
        (4, 100, day, dt.datetime(2031, 1, 1), 2024, 3, one, one, one, one, day),
        (5, 100, J, J.replace(hour=0) + dt.timedelta(days=1), 2026, 12, one, one, one, one, day),
        (6, 100, J + dt.timedelta(seconds=1), None, 2026, 12, one, one, one, one, day),
    ], HEADERS)
    lines = spark.createDataFrame([
        (10, 1, 7, one, one, Dec("0"), one, day), (20, 2, 8, one, one, Dec("0"), one, day),
        (30, 3, 7, one, one, Dec("0"), one, day), (40, 4, None, one, one, Dec("0"), one, day),
        (41, 4, 7, one, one, Dec("0"), one, day), (50, 5, 7, one, one, Dec("0"), one, day),
        (60, 6, 7, one, one, Dec("0"), one, day),
    ], LINES)
    customers = spark.createDataFrame([(1, 100, *([None] * 9))], DIM_CUSTOMER_SCHEMA)
    products = spark.createDataFrame([_dim_row(1, 7, START)], DIM_PRODUCT_SCHEMA)
    lines_in_window = FX.windowed_lines(headers, lines, dt.datetime(2022, 12, 30), J)
    resolved = FX.resolve_lines(lines_in_window, customers, products, dim_date(spark))
    got = {r["sales_order_detail_id"]: (r["reason"], r["order_date_key"], r["ship_date_key"])
           for r in resolved.collect()}
    assert got[10] == (None, 20240301, 20240301)
    assert got[20][0] == "customer"
    assert got[30][0] == "order date"
    assert got[40][0] == "product"
    assert got[41][0] == "ship date"
    assert got[50][0] == "order date"  # dated at the job time: inside, but not at midnight
    assert 60 not in got  # dated after the job time: outside the window


def test_customers_are_looked_up_once_per_order(spark):
    day, one = dt.datetime(2024, 3, 1), Dec("1.0000")
    headers = spark.createDataFrame([(i, c, day, day, 2024, 3, one, one, one, one, day) for i, c in ((1, 100), (2, 999))],
                                    HEADERS)
    lines = spark.createDataFrame([(i, i // 10, 7, one, one, Dec("0"), one, day) for i in (10, 11, 20)], LINES)
    customers = spark.createDataFrame([(1, 100, *([None] * 9))], DIM_CUSTOMER_SCHEMA)
    products = spark.createDataFrame([_dim_row(1, 7, START)], DIM_PRODUCT_SCHEMA)
    keyed = FX.windowed_lines(headers, lines, dt.datetime(2022, 12, 30), J, customers)
    assert {r["sales_order_detail_id"]: r["customer_key"] for r in keyed.collect()} == {10: 1, 11: 1, 20: None}
    resolved = FX.resolve_lines(keyed, customers, products, dim_date(spark))
    assert {r["sales_order_detail_id"]: r["reason"] for r in resolved.collect()} == {10: None, 11: None, 20: "customer"}


def test_integer_mean_and_ratio_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (-4,)], "x int")
    assert df.agg(integer_mean(F.col("x"))).first()[0] == -3
    row = spark.range(1).select(
        truncated_ratio(F.lit(Dec("-1.0000")), F.lit(Dec("3.0000"))).alias("a"),
        truncated_ratio(F.lit(Dec("2.0000")), F.lit(Dec("3.0000"))).alias("b"),
        truncated_ratio(F.lit(Dec("1.0000")), F.lit(Dec("0.0000"))).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (Dec("-0.333333"), Dec("0.666666"), None)


def test_calendar_laws(spark):
    cal = dim_date(spark)
    assert cal.count() == 11323
    first = cal.where("date_key = 20000101").first()
    assert (first["day_number_of_week"], first["week_number_of_year"],
            first["day_name_of_week"], first["month_name"]) == (7, 1, "Saturday", "January")
    week54 = sorted(str(r[0]) for r in cal.where("week_number_of_year = 54")
                    .select("full_date_alternate_key").collect())
    assert week54 == ["2000-12-31", "2028-12-31"]
    iso = cal.where(F.col("week_number_of_year") != F.weekofyear("full_date_alternate_key"))
    assert iso.count() > 0
    assert cal.where(week_of_year(F.col("full_date_alternate_key")).isNull()).count() == 0
