"""On clean input the source report and the star report agree after each run.

The tables are built here: every customer has exactly one main office whose
address exists, every product has a two-level category, ship dates are set
and every timestamp is at midnight, and no row is ever edited.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from starwright.plans import jobs
from starwright.plans.scenario import RUN_I_TIME
from starwright.sources.schemas import SOURCE_SCHEMAS


def _write_clean_sources(spark, folder: str, seed: int = 11) -> None:
    rng = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    # All names, companies and contact values are made up for the test.
    customers = [(c, None, f"First{c}", None, f"Last{c}", None, f"Company {c}",
                  f"c{c}@shop.test", f"555-{c:04d}", base) for c in range(1, 41)]
    addresses = [(100 + c, f"{c} Main Street", "Town", None, rng.choice(["CountryA", "CountryB"]),
                  base) for c in range(1, 41)]
    bridge = [(c, 100 + c, "Main Office", base) for c in range(1, 41)]
    categories = [(1, None, "Bikes"), (2, None, "Parts"), (101, 1, "Road"), (102, 1, "Mountain"),
                  (201, 2, "Wheels")]
    models = [(1, "Model One"), (2, "Model Two")]
    descriptions = [(1, "An English text."), (2, "Un texte.")]
    model_desc = [(1, 1, "en"), (2, 1, "en"), (2, 2, "fr")]
    products = [(p, f"Product {p}", f"P-{p}", "Black", Decimal("60.0000"),
                 Decimal(f"{100 + p}.0000"), "M", Decimal("1.00"),
                 rng.choice([101, 102, 201]), rng.choice([1, 2]), base, None, base)
                for p in range(1, 16)]
    headers, lines = [], []
    line_id = 1
    for order in range(1, 301):
        day = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 2400))
        ship = day + dt.timedelta(days=rng.randint(1, 20))
        items = []
        for _ in range(rng.randint(1, 6)):
            p = rng.randint(1, 15)
            qty = Decimal(rng.randint(1, 5))
            price = Decimal(f"{100 + p}.0000")
            disc = Decimal(rng.choice(["0.0000", "0.0500", "0.1000"]))
            total = (price * (1 - disc) * qty).quantize(Decimal("0.0001"))
            items.append((line_id, order, p, qty, price, disc, total, day))
            line_id += 1
        sub = sum(i[6] for i in items)
        tax = (sub * Decimal("0.08")).quantize(Decimal("0.0001"))
        freight = Decimal("5.0000")
        headers.append((order, rng.randint(1, 40), day, ship, day.year, day.month, sub, tax,
                        freight, sub + tax + freight, day))
        lines.extend(items)
    tables = {"shop_customer": customers, "address": addresses, "customer_address": bridge,
              "product_category": categories, "product_model": models,
              "product_description": descriptions, "model_description": model_desc,
              "product": products, "order_header": headers, "order_detail": lines}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(
            os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def clean_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_clean_sources(spark, folder)
    return folder


def test_reports_agree_after_each_run(spark, clean_dir):
    result = {(r["run"], r["metric"]): r["value"]
              for r in jobs.two_run_verification(spark, clean_dir).collect()}
    for run in ("I", "II"):
        assert result[(run, "source_rows")] == result[(run, "star_rows")] > 0
        for metric in ("only_source", "only_star", "order_count", "total_sales", "gross_sales",
                       "avg_discount_per_unit", "avg_days_to_ship", "tax_ratio",
                       "freight_ratio"):
            assert result[(run, metric)] == 0, (run, metric)


def test_clean_load_rejects_nothing(spark, clean_dir):
    assert jobs.fact_sales_rejects(spark, clean_dir).count() == 0
    facts = jobs.fact_sales_load(spark, clean_dir)
    assert facts.count() == spark.read.parquet(
        os.path.join(clean_dir, "order_detail.parquet")).count()
    assert facts.where(f"order_date_key <= {RUN_I_TIME:%Y%m%d}").count() > 0
