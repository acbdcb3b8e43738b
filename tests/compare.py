"""Helpers to compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("address", "shop_customer", "customer_address", "product",
                 "product_category", "product_model", "product_description",
                 "model_description", "order_header", "order_detail", "address_history")


def duckdb_rows(src_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        path = os.path.join(src_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if isinstance(value, Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(Decimal(value)))
    if isinstance(value, dt.datetime):
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    return ("s", value)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.collect()]


def assert_same_rows(spark_df, src_dir: str, sql: str, columns: list[str] | None = None,
                     ordered: bool = False) -> int:
    names, expected = duckdb_rows(src_dir, sql)
    columns = columns or [c for c in spark_df.columns if c in names]
    positions = [names.index(c) for c in columns]
    want = [tuple(normalize(row[i]) for i in positions) for row in expected]
    got = [tuple(normalize(v) for v in row) for row in spark_rows(spark_df, columns)]
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)
    return len(got)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} vs {len(want)} rows; unexpected {extra}; missing {missing}"
