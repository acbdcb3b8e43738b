"""Comparisons and repairs against SQL, and fact repair on a small made-up warehouse."""

from __future__ import annotations

import datetime as dt

import pytest

from starwright.plans import comparisons


def test_address_changes(spark):
    """Made-up states: 1 moves there and back, 2 loses its state, 3 is gone, 4 is new, 5 is saved twice at once."""
    columns = ("address_id long, address_line1 string, city string, state_province string, country_region string, "
               "modified_date timestamp_ntz")
    year = {y: dt.datetime(y, 1, 1) for y in range(2020, 2026)}
    listed = spark.createDataFrame([(1, "A", "X", None, "F", year[2024]), (2, "B", "X", None, "F", year[2024]),
                                    (4, "D", "X", None, "F", year[2024]), (5, "E", "X", None, "F", year[2021])], columns)
    history = spark.createDataFrame(
        [(1, "A", "X", None, "F", year[2020]), (1, "Z", "X", None, "F", year[2023]), (2, "B", "X", "S", "F", year[2020]),
         (3, "C", "X", None, "F", year[2020]), (5, "old", "X", None, "F", year[2021])], columns)
    found = comparisons.changes_between(listed, history, year[2022], year[2025]).collect()
    assert {r.address_id: r.change_type for r in found} == {2: "changed", 3: "removed", 4: "added"}
