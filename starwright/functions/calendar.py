"""The calendar dimension: one row per day with its integer key and attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import scalar as S
from starwright.sources.schemas import DIM_DATE_SCHEMA

CALENDAR_FIRST_DAY = dt.date(2000, 1, 1)
CALENDAR_LAST_DAY = dt.date(2030, 12, 31)


def date_series(spark: SparkSession, first: dt.date, last: dt.date,
                name: str = "day") -> DataFrame:
    """Every day from ``first`` to ``last``, both included.

    Generated with ``spark.range`` over day offsets, so the days are spread
    over the session's default parallelism instead of one array in one row.
    """
    if last < first:
        return spark.range(0).select(F.lit(None).cast("date").alias(name)).limit(0)
    days = (last - first).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def dim_date(spark: SparkSession, first: dt.date = CALENDAR_FIRST_DAY,
             last: dt.date = CALENDAR_LAST_DAY) -> DataFrame:
    """The calendar dimension for ``first``..``last`` with all twelve columns."""
    day = F.col("day")
    out = date_series(spark, first, last).select(
        S.date_key(day).alias("date_key"),
        day.alias("full_date_alternate_key"),
        S.day_of_week(day).alias("day_number_of_week"),
        S.day_name(day).alias("day_name_of_week"),
        F.dayofmonth(day).alias("day_number_of_month"),
        F.dayofyear(day).alias("day_number_of_year"),
        # The week number is never NULL for a real day; coalesce records that
        # in the schema so the column can be written as required.
        F.coalesce(S.week_of_year(day), F.lit(1)).alias("week_number_of_year"),
        S.month_name(day).alias("month_name"),
        F.month(day).alias("month_number_of_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.year(day).alias("calendar_year"),
        S.semester(F.month(day)).alias("calendar_semester"),
    )
    return _conform(out)


def _conform(df: DataFrame) -> DataFrame:
    """Apply the declared calendar schema; every column is required."""
    return df.to(DIM_DATE_SCHEMA)


def calendar_days_missing(calendar: DataFrame, days: DataFrame, day_col: str,
                          first: dt.date, last: dt.date) -> DataFrame:
    """Days of ``days`` inside ``first``..``last`` that have no calendar row."""
    wanted = (days.select(F.col(day_col).cast("date").alias("day"))
              .where(F.col("day").between(F.lit(first), F.lit(last))).distinct())
    return wanted.join(
        F.broadcast(calendar.select(F.col("full_date_alternate_key").alias("day"))),
        "day", "left_anti")
