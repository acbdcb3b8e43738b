"""Column functions shared by the loads and the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Amounts are exact decimals throughout; no value passes through a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_SCALE = 6


def trimmed_name(first: Column | str, last: Column | str) -> Column:
    """``trim(first) + ' ' + trim(last)``; NULL when either part is NULL.

    Only blanks are stripped; case and Unicode are kept.
    """
    return F.concat(F.trim(F.col(first) if isinstance(first, str) else first),
                    F.lit(" "),
                    F.trim(F.col(last) if isinstance(last, str) else last))


def concat_null_as_empty(*parts: Column) -> Column:
    """Concatenation that reads a NULL part as the empty string (never NULL)."""
    return F.concat_ws("", *parts)


def zero_padded(value: Column, width: int = 4) -> Column:
    """The last ``width`` characters of ``'0' * width`` followed by the value."""
    return F.right(F.concat(F.lit("0" * width), value.cast("string")), F.lit(width))


def char_length(text: Column) -> Column:
    """Length in characters (code points)."""
    return F.char_length(text)


def date_key(day: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_of_week(day: Column) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(day)


def week_of_year(day: Column) -> Column:
    """Week number where weeks start on Sunday and 1 January is in week 1 (1-54).

    This is not the ISO week: ``(day_of_year + weekday(1 January) - 2) div 7 + 1``.
    """
    first_of_year = F.trunc(day.cast("date"), "year")
    offset = F.dayofyear(day) + F.dayofweek(first_of_year) - F.lit(2)
    return (integral_divide(offset, F.lit(7)) + F.lit(1)).cast("int")


def day_name(day: Column) -> Column:
    """Full English weekday name, e.g. ``Saturday``."""
    return F.date_format(day, "EEEE")


def month_name(day: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(day, "MMMM")


def semester(month: Column) -> Column:
    """Calendar semester: 1 for January to June, else 2."""
    return F.when(month <= 6, F.lit(1)).otherwise(F.lit(2)).cast("int")


def month_end(year: Column, month: Column) -> Column:
    """Last day of the month (year, month)."""
    return F.last_day(F.make_date(year, month, F.lit(1)))


def days_between(start: Column, end: Column) -> Column:
    """Day boundaries crossed from ``start`` to ``end``; times of day ignored."""
    return F.datediff(end.cast("date"), start.cast("date"))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def midnight(day: Column) -> Column:
    """A date as the timestamp of its midnight."""
    return day.cast("timestamp_ntz")


def round_half_away(value: Column, scale: int = 4) -> Column:
    """Decimal rounding, half away from zero (Spark's ``round``, not ``bround``)."""
    return F.round(value, scale)


def integral_divide(left: Column, right: Column) -> Column:
    """Exact integer division truncated toward zero (SQL ``div``)."""
    return F.call_function("div", left, right)


def truncated_ratio(numerator: Column, denominator: Column,
                    scale: int = RATIO_SCALE) -> Column:
    """``numerator / denominator`` truncated toward zero to ``scale`` decimals.

    The quotient of exact decimals is taken as an integer of the scaled
    numerator, so no rounding step can push the last digit up.  A zero or
    NULL denominator gives NULL.  The numerator may carry up to 8 decimals
    and 22 integer digits.
    """
    # decimal(30,8) x decimal(7,0) fits 38 digits, so the scaled value is exact.
    scaled = numerator.cast("decimal(30,8)") * F.lit(Decimal(10 ** scale))
    quotient = integral_divide(scaled, F.nullif(denominator, F.lit(0)))
    step = F.lit(Decimal(1).scaleb(-scale))
    return (quotient.cast("decimal(38,0)") * step).cast(f"decimal(38,{scale})")


def integer_mean(value: Column) -> Column:
    """Mean of integers truncated toward zero, NULLs skipped; NULL when none."""
    return integral_divide(F.sum(value), F.nullif(F.count(value), F.lit(0))).cast("int")


def null_default(value: Column, default: Column) -> Column:
    """``value``, or ``default`` when it is NULL."""
    return F.coalesce(value, default)


def row_uuid() -> Column:
    """A random row identifier (version 4 UUID text)."""
    return F.expr("uuid()")


def apply_defaults(df, defaults: dict):
    """Replace NULLs (or add missing columns) with each column's default value."""
    out = df
    for name, value in defaults.items():
        default = value if isinstance(value, Column) else F.lit(value)
        out = out.withColumn(name, F.coalesce(F.col(name), default) if name in df.columns
                             else default)
    return out
