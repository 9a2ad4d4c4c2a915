"""Column expressions shared by many jobs; all are built-in Spark expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_lower(col: str | Column) -> Column:
    """Trimmed, lower-cased code (null stays null)."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def norm_upper(col: str | Column) -> Column:
    """Trimmed, upper-cased code (null stays null)."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def net_price(price: str = "extended_price", discount: str = "discount") -> Column:
    """extended_price × (1 − discount), exact decimal, with a null discount counted as 0."""
    return F.col(price) * (F.lit(1) - F.coalesce(F.col(discount), F.lit(0).cast("decimal(4,2)")))


def exact_sum(col: Column, precision: int = 38, scale: int = 4) -> Column:
    """Decimal sum widened to ``DECIMAL(precision, scale)``."""
    return F.sum(col).cast(f"decimal({precision},{scale})")


def utc_ts(year: int, month: int = 1, day: int = 1) -> Column:
    """A UTC instant as a literal, comparable with TIMESTAMP columns (pushes down to Parquet)."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))


def utc_day(col: str) -> Column:
    return F.to_date(F.col(col))


def utc_hour(col: str) -> Column:
    return F.date_trunc("hour", F.col(col))


def utc_month(col: str) -> Column:
    return F.trunc(F.to_date(F.col(col)), "month")


def utc_week(col: str) -> Column:
    """Monday of the ISO week containing the instant."""
    return F.to_date(F.date_trunc("week", F.col(col)))


def micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def lang_code(col: str = "lang") -> Column:
    """Language trimmed, lower-cased, with any suffix from the first '-' removed; null → 'unknown'."""
    return F.coalesce(F.substring_index(norm_lower(col), "-", 1), F.lit("unknown"))


def exact_double_sum(col: str | Column) -> Column:
    """Sum of a DOUBLE column computed exactly (as DECIMAL(38,10)) and returned as DOUBLE,
    so the result does not depend on partitioning or addition order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,10)")).cast("double")
