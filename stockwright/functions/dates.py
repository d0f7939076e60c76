"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.numbers import clip_at_zero

DAYS_PER_WEEK = 7
SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_of(date_col: Column | str) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return F.trunc(date_col, "month")


def format_year_month(date_col: Column | str) -> Column:
    """Format `date_col` as yyyy-MM."""
    return F.substring_index(month_of(date_col).cast("string"), "-", 2)


def days_until(date_col: Column | str, end_date: date) -> Column:
    """Return the number of days from `date_col` to `end_date`, clipped at 0. Null if `date_col` is null."""
    return clip_at_zero(F.datediff(F.lit(end_date), date_col))


def days_left_in_month(date_col: Column | str) -> Column:
    """Return the number of days from `date_col` to the end of its month."""
    return F.datediff(F.last_day(date_col), date_col)
