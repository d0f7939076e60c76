"""Null-handling helpers and arithmetic with explicit null semantics.

Spark's `greatest` and `least` skip nulls, which would turn an unknown price or target into a
number. The versions here propagate nulls instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SumAggregator = Callable[[Column], Column]

FRACTION_SCALE = float(2**30)


def all_not_null(*col_names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return (
        F.expr(f"coalesce(`{value}`, 0)")
        if isinstance(value, str)
        else F.coalesce(value, F.lit(0))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def clip_at_zero(value: Column) -> Column:
    """Return max(value, 0), or null if `value` is null."""
    return F.when(value <= 0, 0).otherwise(value)


def least_or_null(left: Column, right: Column) -> Column:
    """Return min(left, right), or null if either is null."""
    return F.when(left.isNotNull() & right.isNotNull(), F.least(left, right))


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero."""
    return F.round(value).cast("bigint")


def deterministic_sum(value: Column, sum_fn: SumAggregator = F.sum) -> Column:
    """Aggregate function: sum doubles so that the result does not depend on row order.

    The last digits of a plain sum vary with partitioning, and rounding up to packs can amplify that into
    a whole pack. Integer and fractional parts (to a precision of 2**-30) are summed separately, as integers.
    `sum_fn` is the aggregation to use, for example a weighted or windowed sum.
    """
    integer_part = F.rint(value)
    return (
        sum_fn(integer_part)
        + sum_fn(F.rint((value - integer_part) * FRACTION_SCALE)) / FRACTION_SCALE
    )
