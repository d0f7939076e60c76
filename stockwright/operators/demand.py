"""Compute demand from sell-through, the largest source table.

Before any join or sort, a single aggregation pivots the sales lines into one row per key with one
column per month. Each demand rule is then an expression over those columns.

Two grains are used. A *pair* is a normalized distributor name and SKU. A *sales group* is finer-grained:
the name and SKU are only upper-cased, and the brand is kept as the distributor reported it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import lcm

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stockwright.functions.dates import month_of
from stockwright.functions.numbers import SumAggregator, all_not_null, zero_if_null
from stockwright.functions.reorder import RULES, weekly_rate
from stockwright.functions.text import replace_values, to_upper_key
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    pair_key_columns,
    with_pair_totals,
)
from stockwright.periods import Period
from stockwright.settings import Settings

SALES_GROUP_KEYS = ["distributor_name", "item_id", "brand"]


def month_column_name(month: Period) -> str:
    """Return the name of a month's net quantity column, which is null if the month has no quantity."""
    return f"qty_{month.first:%Y_%m}"


def monthly_sum_columns(period: Period, date_col: str) -> list[Column]:
    """Return one aggregate expression per month of `period`, summing `quantity` by `date_col`."""
    return [
        F.expr(
            f"sum(if({m.holds_sql(date_col)}, quantity, NULL)) AS {month_column_name(m)}"
        )
        for m in period.months
    ]


def total_qty(period: Period) -> Column:
    """Return the net quantity across all months, treating null months as 0."""
    return F.expr(
        " + ".join(
            f"coalesce({month_column_name(month)}, 0)" for month in period.months
        )
    )


def active_months(period: Period) -> Column:
    """Return the number of months with non-zero net sales."""
    return F.expr(
        " + ".join(
            f"if({month_column_name(month)} <> 0, 1, 0)" for month in period.months
        )
    )


def active_month_average(period: Period) -> Column:
    """Return average demand over active months, so pre-launch and out-of-stock months do not lower it."""
    return zero_if_null(F.try_divide(total_qty(period), active_months(period)))


def calendar_month_average(period: Period) -> Column:
    """Return average demand over all months of `period`."""
    return total_qty(period) / len(period.months)


def best_month_qty(period: Period) -> Column:
    """Return the maximum monthly quantity, or null if all months are null."""
    return F.greatest(
        F.lit(None), *(month_column_name(month) for month in period.months)
    )


def peak_month_qty(period: Period) -> Column:
    """Return peak monthly demand, falling back to the prior period's peak if it is null or 0."""
    recent_peak = best_month_qty(period)
    return F.when(recent_peak != 0, recent_peak).otherwise(best_month_qty(period.prior))


def group_sales_by_pair(sell_through: DataFrame) -> GroupedData:
    """Group the lines' `calendar_date` and `quantity` by pair in preparation for a wide aggregation.

    Sales are stored by day, so each scan task sees nearly every pair and would buffer a wide row for each.
    The narrow rows are therefore rebalanced first, letting Spark size the partitions and split skewed pairs.
    """
    raw_keys = ["distributor_name", "product_id"]
    lines = sell_through.select(*raw_keys, "calendar_date", "quantity").hint(
        "rebalance", *raw_keys
    )
    return lines.groupBy(*pair_key_columns(*raw_keys))


def pair_months(
    sell_through: DataFrame, period: Period, successors: Mapping[str, str] | None = None
) -> DataFrame:
    """Pivot the sales lines in `period` to one row per pair, with a quantity column per month."""
    return (
        sell_through.filter(period.holds("calendar_date"))
        .select(
            *pair_key_columns("distributor_name", "product_id"),
            "calendar_date",
            "quantity",
        )
        .withColumn(
            "distributor_key",
            replace_values(F.col("distributor_key"), successors or {}),
        )
        .groupBy(*DISTRIBUTOR_SKU_KEYS)
        .agg(*monthly_sum_columns(period, "calendar_date"))
    )


def with_demand(
    df: DataFrame, monthly_sales: DataFrame, period: Period, settings: Settings
) -> DataFrame:
    """Add each pair's total quantity, active month count, and monthly and weekly demand under both rules."""
    demand_df = monthly_sales.select(
        *DISTRIBUTOR_SKU_KEYS,
        total_qty(period).alias("total_qty"),
        active_months(period).alias("active_months"),
        active_month_average(period).alias("monthly_am_qty"),
        calendar_month_average(period).alias("monthly_lm_qty"),
    )
    return with_weekly_rates(with_pair_totals(df, demand_df), settings)


def with_weekly_rates(df: DataFrame, settings: Settings) -> DataFrame:
    """Add `weekly_am_qty` and `weekly_lm_qty`, derived from the monthly demand columns."""
    return df.withColumns(
        {
            f"weekly_{rule}_qty": weekly_rate(F.col(f"monthly_{rule}_qty"), settings)
            for rule in RULES
        }
    )


def total_weekly_rate(
    monthly_qty: Column, settings: Settings, sum_func: SumAggregator = F.sum
) -> Column:
    """Return an aggregate expression for the combined weekly rate of several SKUs, given their monthly averages.

    The averages are scaled to a common denominator and summed as whole numbers. Offsetting sales and returns
    then give exactly 0 instead of a floating-point residual that would hugely inflate weeks of cover.
    """
    denominator = float(lcm(*range(1, settings.demand_months + 1)))
    return weekly_rate(
        zero_if_null(sum_func(F.rint(monthly_qty * denominator))) / denominator,
        settings,
    )


def select_sales_group_lines(
    sell_through: DataFrame,
    period: Period,
    successors: Mapping[str, str] | None = None,
    succession: Period | None = None,
) -> DataFrame:
    """Select the sales group keys, `sales_month` and `quantity` of the lines in `period`.

    A retired distributor's lines are reassigned to its successor, limited to the months in `succession` if given.
    """
    lines = sell_through.filter(period.holds("calendar_date")).select(
        to_upper_key("distributor_name").alias("distributor_name"),
        to_upper_key("product_id").alias("item_id"),
        "brand",
        month_of("calendar_date").alias("sales_month"),
        "quantity",
    )
    in_succession_period = succession.holds("sales_month") if succession else None
    return lines.withColumn(
        "distributor_name",
        replace_values(
            F.col("distributor_name"), successors or {}, in_succession_period
        ),
    )


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum the output of `select_sales_group_lines` per sales group and month."""
    return lines.groupBy(*SALES_GROUP_KEYS, "sales_month").agg(
        F.sum("quantity").alias("quantity")
    )


def pivot_monthly_sales(
    lines: DataFrame, period: Period, keys: Sequence[str] = SALES_GROUP_KEYS
) -> DataFrame:
    """Pivot to one row per sales group, with a column for each month of `period` and its prior period.

    `is_recent` flags groups that have lines in `period` itself. Lines with a null name, SKU or brand
    cannot be matched across periods, so those groups get one row per period.
    """
    is_recent = period.holds("sales_month")
    return (
        lines.groupBy(
            *keys, (all_not_null(*SALES_GROUP_KEYS) | is_recent).alias("_period")
        )
        .agg(
            F.bool_or(is_recent).alias("is_recent"),
            *monthly_sum_columns(period.with_prior, "sales_month"),
        )
        .drop("_period")
    )
