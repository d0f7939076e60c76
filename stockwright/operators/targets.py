"""Sell-in targets, and allocation across SKUs of the target value not covered by regular orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.functions.numbers import (
    SumAggregator,
    clip_at_zero,
    least_or_null,
    deterministic_sum,
    zero_if_null,
)
from stockwright.functions.text import date_sql, folded
from stockwright.operators.demand import total_weekly_rate
from stockwright.operators.joins import salted_join
from stockwright.operators.masters import with_distributor_facts
from stockwright.settings import Settings


def get_month_targets(targets: DataFrame, settings: Settings) -> DataFrame:
    """Return the target month's sell-in records, with `distributor_key` and one target column per brand."""
    in_month = settings.target_month.holds(date_sql("calendar_date"))
    month_targets = targets.filter(
        (F.upper("type_subject") == settings.target_type) & in_month
    )
    return month_targets.select(
        folded("distributor").alias("distributor_key"),
        *settings.target_columns.values(),
    )


def with_max_targets(
    distributors: DataFrame, targets: DataFrame, settings: Settings
) -> DataFrame:
    """Add each brand's maximum target for the month and `target_entries`, the distributor's target record count."""
    max_targets = [
        F.max(column).alias(column) for column in settings.target_columns.values()
    ]
    grouped_targets = get_month_targets(targets, settings).groupBy("distributor_key")
    return with_distributor_facts(
        distributors,
        grouped_targets.agg(F.count("*").alias("target_entries"), *max_targets),
    )


def with_each_target(
    df: DataFrame, targets: DataFrame, settings: Settings
) -> DataFrame:
    """Left join the month's targets by distributor, producing one row per target record.

    Spark can split a skewed key on the targets side only in an inner join, so unmatched rows are
    found separately and unioned back with null targets.
    """
    month_targets = get_month_targets(targets, settings)
    target_keys = month_targets.select("distributor_key").distinct()
    unmatched_df = salted_join(
        df, target_keys, ["distributor_key"], "anti", spread_by=["distributor_code"]
    )
    return df.join(month_targets, "distributor_key").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def brand_target(settings: Settings) -> Column:
    """Return the value of the target column for the row's brand, or null if the brand has none."""
    cases = (
        F.when(F.col("brand_key") == brand, F.col(column))
        for brand, column in settings.target_columns.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("double"))


def remaining_target(target: Column, ordered_value: Column) -> Column:
    """Return the target minus the value ordered so far, clipped at zero, or null if there is no target."""
    return clip_at_zero(target - zero_if_null(ordered_value))


def brand_total_aggregates(
    basis: str, settings: Settings, sum_fn: SumAggregator
) -> list[Column]:
    """Return the aggregates per distributor and brand that `planned_value` requires.

    The input must contain `total_stock` and the monthly demand, buffer value and headroom value
    columns for the given demand `basis`.
    """
    monthly_qty = F.col(f"monthly_{basis}_qty")
    headroom = F.col(f"headroom_{basis}_value")
    cover_weeks = F.try_divide(
        sum_fn(F.col("total_stock")), total_weekly_rate(monthly_qty, settings, sum_fn)
    )
    return [
        cover_weeks.alias(f"brand_{basis}_cover"),
        zero_if_null(deterministic_sum(F.col(f"buffer_{basis}_value"), sum_fn)).alias(
            f"brand_{basis}_buffer"
        ),
        zero_if_null(deterministic_sum(headroom, sum_fn)).alias(
            f"brand_{basis}_headroom"
        ),
        total_weekly_rate(F.when(headroom > 0, monthly_qty), settings, sum_fn).alias(
            f"brand_{basis}_open_rate"
        ),
    ]


def planned_value(basis: str, settings: Settings) -> Column:
    """Return a SKU's buffer value plus its share of the brand's unmet `remaining_target`.

    The result is 0 for an overstocked brand. Otherwise the shortfall is allocated to SKUs with headroom
    in proportion to their sales rate, capped at each SKU's headroom. If the shortfall exceeds the
    brand's total headroom, every SKU uses its full headroom.
    """
    buffer = F.col(f"buffer_{basis}_value")
    headroom = F.col(f"headroom_{basis}_value")
    shortfall = F.col("remaining_target") - F.col(f"brand_{basis}_buffer")
    weighted_shortfall = clip_at_zero(F.col(f"weekly_{basis}_qty") * shortfall)
    share = zero_if_null(
        F.try_divide(weighted_shortfall, F.col(f"brand_{basis}_open_rate"))
    )
    return (
        F.when(F.col(f"brand_{basis}_cover") >= settings.max_cover_weeks, 0.0)
        .when(F.col(f"brand_{basis}_headroom") < shortfall, buffer + headroom)
        .otherwise(buffer + least_or_null(share, headroom))
    )


def allocate_by_water_filling(
    df: DataFrame, group_window: WindowSpec, budget: Column, cap: Column, weight: Column
) -> DataFrame:
    """Add `extra_value`: each group's `budget` allocated by positive `weight`, limited to each row's `cap`.

    The excess from capped rows is redistributed to the others without iteration. Rows reach their cap
    in order of cap / weight. Assuming that all preceding rows are capped gives each row a candidate
    water level, remaining budget / remaining weight. The actual level is the maximum candidate.
    """
    ordered_window = group_window.orderBy(cap / weight)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget - zero_if_null(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - zero_if_null(
        F.sum(weight).over(preceding_window)
    )
    return (
        df.withColumn("_level", F.try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "extra_value", F.least(cap, F.max("_level").over(group_window) * weight)
        )
        .drop("_level")
    )
