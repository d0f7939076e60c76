"""Split regional allocations of new products (NPD) into per-distributor quotas.

Distributors can be heavily skewed by region, so regional totals are aggregated and joined back
rather than computed with a window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import (
    clip_at_zero,
    round_to_integer,
    all_not_null,
    zero_if_null,
)
from stockwright.operators.joins import (
    salted_join,
    hint_sort_merge,
    with_group_totals,
    with_running_total,
)
from stockwright.operators.masters import carries_brand, with_distributor_facts
from stockwright.periods import Period
from stockwright.settings import Settings

REGION_SKU = ["region", "sku"]
# Quota columns that the plans read after orders have been deducted.
REMAINING_QUOTA_COLUMNS = ["remaining_qty", "region_remaining_qty", "entries"]


def get_lead_brand_distributors(
    distributors: DataFrame,
    products: DataFrame,
    monthly_sales: DataFrame,
    sold_qty: Column,
    settings: Settings,
) -> DataFrame:
    """Return the distributors that carry the lead brand, each with its `weight`.

    `sold_qty` is an expression over the month columns of `monthly_sales`; the weight is its sum over the brand's SKUs.
    """
    lead_skus = products.filter(F.col("brand_key") == settings.lead_brand).select(
        "sku_key"
    )
    lead_sales = salted_join(
        monthly_sales,
        lead_skus,
        ["sku_key"],
        "inner",
        spread_by=["distributor_key"],
        small=True,
    )
    weights = lead_sales.groupBy("distributor_key").agg(F.sum(sold_qty).alias("weight"))
    lead_distributors = with_distributor_facts(
        distributors.filter(carries_brand(settings.lead_brand, settings.brand_codes)),
        weights,
    )
    return lead_distributors.select(
        "region",
        "distributor_code",
        "distributor",
        zero_if_null("weight").alias("weight"),
    )


def with_region_share(distributors: DataFrame) -> DataFrame:
    """Add `region_weight` and each distributor's `share` of it, which is null if the weights sum to 0."""
    id_cols = [name for name in distributors.columns if name != "weight"]
    with_totals_df = with_group_totals(
        distributors,
        ["region"],
        F.sum("weight").alias("region_weight"),
        spread_by=id_cols,
    )
    return with_totals_df.withColumn("share", F.try_divide("weight", "region_weight"))


def get_month_allocations(npd_allocation: DataFrame, month: Period) -> DataFrame:
    """Return each distinct `region`, `sku` and `allocation` in `month`, with its source row count as `entries`."""
    month_df = npd_allocation.filter(
        month.holds("calendar_date") & all_not_null("region")
    )
    return month_df.groupBy(*REGION_SKU, "allocation").agg(
        F.count("*").alias("entries")
    )


def sum_allocations(allocations: DataFrame) -> DataFrame:
    """Sum `allocation` per region and SKU, including top-ups."""
    return allocations.groupBy(*REGION_SKU).agg(
        F.sum(F.col("allocation") * F.col("entries")).alias("allocation")
    )


def compute_base_quotas(distributors: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return one row per allocation and distributor in its region, with the rounded pro rata quantity as `base_qty`."""
    quotas = salted_join(
        with_region_share(distributors),
        allocations,
        ["region"],
        "inner",
        spread_by=distributors.columns,
    )
    return quotas.withColumn(
        "base_qty", round_to_integer(F.col("allocation") * F.col("share"))
    )


def compute_integer_quotas(
    distributors: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Compute quotas like `compute_base_quotas`, but with a `quota_qty` that sums exactly to the allocation.

    Uses cumulative rounding: each quota is the difference between consecutive rounded running totals in
    its region, so it is within one unit of the exact share. Weights must be non-negative; if all of a region's
    weights are 0, its allocation is split evenly. An allocation with no distributors is kept as its own row.
    """
    with_max_df = with_group_totals(
        distributors,
        ["region"],
        F.max("weight").alias("_top"),
        spread_by=["distributor_code"],
    )
    weighted_df = with_max_df.withColumn(
        "weight", F.when(F.col("_top") > 0, F.col("weight")).otherwise(1)
    ).drop("_top")
    cumulative_df = with_running_total(
        weighted_df, ["region"], "distributor_code", "weight"
    )
    matched_df = salted_join(
        cumulative_df, allocations, ["region"], "inner", spread_by=["distributor_code"]
    )
    unmatched_df = allocations.join(
        distributors.select("region").distinct(), "region", "anti"
    )
    quotas = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    quotas = quotas.fillna(1, ["weight", "running_total", "group_total"])

    def prorate_allocation(weight: Column) -> Column:
        return F.col("allocation") * (weight / F.col("group_total"))

    distributor_weight = F.col("weight")
    cumulative_weight = F.col("running_total")
    quota_qty = round_to_integer(
        prorate_allocation(cumulative_weight)
    ) - round_to_integer(prorate_allocation(cumulative_weight - distributor_weight))
    return quotas.withColumns(
        {"exact_qty": prorate_allocation(distributor_weight), "quota_qty": quota_qty}
    )


def counts_against_quota(settings: Settings) -> Column:
    """Return whether an order line consumes quota. Orders for launch SKUs placed before the launch date do not."""
    return ~F.col("sku").isin(*settings.launch_skus) | (
        F.col("order_date") >= settings.launch_date
    )


def filter_allocated_lines(lines: DataFrame, allocations: DataFrame) -> DataFrame:
    """Filter order lines to the few SKUs in `allocations`, since no other lines can count against a quota."""
    return lines.join(allocations.select("sku").distinct(), "sku", "semi")


def with_ordered_qty(
    quotas: DataFrame, lines: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Add `ordered_qty`, the total quantity ordered per SKU and exact distributor name.

    `apart` lists additional grouping columns; each resulting group produces its own row.
    """
    grouped = lines.groupBy(
        F.col("distributor_name").alias("distributor"), "sku", *apart
    )
    order_totals = grouped.agg(F.sum("order_qty").alias("ordered_qty")).drop(*apart)
    return quotas.join(
        hint_sort_merge(order_totals), ["distributor", "sku"], "left"
    ).fillna({"ordered_qty": 0})


def remaining_quota() -> Column:
    """Return a distributor's base quota minus its ordered quantity, clipped at 0."""
    return clip_at_zero(F.col("base_qty") - F.col("ordered_qty"))


def with_netted_remaining_qty(quotas: DataFrame) -> DataFrame:
    """Add `remaining_qty` and `region_remaining_qty` to quotas that have `ordered_qty` and `entries`.

    Orders in excess of a quota are deducted from the region's other distributors, pro rata to their remaining quota.
    """
    balance = F.col("base_qty") - F.col("ordered_qty")
    entry_count = F.col("entries")
    with_totals_df = with_group_totals(
        quotas,
        REGION_SKU,
        F.sum(remaining_quota() * entry_count).alias("_unclaimed"),
        clip_at_zero(F.sum(balance * entry_count)).alias("region_remaining_qty"),
        spread_by=["distributor"],
    )
    remaining_qty = F.when(
        balance > 0, balance * F.try_divide("region_remaining_qty", "_unclaimed")
    ).otherwise(0.0)
    return with_totals_df.withColumn("remaining_qty", remaining_qty).drop("_unclaimed")


def with_simple_remaining_qty(
    quotas: DataFrame, lines: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Add `remaining_qty` and `region_remaining_qty`, deducting only the distributor's or region's own orders.

    `apart` lists additional grouping columns; each resulting group produces its own row.
    """
    region_totals = (
        lines.groupBy(*REGION_SKU, *apart)
        .agg(F.sum("order_qty").alias("_region_ordered"))
        .drop(*apart)
    )
    region_remaining_qty = clip_at_zero(
        F.col("allocation") - zero_if_null("_region_ordered")
    )
    return (
        salted_join(
            with_ordered_qty(quotas, lines, apart),
            region_totals,
            REGION_SKU,
            "left",
            spread_by=["distributor"],
        )
        .withColumns(
            {
                "remaining_qty": remaining_quota(),
                "region_remaining_qty": region_remaining_qty,
            }
        )
        .drop("_region_ordered")
    )


def quota_adjusted_qty(quota_qty: Column, regular_qty: Column) -> Column:
    """Return the order quantity: 0 if `quota_blocked`, otherwise `quota_qty`, falling back to `regular_qty` if null."""
    return F.when(F.col("quota_blocked"), 0).otherwise(
        F.coalesce(quota_qty, regular_qty)
    )
