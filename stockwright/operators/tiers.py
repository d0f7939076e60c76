"""Assortment tiers: each distributor's SKUs ranked by demand."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import with_row_number
from stockwright.settings import Tier


def with_sales_rank(df: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `sales_rank` per upper-cased distributor name, across all codes that share the name.

    Rows are ordered by `monthly_am_qty` descending, then SKU, distributor code and `tie_breakers`.
    `df` is read twice, so it should be materialized first.
    """
    keyed_df = df.withColumns(
        {"_name": F.upper("distributor"), "_lack": 0 - F.col("monthly_am_qty")}
    )
    ranked_df = with_row_number(
        keyed_df,
        "sales_rank",
        ["_name"],
        ["_lack", "sku"],
        ["distributor_code", *tie_breakers],
    )
    return ranked_df.withColumn("sales_rank", F.col("sales_rank").cast("int")).drop(
        "_name", "_lack"
    )


def with_tier(df: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Add the `tier` for each row's `sales_rank`, and `standard_weeks`: the tier's weeks plus lead time."""
    tier_weeks = _tier_lookup(tiers, lambda tier: float(tier.weeks))
    tier_name = _tier_lookup(tiers, lambda tier: tier.name)
    return df.withColumns(
        {"tier": tier_name, "standard_weeks": tier_weeks + F.col("lead_time_week")}
    )


def _tier_lookup(
    tiers: Sequence[Tier], get_value: Callable[[Tier], str | float]
) -> Column:
    *bounded_tiers, default_tier = tiers
    cases = (
        F.when(F.col("sales_rank") <= tier.last_rank, get_value(tier))
        for tier in bounded_tiers
    )
    return F.coalesce(*cases, F.lit(get_value(default_tier)))
