"""Reorder calculations for a single distributor and SKU.

Demand is a monthly quantity under one of two rules. `am` averages over the months in which the SKU
had sales; `lm` is the plan's alternative estimate, normally the average over all calendar months.

Unless passed as arguments, inputs come from the plan columns `blocked`, `standard_weeks`,
`assortment`, `inner_pcs` and `price_for_distri`. Quantities are rounded up, so changing the order of
the floating-point operations can change the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.dates import DAYS_PER_WEEK
from stockwright.functions.numbers import clip_at_zero, round_to_integer, zero_if_null
from stockwright.settings import Settings

RULES = ("am", "lm")


def weekly_rate(monthly_qty: Column, settings: Settings) -> Column:
    """Convert a monthly quantity to units sold per week."""
    return monthly_qty / settings.days_per_month * DAYS_PER_WEEK


def expected_sales_qty(monthly_qty: Column, days: Column, settings: Settings) -> Column:
    """Return the expected sales over `days`, rounded up to whole units."""
    return F.ceil(monthly_qty / settings.days_per_month * days)


def weeks_of_cover(stock: Column, rate: Column) -> Column:
    """Return the weeks of inventory that `stock` provides at the weekly `rate`, or 0 for a SKU with no sales."""
    return zero_if_null(F.try_divide(stock, rate))


def purchase_value(qty: Column) -> Column:
    """Return the value of `qty` units at the distributor price, or null if the price is missing."""
    return qty * F.col("price_for_distri")


def store_value(qty: Column) -> Column:
    """Return the value of `qty` units at the store price, or null if the price is missing."""
    return qty * F.col("price_for_store")


def _is_excluded_from_reorder(rate: Column) -> Column:
    return F.col("blocked") | (zero_if_null("standard_weeks") == 0) | (rate == 0)


def top_up_qty(stock: Column, rate: Column) -> Column:
    """Return the whole units needed to bring current stock up to standard cover. Negative stock counts as 0."""
    standard_weeks = F.col("standard_weeks")
    is_covered = F.try_divide(stock, rate) >= standard_weeks
    required_qty = F.ceil(rate * standard_weeks - clip_at_zero(stock))
    return F.when(_is_excluded_from_reorder(rate) | is_covered, 0).otherwise(
        clip_at_zero(required_qty)
    )


def shortfall_qty(stock: Column, rate: Column) -> Column:
    """Return the unrounded shortfall of `stock` against standard cover. Negative stock adds to the shortfall."""
    return F.when(_is_excluded_from_reorder(rate), 0.0).otherwise(
        clip_at_zero(rate * F.col("standard_weeks") - stock)
    )


def room_value(
    cover_weeks: Column, rate: Column, buffer_value: Column, settings: Settings
) -> Column:
    """Return the value that can be added to a SKU's regular order before it is overstocked."""
    spare_weeks = F.col("standard_weeks") + settings.headroom_weeks - cover_weeks
    return clip_at_zero(purchase_value(spare_weeks * rate) - zero_if_null(buffer_value))


def has_headroom(settings: Settings) -> Column:
    """Check whether the SKU's assortment is eligible for ordering above standard cover."""
    if settings.headroom_assortments is None:
        return F.lit(True)
    return F.col("assortment").isin(*settings.headroom_assortments)


def headroom_value(capacity_value: Column, settings: Settings) -> Column:
    """Return the `room_value` usable toward a target: the full value for eligible assortments, otherwise 0."""
    return F.when(has_headroom(settings), capacity_value).otherwise(0.0)


def pack_size(settings: Settings) -> Column:
    """Return the units per inner pack, or 1 if the master data value is null, zero or implausibly large."""
    inner_pcs = F.col("inner_pcs")
    return F.when(
        (inner_pcs != 0) & (inner_pcs <= settings.max_pack_size), inner_pcs
    ).otherwise(1)


def round_up_to_pack(qty: Column, units_per_pack: Column) -> Column:
    """Round `qty` up to a multiple of `units_per_pack`."""
    return F.ceil(qty / units_per_pack) * F.greatest(units_per_pack, F.lit(1))


def value_to_pack_qty(value: Column, settings: Settings) -> Column:
    """Convert a purchase `value` to units, rounded up to whole inner packs. Returns 0 if the price is missing."""
    return zero_if_null(
        round_up_to_pack(
            F.try_divide(value, F.col("price_for_distri")), pack_size(settings)
        )
    )


def surplus_qty(stock: Column, rate: Column) -> Column:
    """Return the units of `stock` above standard cover, which the sales team can push to stores."""
    extra_weeks = F.try_divide(stock, rate) - F.col("standard_weeks")
    return F.when(extra_weeks > 0, round_to_integer(extra_weeks * rate)).otherwise(0)
