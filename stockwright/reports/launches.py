"""New product (NPD) reports: distributor quotas and remaining quantities for each regional allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions import reorder
from stockwright.functions.numbers import clip_at_zero, sum_or_zero
from stockwright.functions.text import folded
from stockwright.operators import copies, demand, launches, masters, supply
from stockwright.operators.joins import with_group_totals
from stockwright.operators.launches import REGION_SKU
from stockwright.periods import Period
from stockwright.reports.pairs import (
    MASTER_TABLES,
    PAIR_ID,
    PLANNING_PAIR_TABLES,
    build_planning_pairs,
)
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, Tables, read_tables

MEMBER_TABLES = (*MASTER_TABLES, "sell_through")


def regional_contribution(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each distributor's share of its region's lead-brand sales, used to allocate new products."""
    members = _get_members_by_total_qty(
        read_tables(spark, location, *MEMBER_TABLES), settings
    )
    return launches.with_region_share(members).select(
        "distributor_code",
        "region",
        (F.col("weight") / settings.demand_months).alias("contribution_qty"),
        (F.col("region_weight") / settings.demand_months).alias("region_qty"),
        F.col("share").alias("contribution_share"),
    )


def npd_base_allocation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each allocation entry for `settings.allocation_month` among the region's distributors."""
    tables = read_tables(spark, location, *MEMBER_TABLES, "npd_allocation")
    allocations = launches.get_month_allocations(
        tables["npd_allocation"], settings.allocation_month
    )
    quotas = launches.compute_base_quotas(
        _get_members_by_total_qty(tables, settings), allocations
    )
    return _expand_by_entry(quotas, "allocation", "base_qty")


def npd_whole_piece_allocation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each region's monthly allocation, including top-ups, into integer quotas that preserve the total.

    Rounding each share independently can over- or under-allocate, and gives a distributor with net
    returns a negative quota. Here its weight is clipped to zero, and a region without sales is split
    evenly. Regions and SKUs are normalized. An allocation with no eligible distributor is returned
    with a null `distributor_code`.
    """
    tables = read_tables(spark, location, *MEMBER_TABLES, "npd_allocation")
    month_entries = tables["npd_allocation"].filter(
        settings.allocation_month.holds("calendar_date")
    )
    group_keys = [folded(name).alias(name) for name in REGION_SKU]
    allocations = month_entries.groupBy(*group_keys).agg(
        sum_or_zero("allocation").alias("allocation")
    )
    members = _get_members_by_total_qty(tables, settings).select(
        folded("region").alias("region"),
        "distributor_code",
        clip_at_zero(F.col("weight")).alias("weight"),
    )
    quotas = launches.compute_integer_quotas(
        materialize(members, "members"), allocations
    )
    return quotas.select(
        *REGION_SKU, "distributor_code", "allocation", "exact_qty", "quota_qty"
    )


def npd_ordered_qty(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum month-to-date orders that count against quota per distributor and SKU, with regional totals."""
    order_lines = read_tables(spark, location, "po_tracking_mtd")["po_tracking_mtd"]
    order_totals = (
        order_lines.filter(launches.counts_against_quota(settings))
        .groupBy("distributor_name", *REGION_SKU)
        .agg(F.sum("order_qty").alias("ordered_qty"))
    )
    region_total = F.sum("ordered_qty").alias("region_ordered_qty")
    return with_group_totals(
        order_totals, REGION_SKU, region_total, spread_by=["distributor_name"]
    )


def npd_netted_allocation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute remaining quota per distributor, net of others' excess orders so the region stays within its limit."""
    tables = read_tables(
        spark, location, *MEMBER_TABLES, "npd_allocation", "po_tracking_mtd"
    )
    allocations = launches.get_month_allocations(
        tables["npd_allocation"], settings.allocation_month
    )
    quotas = launches.compute_base_quotas(
        _get_members_by_total_qty(tables, settings), allocations
    )
    order_lines = tables["po_tracking_mtd"].filter(
        launches.counts_against_quota(settings)
    )
    netted_quotas = launches.with_netted_remaining_qty(
        launches.with_ordered_qty(quotas, order_lines)
    )
    return _expand_by_entry(
        netted_quotas,
        "base_qty",
        "ordered_qty",
        "remaining_qty",
        "region_remaining_qty",
    )


def npd_simple_remaining(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute remaining quota as the order suggestion does: peak-month weights, no netting between distributors."""
    tables = read_tables(
        spark, location, *MEMBER_TABLES, "npd_allocation", "po_tracking_mtd"
    )
    period = settings.suggestion_demand_period
    members = _get_weighted_members(
        tables, period.with_prior, demand.peak_month_qty(period), settings
    )
    allocations = launches.get_month_allocations(
        tables["npd_allocation"], settings.suggestion_month
    )
    quotas = launches.compute_base_quotas(members, allocations)
    order_lines = launches.filter_allocated_lines(
        tables["po_tracking_mtd"], allocations
    )
    remaining_quotas = launches.with_simple_remaining_qty(quotas, order_lines)
    return _expand_by_entry(
        remaining_quotas, "base_qty", "remaining_qty", "region_remaining_qty"
    )


def npd_plan_override(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pair's regular order quantity, remaining quota (for allocated SKUs) and final order quantity."""
    tables = read_tables(
        spark, location, *PLANNING_PAIR_TABLES, "npd_allocation", "po_tracking_mtd"
    )
    allocations = launches.get_month_allocations(
        tables["npd_allocation"], settings.allocation_month
    )
    quotas = launches.compute_base_quotas(
        _get_members_by_total_qty(tables, settings),
        launches.sum_allocations(allocations),
    )
    quotas = launches.with_ordered_qty(quotas, tables["po_tracking_mtd"])
    regular_qty = F.ceil(
        reorder.shortfall_qty(F.col("total_stock"), F.col("weekly_lm_qty"))
    )
    return (
        supply.with_quota_blocked(
            build_planning_pairs(tables, settings), tables["supply_status"], settings
        )
        .select(*PAIR_ID, regular_qty.alias("regular_qty"), "quota_blocked")
        .join(
            quotas.select(*PAIR_ID, launches.remaining_quota().alias("quota_qty")),
            PAIR_ID,
            "left",
        )
        .withColumn(
            "final_qty",
            launches.quota_adjusted_qty(F.col("quota_qty"), F.col("regular_qty")),
        )
        .drop("quota_blocked")
    )


def _expand_by_entry(quotas: DataFrame, *columns: str) -> DataFrame:
    return copies.replicate_rows(quotas, "entries").select(
        *REGION_SKU, "distributor_code", *columns
    )


def _get_members_by_total_qty(tables: Tables, settings: Settings) -> DataFrame:
    return _get_weighted_members(
        tables,
        settings.demand_period,
        demand.total_qty(settings.demand_period),
        settings,
    )


def _get_weighted_members(
    tables: Tables, period: Period, sales_qty: Column, settings: Settings
) -> DataFrame:
    active_distributors = masters.get_active_distributors(
        tables["distributors"], settings
    )
    monthly_sales = demand.pair_months(tables["sell_through"], period)
    return launches.get_lead_brand_distributors(
        active_distributors,
        masters.build_product_master(tables["products"]),
        monthly_sales,
        sales_qty,
        settings,
    )
