"""Regional purchase-order suggestion.

This is a simplified variant of the replenishment plan. Weeks-of-inventory (WOI) standards come from
each distributor's own sales ranking, stock comes only from stock counts, and there are no targets
or pack rounding. Its second demand rule, `lm`, uses the peak month. As in the plan, each lookup
match produces a row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import reorder
from stockwright.functions.dates import days_left_in_month
from stockwright.functions.numbers import all_not_null, zero_if_null
from stockwright.functions.text import blank_if_equals_key
from stockwright.operators import demand, launches, masters, stock, supply, tiers
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    hint_shuffle_hash,
    left_join_copartitioned,
    pair_key_columns,
    hint_sort_merge,
    with_pair_totals,
)
from stockwright.plans.layout import ORDER_SUGGESTION_LAYOUT, SortSpec, apply_layout
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import numbered, materialize
from stockwright.sources.warehouse import Location, Tables, read_tables

BASE_TABLES = (
    "distributors",
    "products",
    "supply_status",
    "product_woi",
    "sell_through",
    "stock_counts",
)
SUGGESTION_TABLES = (*BASE_TABLES, "npd_allocation", "po_tracking_mtd")
# Columns that can differ between rows with the same code and SKU. Ranking by them makes tiers deterministic.
TIE_BREAKERS = [
    supply.SUPPLY_STATUS_COLUMN,
    "sku_rank",
    "total_stock",
    "counted_qty",
    "in_transit_qty",
    "monthly_lm_qty",
]
# Columns carried through every shuffle. Master data is joined later, and the order quantity is computed last.
SKU_COLUMNS = ["sku", "product_no", "blocked", *TIE_BREAKERS, "monthly_am_qty"]
DISTRIBUTOR_COLUMNS = [
    "region",
    "distributor_company",
    "distributor",
    "distributor_code",
    "distributor_brand",
    "lead_time_week",
    "used_stock_date",
]


def planning_base(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the suggestion's base rows for all regions, one per combination of lookup matches."""
    tables = read_tables(spark, location, *BASE_TABLES)
    active_distributors = masters.get_active_distributors(
        tables["distributors"], settings
    )
    monthly_sales = _aggregate_monthly_sales(tables["sell_through"], settings)
    products = masters.build_product_master(tables["products"])
    return _build_base_rows(
        tables,
        active_distributors,
        products,
        monthly_sales,
        _build_stock_positions(tables, settings),
        settings,
    ).select(
        "distributor_code",
        "sku",
        supply.SUPPLY_STATUS_COLUMN,
        "sku_rank",
        "total_stock",
        F.col("total_qty").alias("l3m_qty"),
        F.col("monthly_lm_qty").alias("peak_month_qty"),
    )


def regional_po_suggestion(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 33-column suggestion for `settings.suggestion_regions` and `settings.suggestion_brand`.

    Each SKU is ordered so that it still meets its tier's WOI standard at the end of the stock count's
    month. Rows are sorted by region, company, distributor and SKU.
    """
    return suggestion_rows(
        read_tables(spark, location, *SUGGESTION_TABLES), settings, SortSpec.FOR_READING
    )


def suggestion_rows(
    tables: Tables, settings: Settings, arrangement: SortSpec = SortSpec.UNSORTED
) -> DataFrame:
    """Build the suggestion from already loaded `tables`."""
    in_scope = masters.in_suggestion_regions(settings)
    active_distributors = masters.get_active_distributors(
        tables["distributors"], settings
    )
    selected_distributors = active_distributors.filter(in_scope)
    count_dates = materialize(
        stock.count_dates(tables["stock_counts"], settings), "count-dates"
    )
    stock_positions = materialize(
        masters.filter_by_distributors(
            _build_stock_positions(tables, settings), selected_distributors
        ),
        "suggestion-stock",
    )
    monthly_sales = masters.filter_by_distributors(
        _aggregate_monthly_sales(tables["sell_through"], settings),
        selected_distributors,
    )
    # Ranks span all brands and all codes that share a distributor name, so neither can be filtered before ranking.
    distributors = numbered(
        stock.with_stock_date(
            masters.include_same_name_distributors(
                selected_distributors, active_distributors
            ),
            count_dates,
        ),
        "contract",
    )
    products = numbered(masters.build_product_master(tables["products"]), "product_no")
    base_rows = _build_base_rows(
        tables, distributors, products, monthly_sales, stock_positions, settings
    )
    base_rows = base_rows.select(
        "contract",
        "region",
        "distributor_code",
        "distributor",
        "brand_key",
        *SKU_COLUMNS,
    )
    base_rows = materialize(base_rows, "suggestion-base")

    is_suggestion_brand = F.col("brand_key") == settings.suggestion_brand
    is_lead_brand = F.col("brand_key").contains(settings.lead_brand)
    allocations = launches.get_month_allocations(
        tables["npd_allocation"], settings.suggestion_month
    )
    quotas = _compute_region_quotas(
        base_rows.filter(in_scope & is_lead_brand & all_not_null("region")),
        allocations,
        tables,
        settings,
    )
    rows = tiers.with_sales_rank(
        base_rows.withColumn("shown", in_scope & is_suggestion_brand), TIE_BREAKERS
    ).filter("shown")
    rows = stock.join_opening_stock(
        rows.select("*", *pair_key_columns("distributor", "sku")), stock_positions
    )
    rows = _join_distributors_and_quotas(
        rows.select("contract", *SKU_COLUMNS, "sales_rank", "opening_stock"),
        distributors,
        quotas,
    )
    rows = supply.join_quota_statuses(rows, tables["supply_status"], settings)
    return apply_layout(
        rows,
        "entries",
        ORDER_SUGGESTION_LAYOUT,
        arrangement,
        products,
        partial(_with_suggested_order, settings=settings),
    )


def _aggregate_monthly_sales(sell_through: DataFrame, settings: Settings) -> DataFrame:
    monthly_sales = demand.aggregate_monthly_sales(
        demand.select_sales_group_lines(
            sell_through, settings.suggestion_demand_period.with_prior
        )
    )
    return monthly_sales.select("*", *pair_key_columns("distributor_name", "item_id"))


def _build_stock_positions(tables: Tables, settings: Settings) -> DataFrame:
    return stock.with_pair_keys(
        stock.build_positions_from_counts(tables["stock_counts"], settings)
    )


def _build_base_rows(
    tables: Tables,
    distributors: DataFrame,
    products: DataFrame,
    monthly_sales: DataFrame,
    stock_positions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build distributor-SKU pairs with their demand, stock, supply status and national rank."""
    rows = masters.join_carried_products(
        distributors, products, settings.tiered_brand_codes
    )
    rows = with_pair_totals(rows, _compute_pair_demand(monthly_sales, settings))
    rows = stock.join_stock_positions(rows, stock_positions)
    rows = supply.join_supply_statuses(rows, tables["supply_status"], settings)
    return supply.join_woi_standards(rows, tables["product_woi"])


def _compute_pair_demand(monthly_sales: DataFrame, settings: Settings) -> DataFrame:
    """Combine the average of each recently sold sales group with the peak month of every group in its pair.

    A pair that sold only in the prior period keeps its peaks, with an average of 0.
    """
    period = settings.suggestion_demand_period
    key_by_column = {"distributor_name": "distributor_key", "item_id": "sku_key"}
    monthly_sales = monthly_sales.withColumns(
        {
            name: blank_if_equals_key(F.col(name), key)
            for name, key in key_by_column.items()
        }
    )
    # Repartition once so that the aggregation, the window and the downstream join share one shuffle.
    groups = demand.pivot_monthly_sales(
        monthly_sales.repartition(*DISTRIBUTOR_SKU_KEYS),
        period,
        keys=[*DISTRIBUTOR_SKU_KEYS, *demand.SALES_GROUP_KEYS],
    )
    pair_window = Window.partitionBy(*DISTRIBUTOR_SKU_KEYS)
    peak = zero_if_null(demand.peak_month_qty(period))
    is_prior_only = ~F.bool_or("is_recent").over(pair_window)
    peaks = F.when(F.col("is_recent"), F.collect_list(peak).over(pair_window)).when(
        is_prior_only, F.array(peak)
    )
    return groups.withColumn("peaks", peaks).select(
        *DISTRIBUTOR_SKU_KEYS,
        demand.total_qty(period).alias("total_qty"),
        demand.active_month_average(period).alias("monthly_am_qty"),
        F.explode("peaks").alias("monthly_lm_qty"),
    )


def _join_distributors_and_quotas(
    rows: DataFrame, distributors: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Join distributor columns and `quotas` to `rows` in one shuffle, then drop the `contract` join key."""
    quotas = masters.expand_by_distributor_code(
        distributors, quotas, ["region", "distributor"]
    )
    rows = hint_sort_merge(distributors.select("contract", *DISTRIBUTOR_COLUMNS)).join(
        rows, "contract"
    )
    rows = left_join_copartitioned(
        rows,
        hint_shuffle_hash(
            quotas.select("contract", "sku", *launches.REMAINING_QUOTA_COLUMNS)
        ),
        ["contract"],
        also=["sku"],
    )
    return rows.drop("contract").fillna({"entries": 1})


def _compute_region_quotas(
    lead_brand_rows: DataFrame,
    allocations: DataFrame,
    tables: Tables,
    settings: Settings,
) -> DataFrame:
    """Compute the remaining quota of each regional allocation entry for every participating distributor."""
    distributor_weights = lead_brand_rows.groupBy("region", "distributor").agg(
        F.sum("monthly_lm_qty").alias("weight")
    )
    quotas = launches.compute_base_quotas(distributor_weights, allocations)
    order_lines = launches.filter_allocated_lines(
        tables["po_tracking_mtd"], allocations
    )
    remaining_quotas = launches.with_simple_remaining_qty(
        quotas, order_lines, apart=["brand"]
    )
    return remaining_quotas.select(
        "region", "distributor", "sku", *launches.REMAINING_QUOTA_COLUMNS
    )


def _with_suggested_order(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add the tier, the active-month order quantity, and weeks of cover pre-order, post-order and at month end.

    Month-end cover is set to 0 where the quota-adjusted order under the peak-month rule is 0.
    """
    rows = demand.with_weekly_rates(tiers.with_tier(rows, settings.tiers), settings)
    days_to_month_end = days_left_in_month("used_stock_date")

    def expected_sales(rule: str) -> Column:
        return reorder.expected_sales_qty(
            F.col(f"monthly_{rule}_qty"), days_to_month_end, settings
        )

    def order_qty(rule: str) -> Column:
        return F.ceil(
            reorder.shortfall_qty(
                F.col("opening_stock") - expected_sales(rule),
                F.col(f"weekly_{rule}_qty"),
            )
        )

    weekly_rate = F.col("weekly_am_qty")
    stock_after_order = F.col("total_stock") + F.col("order_am_qty")
    peak_order_qty = launches.quota_adjusted_qty(
        F.col("remaining_qty"), order_qty("lm")
    )
    month_end_cover = reorder.weeks_of_cover(
        stock_after_order - F.col("expected_use_qty"), weekly_rate
    )
    return rows.withColumns(
        {"order_am_qty": order_qty("am"), "expected_use_qty": expected_sales("am")}
    ).withColumns(
        {
            "cover_am": reorder.weeks_of_cover(F.col("total_stock"), weekly_rate),
            "cover_after_am": reorder.weeks_of_cover(stock_after_order, weekly_rate),
            "month_end_cover": F.when(peak_order_qty == 0, 0.0).otherwise(
                month_end_cover
            ),
        }
    )
