"""Replenishment plan: the order quantity for every active distributor and every product it carries.

The job has two passes. The first aggregates the fact tables to one position per distributor and SKU
and materializes the result. The second reads a few of its columns to compute totals per brand and
region, then reads it in full to allocate those totals.

Source data is not normalized or deduplicated. When a lookup has several matches for a row (a
duplicate SKU, a revised target, sales under two brand spellings), each match produces a plan row and
contributes to the totals. Matches that would produce identical rows are tracked as a count, `copies`,
and exploded in the final step. `stockwright.plans.consolidated` uses cleaned sources instead.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import reorder
from stockwright.functions.dates import days_until
from stockwright.functions.numbers import clip_at_zero, all_not_null
from stockwright.functions.reorder import RULES
from stockwright.operators import (
    demand,
    launches,
    masters,
    orders,
    stock,
    supply,
    targets,
)
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    hint_shuffle_hash,
    left_join_copartitioned,
    pair_key_columns,
    hint_sort_merge,
)
from stockwright.plans.layout import REPLENISHMENT_PLAN_LAYOUT, SortSpec, apply_layout
from stockwright.plans.open_orders import merge_open_lines
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.scratch import numbered, materialize
from stockwright.sources.warehouse import Location, Tables, read_tables

PLAN_TABLES = tuple(
    name for name in SCHEMAS if name not in ("po_shipments", "po_tracking_all")
)
CODE_KEY = ["distributor_code"]
NAME_BRAND_KEY = ["distributor", "brand"]
# Columns the second pass cannot look up in master data or cheaply recompute. Descriptive columns are joined last.
STAGED_COLUMNS = [
    "region",
    "distributor",
    "distributor_code",
    "brand",
    "listing_no",
    "copies",
    "standard_weeks",
    "target_value",
    "used_stock_date",
    "counted_qty",
    "sold_since_qty",
    "in_transit_qty",
    "total_stock",
    *(f"monthly_{rule}_qty" for rule in RULES),
    *(f"buffer_{rule}_value" for rule in RULES),
    *(f"headroom_{rule}_value" for rule in RULES),
]
# Columns shuffled by the sort. The other output columns are derived from these and the product lookup.
LAYOUT_INPUT_COLUMNS = [
    "region",
    "distributor_company",
    "distributor",
    "distributor_code",
    "distributor_brand",
    "used_stock_date",
    "sku",
    "copies",
    "region_remaining_qty",
    "product_no",
    "standard_weeks",
    "counted_qty",
    "sold_since_qty",
    "in_transit_qty",
    *(f"monthly_{rule}_qty" for rule in RULES),
    *(f"order_{rule}_qty" for rule in RULES),
]


class AggregatedFacts(NamedTuple):
    """Fact tables, each aggregated to a few rows per distributor and SKU."""

    sales: DataFrame
    held: DataFrame
    sold_since: DataFrame


def stock_replenishment_plan(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 49-column replenishment plan, sorted by region, company, distributor and SKU.

    Under each demand rule, a SKU is ordered up to its weeks-of-inventory (WOI) standard, increased
    towards the brand's sell-in target and rounded to packs. A new product under allocation gets the
    distributor's remaining quota instead.
    """
    return plan_rows(
        read_tables(spark, location, *PLAN_TABLES),
        settings,
        arrangement=SortSpec.FOR_READING,
    )


def plan_with_merged_orders(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the plan with in-transit quantities taken from the merged open order lines.

    A line can be missing from the in-transit feed before any stock count includes it. Merging
    recovers such lines from the other feeds, so the goods are not ordered twice.
    """
    tables = read_tables(spark, location, *SCHEMAS)
    transit = merge_open_lines(tables, settings).select(
        orders.buyer_key(), "sku", "in_transit_qty"
    )
    return plan_rows(
        tables, settings, transit=transit, arrangement=SortSpec.FOR_READING
    )


def plan_rows(
    tables: Tables,
    settings: Settings,
    *,
    transit: DataFrame | None = None,
    regions: DataFrame | None = None,
    arrangement: SortSpec = SortSpec.UNSORTED,
) -> DataFrame:
    """Build the plan from already loaded `tables`.

    `transit` overrides the in-transit feed and has the columns `distributor_key`, `sku` and `in_transit_qty`.
    `regions`, a DataFrame with a `region` column, restricts processing and output to those regions.
    """
    distributors = masters.get_active_distributors(
        tables["distributors"], settings
    ).filter(all_not_null("distributor"))
    count_dates = materialize(
        stock.count_dates(tables["stock_counts"], settings), "count-dates"
    )
    facts = _aggregate_facts(tables, count_dates, transit, settings)
    if regions is not None:
        selected_distributors = masters.filter_by_regions(distributors, regions)
        # Brand totals include all codes that share a distributor name, regardless of region.
        distributors = masters.include_same_name_distributors(
            selected_distributors, distributors
        )
        facts = AggregatedFacts(
            *(
                masters.filter_by_distributors(fact, selected_distributors)
                for fact in facts
            )
        )
    listings, products = _build_sku_lookups(tables, settings)
    positions = _build_pair_positions(
        stock.with_stock_date(distributors, count_dates),
        listings,
        facts,
        tables,
        settings,
    )
    requirements = materialize(
        _with_buffer_and_headroom(positions, settings).select(*STAGED_COLUMNS),
        "plan-needs",
    )

    allocations = launches.get_month_allocations(
        tables["npd_allocation"], settings.allocation_month
    )
    rows = _join_totals_and_quotas(
        requirements,
        _compute_remaining_quotas(requirements, allocations, tables, settings),
        distributors,
        products,
        tables,
        settings,
    )
    if regions is not None:
        rows = rows.join(selected_distributors, CODE_KEY, "semi")
    rows = _with_order_quantities(rows, settings).withColumn(
        "copies", F.col("copies") * F.coalesce("entries", F.lit(1))
    )
    with_cover = partial(_with_stock_cover, settings=settings)
    return apply_layout(
        rows.select(*LAYOUT_INPUT_COLUMNS),
        "copies",
        REPLENISHMENT_PLAN_LAYOUT,
        arrangement,
        products,
        with_cover,
    )


def _build_sku_lookups(
    tables: Tables, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Pre-join the SKU lookups for each pass, so that rows only need to carry a surrogate key.

    The first result has a `listing_no` per product, supply status and WOI standard. The second has a
    `product_no` per combination of listing, product master row and status entry, matched on the exact SKU.
    """
    product_master = masters.build_product_master(tables["products"])
    statuses = tables["supply_status"]
    listings = supply.join_woi_standards(
        supply.join_supply_statuses(product_master, statuses, settings),
        tables["product_woi"],
    )
    listings = numbered(
        listings.fillna({supply.SUPPLY_STATUS_COLUMN: settings.unknown_status}),
        "listing_no",
    )
    listing_attributes = listings.select(
        "listing_no", "sku", "brand", supply.SUPPLY_STATUS_COLUMN, "sku_rank"
    )
    products = supply.join_quota_statuses(
        listing_attributes.join(product_master.drop("brand"), "sku", "left"),
        statuses,
        settings,
    )
    return listings, numbered(products, "product_no")


def _aggregate_facts(
    tables: Tables,
    count_dates: DataFrame,
    transit: DataFrame | None,
    settings: Settings,
) -> AggregatedFacts:
    sales = tables["sell_through"]
    stock_counts = tables["stock_counts"]
    if transit is None:
        transit = orders.get_in_transit_lines(tables["po_in_transit"], count_dates)
    return AggregatedFacts(
        sales=_aggregate_sales_groups(sales, settings),
        held=stock.with_pair_keys(
            stock.build_positions_with_orders(stock_counts, transit, settings)
        ),
        sold_since=stock.lead_sales_since_count(sales, count_dates, settings),
    )


def _aggregate_sales_groups(sell_through: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly demand per sales group, keyed by distributor-SKU pair.

    For each group with recent sales, `copies` is the number of groups its pair has across both
    periods. A pair that sold only in the prior period gets one row per group, with no demand.
    """
    period = settings.demand_period
    lines = demand.select_sales_group_lines(
        sell_through, period.with_prior, settings.successors, succession=period
    )
    groups = demand.pivot_monthly_sales(lines, period).select(
        *pair_key_columns("distributor_name", "item_id"),
        "is_recent",
        demand.active_month_average(period).alias("monthly_am_qty"),
        demand.calendar_month_average(period).alias("monthly_lm_qty"),
    )
    # Each window partition has one row per spelling variant of a pair, regardless of its number of sales lines.
    pair_window = Window.partitionBy(*DISTRIBUTOR_SKU_KEYS)
    copies = F.when(F.col("is_recent"), F.count("*").over(pair_window)).when(
        ~F.bool_or("is_recent").over(pair_window), 1
    )
    return (
        groups.withColumn("copies", copies)
        .filter(F.col("copies") > 0)
        .drop("is_recent")
    )


def _build_pair_positions(
    distributors: DataFrame,
    listings: DataFrame,
    facts: AggregatedFacts,
    tables: Tables,
    settings: Settings,
) -> DataFrame:
    """Build distributor-SKU pairs with their demand, stock, supply status, WOI standard and target."""
    distributors = targets.with_max_targets(distributors, tables["targets"], settings)
    rows = masters.join_carried_products(
        distributors, masters.get_product_keys(listings), settings.brand_codes
    )
    rows = rows.withColumn("target_value", targets.brand_target(settings)).join(
        hint_sort_merge(facts.sales), DISTRIBUTOR_SKU_KEYS, "left"
    )
    stock_positions = stock.repartition_by_pair(facts.held)
    rows = stock.join_stock_positions(
        masters.expand_by_product(rows, listings), stock_positions
    )
    rows = stock.join_opening_stock(
        stock.roll_stock_forward(rows, facts.sold_since), stock_positions
    )
    demand_defaults = {f"monthly_{rule}_qty": 0 for rule in RULES}
    rows = rows.fillna({**demand_defaults, "copies": 1, "target_entries": 1})
    return _with_demand_projection(rows, settings).withColumns(
        {
            "copies": F.col("copies") * F.col("target_entries"),
            "standard_weeks": supply.standard_weeks(),
        }
    )


def _with_demand_projection(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add the weekly rates, `total_stock`, and `expected_use_qty` from the stock count date to month end."""
    days_to_month_end = days_until("used_stock_date", settings.run_month.last)
    return demand.with_weekly_rates(rows, settings).withColumns(
        {
            "total_stock": F.col("current_qty") + F.col("in_transit_qty"),
            "expected_use_qty": reorder.expected_sales_qty(
                F.col("monthly_lm_qty"), days_to_month_end, settings
            ),
        }
    )


def _with_buffer_and_headroom(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add each SKU's buffer value and headroom.

    Rule `am` meets the WOI standard today; rule `lm` meets it at month end, starting from the
    counted stock. Both rules measure headroom from the `lm` weeks of cover.
    """
    total_stock = F.col("total_stock")
    buffers = {
        "am": reorder.top_up_qty(total_stock, _weekly_rate("am")),
        "lm": reorder.shortfall_qty(
            F.col("opening_stock") - F.col("expected_use_qty"), _weekly_rate("lm")
        ),
    }
    cover = reorder.weeks_of_cover(total_stock, _weekly_rate("lm"))
    raw_headroom = {
        rule: reorder.room_value(
            cover, _weekly_rate(rule), F.col(f"buffer_{rule}_value"), settings
        )
        for rule in RULES
    }
    rows = rows.withColumns(
        {
            f"buffer_{rule}_value": reorder.purchase_value(buffers[rule])
            for rule in RULES
        }
    )
    return rows.withColumns(
        {
            f"headroom_{rule}_value": reorder.headroom_value(
                raw_headroom[rule], settings
            )
            for rule in RULES
        }
    )


def _join_totals_and_quotas(
    requirements: DataFrame,
    quotas: DataFrame,
    distributors: DataFrame,
    products: DataFrame,
    tables: Tables,
    settings: Settings,
) -> DataFrame:
    """Join brand totals, `quotas` and master data columns to `requirements`.

    Totals and quotas are keyed by distributor name, which any number of codes can share. Expanding
    them to codes first lets both join the large side in one shuffle. It also limits skew, because
    each code has at most one product catalogue's worth of rows.
    """
    totals = masters.expand_by_distributor_code(
        distributors,
        _aggregate_brand_totals(requirements, tables, settings),
        ["distributor"],
    )
    quotas = masters.expand_by_distributor_code(
        distributors, quotas, ["region", "distributor"]
    )
    rows = left_join_copartitioned(
        requirements.drop("region", "distributor"),
        hint_shuffle_hash(totals),
        CODE_KEY,
        also=["brand"],
    )
    rows = masters.with_product_columns(rows, products, "listing_no")
    return left_join_copartitioned(
        rows,
        hint_shuffle_hash(
            quotas.select(*CODE_KEY, "sku", *launches.REMAINING_QUOTA_COLUMNS)
        ),
        CODE_KEY,
        also=["sku"],
    )


def _aggregate_brand_totals(
    rows: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Aggregate the totals per distributor and brand that `targets.planned_value` requires."""
    aggregates = [
        column
        for rule in RULES
        for column in targets.brand_total_aggregates(
            rule, settings, _sum_weighted_by_copies
        )
    ]
    order_values = hint_shuffle_hash(
        orders.sum_order_values(tables["po_tracking_mtd"], tables["products"])
    )
    return (
        rows.groupBy(*NAME_BRAND_KEY)
        .agg(F.max("target_value").alias("target"), *aggregates)
        .join(
            order_values.withColumnRenamed("distributor_name", "distributor"),
            NAME_BRAND_KEY,
            "left",
        )
        .withColumn(
            "remaining_target",
            targets.remaining_target(F.col("target"), F.col("order_value")),
        )
        .drop("target", "order_value")
    )


def _compute_remaining_quotas(
    rows: DataFrame, allocations: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Compute each distributor's remaining new-product quotas, netted within its region."""
    lead_brand_rows = rows.filter(
        F.upper("brand").contains(settings.lead_brand)
    ).filter(all_not_null("region", "distributor"))
    sold_qty = _sum_weighted_by_copies(
        F.rint(F.col("monthly_lm_qty") * settings.demand_months)
    )
    distributor_weights = lead_brand_rows.groupBy("region", "distributor").agg(
        sold_qty.alias("weight")
    )
    quotas = launches.compute_base_quotas(distributor_weights, allocations)
    order_lines = tables["po_tracking_mtd"].filter(
        launches.counts_against_quota(settings)
    )
    order_lines = launches.filter_allocated_lines(order_lines, allocations)
    netted_quotas = launches.with_netted_remaining_qty(
        launches.with_ordered_qty(quotas, order_lines, apart=["region"])
    )
    return netted_quotas.select(
        "region", "distributor", "sku", *launches.REMAINING_QUOTA_COLUMNS
    )


def _with_order_quantities(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add the order quantity for each demand rule."""
    pack_rounded_qty = {
        rule: reorder.value_to_pack_qty(targets.planned_value(rule, settings), settings)
        for rule in RULES
    }
    return demand.with_weekly_rates(rows, settings).withColumns(
        {
            "order_am_qty": pack_rounded_qty["am"],
            "order_lm_qty": launches.quota_adjusted_qty(
                F.col("remaining_qty"), pack_rounded_qty["lm"]
            ),
        }
    )


def _with_stock_cover(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add weeks of cover before and after the order, and the resulting surplus, to the `LAYOUT_INPUT_COLUMNS`."""
    rows = _with_demand_projection(
        rows.withColumn("current_qty", stock.current_qty()), settings
    )
    stock_after_order = {
        rule: F.col("total_stock") + F.col(f"order_{rule}_qty") for rule in RULES
    }
    month_end_stock = clip_at_zero(stock_after_order["lm"] - F.col("expected_use_qty"))
    return rows.withColumns(
        {
            **{
                f"cover_{rule}": reorder.weeks_of_cover(
                    F.col("total_stock"), _weekly_rate(rule)
                )
                for rule in RULES
            },
            **{
                f"cover_after_{rule}": reorder.weeks_of_cover(
                    stock_after_order[rule], _weekly_rate(rule)
                )
                for rule in RULES
            },
            **{
                f"surplus_{rule}_qty": reorder.surplus_qty(
                    stock_after_order[rule], _weekly_rate(rule)
                )
                for rule in RULES
            },
            "month_end_cover": reorder.weeks_of_cover(
                month_end_stock, _weekly_rate("lm")
            ),
        }
    )


def _weekly_rate(rule: str) -> Column:
    return F.col(f"weekly_{rule}_qty")


def _sum_weighted_by_copies(value: Column) -> Column:
    return F.sum(value * F.col("copies"))
