"""Distributor reorder reports, each covering one replenishment rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import reorder
from stockwright.functions.dates import DAYS_PER_WEEK, days_left_in_month, days_until
from stockwright.functions.numbers import clip_at_zero, zero_if_null
from stockwright.functions.reorder import RULES, purchase_value
from stockwright.operators import demand, masters, orders, stock, supply, tiers
from stockwright.operators.joins import DISTRIBUTOR_SKU_KEYS, with_pair_totals
from stockwright.reports.pairs import (
    PAIR_ID,
    PLANNING_PAIR_TABLES,
    STOCK_PAIR_TABLES,
    build_carried_pairs,
    get_distributors_with_stock_dates,
    build_planning_pairs,
    build_stock_pairs,
)
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables


def initial_buffer(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quantity and value needed to bring each SKU up to standard cover today, under both demand rules."""
    pairs_df = build_planning_pairs(
        read_tables(spark, location, *PLANNING_PAIR_TABLES), settings
    )
    qty_cols = {
        f"buffer_{rule}_qty": reorder.top_up_qty(
            F.col("total_stock"), F.col(f"weekly_{rule}_qty")
        )
        for rule in RULES
    }
    value_cols = [
        purchase_value(F.col(f"buffer_{rule}_qty")).alias(f"buffer_{rule}_value")
        for rule in RULES
    ]
    return pairs_df.withColumns(qty_cols).select(
        *PAIR_ID, "total_stock", "standard_weeks", "blocked", *qty_cols, *value_cols
    )


def month_end_projection(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return projected stock at the end of the run month with no new order, and the stock required for standard cover."""
    tables = read_tables(spark, location, *STOCK_PAIR_TABLES, "product_woi")
    pairs_df = build_stock_pairs(
        tables, settings, get_distributors_with_stock_dates(tables, settings)
    )
    return _with_projected_stock(
        supply.with_standard_weeks(pairs_df, tables["product_woi"]), settings
    ).select(
        *PAIR_ID,
        "days_remaining",
        "expected_use_qty",
        "total_stock",
        "projected_stock",
        (F.col("weekly_lm_qty") * zero_if_null("standard_weeks")).alias(
            "required_stock"
        ),
    )


def gap_adjusted_buffer(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the order quantity and value needed to still have standard cover at the end of the run month."""
    tables = read_tables(spark, location, *PLANNING_PAIR_TABLES)
    pairs_df = _with_projected_stock(
        build_planning_pairs(
            tables, settings, get_distributors_with_stock_dates(tables, settings)
        ),
        settings,
    )
    return pairs_df.withColumn("buffer_qty", _shortfall("projected_stock")).select(
        *PAIR_ID,
        "buffer_qty",
        purchase_value(F.col("buffer_qty")).alias("buffer_value"),
    )


def inner_pack_rounding(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each SKU's reorder value to a shippable quantity, rounded up to whole inner packs."""
    pairs_df = build_planning_pairs(
        read_tables(spark, location, *PLANNING_PAIR_TABLES), settings
    )
    return (
        pairs_df.withColumn("planned_value", purchase_value(_shortfall("total_stock")))
        .withColumn(
            "order_qty", reorder.value_to_pack_qty(F.col("planned_value"), settings)
        )
        .select(
            *PAIR_ID,
            "planned_value",
            reorder.pack_size(settings).alias("pack_size"),
            "order_qty",
            purchase_value(F.col("order_qty")).alias("order_value"),
        )
    )


def post_plan_cover(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the suggested order and the weeks of inventory on its arrival and at the end of the run month."""
    tables = read_tables(spark, location, *PLANNING_PAIR_TABLES)
    pairs_df = _with_projected_stock(
        build_planning_pairs(
            tables, settings, get_distributors_with_stock_dates(tables, settings)
        ),
        settings,
    )
    order_qty = F.col("order_qty")
    weekly_rate = F.col("weekly_lm_qty")
    return pairs_df.withColumn(
        "order_qty", zero_if_null(F.ceil(_shortfall("projected_stock")))
    ).select(
        *PAIR_ID,
        "order_qty",
        purchase_value(order_qty).alias("order_value"),
        reorder.weeks_of_cover(F.col("total_stock") + order_qty, weekly_rate).alias(
            "woi_after_order"
        ),
        reorder.weeks_of_cover(
            clip_at_zero(F.col("projected_stock") + order_qty), weekly_rate
        ).alias("woi_month_end"),
    )


def sell_through_potential(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the surplus above standard cover after the pack-rounded order arrives, available to sell to stores."""
    pairs_df = build_planning_pairs(
        read_tables(spark, location, *PLANNING_PAIR_TABLES), settings
    )
    pack_size = F.greatest(reorder.pack_size(settings), F.lit(1))
    surplus_qty = reorder.surplus_qty(
        F.col("order_qty") + F.col("total_stock"), F.col("weekly_lm_qty")
    )
    return (
        pairs_df.withColumn(
            "order_qty", reorder.round_up_to_pack(_shortfall("total_stock"), pack_size)
        )
        .withColumn("potential_qty", surplus_qty)
        .withColumn("potential_value", reorder.store_value(F.col("potential_qty")))
        .select(*PAIR_ID, "order_qty", "potential_qty", "potential_value")
    )


def stockout_risk(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pairs that will stock out before an order placed on the run date can arrive, with their lost sales.

    A regular reorder arrives too late for these pairs, so they need expediting. `total_stock` is the sellable
    stock: counted on-hand stock, minus sales since the count, plus in-transit stock. Demand is projected at
    the calendar-month rate over the lead time.
    """
    tables = read_tables(spark, location, *STOCK_PAIR_TABLES, "po_in_transit")
    sales_df = tables["sell_through"]
    stock_counts_df = tables["stock_counts"]
    period = settings.demand_period
    count_dates_df = stock.count_dates(stock_counts_df, settings)
    sales_since_count_df = (
        stock.daily_sales_since_count(sales_df, count_dates_df, settings)
        .groupBy(*DISTRIBUTOR_SKU_KEYS)
        .agg(F.sum("sold_qty").alias("sold_qty"))
    )
    pairs_df = demand.with_demand(
        build_carried_pairs(tables, settings),
        demand.pair_months(sales_df, period),
        period,
        settings,
    )
    pairs_df = with_pair_totals(
        pairs_df,
        stock.sum_stock_by_pair(stock_counts_df, "counted_qty", settings.on_hand_tag),
    )
    pairs_df = with_pair_totals(
        pairs_df,
        orders.sum_in_transit_by_pair(
            orders.get_in_transit_lines(tables["po_in_transit"], count_dates_df)
        ),
    )
    sellable_qty = F.col("current_qty") + F.col("in_transit_qty")
    lead_time_days = clip_at_zero(F.col("lead_time_week")) * DAYS_PER_WEEK
    lost_qty = reorder.expected_sales_qty(
        F.col("monthly_lm_qty"), lead_time_days, settings
    ) - clip_at_zero(sellable_qty)
    return (
        stock.roll_stock_forward(pairs_df, sales_since_count_df)
        .withColumns(
            {
                "total_stock": sellable_qty,
                "days_to_bridge": lead_time_days,
                "lost_qty": lost_qty,
            }
        )
        .filter(F.col("lost_qty") > 0)
        .withColumn("lost_value", reorder.store_value(F.col("lost_qty")))
        .select(
            "region",
            *PAIR_ID,
            "total_stock",
            "days_to_bridge",
            "lost_qty",
            "lost_value",
        )
    )


def blocked_demand(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unmet demand per blocked SKU: the quantity and value distributors would order if it were available."""
    blocked_df = build_planning_pairs(
        read_tables(spark, location, *PLANNING_PAIR_TABLES), settings
    ).filter("blocked")
    unmet_demand_df = blocked_df.withColumn("blocked", F.lit(False)).withColumn(
        "qty", F.ceil(_shortfall("total_stock"))
    )
    return unmet_demand_df.groupBy("sku").agg(
        F.count_if(F.col("qty") > 0).alias("waiting_distributors"),
        F.sum("qty").alias("withheld_qty"),
        F.sum(purchase_value(F.col("qty"))).alias("withheld_value"),
    )


def scoped_order_quantity(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tier-based order quantities for `settings.suggestion_regions` and `settings.suggestion_brand`.

    A SKU's tier depends on the distributor's full product range, so the brand filter is applied after ranking.
    Each distributor code is ranked independently, so the region filter can be applied first.
    """
    tables = read_tables(spark, location, *STOCK_PAIR_TABLES, "supply_status")
    period = settings.suggestion_demand_period
    region_filter = masters.in_suggestion_regions(settings)
    distributors_df = masters.get_active_distributors(
        tables["distributors"].filter(region_filter), settings
    )
    monthly_sales_df = masters.filter_by_distributors(
        demand.pair_months(tables["sell_through"], period), distributors_df
    )
    stock_totals_df = masters.filter_by_distributors(
        stock.sum_stock_by_pair(tables["stock_counts"], "total_stock"), distributors_df
    )

    distributor_dates_df = stock.with_stock_date(
        distributors_df, stock.count_dates(tables["stock_counts"], settings)
    )
    pairs_df = masters.join_carried_products(
        distributor_dates_df,
        masters.build_product_master(tables["products"]),
        settings.tiered_brand_codes,
    )
    pairs_df = with_pair_totals(
        demand.with_demand(pairs_df, monthly_sales_df, period, settings),
        stock_totals_df,
    )
    pairs_df = supply.with_blocked(pairs_df, tables["supply_status"], settings)
    # Window partitions are bounded: each distributor code has at most one row per product.
    rank_window = Window.partitionBy("distributor_code").orderBy(
        F.desc("monthly_am_qty"), "sku"
    )
    pairs_df = tiers.with_tier(
        pairs_df.withColumn("sales_rank", F.row_number().over(rank_window)),
        settings.tiers,
    )

    expected_sales = reorder.expected_sales_qty(
        F.col("monthly_am_qty"), days_left_in_month("used_stock_date"), settings
    )
    return pairs_df.filter(F.col("brand_key") == settings.suggestion_brand).select(
        "region",
        *PAIR_ID,
        F.col("standard_weeks").alias("woi_standard"),
        "total_stock",
        F.ceil(
            reorder.shortfall_qty(
                F.col("total_stock") - expected_sales, F.col("weekly_am_qty")
            )
        ).alias("order_qty"),
    )


def _with_projected_stock(pairs_df: DataFrame, settings: Settings) -> DataFrame:
    expected_sales = reorder.expected_sales_qty(
        F.col("monthly_lm_qty"), F.col("days_remaining"), settings
    )
    return (
        pairs_df.withColumn(
            "days_remaining", days_until("used_stock_date", settings.run_month.last)
        )
        .withColumn("expected_use_qty", expected_sales)
        .withColumn("projected_stock", F.col("total_stock") - F.col("expected_use_qty"))
    )


def _shortfall(stock_column: str) -> Column:
    return reorder.shortfall_qty(F.col(stock_column), F.col("weekly_lm_qty"))
