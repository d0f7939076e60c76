"""Distributor stock reports: on-hand stock, in-transit stock and weeks of inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import days_left_in_month, days_until
from stockwright.functions.reorder import RULES, purchase_value, weeks_of_cover
from stockwright.operators import demand, masters, orders, stock
from stockwright.operators.joins import with_pair_totals
from stockwright.reports.pairs import (
    PAIR_ID,
    STOCK_PAIR_TABLES,
    build_carried_pairs,
    get_distributors_with_stock_dates,
    build_stock_pairs,
)
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables


def stock_dates(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distributor's latest stock count date (national date as fallback) and the days to month end."""
    tables = read_tables(spark, location, "distributors", "stock_counts")
    distributors_df = masters.build_distributor_master(tables["distributors"])
    return stock.with_stock_date(
        distributors_df, stock.count_dates(tables["stock_counts"], settings)
    ).select(
        "distributor_code",
        "own_stock_date",
        "national_stock_date",
        "used_stock_date",
        days_until("used_stock_date", settings.run_month.last).alias(
            "days_to_run_month_end"
        ),
        days_left_in_month("used_stock_date").alias("days_to_stock_month_end"),
    )


def in_transit_totals(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quantity per distributor and SKU not yet received, or received since the last stock count."""
    tables = read_tables(spark, location, "po_in_transit", "stock_counts")
    in_transit_df = orders.get_in_transit_lines(
        tables["po_in_transit"], stock.count_dates(tables["stock_counts"], settings)
    )
    return in_transit_df.groupBy("distributor_key", "sku").agg(
        F.count("*").alias("line_count"),
        F.sum("in_transit_qty").alias("in_transit_qty"),
    )


def stock_position_with_orders(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stock positions used by the replenishment plan: counted stock plus order lines not in the count."""
    tables = read_tables(spark, location, "po_in_transit", "stock_counts")
    in_transit_df = orders.get_in_transit_lines(
        tables["po_in_transit"], stock.count_dates(tables["stock_counts"], settings)
    )
    return stock.build_positions_with_orders(
        tables["stock_counts"], in_transit_df, settings
    )


def stock_position_by_tag(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stock positions used by the order suggestion: distributor-reported counts, summed by tag."""
    stock_counts_df = read_tables(spark, location, "stock_counts")["stock_counts"]
    return stock.build_positions_from_counts(
        stock_counts_df, settings
    ).withColumnRenamed("sku", "prod_id")


def sales_since_stock_date(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lead-brand quantity sold after each distributor's own stock count, and so not reflected in it."""
    tables = read_tables(spark, location, "sell_through", "stock_counts")
    count_dates_df = stock.count_dates(tables["stock_counts"], settings)
    return stock.lead_sales_since_count(
        tables["sell_through"], count_dates_df, settings
    )


def stock_adjusted_since_count(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quantity and value of counted stock and of the stock remaining on the run date."""
    tables = read_tables(spark, location, *STOCK_PAIR_TABLES)
    stock_counts_df = tables["stock_counts"]
    pairs_df = build_carried_pairs(
        tables, settings, get_distributors_with_stock_dates(tables, settings)
    )
    pairs_df = with_pair_totals(
        pairs_df,
        stock.sum_stock_by_pair(stock_counts_df, "counted_qty", settings.on_hand_tag),
    )
    sales_since_count_df = stock.lead_sales_since_count(
        tables["sell_through"], stock.count_dates(stock_counts_df, settings), settings
    )
    return stock.roll_stock_forward(pairs_df, sales_since_count_df).select(
        *PAIR_ID,
        "used_stock_date",
        "counted_qty",
        "sold_since_qty",
        "current_qty",
        purchase_value(F.col("counted_qty")).alias("counted_value"),
        purchase_value(F.col("current_qty")).alias("current_value"),
    )


def weeks_of_inventory(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weeks of inventory for current plus in-transit stock, under both demand rules."""
    tables = read_tables(spark, location, *STOCK_PAIR_TABLES, "po_in_transit")
    sales_df = tables["sell_through"]
    stock_counts_df = tables["stock_counts"]
    period = settings.demand_period
    count_dates_df = stock.count_dates(stock_counts_df, settings)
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
    total_stock = F.col("current_qty") + F.col("in_transit_qty")
    return stock.roll_stock_forward(
        pairs_df, stock.lead_sales_since_count(sales_df, count_dates_df, settings)
    ).select(
        *PAIR_ID,
        total_stock.alias("total_stock"),
        *(
            weeks_of_cover(total_stock, F.col(f"weekly_{rule}_qty")).alias(
                f"woi_{rule}"
            )
            for rule in RULES
        ),
    )


def distributor_brand_woi(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weeks of inventory per distributor and brand. No SKU of a `capped` brand is reordered."""
    pairs_df = build_stock_pairs(
        read_tables(spark, location, *STOCK_PAIR_TABLES), settings
    )
    weekly_rate_aggs = [
        demand.total_weekly_rate(F.col(f"monthly_{rule}_qty"), settings).alias(
            f"weekly_{rule}_qty"
        )
        for rule in RULES
    ]
    return (
        pairs_df.groupBy("distributor_code", F.col("brand_key").alias("brand"))
        .agg(F.sum("total_stock").alias("total_stock"), *weekly_rate_aggs)
        .withColumns(
            {
                f"woi_{rule}": F.try_divide("total_stock", f"weekly_{rule}_qty")
                for rule in RULES
            }
        )
        .withColumn(
            "capped",
            F.coalesce(F.col("woi_lm") >= settings.max_cover_weeks, F.lit(False)),
        )
    )
