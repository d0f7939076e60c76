"""Assortment and demand reports per distributor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import clip_at_zero, all_not_null, zero_if_null
from stockwright.functions.reorder import RULES, store_value
from stockwright.operators import demand, masters, tiers
from stockwright.operators.demand import SALES_GROUP_KEYS
from stockwright.periods import Period
from stockwright.reports.pairs import MASTER_TABLES, PAIR_ID, build_carried_pairs
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, read_tables

DEMAND_RULES = {
    "calendar_average": demand.calendar_month_average,
    "active_average": demand.active_month_average,
    "peak_month": demand.peak_month_qty,
}


def eligible_assortment(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the products each active distributor is eligible to order under `settings.brand_codes`."""
    return build_carried_pairs(
        read_tables(spark, location, *MASTER_TABLES), settings
    ).select(
        "region",
        "distributor_company",
        "distributor_code",
        "distributor",
        "distributor_brand",
        "lead_time_week",
        "brand",
        "sku",
        "product_name",
        "price_for_distri",
        "price_for_store",
        "category",
        "assortment",
        "moq",
        "inner_pcs",
    )


def monthly_sell_through(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Aggregate net sales by sales group and month over `period`, which defaults to the demand period.

    Sales of retired distributors are attributed to `settings.successors`, who take over supplying their stores.
    """
    sales = read_tables(spark, location, "sell_through")["sell_through"]
    lines = demand.select_sales_group_lines(
        sales, period or settings.demand_period, settings.successors
    )
    return demand.aggregate_monthly_sales(lines).withColumnRenamed(
        "quantity", "monthly_qty"
    )


def l3m_averages(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sales group's last-three-months (L3M) total and its averages per active and calendar month."""
    sales = read_tables(spark, location, "sell_through")["sell_through"]
    period = settings.demand_period
    return demand.pivot_monthly_sales(
        demand.select_sales_group_lines(sales, period, settings.successors), period
    ).select(
        *SALES_GROUP_KEYS,
        demand.total_qty(period).alias("total_qty"),
        demand.active_months(period).alias("active_months"),
        demand.active_month_average(period).alias("avg_active_month_qty"),
        demand.calendar_month_average(period).alias("avg_calendar_month_qty"),
    )


def peak_month_fallback(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sales group's peak monthly sales, falling back to the prior period if it has no recent sales.

    The fallback prevents an out-of-stock SKU from appearing to have no demand. Sales are
    attributed to successors in the recent period only.
    """
    sales = read_tables(spark, location, "sell_through")["sell_through"]
    period = settings.demand_period
    lines = demand.select_sales_group_lines(
        sales, period.with_prior, settings.successors, succession=period
    )
    peaks = demand.pivot_monthly_sales(lines, period).select(
        *SALES_GROUP_KEYS,
        demand.best_month_qty(period).alias("recent_peak_qty"),
        demand.best_month_qty(period.prior).alias("prior_peak_qty"),
        demand.peak_month_qty(period).alias("peak_qty"),
    )
    return peaks.withColumn("floored_peak_qty", clip_at_zero(F.col("peak_qty")))


def weekly_rates(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly sales in units and store value per eligible distributor-SKU pair, including predecessor sales."""
    tables = read_tables(spark, location, *MASTER_TABLES, "sell_through")
    period = settings.demand_period
    monthly_sales = demand.pair_months(
        tables["sell_through"], period, settings.successors
    )
    return demand.with_demand(
        build_carried_pairs(tables, settings), monthly_sales, period, settings
    ).select(
        *PAIR_ID,
        "total_qty",
        "active_months",
        *(f"weekly_{rule}_qty" for rule in RULES),
        *(
            store_value(F.col(f"weekly_{rule}_qty")).alias(f"weekly_{rule}_value")
            for rule in RULES
        ),
    )


def assortment_tiers(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each distributor's SKUs by demand and assign tiers; higher tiers hold more weeks of inventory."""
    tables = read_tables(spark, location, *MASTER_TABLES, "sell_through")
    period = settings.suggestion_demand_period
    active_distributors = masters.get_active_distributors(
        tables["distributors"], settings
    )
    rows = masters.join_carried_products(
        active_distributors,
        masters.build_product_master(tables["products"]),
        settings.tiered_brand_codes,
    )
    rows = demand.with_demand(
        rows, demand.pair_months(tables["sell_through"], period), period, settings
    )
    rows = rows.select(*PAIR_ID, "distributor", "monthly_am_qty", "lead_time_week")
    ranked = tiers.with_sales_rank(materialize(rows, "pair-demand"))
    return tiers.with_tier(ranked, settings.tiers).select(
        *PAIR_ID,
        F.col("monthly_am_qty").alias("avg_active_month_qty"),
        "sales_rank",
        "tier",
        F.col("standard_weeks").alias("woi_standard"),
    )


def demand_rule_backtest(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    tested_months: int = 2,
) -> DataFrame:
    """Compute each demand rule's forecast error per distributor for the last `tested_months` full months.

    Each month is forecast from the preceding months, for pairs with sales history at that point. The
    rule with the lowest `abs_error` is the most accurate for that distributor.
    """
    sales = read_tables(spark, location, "sell_through")["sell_through"]
    test_period = settings.run_month.months_before(tested_months)
    full_period = Period(
        test_period.months_before(2 * settings.demand_months).first, test_period.last
    )
    monthly_sales = demand.pair_months(
        sales.filter(all_not_null("distributor_name", "product_id", "quantity")),
        full_period,
    )

    def build_forecast(month: Period) -> Column:
        lookback = month.months_before(settings.demand_months)
        predictions = (
            zero_if_null(rule(lookback)).cast("double").alias(name)
            for name, rule in DEMAND_RULES.items()
        )
        return F.struct(
            F.lit(month.first).alias("target_month"),
            demand.best_month_qty(lookback.with_prior).isNotNull().alias("had_sold"),
            demand.total_qty(month).alias("actual"),
            *predictions,
        )

    def aggregate_error_metrics(rule: str) -> Column:
        return F.struct(
            F.lit(rule).alias("demand_rule"),
            F.count("*").alias("pair_count"),
            F.sum("actual").alias("actual_qty"),
            F.sum(rule).alias("predicted_qty"),
            F.sum(F.abs(F.col(rule) - F.col("actual"))).alias("abs_error"),
        )

    return (
        monthly_sales.select(
            "distributor_key",
            F.inline(F.array(*map(build_forecast, test_period.months))),
        )
        .filter("had_sold")
        .groupBy("distributor_key", "target_month")
        .agg(F.array(*map(aggregate_error_metrics, DEMAND_RULES)).alias("outcomes"))
        .select("distributor_key", "target_month", F.inline("outcomes"))
    )
