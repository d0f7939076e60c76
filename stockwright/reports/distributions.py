"""Approximate quantiles and distinct counts, using mergeable sketches to bound memory per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import DAYS_PER_WEEK, month_of, to_utc_date
from stockwright.functions.numbers import all_not_null, zero_if_null
from stockwright.functions.reorder import weekly_rate
from stockwright.functions.text import folded
from stockwright.operators import demand, masters, orders, stock
from stockwright.operators.joins import with_pair_totals
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def woi_quantiles(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weeks-of-inventory (WOI) quantiles for each SKU across the distributors that sell it.

    A wide spread means some distributors are understocked while others are overstocked. A median far
    from the standard WOI suggests that the standard needs review.
    """
    tables = read_tables(spark, location, "sell_through", "stock_counts")
    period = settings.demand_period
    monthly_sales = demand.pair_months(
        tables["sell_through"].filter(all_not_null("distributor_name", "product_id")),
        period,
    )
    pairs_with_sales = monthly_sales.filter(demand.total_qty(period) > 0)
    woi = F.col("total_stock") / weekly_rate(
        demand.calendar_month_average(period), settings
    )
    return (
        with_pair_totals(
            pairs_with_sales,
            stock.sum_stock_by_pair(tables["stock_counts"], "total_stock"),
        )
        .groupBy("sku_key")
        .agg(
            F.count("*").alias("distributor_count"),
            *_approx_quantiles(woi, "woi", 10, 50, 90),
        )
    )


def delivery_time_quantiles(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare quantiles of order-to-receipt days per distributor with the lead time that the plans assume."""
    tables = read_tables(spark, location, "po_tracking_all", "distributors")
    received_lines = tables["po_tracking_all"].filter(
        all_not_null("distributor_name", "order_date", "sign_off_time")
    )
    delivery_days = F.datediff(to_utc_date("sign_off_time"), "order_date")
    actual_lead_times = (
        received_lines.filter(orders.is_purchase(settings))
        .groupBy(orders.buyer_key())
        .agg(
            F.count("*").alias("line_count"),
            *_approx_quantiles(delivery_days, "days", 50, 90),
        )
    )
    assumed_lead_times = (
        masters.build_distributor_master(tables["distributors"])
        .groupBy("distributor_key")
        .agg((F.max("lead_time_week") * DAYS_PER_WEEK).alias("assumed_days"))
    )
    return actual_lead_times.join(assumed_lead_times, "distributor_key", "left")


def sku_store_reach(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct stores and distributors per SKU and month, to track launches and declining products."""
    sales = read_tables(spark, location, "sell_through")["sell_through"]
    # HLL sketches ignore empty strings, so prefix each name to ensure it is counted.
    prefixed_name = F.concat(F.lit("#"), folded("distributor_name"))
    return (
        sales.filter(all_not_null("product_id", "calendar_date"))
        .filter(F.col("quantity") > 0)
        .groupBy(
            folded("product_id").alias("sku_key"),
            month_of("calendar_date").alias("sales_month"),
        )
        .agg(
            F.sum("quantity").alias("gross_qty"),
            _approx_distinct_count(F.col("store_id")).alias("store_count"),
            _approx_distinct_count(prefixed_name).alias("distributor_count"),
        )
    )


def _approx_quantiles(value: Column, prefix: str, *percentiles: int) -> list[Column]:
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"{prefix}_p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def _approx_distinct_count(value: Column) -> Column:
    return zero_if_null(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)))
