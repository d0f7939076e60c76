"""Streaming jobs over the sales lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.dates import to_utc_date
from stockwright.functions.numbers import all_not_null, sum_or_zero
from stockwright.functions.reorder import store_value
from stockwright.functions.text import folded
from stockwright.operators import stock
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    pair_key_columns,
    salted_join,
)
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import create_scratch_folder, materialize
from stockwright.sources.stored import StoredTable
from stockwright.sources.warehouse import Location, read_tables, stream_tables
from stockwright.streaming.runner import (
    AVAILABLE_NOW,
    BatchAggregator,
    Pace,
    entries,
    aggregate_stream,
    read_opening_balances,
)

DAILY_KEY = ["distributor_key", "brand", "calendar_date"]
DAILY_MEASURES = ["line_count", "late_count", "net_qty", "net_value"]
# A line is on time if it is loaded by the day after the sale.
LATE_THRESHOLD_DAYS = 1


def stream_daily_sell_through(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate sales quantity and store value per distributor, brand and day.

    A late-arriving line updates the totals for its sale date, however late it is, and is counted in `late_count`.
    """
    products = read_tables(spark, location, "products")["products"]
    prices = products.groupBy(folded("sku").alias("sku_key")).agg(
        F.max("price_for_store").alias("price_for_store")
    )
    prices = pace.fixed(prices, "store-prices")
    is_late = (
        F.datediff(to_utc_date("loaded_at"), "calendar_date") > LATE_THRESHOLD_DAYS
    )
    sales_lines = (
        _read_sales_stream(spark, location, pace)
        .filter(all_not_null("distributor_name", "calendar_date"))
        .select(
            *pair_key_columns("distributor_name", "product_id"),
            F.upper("brand").alias("brand"),
            "calendar_date",
            F.lit(1).alias("line_count"),
            is_late.cast("int").alias("late_count"),
            F.col("quantity").alias("net_qty"),
        )
    )

    def price_and_aggregate(batch_df: DataFrame) -> DataFrame:
        priced_df = salted_join(
            batch_df, prices, ["sku_key"], "left", spread_by=DAILY_KEY, small=True
        )
        return _aggregate_daily_totals(
            priced_df.withColumn("net_value", store_value(F.col("net_qty")))
        )

    output = output or create_scratch_folder(spark, "daily-sales")
    aggregate_stream(
        sales_lines,
        BatchAggregator(price_and_aggregate, _aggregate_daily_totals),
        output,
        pace,
    )
    return read_daily_sell_through(spark, output)


def read_daily_sell_through(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily totals from the state table of `stream_daily_sell_through`."""
    return _aggregate_daily_totals(entries(StoredTable(spark, output)))


def stream_stock_depletion(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduct incoming sales from counted stock and report the stockout date per distributor and SKU.

    A late-arriving sale or return can move that date either way, so the state table keeps daily sales for all
    days after the earliest count, regardless of the run date. The counts are rewritten alongside it on every start.
    """
    stock_counts = read_tables(spark, location, "stock_counts")["stock_counts"]
    count_dates = materialize(
        stock.count_dates(stock_counts, settings).filter(all_not_null("stock_date")),
        "count-dates",
    )
    counted_stock = stock.sum_stock_by_pair(
        stock_counts.filter(all_not_null("prod_id")),
        "counted_qty",
        settings.on_hand_tag,
    )
    opening_stock = salted_join(
        counted_stock, count_dates, ["distributor_key"], "inner", spread_by=["sku_key"]
    )

    since = stock.earliest_count_date(count_dates, otherwise=settings.run_date)
    sales_lines = _read_sales_stream(spark, location, pace).filter(
        F.col("calendar_date") > since
    )
    sold_qty = F.col("quantity").alias("sold_qty")
    sales_lines = sales_lines.select(
        *pair_key_columns("distributor_name", "product_id"), "calendar_date", sold_qty
    )
    output = output or create_scratch_folder(spark, "stock-depletion")
    aggregate_stream(
        sales_lines,
        BatchAggregator(
            _aggregate_daily_sold_qty, _aggregate_daily_sold_qty, since=since
        ),
        output,
        pace,
        opening_stock,
    )
    return read_stock_depletion(spark, output, settings.run_date)


def read_stock_depletion(
    spark: SparkSession, output: str, as_of_date: date
) -> DataFrame:
    """Return the stock position at the end of `as_of_date` from the output of `stream_stock_depletion`."""
    daily_sales = entries(StoredTable(spark, output)).filter(
        F.col("calendar_date") <= as_of_date
    )
    return compute_stock_depletion(read_opening_balances(spark, output), daily_sales)


def compute_stock_depletion(
    opening_stock: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Return sales since the count, remaining stock and the first end-of-day stockout per counted distributor-SKU pair."""
    joined_df = opening_stock.join(daily_sales, DISTRIBUTOR_SKU_KEYS, "left")
    sold_after_count = F.when(
        F.col("calendar_date") > F.col("stock_date"), F.col("sold_qty")
    )
    # Each window partition has one row per day since the count per segment, however many sales lines the pair has.
    cumulative_sold = F.sum(sold_after_count).over(
        Window.partitionBy(*DISTRIBUTOR_SKU_KEYS).orderBy("calendar_date")
    )
    counted_qty = F.col("counted_qty")
    stockout_date = F.when(counted_qty <= 0, F.col("stock_date")).when(
        cumulative_sold >= counted_qty, F.col("calendar_date")
    )
    return (
        joined_df.withColumn("empty_on", stockout_date)
        .groupBy(*DISTRIBUTOR_SKU_KEYS, "stock_date", "counted_qty")
        .agg(
            sum_or_zero(sold_after_count).alias("sold_qty"),
            (counted_qty - sum_or_zero(sold_after_count)).alias("remaining_qty"),
            F.min("empty_on").alias("out_of_stock_on"),
        )
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAILY_KEY).agg(
        *(sum_or_zero(name).alias(name) for name in DAILY_MEASURES)
    )


def _aggregate_daily_sold_qty(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DISTRIBUTOR_SKU_KEYS, "calendar_date").agg(
        F.sum("sold_qty").alias("sold_qty")
    )


def _read_sales_stream(
    spark: SparkSession, location: Location, pace: Pace
) -> DataFrame:
    return stream_tables(
        spark, location, "sell_through", files_per_batch=pace.files_per_batch
    )["sell_through"]
