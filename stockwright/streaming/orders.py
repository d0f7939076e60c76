"""Streaming jobs over the purchase-order feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import month_of
from stockwright.functions.numbers import clip_at_zero, all_not_null, zero_if_null
from stockwright.operators import launches, orders, stock
from stockwright.operators.launches import REGION_SKU
from stockwright.periods import Period, month_start
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.schemas import ORDER_TABLES
from stockwright.sources.scratch import create_scratch_folder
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


def stream_open_order_lines(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the open order lines from the five feeds, deduplicating by feed priority.

    The state table stores full rows, the same ones the batch job selects; the result has each line's source
    priority and quantity. Stock counts are treated as static, so new counts require a new `output`.
    """
    stock_counts = read_tables(spark, location, "stock_counts")["stock_counts"]
    count_dates = pace.fixed(stock.count_dates(stock_counts, settings), "count-dates")
    feeds = stream_tables(
        spark, location, *ORDER_TABLES, files_per_batch=pace.files_per_batch
    )
    # The slow feeds apply to one order month at a time. Later months are deduplicated separately until they apply.
    order_period = Period(settings.run_month.prior.first, date.max)
    for_month = F.when(
        F.col("source_priority") > orders.TRACKING_MTD, month_of("order_date")
    )

    def deduplicate_per_month(candidates: DataFrame) -> DataFrame:
        return orders.deduplicate_order_lines(
            candidates.withColumn("for_month", for_month), apart=["for_month"]
        )

    aggregator = BatchAggregator(
        lambda batch_df: deduplicate_per_month(
            orders.filter_open_candidates(batch_df.drop("batch"), count_dates)
        ),
        deduplicate_per_month,
        {"order_type": settings.order_type, "on_hand_tag": settings.on_hand_tag},
        since=order_period.first,
    )
    output = output or create_scratch_folder(spark, "open-orders")
    aggregate_stream(
        orders.get_in_scope_lines(feeds, settings, order_period),
        aggregator,
        output,
        pace,
    )
    open_lines = read_open_order_lines(spark, output, settings.run_date)
    return open_lines.select(*orders.LINE_KEY, "source_priority", "in_transit_qty")


def read_open_order_lines(
    spark: SparkSession, output: str, as_of_date: date
) -> DataFrame:
    """Read the full open order lines as of `as_of_date` from the state table of `stream_open_order_lines`."""
    is_applicable = F.isnull("for_month") | (
        F.col("for_month") == month_start(as_of_date, -1)
    )
    return orders.deduplicate_order_lines(
        entries(StoredTable(spark, output)).filter(is_applicable).drop("for_month")
    )


def stream_npd_drawdown(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduct incoming orders from each region's new-product allocation and report any overdrawn quantity.

    The month's allocations are rewritten on every start. The state table aggregates orders by distributor,
    so a repeat buyer is counted once.
    """
    npd_allocation = read_tables(spark, location, "npd_allocation")[
        "npd_allocation"
    ].filter(all_not_null("sku"))
    allocations = launches.sum_allocations(
        launches.get_month_allocations(npd_allocation, settings.allocation_month)
    )
    feed = stream_tables(
        spark, location, "po_tracking_mtd", files_per_batch=pace.files_per_batch
    )["po_tracking_mtd"]
    order_lines = feed.filter(launches.counts_against_quota(settings)).select(
        *REGION_SKU, orders.buyer_key(), "order_qty"
    )
    aggregator = BatchAggregator(
        _sum_orders_by_distributor,
        _sum_orders_by_distributor,
        {"launch_skus": settings.launch_skus, "launch_date": settings.launch_date},
    )
    output = output or create_scratch_folder(spark, "npd-drawdown")
    aggregate_stream(order_lines, aggregator, output, pace, opening=allocations)
    return read_npd_drawdown(spark, output)


def read_npd_drawdown(spark: SparkSession, output: str) -> DataFrame:
    """Return each allocation stored by `stream_npd_drawdown` with its ordered, remaining and overdrawn quantities."""
    state_table = StoredTable(spark, output)
    by_region_sku = _sum_orders_by_distributor(entries(state_table)).groupBy(
        *REGION_SKU
    )
    order_totals = by_region_sku.agg(
        F.sum("order_qty").alias("qty"), F.count("distributor_key").alias("buyers")
    )
    balance = zero_if_null("allocation") - zero_if_null("qty")
    balances = read_opening_balances(spark, output).join(
        order_totals, REGION_SKU, "left"
    )
    return balances.select(
        *REGION_SKU,
        zero_if_null("allocation").alias("allocated_qty"),
        zero_if_null("qty").alias("ordered_qty"),
        zero_if_null("buyers").alias("buyer_count"),
        clip_at_zero(balance).alias("remaining_qty"),
        clip_at_zero(-balance).alias("overdrawn_qty"),
    )


def _sum_orders_by_distributor(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*REGION_SKU, "distributor_key").agg(
        F.sum("order_qty").alias("order_qty")
    )
