"""The report of open purchase-order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import orders, stock
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.schemas import ORDER_TABLES
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, Tables, read_tables

OPEN_ORDER_TABLES = ("stock_counts", *ORDER_TABLES)
DERIVED_COLUMNS = [
    "in_transit_qty",
    "current_stock_date",
    "source_table",
    "source_priority",
]


def open_order_lines(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order lines not yet included in distributors' stock counts, sorted by order date and customer order.

    Five feeds report the same lines at different times and stages. Lines are deduplicated by keeping the
    record from the highest-priority feed, with all columns common to the feeds. The run date and the order
    type come from `settings`.
    """
    return sorted_lines(read_tables(spark, location, *OPEN_ORDER_TABLES), settings)


def sorted_lines(tables: Tables, settings: Settings, stage: bool = False) -> DataFrame:
    """Return the open order lines from the loaded `tables`, sorted in display order.

    A sort reads its input twice. Set `stage` to materialize the lines in the checkpoint directory so
    that the feeds are merged only once.
    """
    lines = merge_open_lines(tables, settings)
    if stage:
        lines = materialize(lines, "unsorted-lines")
    return lines.orderBy("order_date", "customer_order_no", "order_no", "sku")


def merge_open_lines(tables: Tables, settings: Settings) -> DataFrame:
    """Merge the order feeds into deduplicated, unsorted open order lines."""
    stock_dates = stock.count_dates(tables["stock_counts"], settings)
    in_scope_lines = orders.get_in_scope_lines(
        tables, settings, settings.run_month.prior
    )
    lines = orders.deduplicate_order_lines(
        orders.filter_open_candidates(in_scope_lines, stock_dates)
    )
    passthrough_cols = [
        column for column in lines.columns if column not in DERIVED_COLUMNS
    ]
    return lines.withColumn("source_table", orders.feed_label()).select(
        *passthrough_cols, *DERIVED_COLUMNS
    )
