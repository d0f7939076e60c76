"""Compute purchase order line quantities, and merge and deduplicate the five order feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.dates import to_utc_date
from stockwright.functions.numbers import sum_or_zero
from stockwright.functions.text import folded
from stockwright.operators.joins import salted_join
from stockwright.periods import Period
from stockwright.settings import Settings
from stockwright.sources.schemas import ORDER_LINE, ORDER_TABLES
from stockwright.sources.warehouse import Tables

LINE_KEY = ["order_no", "po_root", "sku"]

# Feeds from highest to lowest priority, and their labels in the merged output.
IN_TRANSIT, TRACKING_MTD, SHIPMENTS_MTD, SHIPMENTS_ALL, TRACKING_ALL = PRIORITIES = (
    1,
    2,
    3,
    4,
    5,
)
FEED_LABELS = (
    "in_transit_from_it",
    "in_transit_from_mtd",
    "in_transit_from_lm_shipment",
    "in_transit_from_lm_shipment_all",
    "in_transit_from_lm_tracking_all",
)
# Suffix appended to a customer order number when the order is resubmitted.
RESUBMISSION_MARKER = "_RES"
RESUBMISSION_SUFFIX_PATTERN = RESUBMISSION_MARKER + r"[0-9]?\z"


def effective_qty() -> Column:
    """Return the quantity at a line's latest fulfilment stage: shipped, picked, confirmed or ordered."""
    stage_qtys = [
        F.col(name) for name in ("outbound_qty", "prepare_qty", "delivery_notice_qty")
    ]
    return F.coalesce(*(F.when(qty != 0, qty) for qty in stage_qtys), "order_qty")


def po_root() -> Column:
    """Return the original customer order number, without any resubmission suffix."""
    order_no = F.col("customer_order_no")
    return F.when(
        order_no.contains(RESUBMISSION_MARKER),
        F.regexp_replace(order_no, RESUBMISSION_SUFFIX_PATTERN, ""),
    ).otherwise(order_no)


def buyer_key() -> Column:
    """Return the normalized name of the ordering distributor as `distributor_key`."""
    return folded("distributor_name").alias("distributor_key")


def is_purchase(settings: Settings) -> Column:
    """Return whether a line is a direct purchase rather than a return, sample or consignment."""
    return F.upper("sales_order_type") == settings.order_type


def is_in_transit_at_count() -> Column:
    """Return whether a line was not received before `stock_date`, and so is not included in that stock count."""
    return F.col("sign_off_time").isNull() | (
        to_utc_date("sign_off_time") >= F.col("stock_date")
    )


def with_line_stock_date(lines: DataFrame, count_dates: DataFrame) -> DataFrame:
    """Add the buyer's `distributor_key` and `stock_date` to order lines."""
    lines = lines.select("*", buyer_key())
    return salted_join(
        lines,
        count_dates,
        ["distributor_key"],
        "left",
        spread_by=["sku", "sign_off_time"],
    )


def get_in_transit_lines(lines: DataFrame, count_dates: DataFrame) -> DataFrame:
    """Return `distributor_key`, `sku` and `in_transit_qty` for one feed's lines in transit at the stock count."""
    in_transit_df = with_line_stock_date(lines, count_dates).filter(
        is_in_transit_at_count()
    )
    return in_transit_df.select(
        "distributor_key", "sku", effective_qty().alias("in_transit_qty")
    )


def sum_in_transit_by_pair(in_transit_df: DataFrame) -> DataFrame:
    """Sum the output of `get_in_transit_lines` per distributor and normalized SKU."""
    grouped = in_transit_df.groupBy("distributor_key", folded("sku").alias("sku_key"))
    return grouped.agg(F.sum("in_transit_qty").alias("in_transit_qty"))


def union_purchase_feeds(tables: Tables, settings: Settings) -> DataFrame:
    """Union the purchase lines of all feeds, batch or streaming, keeping the columns common to all of them.

    Adds `source_priority`, `po_root` and `in_transit_qty`.
    """
    first_table, *other_tables = ORDER_TABLES
    common_cols = [
        name
        for name in tables[first_table].columns
        if all(name in tables[table].columns for table in other_tables)
    ]
    feed = F.col("feed")
    shipments = tables["po_shipments"].filter(feed.isin("mtd", "all"))

    def with_priority(lines: DataFrame, priority: Column) -> DataFrame:
        return lines.select(*common_cols, priority.alias("source_priority"))

    return (
        with_priority(tables["po_in_transit"], F.lit(IN_TRANSIT))
        .union(with_priority(tables["po_tracking_mtd"], F.lit(TRACKING_MTD)))
        .union(
            with_priority(
                shipments, F.when(feed == "mtd", SHIPMENTS_MTD).otherwise(SHIPMENTS_ALL)
            )
        )
        .union(with_priority(tables["po_tracking_all"], F.lit(TRACKING_ALL)))
        .filter(is_purchase(settings))
        .withColumns({"po_root": po_root(), "in_transit_qty": effective_qty()})
    )


def get_in_scope_lines(tables: Tables, settings: Settings, period: Period) -> DataFrame:
    """Filter `union_purchase_feeds` to the lines that are in scope for each feed.

    The three lowest-priority feeds are used only for orders placed in `period`, normally last month. Unreceived
    lines are taken only from the in-transit feed and the full tracking history.
    """
    priority = F.col("source_priority")
    in_date_scope = (priority <= TRACKING_MTD) | period.holds("order_date")
    in_receipt_scope = (
        priority.isin(IN_TRANSIT, TRACKING_ALL) | F.col("sign_off_time").isNotNull()
    )
    return union_purchase_feeds(tables, settings).filter(
        in_date_scope & in_receipt_scope
    )


def filter_open_candidates(lines: DataFrame, count_dates: DataFrame) -> DataFrame:
    """Filter `get_in_scope_lines` to lines in transit at the stock count. The in-transit feed bypasses this check."""
    is_in_transit_feed = F.col("source_priority") == IN_TRANSIT
    open_df = with_line_stock_date(
        lines.filter(~is_in_transit_feed), count_dates
    ).filter(is_in_transit_at_count())
    open_df = open_df.select(
        *lines.columns, F.col("stock_date").alias("current_stock_date")
    )
    return open_df.unionByName(
        lines.filter(is_in_transit_feed), allowMissingColumns=True
    )


def deduplicate_order_lines(
    candidates: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Keep one complete row per order line and `apart` value, from the highest-priority feed that has the line.

    Ties within a feed are broken by largest quantity and then by the line's other values, so the result
    does not depend on arrival order. Using an aggregation shuffles only one row per order line and task.
    """
    keys = [*LINE_KEY, *apart]
    sort_cols = [
        "in_transit_qty",
        *(name for name in ORDER_LINE if name not in LINE_KEY),
    ]
    # `max_by` shuffles a second copy of the line. Spark prunes it unless the feeds have extra passthrough columns.
    sort_cols += [
        name
        for name in candidates.columns
        if name in ("source_priority", "current_stock_date")
    ]
    passthrough_cols = [
        name for name in candidates.columns if name not in (*keys, *sort_cols)
    ]
    sort_key = F.struct((-F.col("source_priority")).alias("_trust"), *sort_cols)
    deduplicated_df = candidates.groupBy(*keys).agg(
        F.max(sort_key).alias("_compared"),
        F.max_by(F.struct(*passthrough_cols), sort_key).alias("_carried"),
    )
    return deduplicated_df.select(*keys, "_compared.*", "_carried.*").drop("_trust")


def feed_label() -> Column:
    """Return the feed label for the row's `source_priority`."""
    return F.element_at(F.lit(list(FEED_LABELS)), F.col("source_priority"))


def sum_order_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum `order_value` at distributor prices per exact distributor name and brand on the order lines.

    If a SKU has several rows in the product table, its lines are valued once per row.
    """
    prices = products.groupBy("sku").agg(F.sum("price_for_distri").alias("price"))
    return (
        salted_join(
            lines, prices, ["sku"], "left", spread_by=["distributor_name"], small=True
        )
        .groupBy("distributor_name", "brand")
        .agg(sum_or_zero(F.col("order_qty") * F.col("price")).alias("order_value"))
    )
