"""Stock sheets: when each distributor counted, what it held, and what it has sold since."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import all_not_null, sum_or_zero
from stockwright.functions.text import (
    blank_if_equals_key,
    folded,
    parse_date,
    to_upper_key,
)
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    left_join_copartitioned,
    pair_key_columns,
    salted_join,
    hint_sort_merge,
    with_pair_totals,
)
from stockwright.operators.masters import with_distributor_facts
from stockwright.settings import Settings


def count_dates(stock_counts: DataFrame, settings: Settings) -> DataFrame:
    """`stock_date` per `distributor_key`, null included: the latest readable day on which it counted, else null."""
    counts = stock_counts.filter(F.upper("tagging") == settings.on_hand_tag)
    latest = F.max(parse_date("count_date")).alias("stock_date")
    return counts.groupBy(folded("distributor").alias("distributor_key")).agg(latest)


def earliest_count_date(dates: DataFrame, otherwise: date) -> date:
    """The first of the `count_dates`. No sale up to that day can follow a count."""
    return dates.agg(F.min("stock_date")).first()[0] or otherwise


def with_stock_date(distributors: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `own_stock_date`, `national_stock_date` (the last of all `dates`) and `used_stock_date`, the first known."""
    own = dates.withColumnRenamed("stock_date", "own_stock_date")
    national = dates.agg(F.max("stock_date")).scalar()
    return (
        with_distributor_facts(distributors, own)
        .withColumn("national_stock_date", national)
        .withColumn(
            "used_stock_date", F.coalesce("own_stock_date", "national_stock_date")
        )
    )


def sum_stock_by_pair(
    stock_counts: DataFrame, name: str, tag: str | None = None
) -> DataFrame:
    """Pieces per distributor and sku in the column `name`: those tagged exactly `tag`, or all."""
    entries = (
        stock_counts if tag is None else stock_counts.filter(F.col("tagging") == tag)
    )
    return entries.groupBy(*pair_key_columns("distributor", "prod_id")).agg(
        sum_or_zero("stock").alias(name)
    )


def daily_sales_since_count(
    sell_through: DataFrame, dates: DataFrame, settings: Settings
) -> DataFrame:
    """`sold_qty` per distributor, sku and day after the distributor's `stock_date`, up to the run date.

    The earliest count of anyone bounds the scan. Most of those lines precede their own distributor's
    count, so they meet the dates first and only the rest are summed.
    """
    day = F.col("calendar_date")
    earliest = dates.agg(F.min("stock_date")).scalar()
    lines = sell_through.filter((day > earliest) & (day <= settings.run_date))
    lines = lines.select(
        *pair_key_columns("distributor_name", "product_id"), day, "quantity"
    )
    return (
        salted_join(lines, dates, ["distributor_key"], "inner", spread_by=["sku_key"])
        .filter(day > F.col("stock_date"))
        .groupBy(*DISTRIBUTOR_SKU_KEYS, day)
        .agg(
            F.sum("quantity").alias("sold_qty"), F.max("stock_date").alias("stock_date")
        )
    )


def lead_sales_since_count(
    sell_through: DataFrame, dates: DataFrame, settings: Settings
) -> DataFrame:
    """`sold_qty` of the lead brand per distributor and sku since the distributor's `stock_date`."""
    daily = daily_sales_since_count(
        sell_through.filter(F.col("brand") == settings.lead_brand), dates, settings
    )
    return daily.groupBy(*DISTRIBUTOR_SKU_KEYS).agg(
        F.max("stock_date").alias("stock_date"), F.sum("sold_qty").alias("sold_qty")
    )


def roll_stock_forward(rows: DataFrame, sold_since: DataFrame) -> DataFrame:
    """Add `sold_since_qty`, and `current_qty`: what those sales leave of `counted_qty`."""
    sold = sold_since.select(
        *DISTRIBUTOR_SKU_KEYS, F.col("sold_qty").alias("sold_since_qty")
    )
    return with_pair_totals(rows, sold).withColumn("current_qty", current_qty())


def current_qty() -> Column:
    """Pieces on hand today: those counted, less those sold since."""
    return F.col("counted_qty") - F.col("sold_since_qty")


def _sum_stock_for_tag(tag: str) -> Column:
    return F.sum(F.when(F.col("tagging") == tag, F.col("stock")).otherwise(0))


def build_positions_from_counts(
    stock_counts: DataFrame, settings: Settings
) -> DataFrame:
    """Stock per exact `distributor` and `sku` by the sheets alone. The total includes every other tag."""
    return stock_counts.groupBy("distributor", F.col("prod_id").alias("sku")).agg(
        _sum_stock_for_tag(settings.on_hand_tag).alias("on_hand_qty"),
        _sum_stock_for_tag(settings.in_transit_tag).alias("in_transit_qty"),
        sum_or_zero("stock").alias("total_stock"),
    )


def build_positions_with_orders(
    stock_counts: DataFrame, transit: DataFrame, settings: Settings
) -> DataFrame:
    """Stock per exact `distributor` and `sku`: on hand by the sheets, and under way by order lines.

    `transit` has the lines' `distributor_key`, `sku` and `in_transit_qty`.
    """
    none = F.lit(0)
    on_hand = stock_counts.filter(F.col("tagging") == settings.on_hand_tag)
    return (
        on_hand.select("distributor", "prod_id", "stock", none)
        .union(transit.select("distributor_key", "sku", none, "in_transit_qty"))
        .toDF("distributor", "sku", "on_hand_qty", "in_transit_qty")
        .groupBy("distributor", "sku")
        .agg(
            F.sum("on_hand_qty").alias("on_hand_qty"),
            F.sum("in_transit_qty").alias("in_transit_qty"),
        )
        .transform(_with_total_stock)
    )


def _with_total_stock(positions: DataFrame) -> DataFrame:
    return positions.withColumn(
        "total_stock", F.col("on_hand_qty") + F.col("in_transit_qty")
    )


def with_pair_keys(positions: DataFrame) -> DataFrame:
    """The positions that name a distributor and a sku, with the folded keys by which the plans look them up."""
    return positions.filter(all_not_null("distributor", "sku")).select(
        "*", *pair_key_columns("distributor", "sku")
    )


def repartition_by_pair(positions: DataFrame) -> DataFrame:
    """`positions_with_orders`, keyed and partitioned by pair.

    The keys and the total are computed after the shuffle. It thus carries each name and sku once, and the
    two lookups below need the same columns of it, which lets them share it.
    """
    bare = positions.select("distributor", "sku", "on_hand_qty", "in_transit_qty")
    return _with_total_stock(
        with_pair_keys(bare.repartition(folded("distributor"), folded("sku")))
    )


def pair_spelling_keys() -> list[Column]:
    """`_name` and `_sku`, in which two spellings of one pair agree if they differ in case alone."""
    return [
        blank_if_equals_key(to_upper_key("distributor"), "distributor_key").alias(
            "_name"
        ),
        blank_if_equals_key(to_upper_key("sku"), "sku_key").alias("_sku"),
    ]


def join_stock_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per stock position spelt like the masters but for case.

    Adds `counted_qty`, `in_transit_qty` and `total_stock`, which are 0 without such a position.
    """
    spelling = pair_spelling_keys()
    quantities = [
        F.col("on_hand_qty").alias("counted_qty"),
        "in_transit_qty",
        "total_stock",
    ]
    held = hint_sort_merge(
        positions.select(*DISTRIBUTOR_SKU_KEYS, *spelling, *quantities)
    )
    matched = left_join_copartitioned(
        rows.select("*", *spelling), held, DISTRIBUTOR_SKU_KEYS, also=["_name", "_sku"]
    ).drop("_name", "_sku")
    return matched.fillna(0, ["counted_qty", "in_transit_qty", "total_stock"])


def join_opening_stock(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per stock position of the pair under any spelling, with its total as `opening_stock`.

    This is the stock as counted, from which the plans project forward to the end of the month.
    """
    opening = positions.select(
        *DISTRIBUTOR_SKU_KEYS, F.col("total_stock").alias("opening_stock")
    )
    return with_pair_totals(rows, opening)
