"""Sell-in target reports: remaining target, attainment and how much of the gap larger orders could close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import reorder
from stockwright.functions.dates import month_of
from stockwright.functions.numbers import (
    clip_at_zero,
    all_not_null,
    sum_or_zero,
    zero_if_null,
)
from stockwright.functions.reorder import RULES, purchase_value
from stockwright.functions.text import folded, parse_date
from stockwright.operators import demand, masters, orders, targets
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    pair_key_columns,
    salted_join,
    union_all,
    with_pair_totals,
)
from stockwright.reports.pairs import (
    MASTER_TABLES,
    PAIR_ID,
    PLANNING_PAIR_TABLES,
    build_planning_pairs,
)
from stockwright.session import get_shuffle_partitions
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables

# Each distributor code has at most one row per product of a brand, so window partitions on these keys stay small.
CODE_AND_BRAND = ["distributor_code", "brand_key"]
PAIR_METRIC_COLUMNS = [
    "target_value",
    "blocked",
    "ordered_qty",
    "standard_weeks",
    "total_stock",
]
SELL_IN, SELL_OUT = "SELL IN", "SELL OUT"
TARGET_KEY = ["distributor_key", "target_month", "target_type", "brand"]


def target_remaining(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each target entry per distributor and brand, minus the month-to-date order value.

    `settings.target_month_offset` selects last month's target (-1) or this month's (0).
    """
    tables = read_tables(spark, location, *MASTER_TABLES, "targets", "po_tracking_mtd")
    active_distributors_df = masters.get_active_distributors(
        tables["distributors"], settings
    )
    brands_df = (
        masters.build_product_master(tables["products"])
        .select("brand_key", "brand")
        .distinct()
    )
    order_values_df = orders.sum_order_values(
        tables["po_tracking_mtd"], tables["products"]
    )
    distributor_brands_df = salted_join(
        masters.join_carried_products(
            active_distributors_df, brands_df, settings.brand_codes
        ),
        order_values_df.withColumnRenamed("distributor_name", "distributor"),
        ["distributor", "brand"],
        "left",
        spread_by=["distributor_code"],
    )
    target_value = targets.brand_target(settings)
    return targets.with_each_target(
        distributor_brands_df, tables["targets"], settings
    ).select(
        "distributor_code",
        "brand",
        target_value.alias("target_value"),
        zero_if_null("order_value").alias("po_value"),
        targets.remaining_target(target_value, F.col("order_value")).alias(
            "remaining_value"
        ),
    )


def target_attainment(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each monthly target per distributor and brand with the value ordered or sold up to the run date.

    Sell-in is orders at distributor prices; the run month uses the fresher month-to-date feed. Sell-out
    is sales at store prices. Each line is attributed to its SKU's brand in the product master. Duplicate
    target entries are resolved by taking the maximum.
    """
    tables = read_tables(
        spark,
        location,
        "targets",
        "products",
        "sell_through",
        "po_tracking_all",
        "po_tracking_mtd",
    )
    brand_target_map = F.create_map(
        *(
            c
            for brand, col_name in settings.target_columns.items()
            for c in (F.lit(brand), F.col(col_name))
        )
    )
    target_month = month_of(parse_date("calendar_date"))
    targets_df = (
        tables["targets"]
        .select(
            folded("distributor"),
            target_month,
            F.upper("type_subject"),
            F.explode(brand_target_map),
        )
        .toDF(*TARGET_KEY, "value")
        .filter(
            all_not_null(*TARGET_KEY, "value")
            & F.col("target_type").isin(SELL_IN, SELL_OUT)
        )
        .groupBy(*TARGET_KEY)
        .agg(F.max("value").alias("target_value"))
    )

    def select_lines_to_date(
        df: DataFrame,
        target_type: str,
        sku_column: str,
        date_column: str,
        qty_column: str,
    ) -> DataFrame:
        columns = [
            *pair_key_columns("distributor_name", sku_column),
            month_of(date_column),
            F.lit(target_type),
            qty_column,
        ]
        return df.filter(F.col(date_column) <= settings.run_date).select(*columns)

    is_current_month = F.col("order_date") >= settings.run_month.first
    group_keys = [*DISTRIBUTOR_SKU_KEYS, "target_month", "target_type"]
    lines_df = union_all(
        [
            select_lines_to_date(
                tables["sell_through"],
                SELL_OUT,
                "product_id",
                "calendar_date",
                "quantity",
            ),
            select_lines_to_date(
                tables["po_tracking_all"].filter(~is_current_month),
                SELL_IN,
                "sku",
                "order_date",
                "order_qty",
            ),
            select_lines_to_date(
                tables["po_tracking_mtd"].filter(is_current_month),
                SELL_IN,
                "sku",
                "order_date",
                "order_qty",
            ),
        ]
    )
    monthly_qty_df = (
        lines_df.toDF(*group_keys, "qty")
        .groupBy(*group_keys)
        .agg(F.sum("qty").alias("qty"))
    )
    products_df = masters.build_product_master(tables["products"]).withColumn(
        "brand", F.col("brand_key")
    )
    unit_price = F.when(
        F.col("target_type") == SELL_IN, F.col("price_for_distri")
    ).otherwise(F.col("price_for_store"))
    priced_df = salted_join(
        monthly_qty_df,
        products_df,
        ["sku_key"],
        "inner",
        spread_by=["distributor_key"],
        small=True,
    )
    actuals_df = priced_df.groupBy(*TARGET_KEY).agg(
        F.sum(F.col("qty") * unit_price).alias("actual_value")
    )
    target_vs_actual_df = targets_df.join(actuals_df, TARGET_KEY, "left").withColumn(
        "actual_value", zero_if_null("actual_value")
    )
    return target_vs_actual_df.withColumn(
        "attainment", F.try_divide("actual_value", "target_value")
    )


def sku_headroom(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's headroom (the extra order value it can take), for top assortments only and for all SKUs."""
    pairs_df = build_planning_pairs(
        read_tables(spark, location, *PLANNING_PAIR_TABLES), settings
    )
    pairs_df = pairs_df.withColumns(
        {
            f"headroom_all_{rule}": _headroom_value(rule, _buffer_value(rule), settings)
            for rule in RULES
        }
    )
    return pairs_df.select(
        *PAIR_ID,
        *(
            reorder.headroom_value(F.col(f"headroom_all_{rule}"), settings).alias(
                f"headroom_{rule}"
            )
            for rule in RULES
        ),
        *(f"headroom_all_{rule}" for rule in RULES),
    )


def brand_target_gap(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gap to target per distributor and brand, showing whether the target can be met.

    `spare_value` is the target remaining after placed orders and regular reorders. `unreachable_value`
    is the part of `spare_value` that exceeds the available headroom.
    """
    spare_value = targets.remaining_target(
        F.col("target_value"), F.col("po_value")
    ) - F.col("buffer_value")
    return (
        _load_pairs_with_values(spark, location, settings)
        .groupBy("distributor_code", F.col("brand_key").alias("brand"))
        .agg(
            sum_or_zero("buffer_lm_value").alias("buffer_value"),
            sum_or_zero("headroom_lm_value").alias("headroom_value"),
            sum_or_zero("po_value").alias("po_value"),
            F.max("target_value").alias("target_value"),
        )
        .withColumn("spare_value", spare_value)
        .withColumn(
            "unreachable_value",
            clip_at_zero(F.col("spare_value") - F.col("headroom_value")),
        )
    )


def target_allocation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's order value after allocating the unmet brand target pro rata by sales rate, in one pass."""
    brand_window = Window.partitionBy(*CODE_AND_BRAND)
    remaining_target = targets.remaining_target(
        F.col("target_value"), F.sum("po_value").over(brand_window)
    )
    brand_total_cols = targets.brand_total_aggregates(
        "lm", settings, lambda column: F.sum(column).over(brand_window)
    )
    return (
        _load_pairs_with_values(spark, location, settings, by_code=True)
        .select("*", remaining_target.alias("remaining_target"), *brand_total_cols)
        .select(
            *PAIR_ID,
            F.col("buffer_lm_value").alias("buffer_value"),
            F.col("headroom_lm_value").alias("headroom_value"),
            targets.planned_value("lm", settings).alias("planned_value"),
        )
    )


def headroom_redistribution(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the unmet brand target by water-filling until either the target or the headroom is exhausted.

    A single-pass allocation drops any value above a SKU's headroom. This reallocates it to the other SKUs.
    """
    brand_window = Window.partitionBy(*CODE_AND_BRAND)
    brand_po_value, brand_buffer_value = (
        zero_if_null(F.sum(col_name).over(brand_window))
        for col_name in ("po_value", "buffer_lm_value")
    )
    budget = zero_if_null(
        clip_at_zero(F.col("target_value") - brand_po_value - brand_buffer_value)
    )
    weekly_rate = F.col("weekly_lm_qty")
    is_eligible = (
        (weekly_rate > 0)
        & (F.col("price_for_distri") > 0)
        & (F.col("standard_weeks") > 0)
    )
    pairs_df = _load_pairs_with_values(spark, location, settings).withColumn(
        "budget", budget
    )
    pairs_df = pairs_df.filter(is_eligible & reorder.has_headroom(settings))
    allocated_df = targets.allocate_by_water_filling(
        pairs_df, brand_window, F.col("budget"), F.col("headroom_lm_value"), weekly_rate
    )
    return allocated_df.select(
        *PAIR_ID, F.col("headroom_lm_value").alias("headroom_value"), "extra_value"
    )


def _buffer_value(rule: str) -> Column:
    return purchase_value(
        reorder.shortfall_qty(F.col("total_stock"), F.col(f"weekly_{rule}_qty"))
    )


def _headroom_value(rule: str, buffer_value: Column, settings: Settings) -> Column:
    cover_weeks = reorder.weeks_of_cover(F.col("total_stock"), F.col("weekly_lm_qty"))
    return reorder.room_value(
        cover_weeks, F.col(f"weekly_{rule}_qty"), buffer_value, settings
    )


def _load_pairs_with_values(
    spark: SparkSession, location: Location, settings: Settings, by_code: bool = False
) -> DataFrame:
    """Load distributor-SKU pairs with their buffer, headroom and month-to-date order values and brand target.

    `by_code` repartitions by distributor code for downstream window functions. Only keys and quantities are
    shuffled; the product master is joined, and rates and values are computed, after the last shuffle.
    """
    tables = read_tables(
        spark, location, *PLANNING_PAIR_TABLES, "targets", "po_tracking_mtd"
    )
    active_distributors_df = masters.get_active_distributors(
        tables["distributors"], settings
    )
    distributor_targets_df = targets.with_max_targets(
        active_distributors_df, tables["targets"], settings
    )
    products_df = masters.build_product_master(tables["products"])
    pairs_df = build_planning_pairs(
        tables, settings, distributor_targets_df, masters.get_product_keys(products_df)
    )
    orders_by_pair = tables["po_tracking_mtd"].groupBy(
        *pair_key_columns("distributor_name", "sku")
    )
    pairs_df = with_pair_totals(
        pairs_df, orders_by_pair.agg(F.sum("order_qty").alias("ordered_qty"))
    )
    pairs_df = pairs_df.withColumn("target_value", targets.brand_target(settings))
    if by_code:
        pairs_df = pairs_df.select(
            "sku_key",
            *CODE_AND_BRAND,
            *PAIR_METRIC_COLUMNS,
            *(f"monthly_{rule}_qty" for rule in RULES),
        )
        pairs_df = demand.with_weekly_rates(
            pairs_df.repartition(get_shuffle_partitions(spark), "distributor_code"),
            settings,
        )
    headroom_value = reorder.headroom_value(
        _headroom_value("lm", F.col("buffer_lm_value"), settings), settings
    )
    return (
        masters.expand_by_product(pairs_df, products_df)
        .withColumns(
            {
                "po_value": purchase_value(F.col("ordered_qty")),
                "buffer_lm_value": _buffer_value("lm"),
            }
        )
        .withColumn("headroom_lm_value", headroom_value)
    )
