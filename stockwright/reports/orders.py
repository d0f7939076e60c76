"""Purchase order reports: ageing, fill rate and order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import DAYS_PER_WEEK
from stockwright.functions.numbers import sum_or_zero
from stockwright.functions.reorder import purchase_value
from stockwright.operators import masters, orders
from stockwright.operators.joins import salted_join
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables


def in_transit_ageing(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate unreceived purchases by distributor and age in weeks. Stale orders still count as stock."""
    tables = read_tables(spark, location, "po_in_transit", "products")
    open_lines = tables["po_in_transit"].filter(
        F.col("sign_off_time").isNull() & orders.is_purchase(settings)
    )
    prices = masters.build_product_master(tables["products"]).select(
        "sku", "price_for_distri"
    )
    age_weeks = F.floor(
        F.datediff(F.lit(settings.run_date), "order_date") / DAYS_PER_WEEK
    ).cast("int")
    qty = orders.effective_qty()
    return (
        salted_join(
            open_lines,
            prices,
            ["sku"],
            "left",
            spread_by=["distributor_name", "order_date"],
            small=True,
        )
        .groupBy(orders.buyer_key(), age_weeks.alias("age_weeks"))
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(qty).alias("open_qty"),
            sum_or_zero(purchase_value(qty)).alias("open_value"),
        )
    )


def customer_po_fill_rate(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fill rate (shipped / ordered quantity) of each customer order across all its versions."""
    order_history = read_tables(spark, location, "po_tracking_all")["po_tracking_all"]
    return (
        order_history.filter(orders.is_purchase(settings))
        .groupBy("order_no", orders.po_root().alias("po_root"))
        .agg(
            F.count_distinct("customer_order_no").alias("version_count"),
            F.count("*").alias("line_count"),
            sum_or_zero("order_qty").alias("ordered_qty"),
            sum_or_zero("outbound_qty").alias("shipped_qty"),
            sum_or_zero(orders.effective_qty()).alias("effective_qty"),
        )
        .withColumn("fill_rate", F.try_divide("shipped_qty", "ordered_qty"))
    )


def po_value_mtd(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum month-to-date purchase order value by the raw distributor and brand names on the order lines."""
    tables = read_tables(spark, location, "po_tracking_mtd", "products")
    return orders.sum_order_values(tables["po_tracking_mtd"], tables["products"])
