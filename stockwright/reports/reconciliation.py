"""Reconciliation reports for stock that is dropped or double-counted between the sources and the plans."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.numbers import all_not_null, sum_or_zero
from stockwright.functions.text import folded
from stockwright.operators import orders, stock
from stockwright.operators.joins import DISTRIBUTOR_SKU_KEYS, pair_key_columns
from stockwright.reports.pairs import MASTER_TABLES, PAIR_ID, build_carried_pairs
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, Tables, read_tables

log = logging.getLogger(__name__)

TRANSIT_TABLES = ("stock_counts", "po_in_transit")


def stock_join_fanout(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs with stock recorded under multiple spellings and compute the resulting join fan-out in the plan."""
    tables = read_tables(spark, location, *MASTER_TABLES, *TRANSIT_TABLES)
    spelling = F.struct(F.upper("distributor"), F.upper("sku"))
    positions = stock.build_positions_with_orders(
        tables["stock_counts"], _load_in_transit_lines(tables, settings), settings
    )
    split_positions = (
        positions.select(
            *pair_key_columns("distributor", "sku"), spelling.alias("spelling")
        )
        .withColumn(
            "spellings", F.count("*").over(Window.partitionBy(*DISTRIBUTOR_SKU_KEYS))
        )
        .filter(F.col("spellings") > 1)
    )
    return (
        build_carried_pairs(tables, settings)
        .join(split_positions, DISTRIBUTOR_SKU_KEYS)
        .groupBy(*PAIR_ID)
        .agg(
            F.count_if(F.col("spelling") == spelling).alias("upper_matches"),
            F.count("*").alias("folded_matches"),
        )
        .withColumn(
            "row_copies",
            F.greatest("upper_matches", F.lit(1)) * F.col("folded_matches"),
        )
    )


def orphan_in_transit(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return in-transit stock that matches no plan row, excluding the lead brand, and log its total quantity."""
    orphans, total_qty = find_orphans(
        read_tables(spark, location, *MASTER_TABLES, *TRANSIT_TABLES), settings
    )
    log.log(
        logging.WARNING if total_qty else logging.INFO,
        "%d pieces in transit match no plan row",
        total_qty,
    )
    return orphans


def find_orphans(tables: Tables, settings: Settings) -> tuple[DataFrame, int]:
    """Return the `orphan_in_transit` rows and their total quantity, computed in one pass over the sources."""
    in_transit_lines = _load_in_transit_lines(tables, settings).filter(
        F.col("sku").isNotNull()
    )
    for code, brand in settings.brand_codes.items():
        if brand == settings.lead_brand:
            in_transit_lines = in_transit_lines.filter(~F.col("sku").startswith(code))
    totals = in_transit_lines.groupBy("distributor_key", "sku").agg(
        F.sum("in_transit_qty").alias("in_transit_qty")
    )
    plan_keys = build_carried_pairs(tables, settings).select(
        F.lower("distributor").alias("name"), F.lower("sku").alias("item")
    )
    join_condition = [
        F.lower("distributor_key") == F.col("name"),
        F.lower("sku") == F.col("item"),
    ]
    orphans = totals.filter(F.col("in_transit_qty") != 0).join(
        plan_keys, join_condition, "anti"
    )
    materialized_orphans = materialize(orphans, "orphans")
    return (
        materialized_orphans,
        materialized_orphans.agg(sum_or_zero("in_transit_qty")).first()[0],
    )


def in_transit_reconciliation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each distributor's in-transit quantity before and after joining the master tables.

    The difference is split into `lost_qty` (no matching plan row) and `inflated_qty` (fan-out from
    duplicate master rows).
    """
    tables = read_tables(
        spark, location, *MASTER_TABLES, *TRANSIT_TABLES, "supply_status", "product_woi"
    )
    upper_sku = F.upper("sku").alias("upper_sku")
    grouped_lines = _load_in_transit_lines(tables, settings).groupBy(
        "distributor_key", upper_sku
    )
    grouped_pairs = build_carried_pairs(tables, settings).groupBy(
        F.upper("distributor").alias("distributor_key"), upper_sku
    )
    grouped_statuses = tables["supply_status"].groupBy(folded("sku").alias("sku_key"))
    match_counts = (
        grouped_lines.agg(sum_or_zero("in_transit_qty").alias("qty"))
        .join(
            grouped_pairs.agg(F.count("*").alias("pairs")),
            ["distributor_key", "upper_sku"],
            "left",
        )
        .join(
            tables["product_woi"]
            .groupBy(upper_sku)
            .agg(F.count("*").alias("standards")),
            "upper_sku",
            "left",
        )
        .join(
            grouped_statuses.agg(F.count("*").alias("statuses")),
            folded("upper_sku") == F.col("sku_key"),
            "left",
        )
        .fillna({"pairs": 0, "standards": 1, "statuses": 1})
    )
    fanout = F.col("pairs") * F.col("standards") * F.col("statuses")
    totals = match_counts.groupBy("distributor_key").agg(
        F.sum("qty").alias("source_qty"),
        F.sum(F.col("qty") * fanout).alias("joined_qty"),
        sum_or_zero(F.when(fanout == 0, F.col("qty"))).alias("lost_qty"),
    )
    return totals.withColumn(
        "inflated_qty", F.col("joined_qty") - F.col("source_qty") + F.col("lost_qty")
    )


def in_transit_source_gap(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs whose in-transit quantity differs between the stock sheet and the order lines.

    The two plans each use one of these sources, so they also disagree on these pairs.
    """
    tables = read_tables(spark, location, *TRANSIT_TABLES)
    in_transit_counts = tables["stock_counts"].filter(
        F.col("tagging") == settings.in_transit_tag
    )
    sheet_rows = in_transit_counts.select(
        *pair_key_columns("distributor", "prod_id"), "stock"
    )
    order_lines = _load_in_transit_lines(tables, settings).withColumn(
        "sku_key", folded("sku")
    )
    return (
        sheet_rows.unionByName(order_lines, allowMissingColumns=True)
        .filter(all_not_null(*DISTRIBUTOR_SKU_KEYS))
        .groupBy(*DISTRIBUTOR_SKU_KEYS)
        .agg(
            sum_or_zero("stock").alias("sheet_qty"),
            sum_or_zero("in_transit_qty").alias("order_line_qty"),
        )
        .withColumn("gap_qty", F.col("order_line_qty") - F.col("sheet_qty"))
        .filter(F.col("gap_qty") != 0)
    )


def _load_in_transit_lines(tables: Tables, settings: Settings) -> DataFrame:
    return orders.get_in_transit_lines(
        tables["po_in_transit"], stock.count_dates(tables["stock_counts"], settings)
    )
