"""Normalize join keys and deduplicate lookup tables. No fact rows are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.dates import month_of
from stockwright.functions.text import folded, parse_date, replace_values
from stockwright.operators import supply
from stockwright.operators.joins import salted_join
from stockwright.settings import Settings
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.warehouse import Tables


def consolidated(tables: Tables, settings: Settings) -> dict[str, DataFrame]:
    """Return the cleaned replenishment plan sources. Sales and orders take their brand from the product master."""
    products = deduplicate_products(tables["products"], settings)
    # The plan groups a distributor's orders by their region column; null it out so they aggregate together.
    order_lines = tables["po_tracking_mtd"].withColumn(
        "region", F.lit(None).cast("string")
    )
    return {
        "distributors": deduplicate_contracts(tables["distributors"], settings),
        "products": products,
        "supply_status": deduplicate_supply_status(tables["supply_status"], settings),
        "product_woi": deduplicate_stock_standards(tables["product_woi"]),
        "targets": deduplicate_targets(tables["targets"], settings),
        "npd_allocation": sum_monthly_allocations(tables["npd_allocation"]),
        "sell_through": _with_master_brand(
            tables["sell_through"], "product_id", products
        ),
        "stock_counts": _normalize_columns(
            tables["stock_counts"], "distributor", "prod_id", "tagging"
        ),
        "po_in_transit": _normalize_columns(tables["po_in_transit"], "sku"),
        "po_tracking_mtd": _with_master_brand(order_lines, "sku", products),
    }


def deduplicate_contracts(distributors: DataFrame, settings: Settings) -> DataFrame:
    """Keep the smallest active code per normalized name, merging the brands of all its active contracts.

    Sales, stock, targets and quotas are keyed by name only, so a second code would double-count them.
    """
    active_df = _normalize_columns(
        distributors.filter(F.col("status") == settings.active_status),
        "distributor",
        "region",
    )
    details = F.struct(
        *(
            name
            for name in SCHEMAS["distributors"]
            if name not in ("distributor", "brand")
        )
    )
    brand_codes = (
        F.when(F.bool_or(F.upper("brand").contains(code)), code)
        for code in settings.brand_codes
    )
    merged_brands = F.when(F.min("brand") == F.max("brand"), F.max("brand")).otherwise(
        F.concat_ws(", ", *brand_codes)
    )
    deduplicated_df = active_df.groupBy("distributor").agg(
        F.min(details).alias("details"), merged_brands.alias("brand")
    )
    return deduplicated_df.select("distributor", "brand", "details.*")


def deduplicate_products(products: DataFrame, settings: Settings) -> DataFrame:
    """Keep one complete master row per normalized SKU, mapping its assortment to the canonical tier name."""
    tier_names = {tier.name.upper(): tier.name for tier in settings.tiers}
    normalized_df = _normalize_columns(products, "sku", "brand").withColumn(
        "assortment", replace_values(folded("assortment"), tier_names)
    )
    details = F.struct(*(name for name in SCHEMAS["products"] if name != "sku"))
    return (
        normalized_df.groupBy("sku")
        .agg(F.max(details).alias("details"))
        .select("sku", "details.*")
    )


def deduplicate_supply_status(
    supply_status: DataFrame, settings: Settings
) -> DataFrame:
    """Keep one status per SKU, preferring statuses that block orders."""
    status = F.max(F.struct(supply.is_blocking(settings), supply.SUPPLY_STATUS_COLUMN))[
        supply.SUPPLY_STATUS_COLUMN
    ]
    return (
        _normalize_columns(supply_status, "sku")
        .groupBy("sku")
        .agg(status.alias(supply.SUPPLY_STATUS_COLUMN))
    )


def deduplicate_stock_standards(product_woi: DataFrame) -> DataFrame:
    """Keep the minimum `sku_rank` and the maximum `woi_standard` per SKU."""
    grouped = _normalize_columns(product_woi, "sku").groupBy("sku")
    return grouped.agg(
        F.min("sku_rank").alias("sku_rank"), F.max("woi_standard").alias("woi_standard")
    )


def deduplicate_targets(targets: DataFrame, settings: Settings) -> DataFrame:
    """Keep the maximum targets per distributor, subject and month, since the latest revision cannot be identified."""
    month = month_of(parse_date("calendar_date")).cast("string").alias("calendar_date")
    grouped = _normalize_columns(targets, "distributor", "type_subject").groupBy(
        "distributor", "type_subject", month
    )
    max_targets = (
        F.max(column).alias(column) for column in settings.target_columns.values()
    )
    return grouped.agg(F.count("*").alias("revisions"), *max_targets)


def sum_monthly_allocations(npd_allocation: DataFrame) -> DataFrame:
    """Sum allocations per region, SKU and month, treating additional entries as top-ups."""
    month = month_of("calendar_date").alias("calendar_date")
    grouped = _normalize_columns(npd_allocation, "region", "sku").groupBy(
        "region", "sku", month
    )
    return grouped.agg(F.sum("allocation").alias("allocation"))


def _with_master_brand(
    lines: DataFrame, sku_col: str, products: DataFrame
) -> DataFrame:
    brand_lookup = products.select(F.col("sku").alias(sku_col), "brand")
    lines = _normalize_columns(lines.drop("brand"), "distributor_name", sku_col)
    return salted_join(
        lines,
        brand_lookup,
        [sku_col],
        "left",
        spread_by=["distributor_name"],
        small=True,
    )


def _normalize_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: folded(name) for name in columns})
