"""Build the distributor and product masters, and the distributor-product pairs eligible for planning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import zero_if_null
from stockwright.functions.text import contains_any, folded, parse_number
from stockwright.operators.joins import (
    hint_shuffle_hash,
    null_safe_join,
    salt_bucket_bitmap,
    salted_join,
)
from stockwright.session import get_task_count
from stockwright.settings import Settings
from stockwright.sources.schemas import SCHEMAS

PRODUCT_KEY = ["brand_key", "sku_key"]


def build_distributor_master(distributors: DataFrame) -> DataFrame:
    """Return one row per distributor code, with its normalized name and numeric lead time (0 if unparseable)."""
    return distributors.select(
        "region",
        "distributor_company",
        "distributor_code",
        "distributor",
        F.col("brand").alias("distributor_brand"),
        zero_if_null(parse_number("lead_time_week")).alias("lead_time_week"),
        folded("distributor").alias("distributor_key"),
    ).distinct()


def get_active_distributors(distributors: DataFrame, settings: Settings) -> DataFrame:
    """Return the distributor master for active distributors, the only ones allowed to order."""
    return build_distributor_master(
        distributors.filter(F.col("status") == settings.active_status)
    )


def build_product_master(products: DataFrame) -> DataFrame:
    """Return one row per SKU, with the normalized SKU and upper-cased brand as join keys."""
    key_cols = [folded("sku").alias("sku_key"), F.upper("brand").alias("brand_key")]
    return products.select(*SCHEMAS["products"], *key_cols).distinct()


def get_product_keys(products: DataFrame) -> DataFrame:
    """Return the distinct brand and SKU keys, the only product columns needed to join pairs to their facts."""
    return products.select(*PRODUCT_KEY).distinct()


def expand_by_product(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Join the full product rows onto pairs built from `get_product_keys`, giving one row per matching product.

    The catalogue does not grow with the network, so it is broadcast to avoid shuffling the pairs.
    """
    return null_safe_join(pairs, F.broadcast(products), PRODUCT_KEY, "left")


def with_product_columns(
    rows: DataFrame, catalogue: DataFrame, number: str = "product_no"
) -> DataFrame:
    """Drop the `catalogue` columns and broadcast-join them back on `number`, keeping them out of upstream shuffles."""
    pruned_df = rows.drop(*(name for name in catalogue.columns if name != number))
    return pruned_df.join(F.broadcast(catalogue), number, "left")


def carries_brand(brand: str, brand_codes: Mapping[str, str]) -> Column:
    """Return whether a distributor's list of brand codes includes `brand`."""
    return contains_any(
        F.upper("distributor_brand"),
        (code for code, name in brand_codes.items() if name == brand),
    )


def in_suggestion_regions(settings: Settings) -> Column:
    """Return whether a row's region is included in the order suggestion."""
    return contains_any(F.upper("region"), settings.suggestion_regions)


def join_carried_products(
    distributors: DataFrame, products: DataFrame, brand_codes: Mapping[str, str]
) -> DataFrame:
    """Join each distributor master row to the product master rows of the brands it carries.

    Each distributor is first exploded into its few brands, which makes this an equi-join.
    """
    carried_brands = [
        F.when(carries_brand(brand, brand_codes), brand)
        for brand in dict.fromkeys(brand_codes.values())
    ]
    # Each distributor fans out to many rows, so partition by core count rather than by input size.
    repartitioned_df = distributors.repartition(
        get_task_count(distributors.sparkSession), "distributor_code"
    )
    exploded_df = repartitioned_df.withColumn(
        "brand_key", F.explode(F.array(*carried_brands))
    )
    return salted_join(
        exploded_df,
        products,
        ["brand_key"],
        "inner",
        spread_by=["distributor_code"],
        small=True,
    )


def with_distributor_facts(distributors: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join `facts` on the normalized name. Codes that share a name each get that name's facts."""
    return salted_join(
        distributors, facts, ["distributor_key"], "left", spread_by=["distributor_code"]
    )


def expand_by_distributor_code(
    distributors: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join `rows` to the distributor master on the `on` columns, giving one row per matching distributor code."""
    salt_cols = ["distributor_code"]
    # Most names have one code and `rows` is the larger side, so replicate it only to non-empty salt buckets.
    bucket_bitmaps = distributors.groupBy(*on).agg(
        salt_bucket_bitmap(distributors.sparkSession, salt_cols)
    )
    return salted_join(
        distributors,
        rows.join(hint_shuffle_hash(bucket_bitmaps), list(on)),
        on,
        "inner",
        spread_by=salt_cols,
    )


def include_same_name_distributors(
    selected: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Return the `selected` distributors and any others with the same name, as they are ranked and aggregated together."""
    selected_keys = selected.select("distributor_key").distinct()
    return salted_join(
        distributors,
        selected_keys,
        ["distributor_key"],
        "semi",
        spread_by=["distributor_code"],
        null_safe=True,
    )


def filter_by_regions(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter `rows` to those in `regions`. A null region is treated as a region of its own."""
    return salted_join(
        rows,
        regions,
        ["region"],
        "semi",
        spread_by=["distributor_code"],
        null_safe=True,
    )


def filter_by_distributors(totals: DataFrame, distributors: DataFrame) -> DataFrame:
    """Filter the aggregated facts in `totals` to `distributors`.

    If the keys are small enough to broadcast, Spark pushes this filter below the aggregation and down to
    the scan. Otherwise it runs after the aggregation, so raw lines are never shuffled by distributor.
    """
    return totals.join(
        distributors.select("distributor_key").distinct(), "distributor_key", "semi"
    )
