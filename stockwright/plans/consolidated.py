"""The replenishment plan built from cleaned sources, and its comparison with the regular plan.

The regular plan does not consolidate spelling variants or duplicate records, which splits demand
and causes join fan-out. This module applies the same rules to sources with one canonical spelling
per key and deduplicated lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.cleaning import consolidated
from stockwright.plans.layout import SortSpec
from stockwright.plans.replenishment import PLAN_TABLES, plan_rows
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables

CODE_AND_BRAND = ["distributor_code", "brand"]


def consolidated_replenishment_plan(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 49-column plan with exactly one row per distributor and SKU, so its columns can be summed."""
    tables = consolidated(read_tables(spark, location, *PLAN_TABLES), settings)
    return plan_rows(tables, settings, arrangement=SortSpec.FOR_READING)


def plan_consolidation_impact(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare row counts and order values of the regular and consolidated plans per distributor code and brand.

    The largest `overstated_value` shows where cleaning the source data has the most impact.
    """
    tables = read_tables(spark, location, *PLAN_TABLES)
    regular_summary = _summarize_by_brand(plan_rows(tables, settings), "regular")
    consolidated_summary = _summarize_by_brand(
        plan_rows(consolidated(tables, settings), settings), "consolidated"
    )
    comparison = regular_summary.join(
        consolidated_summary, CODE_AND_BRAND, "full"
    ).fillna(0)
    return comparison.withColumn(
        "overstated_value", F.col("regular_value") - F.col("consolidated_value")
    )


def _summarize_by_brand(plan: DataFrame, prefix: str) -> DataFrame:
    grouped_plan = plan.withColumn("brand", F.upper("brand")).groupBy(*CODE_AND_BRAND)
    return grouped_plan.agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum("buffer_plan_by_lm_val_adj").alias(f"{prefix}_value"),
    )
