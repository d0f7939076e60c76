"""Manufacturer data per SKU: supply status and weeks-of-inventory (WOI) standards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.text import folded
from stockwright.settings import Settings

SUPPLY_STATUS_COLUMN = "supply_control_status_gt"


def is_blocking(settings: Settings) -> Column:
    """Return whether the row's supply status blocks all orders. A null status is non-blocking."""
    return F.coalesce(
        folded(SUPPLY_STATUS_COLUMN).isin(*settings.blocked_statuses), F.lit(False)
    )


def with_blocked(
    df: DataFrame, supply_status: DataFrame, settings: Settings
) -> DataFrame:
    """Add `blocked`, which is true if any status record for the normalized SKU blocks orders."""
    blocked_skus = supply_status.filter(is_blocking(settings)).select(
        folded("sku").alias("sku_key")
    )
    return _with_flag(df, blocked_skus, "blocked")


def with_quota_blocked(
    df: DataFrame, supply_status: DataFrame, settings: Settings
) -> DataFrame:
    """Add `quota_blocked`, which is true if any status record that exactly matches the master SKU blocks orders."""
    return _with_flag(
        df, supply_status.filter(is_blocking(settings)).select("sku"), "quota_blocked"
    )


def with_standard_weeks(df: DataFrame, product_woi: DataFrame) -> DataFrame:
    """Add `standard_weeks`: the SKU's maximum WOI standard plus lead time, or null if it has no standard."""
    standards = product_woi.groupBy(folded("sku").alias("sku_key")).agg(
        F.max("woi_standard").alias("sku_weeks")
    )
    return df.join(standards, "sku_key", "left").withColumn(
        "standard_weeks", standard_weeks()
    )


def standard_weeks() -> Column:
    """Return the target weeks of inventory: the SKU's standard plus the delivery lead time."""
    return F.col("sku_weeks") + F.col("lead_time_week")


def join_supply_statuses(
    df: DataFrame, supply_status: DataFrame, settings: Settings
) -> DataFrame:
    """Left join the supply status and `blocked` on the normalized SKU, producing one row per status record."""
    statuses = supply_status.select(
        folded("sku").alias("sku_key"),
        SUPPLY_STATUS_COLUMN,
        is_blocking(settings).alias("blocked"),
    )
    return df.join(statuses, "sku_key", "left").fillna({"blocked": False})


def join_quota_statuses(
    df: DataFrame, supply_status: DataFrame, settings: Settings
) -> DataFrame:
    """Left join `quota_blocked` on the exact SKU, producing one row per status record."""
    statuses = supply_status.select("sku", is_blocking(settings).alias("quota_blocked"))
    return df.join(statuses, "sku", "left").fillna({"quota_blocked": False})


def join_woi_standards(df: DataFrame, product_woi: DataFrame) -> DataFrame:
    """Left join `sku_rank` and `sku_weeks` on the upper-cased SKU, producing one row per WOI standard."""
    standards = product_woi.select(
        F.upper("sku").alias("_sku"),
        "sku_rank",
        F.col("woi_standard").alias("sku_weeks"),
    )
    return df.join(standards, F.upper("sku") == F.col("_sku"), "left").drop("_sku")


def _with_flag(df: DataFrame, flagged_keys: DataFrame, flag_col: str) -> DataFrame:
    return df.join(
        flagged_keys.distinct().withColumn(flag_col, F.lit(True)),
        flagged_keys.columns,
        "left",
    ).fillna({flag_col: False})
