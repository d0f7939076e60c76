"""Join fan-out diagnostics that explain each distributor-SKU pair's row count in the plan."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.numbers import all_not_null
from stockwright.functions.text import folded, to_upper_key
from stockwright.operators import demand, launches, masters, orders, stock, targets
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    hint_shuffle_hash,
    left_join_copartitioned,
    pair_key_columns,
    salted_join,
    hint_sort_merge,
)
from stockwright.operators.launches import REGION_SKU
from stockwright.plans.replenishment import CODE_KEY, PLAN_TABLES
from stockwright.reports.pairs import PAIR_ID, build_carried_pairs
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, Tables, read_tables


def plan_row_trace(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pair's fan-out factor for every lookup join in the plan, and their product, `plan_rows`.

    A lookup with no match has a factor of 1. Lookup entries are counted before joining, so the trace has one
    row per pair regardless of fan-out. Pairs are built partitioned by distributor code and never shuffled;
    only the lookup entries that can cause fan-out are moved to their partitions.
    """
    tables = read_tables(spark, location, *PLAN_TABLES)
    distributors_df = masters.get_active_distributors(
        tables["distributors"], settings
    ).filter(all_not_null("distributor"))
    # Wrap the distributor code in a struct to make joins on it null-safe.
    distributors_df = distributors_df.withColumn(
        "distributor_code", F.struct(F.col("distributor_code").alias("text"))
    )
    pairs_df = build_carried_pairs(
        tables,
        settings,
        targets.with_max_targets(distributors_df, tables["targets"], settings),
    )
    pairs_df = left_join_copartitioned(
        pairs_df,
        hint_shuffle_hash(_find_fanout_pairs(distributors_df, tables, settings)),
        CODE_KEY,
        also=DISTRIBUTOR_SKU_KEYS,
    )
    quota_counts_df = _count_quota_entries(distributors_df, tables, settings).filter(
        "distributor_code.text IS NOT NULL"
    )
    pairs_df = left_join_copartitioned(
        pairs_df, hint_shuffle_hash(quota_counts_df), CODE_KEY, also=["sku"]
    )
    pairs_df = pairs_df.withColumns(
        {
            "distributor_code": F.col("distributor_code.text"),
            "sku_upper": to_upper_key("sku"),
        }
    )
    for table_name, key_expr, join_key, count_column in [
        ("supply_status", folded("sku"), "sku_key", "statuses"),
        ("supply_status", F.col("sku"), "sku", "quota_statuses"),
        ("product_woi", to_upper_key("sku"), "sku_upper", "standards"),
    ]:
        pairs_df = pairs_df.join(
            tables[table_name]
            .groupBy(key_expr.alias(join_key))
            .agg(F.count("*").alias(count_column)),
            join_key,
            "left",
        )

    master_match_count = F.array_size(
        F.filter("spellings", lambda spelling: spelling == _spelling_key())
    )
    fanout_factors = {
        "status_copies": _rows("statuses") * _rows("quota_statuses"),
        "standard_copies": _rows("standards"),
        "target_copies": _rows("target_entries"),
        "demand_copies": _rows("recent_groups"),
        "peak_copies": _rows("groups"),
        "stock_copies": _rows(master_match_count) * _rows(F.array_size("spellings")),
        "quota_copies": _rows("quota_entries"),
    }
    trace_df = pairs_df.select(
        *PAIR_ID, *(factor.alias(name) for name, factor in fanout_factors.items())
    )
    return trace_df.withColumn("plan_rows", reduce(mul, map(F.col, fanout_factors)))


def _rows(match_count: Column | str) -> Column:
    """Return the number of rows a left join produces for `match_count` matches (at least 1)."""
    return F.greatest(match_count, F.lit(1)).cast("bigint")


def _spelling_key() -> Column:
    return F.array(F.upper("distributor"), F.upper("sku"))


def _find_fanout_pairs(
    distributors_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return, per distributor code, the pairs with multiple sales groups or multiple stock key spellings."""
    multi_group_df = _count_sales_groups(tables, settings).filter("groups > 1")
    fanout_df = multi_group_df.join(
        hint_sort_merge(_get_stock_spelling_variants(tables, settings)),
        DISTRIBUTOR_SKU_KEYS,
        "full",
    )
    return masters.expand_by_distributor_code(
        distributors_df.select(*CODE_KEY, "distributor_key").distinct(),
        fanout_df,
        ["distributor_key"],
    )


def _count_sales_groups(tables: Tables, settings: Settings) -> DataFrame:
    period = settings.demand_period
    sales_lines_df = demand.select_sales_group_lines(
        tables["sell_through"],
        period.with_prior,
        settings.successors,
        succession=period,
    )
    sales_by_pair = demand.pivot_monthly_sales(sales_lines_df, period).groupBy(
        *pair_key_columns("distributor_name", "item_id")
    )
    return sales_by_pair.agg(
        F.count_if("is_recent").alias("recent_groups"), F.count("*").alias("groups")
    )


def _get_stock_spelling_variants(tables: Tables, settings: Settings) -> DataFrame:
    """Collect the upper-cased form of each raw key spelling, for pairs whose stock is recorded under several."""
    stock_counts_df = tables["stock_counts"]
    in_transit_df = orders.get_in_transit_lines(
        tables["po_in_transit"], stock.count_dates(stock_counts_df, settings)
    )
    positions_df = stock.repartition_by_pair(
        stock.build_positions_with_orders(stock_counts_df, in_transit_df, settings)
    )
    variants_df = positions_df.withColumn(
        "positions", F.count("*").over(Window.partitionBy(*DISTRIBUTOR_SKU_KEYS))
    ).filter("positions > 1")
    return variants_df.groupBy(*DISTRIBUTOR_SKU_KEYS).agg(
        F.collect_list(_spelling_key()).alias("spellings")
    )


def _count_quota_entries(
    distributors_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return the quota fan-out: the number of allocation entries times the number of order-total rows.

    Only covers distributor codes whose distributor name is eligible for its region's allocations.
    """
    brands_df = (
        masters.build_product_master(tables["products"]).select("brand_key").distinct()
    )
    lead_brands_df = brands_df.filter(F.col("brand_key").contains(settings.lead_brand))
    eligible_distributors_df = (
        masters.join_carried_products(
            distributors_df, lead_brands_df, settings.brand_codes
        )
        .select("region", "distributor")
        .distinct()
    )
    allocations_df = launches.get_month_allocations(
        tables["npd_allocation"], settings.allocation_month
    )
    allocation_counts_df = allocations_df.groupBy(*REGION_SKU).agg(
        F.sum("entries").alias("entries")
    )
    order_lines_df = tables["po_tracking_mtd"].filter(
        launches.counts_against_quota(settings)
    )
    order_lines_df = launches.filter_allocated_lines(order_lines_df, allocations_df)
    order_keys_df = order_lines_df.select(
        F.col("distributor_name").alias("distributor"), *REGION_SKU
    ).distinct()
    quotas_df = salted_join(
        eligible_distributors_df,
        allocation_counts_df,
        ["region"],
        "inner",
        spread_by=["distributor"],
    )
    quotas_df = quotas_df.join(
        hint_sort_merge(order_keys_df.groupBy("distributor", "sku").count()),
        ["distributor", "sku"],
        "left",
    )
    quota_entries = (F.col("entries") * _rows("count")).alias("quota_entries")
    return masters.expand_by_distributor_code(
        distributors_df, quotas_df, ["region", "distributor"]
    ).select(*PAIR_ID, quota_entries)
