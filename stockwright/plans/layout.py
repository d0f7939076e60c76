"""The output schemas of the two published plans.

Dashboards depend on these column names and their order. Each name maps to the SQL expression that
derives it from the plans' intermediate columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame

from stockwright.operators.copies import replicate_rows
from stockwright.operators.masters import with_product_columns
from stockwright.sources.scratch import materialize

DEFAULT_SORT_COLUMNS = ("region", "distributor_company", "distributor", "sku")
# A readable, filesystem-safe partition directory name for each distinct region value, including null.
REGION_FOLDER = "region_folder"
REGION_FOLDER_SQL = "coalesce(regexp_replace(left(region, 60), '[^A-Za-z0-9]+', '_') || '_' || left(sha2(region, 256), 20), 'none')"


class SortSpec(Enum):
    """A plan's row ordering, as a pair of sort columns and clustering columns (co-located but not sorted)."""

    UNSORTED = (), ()
    REGIONS_TOGETHER = (), ("region",)
    FOR_READING = (*DEFAULT_SORT_COLUMNS, "distributor_code"), ()
    BY_REGION_FOLDER = (REGION_FOLDER, *DEFAULT_SORT_COLUMNS, "distributor_code"), ()


# Leading columns shared by both plans.
LEADING_COLUMNS = {
    "region": "region",
    "distributor_company": "distributor_company",
    "distributor_code": "distributor_code",
    "distributor": "distributor",
    "distributor_brand": "distributor_brand",
    "brand": "brand",
    "sku": "sku",
    "product_name": "product_name",
    "category": "category",
    "assortment": "assortment",
    "woi_standard": "standard_weeks",
    "moq": "moq",
    "rank": "sku_rank",
    "supply_control_status_gt": "supply_control_status_gt",
    "price_for_distri": "price_for_distri",
    "price_for_store": "price_for_store",
    "avg_am_l3m_st_qty": "monthly_am_qty",
    "avg_am_l3m_st_value": "monthly_am_qty * price_for_store",
}

REPLENISHMENT_PLAN_LAYOUT = {
    **LEADING_COLUMNS,
    "last_month_st_qty": "monthly_lm_qty",
    "last_month_st_value": "monthly_lm_qty * price_for_store",
    "avg_weekly_st_am_l3m_qty": "weekly_am_qty",
    "avg_weekly_st_am_l3m_val": "weekly_am_qty * price_for_store",
    "avg_weekly_st_lm_qty": "weekly_lm_qty",
    "avg_weekly_st_lm_val": "weekly_lm_qty * price_for_store",
    "ori_current_stock_qty": "counted_qty",
    "ori_current_stock_value": "counted_qty * price_for_distri",
    "st_since_stock_date": "sold_since_qty",
    "used_stock_date": "used_stock_date",
    "current_stock_qty": "current_qty",
    "current_stock_value": "current_qty * price_for_distri",
    "in_transit_stock_qty": "in_transit_qty",
    "in_transit_stock_value": "in_transit_qty * price_for_distri",
    "total_stock": "total_stock",
    "total_stock_value": "total_stock * price_for_distri",
    "current_woi_by_am_l3m": "cover_am",
    "current_woi_by_lm": "cover_lm",
    "buffer_plan_by_am_l3m_qty_adj": "order_am_qty",
    "buffer_plan_by_am_l3m_val_adj": "order_am_qty * price_for_distri",
    "buffer_plan_by_lm_qty_adj": "order_lm_qty",
    "buffer_plan_by_lm_val_adj": "order_lm_qty * price_for_distri",
    "woi_after_buffer_plan_by_am_l3m": "cover_after_am",
    "woi_after_buffer_plan_by_lm": "cover_after_lm",
    "expected_consumption_to_month_end": "expected_use_qty",
    "woi_end_of_month_by_lm": "month_end_cover",
    "remaining_allocation_qty_region": "region_remaining_qty",
    "st_potential_by_am_l3m_qty": "surplus_am_qty",
    "st_potential_by_am_l3m_val": "surplus_am_qty * price_for_store",
    "st_potential_by_lm_qty": "surplus_lm_qty",
    "st_potential_by_lm_val": "surplus_lm_qty * price_for_store",
}

ORDER_SUGGESTION_LAYOUT = {
    **LEADING_COLUMNS,
    # Keeps its column position, but comes from the distributor's sales ranking instead of the product master.
    "assortment": "tier",
    "avg_weekly_st_am_l3m_qty": "weekly_am_qty",
    "avg_weekly_st_am_l3m_val": "weekly_am_qty * price_for_store",
    "current_stock_qty": "counted_qty",
    "current_stock_value": "counted_qty * price_for_distri",
    "in_transit_stock_qty": "in_transit_qty",
    "in_transit_stock_value": "in_transit_qty * price_for_distri",
    "total_stock": "total_stock",
    "total_stock_value": "total_stock * price_for_distri",
    "current_woi_by_am_l3m": "cover_am",
    "buffer_plan_by_am_l3m_qty_adj": "order_am_qty",
    "buffer_plan_by_am_l3m_val_adj": "order_am_qty * price_for_distri",
    "woi_after_buffer_plan_by_am_l3m": "cover_after_am",
    "expected_consumption_to_month_end_l3m": "expected_use_qty",
    "woi_end_of_month_by_l3m": "month_end_cover",
    "remaining_allocation_qty_region": "region_remaining_qty",
}


def apply_layout(
    df: DataFrame,
    count_col: str,
    layout: Mapping[str, str],
    arrangement: SortSpec,
    products: DataFrame,
    with_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replicate each row `count_col` times and select the `layout` columns, plus `region_folder` if it is a sort key.

    Columns from `products` are looked up by `product_no`, and `with_metrics` adds row-level derived columns.
    For sorted output, both are added after the shuffle to reduce the amount of data shuffled.
    """
    select_exprs = [f"{expr} AS `{name}`" for name, expr in layout.items()]
    with_products = partial(with_product_columns, catalogue=products)
    sort_cols, cluster_cols = arrangement.value
    if not sort_cols:
        return replicate_rows(
            with_metrics(with_products(df)), count_col, together=cluster_cols
        ).selectExpr(*select_exprs)
    if REGION_FOLDER in sort_cols:
        df = df.selectExpr(f"{REGION_FOLDER_SQL} AS {REGION_FOLDER}", "*")
        select_exprs = [*select_exprs, REGION_FOLDER]
    # A sort reads its input twice, first to sample range boundaries. Materialize to avoid recomputing upstream joins.
    df = materialize(df, "unsorted-rows")
    return with_metrics(
        replicate_rows(df, count_col, sort_cols, widen=with_products)
    ).selectExpr(*select_exprs)
