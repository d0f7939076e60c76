"""End-to-end tests of the plans against a worked example and pure-Python reference implementations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.plans.consolidated import (
    consolidated_replenishment_plan,
    plan_consolidation_impact,
)
from stockwright.plans.open_orders import OPEN_ORDER_TABLES, open_order_lines
from stockwright.plans.replenishment import (
    plan_with_merged_orders,
    stock_replenishment_plan,
)
from stockwright.plans.suggestion import regional_po_suggestion
from stockwright.reports.targets import target_allocation
from stockwright.reports.trace import plan_row_trace
from stockwright.sources.warehouse import read_tables
from tests import plain_plans
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    get_reference_sql,
)
from tests.warehouse import (
    edge_case_depot_tables,
    single_depot_tables,
    read_warehouse,
    write_warehouse,
)


def assert_sorted(columns, rows, *sort_columns):
    indices = [columns.index(column) for column in sort_columns]
    sort_keys = [[(row[i] is not None, row[i]) for i in indices] for row in rows]
    assert sort_keys == sorted(sort_keys)


@pytest.fixture(params=["sample", "messy", "undated"])
def folder(request, data_dir, messy_dir, undated_dir):
    return {"sample": data_dir / "sf0.01", "messy": messy_dir, "undated": undated_dir}[
        request.param
    ]


def test_plan_matches_worked_example(spark, tmp_path):
    regular, launch = stock_replenishment_plan(
        spark, write_warehouse(tmp_path, single_depot_tables())
    ).collect()
    # 270 units sold in two of three months: 135 per active month and 90 per calendar month.
    assert (regular.avg_weekly_st_am_l3m_qty, regular.avg_weekly_st_lm_qty) == (
        31.5,
        21.0,
    )
    # 50 units counted, 20 sold since the count and 12 in transit.
    assert (
        regular.current_stock_qty,
        regular.total_stock,
        regular.current_woi_by_lm,
    ) == (30, 42, 2.0)
    # Five weeks of cover need 105 units and 62 - 30 remain at month end, so the buffer is 73 units, worth 730.
    # With 300 of the 1,200 target already ordered, 170 is left to allocate: 90 units in total, or eight packs of 12.
    assert (
        regular.expected_consumption_to_month_end,
        regular.buffer_plan_by_lm_qty_adj,
    ) == (30, 96.0)
    # At the higher rate, five weeks of cover need 116 more units, which already exceeds the target: ten packs.
    assert (
        regular.buffer_plan_by_am_l3m_qty_adj,
        regular.buffer_plan_by_am_l3m_val_adj,
    ) == (120, 1200.0)
    assert (regular.st_potential_by_lm_qty, regular.st_potential_by_lm_val) == (
        33,
        495.0,
    )
    # The new product has no sales, so it gets its allocation of 100 minus the 15 already ordered.
    assert (
        launch.buffer_plan_by_lm_qty_adj,
        launch.remaining_allocation_qty_region,
    ) == (85.0, 85)


def test_plan_matches_reference_implementation(spark, folder):
    plan_df = stock_replenishment_plan(spark, folder)
    rows = collect_rows(plan_df)
    assert len(plan_df.columns) == 49
    assert_same_rows(rows, plain_plans.replenishment_plan(read_warehouse(folder)))
    assert_sorted(
        plan_df.columns, rows, "region", "distributor_company", "distributor", "sku"
    )


def test_suggestion_matches_reference_implementation(spark, folder):
    suggestion_df = regional_po_suggestion(spark, folder)
    rows = collect_rows(suggestion_df)
    assert len(suggestion_df.columns) == 33
    assert_same_rows(rows, plain_plans.order_suggestion(read_warehouse(folder)))
    assert_sorted(
        suggestion_df.columns,
        rows,
        "region",
        "distributor_company",
        "distributor",
        "sku",
    )


def summarize_regular_sku_orders(plan_df):
    grouped = plan_df.filter("sku = 'QRL-001'").groupBy(
        "distributor_code", "price_for_distri"
    )
    return collect_rows(
        grouped.agg(F.count("*"), F.sum("buffer_plan_by_am_l3m_qty_adj"))
    )


def test_plan_keeps_master_rows_with_null_or_duplicate_keys(spark, tmp_path):
    plan_df = stock_replenishment_plan(
        spark, write_warehouse(tmp_path, edge_case_depot_tables())
    )
    expected = [
        ("D1", 10.0, 64, 4608),
        ("D1", 11.0, 64, 4224),
        (None, 10.0, 16, 1008),
        (None, 11.0, 16, 912),
    ]
    assert_same_rows(summarize_regular_sku_orders(plan_df), expected)
    assert (
        collect_rows(plan_df.filter("sku IS NULL").select("brand", "price_for_distri"))
        == [("QUORELLE", None)] * 5
    )


def test_suggestion_keeps_master_rows_with_null_or_duplicate_keys(spark, tmp_path):
    suggestion_df = regional_po_suggestion(
        spark, write_warehouse(tmp_path, edge_case_depot_tables())
    )
    totals_by_code = [("D1", 16, 3120), ("D2", 1, 0), (None, 8, 1532)]
    expected = [
        (code, price, row_count, qty)
        for code, row_count, qty in totals_by_code
        for price in (10.0, 11.0)
    ]
    assert_same_rows(summarize_regular_sku_orders(suggestion_df), expected)
    assert (
        collect_rows(
            suggestion_df.filter("sku IS NULL").select("brand", "price_for_distri")
        )
        == [("QUORELLE", 10.0)] * 4
    )


def test_plan_supports_in_transit_qty_from_merged_orders(spark, messy_dir, messy_rows):
    order_lines = (
        connect_duckdb(messy_dir)
        .sql(get_reference_sql("open_order_lines"))
        .select("distributor_name, sku, in_transit_qty")
    )
    expected = plain_plans.replenishment_plan(messy_rows, order_lines.fetchall())
    assert_same_rows(collect_rows(plan_with_merged_orders(spark, messy_dir)), expected)


def test_open_orders_are_sorted_and_keep_columns_common_to_all_feeds(spark, messy_dir):
    tables = read_tables(spark, messy_dir, *OPEN_ORDER_TABLES)
    for name in OPEN_ORDER_TABLES[1:]:
        tables[name] = tables[name].withColumn(
            "notes", F.create_map(F.lit("ordered"), "order_qty")
        )
    tables["po_in_transit"] = tables["po_in_transit"].withColumn(
        "carrier", F.lit("road")
    )
    order_lines_df = open_order_lines(spark, tables)
    rows = order_lines_df.collect()
    assert "carrier" not in order_lines_df.columns
    assert all(row.notes == {"ordered": row.order_qty} for row in rows)
    assert_sorted(order_lines_df.columns, rows, "order_date", "customer_order_no")


def test_consolidated_plan_has_one_row_per_distributor_sku(spark, messy_dir):
    pair_counts = Counter(
        consolidated_replenishment_plan(spark, messy_dir)
        .select("distributor", "sku")
        .collect()
    )
    assert len(pair_counts) > 100
    assert set(pair_counts.values()) == {1}


def test_consolidation_merges_distributor_with_two_codes_and_keeps_all_brands(
    spark, tmp_path
):
    tables = single_depot_tables()
    tables["distributors"].append(
        {**tables["distributors"][0], "distributor_code": "D2", "brand": "mvt/qrl"}
    )
    plan_df = consolidated_replenishment_plan(spark, write_warehouse(tmp_path, tables))
    actual = plan_df.select(
        "distributor_code", "sku", "ori_current_stock_qty", "buffer_plan_by_lm_qty_adj"
    ).collect()
    # Neither the stock count (50) nor the region's remaining new-product allocation (85) is double-counted.
    assert actual == [
        ("D1", "MVT-001", 0, 0),
        ("D1", "QRL-001", 50, 96),
        ("D1", "QRL-120", 0, 85),
    ]


def test_trace_matches_plan_row_count_per_distributor_sku(spark, folder):
    counts_df = (
        stock_replenishment_plan(spark, folder)
        .groupBy("distributor_code", "sku")
        .count()
    )
    assert_same_rows(
        collect_rows(
            plan_row_trace(spark, folder).select(*counts_df.columns[:2], "plan_rows")
        ),
        collect_rows(counts_df),
    )


def test_trace_keeps_master_rows_with_null_or_duplicate_keys(spark, tmp_path):
    tables = edge_case_depot_tables()
    tables["npd_allocation"] *= 3
    trace_df = plan_row_trace(spark, write_warehouse(tmp_path, tables))
    counts_df = trace_df.select(
        "distributor_code",
        "sku",
        "demand_copies",
        "stock_copies",
        "quota_copies",
        "plan_rows",
    )
    assert Counter(collect_rows(counts_df)) == {
        ("D1", "QRL-001", 2, 2, 1, 8): 4,
        ("D1", "QRL-120", 1, 1, 3, 3): 4,
        ("D1", None, 1, 1, 1, 1): 2,
        (None, "QRL-001", 2, 2, 1, 8): 2,
        (None, "QRL-120", 1, 1, 1, 1): 1,
        (None, None, 1, 1, 1, 1): 1,
    }


def test_target_is_allocated_across_master_rows_with_null_or_duplicate_keys(
    spark, tmp_path
):
    tables = edge_case_depot_tables()
    tables["targets"][0]["quorelle_target"] = 4080.0
    allocation_df = target_allocation(spark, write_warehouse(tmp_path, tables))
    top_up_df = allocation_df.select(
        "distributor_code",
        "sku",
        F.round(F.col("planned_value") - F.col("buffer_value"), 2),
    )
    # Both D1 master rows share one target. After orders of 600 and buffers of 3,080, 400 is split across four rows.
    assert Counter(
        collect_rows(top_up_df.filter("distributor_code IS DISTINCT FROM 'D2'"))
    ) == {
        ("D1", "QRL-001", 100.0): 4,
        ("D1", "QRL-120", 0.0): 2,
        ("D1", None, None): 2,
        (None, "QRL-001", 466.67): 1,
        (None, "QRL-001", 513.33): 1,
        (None, "QRL-120", 0.0): 1,
        (None, None, None): 1,
    }


def dirty_depot_tables():
    """Return the `single_depot_tables` data with synthetic spelling variants and duplicate lookup rows."""
    tables = single_depot_tables()
    tables["sell_through"][0] |= {"distributor_name": "alder\t", "brand": "Quorelle"}
    tables["stock_counts"][0] |= {"distributor": " Alder", "tagging": "Current Stock "}
    tables["po_tracking_mtd"][0] |= {
        "distributor_name": "Alder",
        "sku": "qrl-120",
        "brand": None,
    }
    allocation_row = tables["npd_allocation"][0]
    tables["npd_allocation"] = [
        {**allocation_row, "region": "WEST COAST 1", "allocation": qty}
        for qty in (60, 40)
    ]
    return {
        **tables,
        **{
            name: tables[name] * 2
            for name in ("products", "product_woi", "supply_status", "targets")
        },
    }


def test_consolidation_normalizes_keys_and_deduplicates_lookups(spark, tmp_path):
    clean_df = stock_replenishment_plan(
        spark, write_warehouse(tmp_path / "clean", single_depot_tables())
    )
    consolidated_df = consolidated_replenishment_plan(
        spark, write_warehouse(tmp_path / "soiled", dirty_depot_tables())
    )
    assert collect_rows(consolidated_df) == collect_rows(
        clean_df.withColumn("region", F.upper("region"))
    )


def test_impact_report_compares_regular_and_consolidated_plans(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, dirty_depot_tables())
    regular_rows = plain_plans.replenishment_plan(read_warehouse(warehouse_dir))
    regular_value = sum(row[39] for row in regular_rows)
    consolidated_value = 96 * 10.0 + 85 * 20.0
    expected = (
        "D1",
        "QUORELLE",
        len(regular_rows),
        regular_value,
        2,
        consolidated_value,
        regular_value - consolidated_value,
    )
    assert_same_rows(
        collect_rows(plan_consolidation_impact(spark, warehouse_dir)), [expected]
    )
