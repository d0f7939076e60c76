"""Tests that jobs apply non-default settings."""

from dataclasses import replace
from datetime import date

import pytest

from stockwright import Period, Settings, Tier
from stockwright.jobs import JOBS
from tests.warehouse import single_depot_tables, write_warehouse

OTHER_BRAND_PARAMS = {"brand_codes": {"QRL": "MIVANTO"}}


@pytest.fixture(scope="module")
def depot(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("depot"), single_depot_tables())


@pytest.mark.parametrize(
    ("job", "changes", "column", "expected"),
    [
        ("eligible_assortment", OTHER_BRAND_PARAMS, "sku", ["MVT-001"]),
        ("l3m_averages", {"demand_months": 1}, "avg_calendar_month_qty", [120.0]),
        (
            "l3m_averages",
            {"run_date": date(2026, 2, 5), "last_demand_month": date(2025, 10, 9)},
            "total_qty",
            [270],
        ),
        (
            "l3m_averages",
            {"successors": {"ALDER": "BIRCH"}},
            "distributor_name",
            ["BIRCH"],
        ),
        ("weekly_rates", {"days_per_month": 28}, "weekly_lm_qty", [0.0, 22.5]),
        ("sales_since_stock_date", {"run_date": date(2025, 11, 21)}, "sold_qty", []),
        ("open_order_lines", {"order_type": "SAMPLE"}, "sku", []),
        ("target_remaining", {"target_month_offset": 0}, "remaining_value", [4700.0]),
        (
            "sku_headroom",
            {"headroom_assortments": ("Popular SKU",)},
            "headroom_lm",
            [0.0, 0.0],
        ),
        (
            "sku_headroom",
            {"headroom_assortments": None, "headroom_weeks": 1},
            "headroom_lm",
            [0.0, 210.0],
        ),
        ("target_allocation", {"max_cover_weeks": 2}, "planned_value", [0.0, 0.0]),
        ("inner_pack_rounding", {"max_pack_size": 10}, "order_qty", [0, 55]),
        ("initial_buffer", {"blocked_statuses": ("LIMITED",)}, "buffer_lm_qty", [0, 0]),
        ("npd_base_allocation", {"allocation_month_offset": -1}, "base_qty", []),
        (
            "npd_netted_allocation",
            {"launch_date": date(2025, 11, 24)},
            "remaining_qty",
            [100.0],
        ),
        ("scoped_order_quantity", {"suggestion_regions": ("LAKE",)}, "sku", []),
        (
            "scoped_order_quantity",
            {"suggestion_brand": "MIVANTO", **OTHER_BRAND_PARAMS},
            "sku",
            ["MVT-001"],
        ),
        (
            "assortment_tiers",
            {"tiers": (Tier("Core", 9, 1), Tier("Rest", 2))},
            "woi_standard",
            [3.0, 10.0],
        ),
    ],
)
def test_settings_override_changes_result(spark, depot, job, changes, column, expected):
    result_df = JOBS[job](spark, depot, replace(Settings(), **changes))
    assert sorted(row[column] for row in result_df.collect()) == expected


def test_monthly_sell_through_accepts_custom_period(spark, depot):
    totals_df = JOBS["monthly_sell_through"](
        spark, depot, period=Period(date(2025, 8, 11), date(2025, 11, 22))
    )
    monthly_totals = totals_df.select("sales_month", "monthly_qty").collect()
    assert sorted(monthly_totals) == [(date(2025, 10, 1), 120), (date(2025, 11, 1), 20)]
