"""Test reports against hand-calculated values, using variations of a synthetic single-depot dataset.

The depot sells 3 units of QRL-001 per day and has a one-week lead time. It counted 50 units on
20 November, has sold 20 since and has 12 in transit. The distributor price is 10 and the store price is 15.
"""

from datetime import date

import pytest

from stockwright.jobs import JOBS
from tests.comparison import assert_same_rows, collect_rows
from tests.warehouse import at, single_depot_tables, write_warehouse


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, rows, **options: JOBS[name](
        spark, write_warehouse(tmp_path, rows), **options
    )


@pytest.mark.parametrize(
    ("counted", "expected"),
    [
        (50, []),
        (29, []),
        (28, [(20, 1, 15.0)]),
        (20, [(12, 9, 135.0)]),
        (0, [(-8, 21, 315.0)]),
    ],
)
def test_stockout_risk_compares_only_sellable_stock_to_lead_time_demand(
    report, counted, expected
):
    rows = single_depot_tables()
    (stock_count,) = rows["stock_counts"]
    rows["stock_counts"] = [
        {**stock_count, "stock": counted},
        {**stock_count, "tagging": "DAMAGED", "stock": 500},
    ]
    assert (
        report("stockout_risk", rows)
        .select("total_stock", "lost_qty", "lost_value")
        .collect()
        == expected
    )


def test_blocked_demand_equals_shortfall_against_woi_standard(report):
    rows = single_depot_tables() | {
        "supply_status": [{"sku": "qrl-001", "supply_control_status_gt": "OOS"}]
    }
    # Five weeks of demand is 105 units, and the stock count is 50.
    assert report("blocked_demand", rows).collect() == [("QRL-001", 1, 55, 550.0)]


def test_quotas_and_unassigned_units_sum_to_total_allocation(report):
    rows = single_depot_tables()
    (depot,), (allocation,) = rows["distributors"], rows["npd_allocation"]
    rows["distributors"] += [
        {**depot, "distributor_code": code, "distributor": code, "region": "Lake"}
        for code in "XY"
    ]
    extra_allocations = {"west coast 1 ": 20, "Lake": 8, "Nowhere": 7, None: 3}
    rows["npd_allocation"] += [
        {**allocation, "region": region, "allocation": qty}
        for region, qty in extra_allocations.items()
    ]
    quotas_df = report("npd_whole_piece_allocation", rows).select(
        "region", "distributor_code", "quota_qty"
    )
    expected = [
        ("WEST COAST 1", "D1", 120),
        ("LAKE", "X", 4),
        ("LAKE", "Y", 4),
        ("NOWHERE", None, 7),
        (None, None, 3),
    ]
    assert_same_rows(collect_rows(quotas_df), expected)


def test_stock_valuation_rolls_up_to_company_region_and_nation(report):
    rollup_keys = [
        ("company", "West Coast 1", None),
        ("region", "West Coast 1", None),
        ("nation", None, None),
    ]
    expected = [(*key, 30, 12, 300.0, 120.0) for key in rollup_keys]
    assert_same_rows(
        collect_rows(report("channel_stock_valuation", single_depot_tables())), expected
    )


def test_stock_valuation_returns_zero_national_total_for_empty_input(report):
    assert report("channel_stock_valuation", {}).collect() == [
        ("nation", None, None, 0, 0, 0.0, 0.0)
    ]


def test_ledger_derives_balances_before_and_after_stock_count(report):
    rows = single_depot_tables()
    sign_off_dates = [date(2025, 9, 30), date(2025, 11, 20)]
    rows["po_shipments"] = [
        {**rows["po_in_transit"][0], "feed": "all", "sign_off_time": at(day)}
        for day in sign_off_dates
    ]
    # Before the count of 50, 12 units were received and 270 sold. The count excludes the 12 received on the count date.
    expected = [
        (308, 0, 150, 158),
        (158, 12, 0, 170),
        (170, 0, 120, 50),
        (50, 12, 20, 42),
    ]
    assert [
        row[3:] for row in sorted(report("stock_movement_ledger", rows).collect())
    ] == expected


def test_backtest_receives_orders_after_lead_time(report):
    rows = single_depot_tables()
    sale = rows["sell_through"][0]
    qty_by_date = {date(2025, 11, 9): 100, date(2025, 11, 10): 30}
    rows["sell_through"] += [
        {**sale, "calendar_date": day, "quantity": qty}
        for day, qty in qty_by_date.items()
    ]
    # Week 1 ends with 5 of 105 units. Week 2 orders 108 and has 25 units of lost sales. Week 3 ends with 88.
    result = (
        report("reorder_policy_backtest", rows, tested_weeks=3)
        .filter("sku = 'QRL-001'")
        .first()
    )
    assert result[2:] == (150, 108, 25, 1, (5 + 0 + 88) / 3)


def test_target_attainment_joins_targets_to_orders_by_month(report):
    attainment_df = report("target_attainment", single_depot_tables()).select(
        "target_month", "actual_value", "attainment"
    )
    assert sorted(attainment_df.collect()) == [
        (date(2025, 10, 1), 0.0, 0.0),
        (date(2025, 11, 1), 300.0, 0.06),
    ]
