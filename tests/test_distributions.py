"""Compare approximate quantiles and distinct counts from sketches against exact values."""

import pytest

from stockwright.reports.distributions import (
    delivery_time_quantiles,
    sku_store_reach,
    woi_quantiles,
)
from stockwright.sql_fragments import (
    AUGUST_TO_OCTOBER,
    IS_PURCHASE,
    SALES_MONTH,
    STOCK_COUNTS_CTE,
    as_number,
    normalize_key,
    sales,
    to_utc,
)
from tests.comparison import connect_duckdb

RANK_TOLERANCE = 0.01


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_dir):
    return data_dir / "sf0.1" if request.param == "sample" else messy_dir


def get_group_sizes(groups):
    return sorted((key, len(values)) for key, values in groups.items())


def assert_quantile(estimate, quantile, values):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        quantile + RANK_TOLERANCE
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        quantile - RANK_TOLERANCE
    ) * len(values)


def test_woi_quantiles_are_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        WITH {STOCK_COUNTS_CTE}, {sales(AUGUST_TO_OCTOBER)}
        SELECT sk, list(coalesce(all_tags, 0) / (q / 3 / 30 * 7))
        FROM sales LEFT JOIN held USING (dk, sk) WHERE q > 0 AND dk || sk IS NOT NULL GROUP BY sk
    """
    woi_by_sku = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    rows = woi_quantiles(spark, folder).collect()
    assert sorted(
        (row.sku_key, row.distributor_count) for row in rows
    ) == get_group_sizes(woi_by_sku)
    for row in rows:
        for percentile in (10, 50, 90):
            assert_quantile(
                row[f"woi_p{percentile}"], percentile / 100, woi_by_sku[row.sku_key]
            )


def test_delivery_time_quantiles_are_within_rank_tolerance(spark, folder):
    connection = connect_duckdb(folder)
    exact_sql = f"""
        SELECT {normalize_key("distributor_name")}, list({to_utc("sign_off_time")}::DATE - order_date) FROM po_tracking_all
        WHERE {IS_PURCHASE} AND distributor_name IS NOT NULL AND order_date IS NOT NULL AND sign_off_time IS NOT NULL
        GROUP BY ALL
    """
    lead_time_sql = f"""
        SELECT {normalize_key("distributor")}, 7 * max(coalesce({as_number("lead_time_week")}, 0)) FROM distributors GROUP BY ALL
    """
    delivery_days = dict(connection.sql(exact_sql).fetchall())
    assumed_days = dict(connection.sql(lead_time_sql).fetchall())
    rows = delivery_time_quantiles(spark, folder).collect()
    assert sorted(
        (row.distributor_key, row.line_count) for row in rows
    ) == get_group_sizes(delivery_days)
    for row in rows:
        assert row.assumed_days == assumed_days.get(row.distributor_key)
        assert_quantile(row.days_p50, 0.5, delivery_days[row.distributor_key])
        assert_quantile(row.days_p90, 0.9, delivery_days[row.distributor_key])


def test_sku_store_reach_is_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT {normalize_key("product_id")}, {SALES_MONTH}, sum(quantity), count(DISTINCT store_id),
            count(DISTINCT {normalize_key("distributor_name")})
        FROM sell_through WHERE quantity > 0 AND product_id IS NOT NULL AND calendar_date IS NOT NULL GROUP BY ALL
    """
    expected = sorted(connect_duckdb(folder).sql(exact_sql).fetchall())
    for row, expected_row in zip(
        sorted(sku_store_reach(spark, folder).collect()), expected, strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.05)
