"""Check that every job with a reference SQL query returns the same schema and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwright.jobs import JOBS
from tests.comparison import assert_matches_sql, get_reference_sql

WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
JOBS_REQUIRING_STOCK_DATE = [
    "stock_dates",
    "month_end_projection",
    "gap_adjusted_buffer",
    "post_plan_cover",
    "scoped_order_quantity",
    "open_order_lines",
    "stream_stock_depletion",
]
CASES = [
    *((name, tables) for tables in ("sample", "odd", "messy") for name in WITH_SQL),
    *((name, "undated") for name in JOBS_REQUIRING_STOCK_DATE),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, messy_dir, undated_dir):
    """Run the selected cases concurrently, since each job uses only one core on tables this small."""
    input_dirs = {
        "sample": data_dir / "sf0.01",
        "odd": data_dir / "odd",
        "messy": messy_dir,
        "undated": undated_dir,
    }

    def compare(name: str, tables: str) -> int:
        if tables == "odd" and not input_dirs[tables].exists():
            pytest.skip("the sample folder has no copy with nulls and repeated rows")
        return assert_matches_sql(
            JOBS[name](spark, input_dirs[tables]), name, input_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "undated"
