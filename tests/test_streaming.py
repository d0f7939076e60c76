"""Test that streaming output matches batch output regardless of arrival order, micro-batch boundaries and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwright import Catalog
from stockwright.jobs import JOBS
from stockwright.settings import DEFAULTS
from stockwright.sources.schemas import ORDER_TABLES
from stockwright.sources.stored import StoredTable
from stockwright.sources.warehouse import read_tables
from stockwright.streaming.orders import stream_npd_drawdown, stream_open_order_lines
from stockwright.streaming.runner import CHECKPOINT_DIR, MAX_SEGMENTS, Pace
from stockwright.streaming.sales import (
    read_stock_depletion,
    stream_daily_sell_through,
    stream_stock_depletion,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.warehouse import append_rows, single_depot_tables, write_warehouse

STREAMED_TABLES = {
    "stream_daily_sell_through": ["sell_through"],
    "stream_stock_depletion": ["sell_through"],
    "stream_npd_drawdown": ["po_tracking_mtd"],
    "stream_open_order_lines": ORDER_TABLES,
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_after_failure(
    spark, tmp_path, messy_rows, stop_at_commit, name
):
    rng = random.Random(0)
    shuffled = {
        table: rng.sample(messy_rows[table], len(messy_rows[table]))
        for table in STREAMED_TABLES[name]
    }

    def append_chunk(chunk_index):
        for table, rows in shuffled.items():
            append_rows(tmp_path, table, rows[chunk_index::3])

    def run_stream():
        return JOBS[name](
            spark, tmp_path, output=str(tmp_path / "result"), pace=ONE_FILE_PER_BATCH
        )

    for table in messy_rows.keys() - shuffled.keys():
        append_rows(tmp_path, table, messy_rows[table])
    append_chunk(0)
    append_chunk(1)
    stop_at_commit(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    append_chunk(2)
    assert_matches_sql(run_stream(), name, tmp_path)


def test_batch_replay_is_idempotent_after_failure_before_checkpoint_commit(
    spark, tmp_path, messy_dir, monkeypatch
):
    original_replace = StoredTable.replace

    def replace_then_fail(*args):
        original_replace(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "replace", replace_then_fail)
        stream_daily_sell_through(spark, messy_dir, output=str(tmp_path))
    resumed_df = stream_daily_sell_through(spark, messy_dir, output=str(tmp_path))
    assert_matches_sql(resumed_df, "stream_daily_sell_through", messy_dir)


def test_late_arriving_sales_update_stockout_date(spark, tmp_path):
    rows = single_depot_tables()
    sale = rows["sell_through"][-1]
    output = str(tmp_path / "result")
    write_warehouse(tmp_path, rows)

    def process_sales(*sales):
        new_rows = [
            {**sale, "calendar_date": date(2025, 11, day), "quantity": qty}
            for day, qty in sales
        ]
        append_rows(tmp_path, "sell_through", new_rows)
        position = stream_stock_depletion(spark, tmp_path, output=output).first()
        return position.remaining_qty, position.out_of_stock_on

    # Of 50 units, 20 were sold on the 22nd. A return dated after the stockout does not clear the stockout date.
    assert process_sales((24, 30), (25, -5)) == (5, date(2025, 11, 24))
    assert process_sales((21, -1)) == (6, None)


@pytest.mark.parametrize(
    "name", ["stream_stock_depletion", "stream_npd_drawdown", "stream_open_order_lines"]
)
def test_stream_resumes_with_next_run_date_across_month_boundary(
    spark, tmp_path, messy_rows, name
):
    oct_settings, nov_settings = (
        replace(DEFAULTS, run_date=day)
        for day in (date(2025, 10, 31), date(2025, 11, 1))
    )
    streamed_tables = STREAMED_TABLES[name]
    output = str(tmp_path / "result")
    write_warehouse(
        tmp_path,
        messy_rows | {table: messy_rows[table][::2] for table in streamed_tables},
    )
    JOBS[name](spark, tmp_path, oct_settings, output)
    for table in streamed_tables:
        append_rows(tmp_path, table, messy_rows[table][1::2])
    resumed_df = JOBS[name](spark, tmp_path, nov_settings, output)
    recomputed_df = JOBS[name](spark, tmp_path, nov_settings)
    assert_same_rows(collect_rows(resumed_df), collect_rows(recomputed_df))
    assert_matches_sql(JOBS[name](spark, tmp_path, DEFAULTS, output), name, tmp_path)


def test_running_stream_retains_sales_after_run_date(spark, tmp_path):
    rows = single_depot_tables()
    output = str(tmp_path / "result")
    future_sale = {
        **rows["sell_through"][-1],
        "calendar_date": date(2025, 11, 26),
        "quantity": 30,
    }
    write_warehouse(tmp_path, rows)
    append_rows(tmp_path / "upload", "sell_through", [future_sale])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_stock_depletion,
            spark,
            tmp_path,
            DEFAULTS,
            output,
            Pace("100 milliseconds"),
        )
        while not (stream_future.done() or StoredTable(spark, output).exists):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            (tmp_path / "upload/sell_through.parquet/part-000.parquet").rename(
                tmp_path / "sell_through.parquet/new"
            )
            time.sleep(0.3)
            query.processAllAvailable()
            today, tomorrow = (
                read_stock_depletion(spark, output, date(2025, 11, day)).first()
                for day in (25, 26)
            )
        finally:
            query.stop()
    assert (today.remaining_qty, tomorrow.remaining_qty, tomorrow.out_of_stock_on) == (
        30,
        0,
        date(2025, 11, 26),
    )


def test_resume_rejects_settings_incompatible_with_stored_state(spark, tmp_path):
    write_warehouse(tmp_path, single_depot_tables())
    overrides_by_job = {
        stream_npd_drawdown: {"launch_skus": ("A",)},
        stream_open_order_lines: {"run_date": date(2025, 10, 1)},
    }
    for job, overrides in overrides_by_job.items():
        job(spark, tmp_path, DEFAULTS, f"{tmp_path}/{job.__name__}")
        with pytest.raises(ValueError, match="other settings"):
            job(
                spark,
                tmp_path,
                replace(DEFAULTS, **overrides),
                f"{tmp_path}/{job.__name__}",
            )


def count_output_rows(output) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in output.glob("data/*/*/*.parquet")
    )


def test_small_batch_does_not_rewrite_existing_rows(spark, tmp_path):
    rows = single_depot_tables()
    output = tmp_path / "result"
    order_lines = [
        {**rows["po_in_transit"][0], "order_no": f"SO{i}"} for i in range(20_050)
    ]
    write_warehouse(tmp_path, {**rows, "po_in_transit": order_lines[50:]})
    stream_open_order_lines(spark, tmp_path, output=str(output))
    append_rows(tmp_path, "po_in_transit", order_lines[:50])
    assert (
        stream_open_order_lines(spark, tmp_path, output=str(output)).count()
        == count_output_rows(output)
        == 20_050
    )


def test_compaction_limits_segments_and_versions_without_rewriting_large_segment(
    spark, tmp_path
):
    rows = single_depot_tables()
    output = tmp_path / "result"
    sales = [
        {**rows["sell_through"][0], "distributor_name": f"D{i}"} for i in range(5000)
    ]
    write_warehouse(tmp_path, {**rows, "sell_through": sales})
    stream_daily_sell_through(spark, tmp_path, output=str(output))
    large_segment = StoredTable(spark, output).folders["0"]
    for sale in sales[: 3 * MAX_SEGMENTS]:
        append_rows(tmp_path, "sell_through", [sale])
    result_df = stream_daily_sell_through(
        spark, tmp_path, output=str(output), pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(result_df, "stream_daily_sell_through", tmp_path)
    segments = StoredTable(spark, output).folders
    assert segments["0"] == large_segment and len(segments) <= MAX_SEGMENTS
    assert len(list(output.glob("data/*"))) <= 2 * MAX_SEGMENTS + 1
    assert count_output_rows(output) < 5100


def test_resume_rejects_output_table_with_missing_checkpoint(spark, tmp_path):
    write_warehouse(tmp_path, single_depot_tables())
    stream_daily_sell_through(spark, tmp_path, output=str(tmp_path / "result"))
    shutil.copytree(
        tmp_path / "result",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(CHECKPOINT_DIR),
    )
    with pytest.raises(ValueError, match="lost its stream checkpoint"):
        stream_daily_sell_through(spark, tmp_path, output=str(tmp_path / "copy"))


def test_stream_reads_date_partitioned_source(spark, tmp_path):
    unpartitioned_dir = write_warehouse(tmp_path / "flat", single_depot_tables())
    partitioned_dir = tmp_path / "by-day"
    sales_df, products_df = read_tables(
        spark, unpartitioned_dir, "sell_through", "products"
    ).values()
    sales_df.write.saveAsTable(
        "default.sales_by_day",
        partitionBy="calendar_date",
        path=f"{partitioned_dir}/sell_through.parquet",
    )
    products_df.write.saveAsTable(
        "default.items", path=f"{partitioned_dir}/products.parquet"
    )
    for location in (
        partitioned_dir,
        Catalog(
            "default",
            {"sell_through": "default.sales_by_day", "products": "default.items"},
        ),
    ):
        assert_matches_sql(
            stream_daily_sell_through(spark, location),
            "stream_daily_sell_through",
            unpartitioned_dir,
        )
