"""Tests for incremental loads into stored tables, including failure recovery and idempotent reruns."""

import random
from collections import Counter
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwright.loading.monthly_sales import monthly_sell_through_upsert
from stockwright.loading.order_history import order_tracking_upsert
from stockwright.loading.stock_sheets import (
    read_quarantine,
    read_stock,
    stock_sheet_ingest,
)
from stockwright.sources.schemas import ORDER_LINE
from stockwright.sources.stored import StoredTable
from tests.comparison import assert_matches_sql, collect_rows
from tests.warehouse import append_rows, at, single_depot_tables, write_warehouse


def test_stock_ingest_quarantines_raw_rows_and_overwrites_both_outputs_on_rerun(
    spark, tmp_path, messy_dir
):
    valid_row = {
        "distributor": " Alder",
        "prod_id": "a-1",
        "tagging": " ",
        "stock": -3,
        "count_date": "2025-11-3",
    }
    # One synthetic invalid row per rejection reason.
    rows = [
        valid_row,
        {**valid_row, "distributor": "\t", "prod_id": None},
        {**valid_row, "prod_id": ""},
        {**valid_row, "count_date": ""},
    ]
    output = str(tmp_path / "stock")
    stock_sheet_ingest(spark, messy_dir, output=output)
    stock_sheet_ingest(
        spark, write_warehouse(tmp_path, {"stock_counts": rows}), output=output
    )
    assert read_stock(spark, output).collect() == [
        ("ALDER", "A-1", None, -3, date(2025, 11, 3))
    ]
    assert set(read_quarantine(spark, output).collect()) == {
        ("\t", None, " ", -3, "2025-11-3", "no_distributor"),
        (" Alder", "", " ", -3, "2025-11-3", "no_sku"),
        (" Alder", "a-1", " ", -3, "", "bad_date"),
    }


def test_monthly_upsert_resumes_after_failure_and_loads_incrementally(
    spark, tmp_path, messy_rows, stop_at_commit
):
    sales = [
        sale
        for sale in messy_rows["sell_through"]
        if sale["loaded_at"] >= at(date(2025, 9, 1), 0)
    ]
    cutoff = at(date(2025, 10, 15))
    output = str(tmp_path / "monthly")
    run_upsert = partial(monthly_sell_through_upsert, spark, tmp_path, output=output)
    append_rows(
        tmp_path,
        "sell_through",
        [sale for sale in sales if sale["loaded_at"] <= cutoff],
    )
    stop_at_commit(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_upsert()
    assert list(StoredTable(spark, output).marks["loads"]) == ["2025-09"]
    assert_matches_sql(run_upsert(), "monthly_sell_through_upsert", tmp_path)

    july_partition = StoredTable(spark, output).folders["2025-07-01"]
    append_rows(
        tmp_path, "sell_through", [sale for sale in sales if sale["loaded_at"] > cutoff]
    )
    run_upsert()
    merged_table = StoredTable(spark, output)
    assert list(merged_table.marks["loads"]) == ["2025-09", "2025-10", "2025-11"]
    assert merged_table.folders["2025-07-01"] == july_partition

    assert_matches_sql(run_upsert(), "monthly_sell_through_upsert", tmp_path)
    assert StoredTable(spark, output).folders == merged_table.folders


def test_monthly_upsert_includes_batches_with_same_load_timestamp(spark, tmp_path):
    first_sale, *_ = sales = [
        {**sale, "loaded_at": at(date(2025, 11, 25))}
        for sale in single_depot_tables()["sell_through"]
    ]
    for batch in (
        sales,
        [first_sale, {**first_sale, "calendar_date": date(2025, 9, 1)}],
    ):
        append_rows(tmp_path, "sell_through", batch)
        totals_df = monthly_sell_through_upsert(
            spark, tmp_path, output=str(tmp_path / "monthly")
        )
        assert_matches_sql(totals_df, "monthly_sell_through_upsert", tmp_path)


def test_monthly_upsert_handles_out_of_order_load_timestamps(
    spark, tmp_path, messy_rows
):
    sales = [
        sale
        for sale in messy_rows["sell_through"]
        if sale["loaded_at"] >= at(date(2025, 10, 1), 0)
    ]
    random.Random(0).shuffle(sales)
    for batch_index in range(3):
        append_rows(tmp_path, "sell_through", sales[batch_index::3])
        totals_df = monthly_sell_through_upsert(
            spark, tmp_path, output=str(tmp_path / "monthly")
        )
        assert_matches_sql(totals_df, "monthly_sell_through_upsert", tmp_path)


@pytest.mark.parametrize("new_name", ["part-000.parquet", "compacted.parquet"])
def test_monthly_upsert_rejects_rewritten_source_files(spark, tmp_path, new_name):
    run_upsert = partial(
        monthly_sell_through_upsert,
        spark,
        write_warehouse(tmp_path, single_depot_tables()),
        output=f"{tmp_path}/out",
    )
    run_upsert()
    source_file = tmp_path / "sell_through.parquet/part-000.parquet"
    pq.write_table(pa.concat_tables([pq.read_table(source_file)] * 2), source_file)
    source_file.rename(source_file.with_name(new_name))
    with pytest.raises(ValueError, match="files have been changed"):
        run_upsert()


def test_monthly_upsert_handles_empty_source(spark, tmp_path):
    assert (
        monthly_sell_through_upsert(spark, write_warehouse(tmp_path, {})).collect()
        == []
    )


def test_order_upsert_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, messy_dir, stop_at_commit
):
    output = str(tmp_path)
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        order_tracking_upsert(spark, messy_dir, output=output)
    assert_matches_sql(
        order_tracking_upsert(spark, messy_dir, output=output),
        "order_tracking_upsert",
        messy_dir,
    )
    before_rerun_df = StoredTable(spark, output).read()
    order_tracking_upsert(spark, messy_dir, output=output)
    assert before_rerun_df.columns == [*ORDER_LINE, "outcome"]
    assert Counter(collect_rows(StoredTable(spark, output).read())) == Counter(
        collect_rows(before_rerun_df)
    )


def test_order_upsert_moves_updated_line_to_new_month_partition(spark, tmp_path):
    def make_line(order_no, month):
        return {
            "order_no": order_no,
            "sku": "A",
            "order_date": date(2025, month, 5),
            "order_qty": month,
        }

    write_warehouse(
        tmp_path,
        {
            "po_tracking_all": [make_line("1", 8), make_line("2", 9)],
            "po_tracking_mtd": [make_line("2", 11)],
        },
    )
    summary_df = order_tracking_upsert(
        spark, tmp_path, output=str(tmp_path / "history")
    )
    outcomes = summary_df.select("order_no", "outcome", "order_qty").collect()
    assert sorted(outcomes) == [("1", "kept", 8), ("2", "updated", 11)]
    history_table = StoredTable(spark, tmp_path / "history")
    assert sorted(history_table.folders) == ["2025-08-01", "2025-11-01"]
    assert [
        partition_dir.rpartition("=")[2]
        for partition_dir in history_table.superseded_folders()
    ] == ["2025-09-01"]
