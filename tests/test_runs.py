"""Tests for the daily run, plan publication and incremental regional refresh."""

from dataclasses import replace
from datetime import date
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from stockwright.plans.daily_run import REPORTS, replenishment_daily_run
from stockwright.plans.layout import DEFAULT_SORT_COLUMNS, REPLENISHMENT_PLAN_LAYOUT
from stockwright.plans.publication import plan_publication
from stockwright.plans.refresh import find_affected_regions, plan_regional_refresh
from stockwright.settings import DEFAULTS
from stockwright.sources.schemas import SCHEMAS, SchemaError
from stockwright.sources.stored import StoredTable
from stockwright.sources.warehouse import content_checksum, read_tables
from tests import plain_plans
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
)
from tests.warehouse import (
    append_rows,
    at,
    single_depot_tables,
    read_warehouse,
    write_warehouse,
)


def test_daily_run_resumes_after_failure_and_reports_row_counts(
    spark, tmp_path, messy_dir, messy_rows, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        replenishment_daily_run(spark, messy_dir, output=str(tmp_path))
    committed_files = {
        name: set((tmp_path / name).rglob("*"))
        for name in REPORTS
        if (tmp_path / name).exists()
    }
    assert len(committed_files) == 2
    summary_df = replenishment_daily_run(spark, messy_dir, output=str(tmp_path))
    assert all(
        set((tmp_path / name).rglob("*")) == files
        for name, files in committed_files.items()
    )

    report_dfs = {
        name: spark.read.parquet(f"{tmp_path}/{name}").drop("run_date", "region_folder")
        for name in REPORTS
    }
    line_count = assert_matches_sql(
        report_dfs["open_order_lines"], "open_order_lines", messy_dir
    )
    expected = [("open_order_lines", DEFAULTS.run_date, line_count, line_count)]
    for name, rows in [
        ("stock_replenishment_plan", plain_plans.replenishment_plan(messy_rows)),
        ("regional_po_suggestion", plain_plans.order_suggestion(messy_rows)),
    ]:
        assert_same_rows(collect_rows(report_dfs[name]), rows)
        expected.append(
            (
                name,
                DEFAULTS.run_date,
                len({(row[2], row[6]) for row in rows}),
                len(rows),
            )
        )
    assert_same_rows(collect_rows(summary_df), expected)


def test_rerun_overwrites_only_its_run_date_partition(spark, tmp_path, monkeypatch):
    for slow_report in ("stock_replenishment_plan", "regional_po_suggestion"):
        monkeypatch.delitem(REPORTS, slow_report)
    tables = single_depot_tables()
    output = str(tmp_path / "reports")
    previous_settings = replace(DEFAULTS, run_date=date(2025, 11, 24))
    write_warehouse(tmp_path, tables)
    for settings in (previous_settings, DEFAULTS):
        replenishment_daily_run(spark, tmp_path, settings, output)
    append_rows(
        tmp_path, "po_in_transit", [{**tables["po_in_transit"][0], "order_no": "SO9"}]
    )
    replenishment_daily_run(spark, tmp_path, DEFAULTS, output)

    expected = [(previous_settings.run_date, 1), (DEFAULTS.run_date, 2)]
    order_lines_df, runs_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("open_order_lines", "runs")
    )
    assert sorted(order_lines_df.groupBy("run_date").count().collect()) == expected
    assert sorted(runs_df.select("run_date", "row_count").collect()) == expected


def test_daily_run_validates_source_schemas_before_writing(spark, tmp_path, messy_dir):
    tables = read_tables(spark, messy_dir, *SCHEMAS)
    tables["npd_allocation"] = tables["npd_allocation"].drop("allocation")
    with pytest.raises(SchemaError, match="npd_allocation.allocation is missing"):
        replenishment_daily_run(spark, tables, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_publication_exposes_only_committed_rows_in_sort_order(
    spark, tmp_path, messy_dir, stop_at_commit
):
    table_dir = tmp_path / "stock_replenishment_plan"
    publish = partial(plan_publication, output=str(tmp_path))
    publish(spark, messy_dir)
    initial_rows = collect_rows(spark.read.parquet(str(table_dir)))
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        publish(spark, messy_dir)
    assert_same_rows(collect_rows(spark.read.parquet(str(table_dir))), initial_rows)
    assert_matches_sql(publish(spark, messy_dir), "plan_publication", messy_dir)
    assert_same_rows(collect_rows(spark.read.parquet(str(table_dir))), initial_rows)
    assert duckdb.sql(
        f"SELECT count(*) FROM '{table_dir}/**/*.parquet'"
    ).fetchall() == [(len(initial_rows),)]

    partition_dirs = list(table_dir.glob("run_date=2025-12-05/region_folder=*"))
    assert len(partition_dirs) == len({row[0] for row in initial_rows})
    for partition_dir in partition_dirs:
        partition_rows = [
            row
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [
            [(row[name] is not None, row[name]) for name in DEFAULT_SORT_COLUMNS]
            for row in partition_rows
        ]
        assert (
            sort_keys == sorted(sort_keys)
            and len({row["region"] for row in partition_rows}) == 1
        )
        assert list(partition_rows[0]) == list(REPLENISHMENT_PLAN_LAYOUT)


def test_regional_refresh_matches_full_recompute(
    spark, tmp_path, messy_rows, stop_at_commit
):
    output = str(tmp_path / "plan")
    refresh = partial(
        plan_regional_refresh,
        spark,
        write_warehouse(tmp_path, messy_rows),
        output=output,
    )
    initial_plan = plain_plans.replenishment_plan(messy_rows)
    assert_same_rows(collect_rows(refresh()), initial_plan)

    # This retired distributor name maps to a successor with a code in each of two regions.
    late_sale = {
        "distributor_name": "Bramvik Depot",
        "product_id": "QRL-110",
        "brand": "QUORELLE",
        "quantity": 900,
    }
    late_sale |= {
        "calendar_date": date(2025, 9, 1),
        "loaded_at": at(DEFAULTS.run_date, 10),
    }
    append_rows(tmp_path, "sell_through", [late_sale])
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        refresh()
    table_before = StoredTable(spark, output)
    assert_same_rows(collect_rows(table_before.read()), initial_plan)

    assert_same_rows(
        collect_rows(refresh()),
        plain_plans.replenishment_plan(read_warehouse(tmp_path)),
    )
    partitions_after = StoredTable(spark, output).folders
    assert (
        0
        < len(partitions_after.items() & table_before.folders.items())
        < len(partitions_after)
    )
    refresh()
    assert StoredTable(spark, output).folders == partitions_after

    # This sale has an earlier load timestamp. Its region shares a distributor name with a region that is not refreshed.
    backdated_sale = {
        **late_sale,
        "distributor_name": "ÉLAN SUPPLY",
        "loaded_at": at(date(2025, 9, 2)),
    }
    append_rows(tmp_path, "sell_through", [backdated_sale])
    expected = plain_plans.replenishment_plan(read_warehouse(tmp_path))
    # Zero out the historical quantities so that the result is correct only if the refresh does not re-read them.
    history_file = tmp_path / "sell_through.parquet/part-000.parquet"
    history_table = pq.read_table(history_file).drop_columns("quantity")
    pq.write_table(
        history_table.append_column("quantity", [[0] * len(history_table)]),
        history_file,
    )
    assert_same_rows(collect_rows(refresh()), expected)
    ((rewritten_partition, _),) = (
        StoredTable(spark, output).folders.items() - partitions_after.items()
    )
    assert rewritten_partition.startswith("Outer_Metro_2")


def test_refresh_matches_full_recompute_after_non_sales_source_changes(
    spark, tmp_path, messy_rows
):
    warehouse_dir = write_warehouse(tmp_path, messy_rows)
    refresh = partial(
        plan_regional_refresh, spark, warehouse_dir, output=str(tmp_path / "plan")
    )
    refresh()
    append_rows(warehouse_dir, "stock_counts", messy_rows["stock_counts"])
    expected = plain_plans.replenishment_plan(read_warehouse(warehouse_dir))
    assert expected != plain_plans.replenishment_plan(messy_rows)
    assert_same_rows(collect_rows(refresh()), expected)


def test_checksum_detects_content_changes_and_ignores_row_order(spark, tmp_path):
    def compute_checksum(name, rows):
        append_rows(tmp_path / name, "targets", rows)
        return content_checksum(read_tables(spark, tmp_path / name, "targets"))

    first_row = {"quorelle_target": 5.0}
    moved_value_row = {"mivanto_target": 5.0}
    second_row = {"distributor": "A"}
    variants = {
        "plain": [first_row, second_row],
        "moved": [moved_value_row, second_row],
        "repeated": [first_row, second_row, second_row],
        "empty": [],
    }
    checksums = {name: compute_checksum(name, rows) for name, rows in variants.items()}
    assert len(set(checksums.values())) == len(variants)
    assert compute_checksum("reordered", [second_row, first_row]) == checksums["plain"]


@pytest.mark.parametrize(
    ("name", "brand", "day", "regions"),
    [
        (" birch logística", None, date(2025, 5, 1), {None, "Outer Metro 2"}),
        ("ÉLAN SUPPLY", "QUORELLE", date(2025, 11, 25), {"Outer Metro 2"}),
        ("ÉLAN SUPPLY", "QUORELLE", date(2025, 11, 26), set()),
        ("ÉLAN SUPPLY", "MIVANTO", date(2025, 11, 25), set()),
        ("NOT IN MASTER", "QUORELLE", date(2025, 10, 1), set()),
    ],
)
def test_affected_regions_ignore_sales_outside_plan_scope(
    spark, messy_dir, name, brand, day, regions
):
    sales_df = create_df(
        spark,
        "distributor_name string, brand string, calendar_date date",
        [(name, brand, day)],
    )
    distributors_df = read_tables(spark, messy_dir, "distributors")["distributors"]
    assert {
        row.region
        for row in find_affected_regions(sales_df, distributors_df, DEFAULTS).collect()
    } == regions
