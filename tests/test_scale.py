"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockwright.functions.text import WHITE_SPACE
from stockwright.jobs import JOBS
from stockwright.operators.copies import COPIES_PER_CHUNK
from stockwright.operators.joins import salt_bucket_count, salted_join
from stockwright.session import get_task_count
from stockwright.sources.warehouse import read_tables
from tests import plain_plans
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.warehouse import single_depot_tables, read_warehouse, write_warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}
NON_DEFAULT_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.shuffle.partitions": "3",
}
JOBS_READING_SALES = [
    "peak_month_fallback",
    "weekly_rates",
    "sales_since_stock_date",
    "planning_base",
    "npd_netted_allocation",
    "npd_plan_override",
]


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.replace(WHITE_SPACE, " ")


def find_file_scans(physical_plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in physical_plan.split("\n")
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("name", JOBS_READING_SALES)
def test_sales_are_scanned_once_with_date_filter_pushdown(
    spark, messy_dir, configure, capsys, name
):
    # Disable AQE so that the physical plan shows reused exchanges before execution.
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    physical_plan = get_explain_output(JOBS[name](spark, messy_dir), capsys)
    (scan,) = find_file_scans(physical_plan, "sell_through")
    assert re.search(
        r"DataFilters: .*calendar_date#\d+ >.*PushedFilters: .*LessThanOrEqual\(calendar_date",
        scan,
    )
    assert "store_id" not in scan
    assert (
        "upper(" not in scan
    ), "a key is computed a second time, only to be tested for null"
    assert not re.search("Broadcast|Cartesian|Python", physical_plan)


def test_slow_order_feeds_are_scanned_once_with_month_filter_pushdown(
    spark, messy_dir, capsys
):
    physical_plan = get_explain_output(
        JOBS["open_order_lines"](spark, messy_dir), capsys
    )
    for table_name in ("po_shipments", "po_tracking_all"):
        (scan,) = find_file_scans(physical_plan, table_name)
        assert "GreaterThanOrEqual(order_date,2025-10-01)" in scan


def test_salted_join_on_duplicate_rows_triggers_aqe_skew_split(
    spark, configure, capsys
):
    configure({**NO_BROADCAST_CONF, **SMALL_PARTITIONS_CONF})
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    skewed_df = spark.range(0, 30_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left", spread_by=["key"]
    )
    joined_df.collect()
    assert "skew=true" in get_explain_output(joined_df, capsys)


@pytest.mark.parametrize(
    "name", ["open_order_lines", "weeks_of_inventory", "stream_daily_sell_through"]
)
def test_results_are_independent_of_session_config(spark, messy_dir, configure, name):
    configure(NON_DEFAULT_CONF)
    assert_matches_sql(JOBS[name](spark, messy_dir), name, messy_dir)


def test_replenishment_plan_is_independent_of_session_config(
    spark, messy_dir, messy_rows, configure
):
    configure(NON_DEFAULT_CONF)
    plan_df = JOBS["stock_replenishment_plan"](spark, messy_dir)
    assert_same_rows(collect_rows(plan_df), plain_plans.replenishment_plan(messy_rows))


def test_replenishment_plan_keeps_all_rows_when_duplicates_exceed_chunk_size(
    spark, tmp_path
):
    tables = single_depot_tables()
    tables |= {
        "targets": tables["targets"] * (COPIES_PER_CHUNK + 1),
        "npd_allocation": tables["npd_allocation"] * 3,
    }
    plan_df = JOBS["stock_replenishment_plan"](spark, write_warehouse(tmp_path, tables))
    assert_same_rows(
        collect_rows(plan_df), plain_plans.replenishment_plan(read_warehouse(tmp_path))
    )


def test_failed_write_task_leaves_no_partial_output(spark, tmp_path, data_dir):
    warehouse_dir = data_dir / "sf0.01"
    failure_marker = tmp_path / "died"
    row_counter = iter(range(1_000_000))

    @F.udf("bigint")
    def fail_on_first_attempt(stock):
        if TaskContext.get().attemptNumber() == 0 and next(row_counter) == 8_000:
            failure_marker.touch()
            raise InterruptedError("stopped by the test")
        return stock

    stock_counts_df = read_tables(spark, warehouse_dir, "stock_counts")[
        "stock_counts"
    ].withColumn("stock", fail_on_first_attempt("stock"))
    result_df = JOBS["stock_sheet_ingest"](spark, {"stock_counts": stock_counts_df})
    assert failure_marker.exists()
    assert_matches_sql(result_df, "stock_sheet_ingest", warehouse_dir)


def test_sales_partitions_before_earliest_stock_count_are_pruned(
    spark, tmp_path, capsys
):
    tables = read_tables(
        spark,
        write_warehouse(tmp_path, single_depot_tables()),
        "sell_through",
        "stock_counts",
    )
    tables["sell_through"].write.parquet(
        f"{tmp_path}/by-day/sell_through.parquet", partitionBy="calendar_date"
    )
    tables |= read_tables(spark, tmp_path / "by-day", "sell_through")
    sold_df = JOBS["sales_since_stock_date"](spark, tables)
    (scan,) = find_file_scans(get_explain_output(sold_df, capsys), "sell_through")
    assert re.search(r"PartitionFilters: .*calendar_date#\d+ > Subquery", scan)
    assert_matches_sql(sold_df, "sales_since_stock_date", tmp_path)


@pytest.mark.parametrize(
    "name", ["open_order_lines", "stock_replenishment_plan", "regional_po_suggestion"]
)
def test_job_scans_stock_counts_at_most_twice(
    spark, messy_dir, configure, capsys, monkeypatch, name
):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        physical_plans.append(get_explain_output(writer._df, capsys))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    physical_plans.append(get_explain_output(JOBS[name](spark, messy_dir), capsys))
    assert 1 <= len(find_file_scans("\n".join(physical_plans), "stock_counts")) <= 2


@pytest.mark.parametrize(
    ("partitions", "salts"), [("3", 8), ("200", 16), ("8000", 128)]
)
def test_salt_bucket_count_scales_with_shuffle_partitions(partitions, salts):
    assert (
        salt_bucket_count(
            SimpleNamespace(conf={"spark.sql.shuffle.partitions": partitions})
        )
        == salts
    )


@pytest.mark.parametrize(("master", "tasks"), [("local[2]", 2), ("yarn", 4000)])
def test_task_count_uses_shuffle_partitions_while_cluster_scales_up(master, tasks):
    spark_context = SimpleNamespace(master=master, defaultParallelism=2)
    assert (
        get_task_count(
            SimpleNamespace(
                sparkContext=spark_context,
                conf={"spark.sql.shuffle.partitions": "4000"},
            )
        )
        == tasks
    )
