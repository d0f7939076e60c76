from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stockwright import Catalog
from stockwright.reports.demand import eligible_assortment
from stockwright.reports.quality import source_load_validation
from stockwright.sources.schemas import ORDER_TABLES, SchemaError
from stockwright.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    materialize,
)
from stockwright.sources.stored import (
    StoredTable,
    partition_by_month,
    partition_by_value,
)
from stockwright.sources.warehouse import read_tables
from tests.comparison import assert_matches_sql, create_df, collect_rows
from tests.warehouse import single_depot_tables, write_warehouse

SHELF_PARTITIONING = partition_by_value("shelf")


def shelves(spark, *rows):
    return create_df(spark, "shelf string, qty bigint", rows)


def test_all_schema_errors_are_reported_together(spark, messy_dir):
    products_df, stock_counts_df = read_tables(
        spark, messy_dir, "products", "stock_counts"
    ).values()
    invalid_tables = {
        "products": products_df.drop("moq"),
        "stock_counts": stock_counts_df.withColumn("stock", F.lit("9")),
    }
    with pytest.raises(
        SchemaError,
        match="products.moq is missing.*stock_counts.stock is string, expected bigint",
    ):
        read_tables(spark, invalid_tables, *invalid_tables)


def test_order_feeds_reject_conflicting_types_for_extra_columns(spark, messy_dir):
    tables = read_tables(spark, messy_dir, *ORDER_TABLES)
    feeds = {name: df.withColumn("depot", F.lit("7")) for name, df in tables.items()}
    feeds["po_shipments"] = feeds["po_shipments"].withColumn("depot", F.lit(7))
    with pytest.raises(
        SchemaError,
        match="disagree on depot: string in po_in_transit.*int in po_shipments",
    ):
        read_tables(spark, feeds, *feeds)


def test_narrower_numeric_types_are_upcast(spark):
    woi_df = create_df(
        spark, "sku string, sku_rank int, woi_standard int", [("A", 1, 4)]
    )
    upcast_df = read_tables(spark, {"product_woi": woi_df}, "product_woi")[
        "product_woi"
    ]
    assert dict(upcast_df.dtypes)["woi_standard"] == "double"


def test_decimal_and_timestamp_ntz_are_cast_to_schema_types(
    spark, tmp_path, messy_dir, configure
):
    tables = read_tables(spark, messy_dir, "products", "po_in_transit")
    storage_types = {
        "double": "decimal(18,6)",
        "bigint": "decimal(20,0)",
        "int": "double",
        "timestamp": "timestamp_ntz",
    }
    for name, df in tables.items():
        columns = (
            F.col(column).cast(storage_types.get(dtype, dtype))
            for column, dtype in df.dtypes
        )
        df.select(*columns).write.parquet(f"{tmp_path}/{name}.parquet")
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    for name, loaded_df in read_tables(spark, tmp_path, *tables).items():
        assert (loaded_df.dtypes, collect_rows(loaded_df)) == (
            tables[name].dtypes,
            collect_rows(tables[name]),
        )


def test_fractional_value_in_integer_column_raises(spark):
    woi_df = create_df(
        spark, "sku string, sku_rank double, woi_standard int", [("A", 1.5, 4)]
    )
    with pytest.raises(SparkRuntimeException, match="sku_rank must be a whole number"):
        read_tables(spark, {"product_woi": woi_df}, "product_woi")[
            "product_woi"
        ].collect()


@pytest.mark.parametrize("file", ["first.parquet", "second delivery.parquet"])
def test_load_validation_reports_file_with_missing_column(spark, tmp_path, file):
    sales_path = (
        write_warehouse(tmp_path, single_depot_tables()) / "sell_through.parquet"
    )
    pq.write_table(
        pq.read_table(sales_path).drop_columns("quantity"), sales_path / file
    )
    with pytest.raises(SchemaError, match=f"sell_through.quantity is missing.*/{file}"):
        source_load_validation(spark, tmp_path)


def test_cleanup_deletes_only_stale_versions_written_by_same_instance(spark, tmp_path):
    StoredTable(spark, tmp_path, SHELF_PARTITIONING).replace(shelves(spark, ("a", 1)))
    table = StoredTable(spark, tmp_path, SHELF_PARTITIONING)
    for qty in (2, 3):
        table.replace(shelves(spark, ("a", qty)))
    table.discard_own_leftovers()
    assert sorted(int(folder.name[:8]) for folder in tmp_path.glob("data/*")) == [1, 3]
    assert StoredTable(spark, tmp_path).read().collect() == [("a", 3)]


def test_reads_sources_from_catalog_tables(spark, messy_dir):
    tables = read_tables(spark, messy_dir, "distributors", "products")
    tables["distributors"].write.saveAsTable("default.distributors")
    tables["products"].write.saveAsTable("default.item_master")
    catalog = Catalog("default", {"products": "default.item_master"})
    assert_matches_sql(
        eligible_assortment(spark, catalog), "eligible_assortment", messy_dir
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(shelves(spark, ("a", 1)), "shelves")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.collect() == [("a", 1)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "shelves")


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SHELF_PARTITIONING)
    table.replace(
        shelves(spark, ("a", 1), ("b", 2)), marks={"load": 1, "owner": "test"}
    )
    original_folders = table.folders
    table.replace(shelves(spark, ("b", 7), ("c", 7)), ["b", "c"], {"load": 2})

    reopened = StoredTable(spark, tmp_path)
    assert sorted(reopened.read().collect()) == [("a", 1), ("b", 7), ("c", 7)]
    assert reopened.marks == {"load": 2, "owner": "test"}
    assert reopened.folders["a"] == original_folders["a"]
    assert reopened.superseded_folders() == [original_folders["b"]]
    assert Path(original_folders["b"]).is_dir()


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, stop_at_commit):
    StoredTable(spark, tmp_path, SHELF_PARTITIONING).replace(
        shelves(spark, ("a", 1)), marks={"load": 1}
    )
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        StoredTable(spark, tmp_path, SHELF_PARTITIONING).replace(
            shelves(spark, ("a", 2)), marks={"load": 2}
        )
    table = StoredTable(spark, tmp_path, SHELF_PARTITIONING)
    assert (table.read().collect(), table.marks) == ([("a", 1)], {"load": 1})

    (uncommitted_folder,) = (tmp_path / "data").glob("00000002-*")
    assert table.superseded_folders() == []
    table.replace(shelves(spark, ("b", 3)), ["b"])
    assert table.superseded_folders() == [str(uncommitted_folder)]


def test_replace_with_empty_df_clears_partition(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SHELF_PARTITIONING)
    table.replace(shelves(spark, ("a", 1)))
    table.replace(shelves(spark), ["a"])
    assert (table.read().columns, table.read().count()) == (["shelf", "qty"], 0)


def test_rejects_writes_that_would_cause_data_loss(spark, tmp_path):
    writer = StoredTable(spark, tmp_path, SHELF_PARTITIONING)
    stale_writer = StoredTable(spark, tmp_path, SHELF_PARTITIONING)
    writer.replace(shelves(spark, ("a", 1), ("b", 2)))
    with pytest.raises(FileExistsError, match="another job"):
        stale_writer.replace(shelves(spark, ("a", 9)))
    with pytest.raises(ValueError, match="not being replaced"):
        writer.replace(shelves(spark, ("b", 9)), ["a"])
    with pytest.raises(ValueError, match="is partitioned by"):
        StoredTable(spark, tmp_path, partition_by_month("shelf"))
    assert sorted(StoredTable(spark, tmp_path).read().collect()) == [("a", 1), ("b", 2)]
