"""Parse and validate raw stock sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.text import folded, parse_date
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import create_scratch_folder
from stockwright.sources.stored import Partitioning, StoredTable
from stockwright.sources.warehouse import Location, read_tables

KEY_COLUMNS = {"distributor": "distributor_key", "prod_id": "sku_key", "tagging": "tag"}
BY_VERDICT = Partitioning("if(verdict = 'accepted', 'stock', 'quarantine')")


def stock_sheet_ingest(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Load the stock sheets into a typed table, quarantining rows with a missing key or an unparseable date.

    Both outputs come from one scan and are overwritten in one atomic commit, so every source row is always
    in exactly one of them. Returns the rows of both, each with its `verdict`.
    """
    sheets_df = read_tables(spark, location, "stock_counts")["stock_counts"]
    table = StoredTable(
        spark, output or create_scratch_folder(spark, "stock-sheets"), BY_VERDICT
    )
    table.replace(validate_stock_sheets(sheets_df))
    return table.read().drop("raw")


def validate_stock_sheets(sheets_df: DataFrame) -> DataFrame:
    """Parse each row into typed columns and add its validation `verdict`. Rejected rows keep their `raw` values."""
    key_cols = [
        F.nullif(folded(source), F.lit("")).alias(target)
        for source, target in KEY_COLUMNS.items()
    ]
    verdict = (
        F.when(F.isnull("distributor_key"), "no_distributor")
        .when(F.isnull("sku_key"), "no_sku")
        .when(F.isnotnull("raw.count_date") & F.isnull("stock_date"), "bad_date")
        .otherwise("accepted")
    )
    return (
        sheets_df.select(
            *key_cols,
            "stock",
            parse_date("count_date").alias("stock_date"),
            F.struct("*").alias("raw"),
        )
        .withColumn("verdict", verdict)
        .withColumn("raw", F.when(F.col("verdict") != "accepted", F.col("raw")))
    )


def read_stock(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed stock table that `stock_sheet_ingest` wrote to `output`."""
    return StoredTable(spark, output).read(["stock"]).drop("raw", "verdict")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined rows with their original values and the rejection reason."""
    return StoredTable(spark, output).read(["quarantine"]).select("raw.*", "verdict")
