"""Incremental upserts into the monthly sell-through table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import format_year_month, month_of, to_utc_date
from stockwright.functions.numbers import all_not_null, sum_or_zero
from stockwright.operators.joins import DISTRIBUTOR_SKU_KEYS, pair_key_columns
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import create_scratch_folder, materialize
from stockwright.sources.stored import StoredTable, partition_by_month
from stockwright.sources.warehouse import (
    Location,
    check_append_only,
    read_tables,
    stream_tables,
)
from stockwright.streaming.runner import AVAILABLE_NOW, apply_batches

log = logging.getLogger(__name__)

MERGE_KEY = [*DISTRIBUTOR_SKU_KEYS, "sales_month"]
BY_SALES_MONTH = partition_by_month("sales_month")


def monthly_sell_through_upsert(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge new sales lines into the stored totals per distributor, SKU and month, and return those totals.

    New lines are detected by file, regardless of their load timestamp; a rewritten source is rejected.
    A late-arriving line updates the month in which it was sold. Only that partition is rewritten, and
    previously merged files are not reprocessed.
    """
    sales_stream = stream_tables(spark, location, "sell_through")["sell_through"]
    table = StoredTable(
        spark, output or create_scratch_folder(spark, "monthly-sales"), BY_SALES_MONTH
    )
    line_count = read_tables(spark, location, "sell_through")["sell_through"].count()
    apply_batches(
        _to_table_rows(sales_stream), partial(_merge_loads, table), table, AVAILABLE_NOW
    )
    check_append_only(spark, location, "sell_through", line_count, table.marks["lines"])
    return table.read()


def _merge_loads(table: StoredTable, entries: DataFrame, batch: int) -> None:
    """Merge the micro-batch `entries` into `table`, oldest load first.

    A load is the set of lines that reached the warehouse in one UTC month. Each load is committed
    separately along with its batch id, so a batch replayed after a restart skips loads already applied.
    """
    # Aggregate all loads in one scan and partition by load, so each merge reads only its own partition.
    pending_df = materialize(
        _aggregate_sales(entries, "load"), "sales-loads", partition_by=("load",)
    )
    valid_df = pending_df.filter(all_not_null(*MERGE_KEY))
    for load, months in sorted(
        valid_df.groupBy("load")
        .agg(F.collect_set(F.expr(BY_SALES_MONTH.label)))
        .collect()
    ):
        applied_loads = table.marks.get("loads", {})
        if applied_loads.get(load) != batch:
            load_df = valid_df.filter(F.col("load") == load).drop("load")
            merged_df = (
                _aggregate_sales(load_df.unionByName(table.read(months)))
                if table.exists
                else load_df
            )
            table.replace(merged_df, months, {"loads": {**applied_loads, load: batch}})
            log.info("merged load %s into %d months", load, len(months))
    total_lines = (
        table.marks.get("lines", 0)
        + pending_df.agg(sum_or_zero("line_count")).first()[0]
    )
    table.replace(
        pending_df.drop("load").limit(0), [], {"batch": batch, "lines": total_lines}
    )


def _to_table_rows(sales_df: DataFrame) -> DataFrame:
    """Project sales lines onto the target table schema, plus a `load` column."""
    return sales_df.select(
        format_year_month(to_utc_date("loaded_at")).alias("load"),
        *pair_key_columns("distributor_name", "product_id"),
        month_of("calendar_date").alias("sales_month"),
        F.col("quantity").alias("net_qty"),
        F.lit(1).alias("line_count"),
        F.col("loaded_at").alias("last_loaded_at"),
    )


def _aggregate_sales(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*extra_keys, *MERGE_KEY).agg(
        sum_or_zero("net_qty").alias("net_qty"),
        F.sum("line_count").alias("line_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
