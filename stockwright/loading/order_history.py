"""Upserts from the month-to-date feed into the stored order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.joins import null_safe_join, hint_sort_merge
from stockwright.operators.orders import effective_qty
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import create_scratch_folder, materialize
from stockwright.sources.stored import StoredTable, partition_by_month
from stockwright.sources.warehouse import Location, read_tables

MERGE_KEY = ["order_no", "customer_order_no", "sku"]
BY_ORDER_MONTH = partition_by_month("order_date")


def order_tracking_upsert(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the month-to-date feed into the stored order history, and summarise the history by merge key.

    The full tracking feed lags by days, so it is only used for the initial load. `outcome` indicates
    whether a key is unchanged since that load (`kept`), has been restated (`updated`) or is new (`inserted`).
    """
    tables = read_tables(spark, location, "po_tracking_all", "po_tracking_mtd")
    history_table = StoredTable(
        spark, output or create_scratch_folder(spark, "order-history"), BY_ORDER_MONTH
    )
    if not history_table.exists:
        history_table.replace(
            tables["po_tracking_all"].withColumn("outcome", F.lit("kept"))
        )
    upsert_lines(history_table, tables["po_tracking_mtd"])
    return (
        history_table.read()
        .groupBy(*MERGE_KEY, "outcome")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("order_qty").alias("order_qty"),
            F.sum(effective_qty()).alias("effective_qty"),
            F.max("sign_off_time").alias("last_sign_off"),
        )
    )


def upsert_lines(history_table: StoredTable, feed_df: DataFrame) -> None:
    """Replace all stored rows for each merge key in `feed_df` with the feed's rows. This is idempotent.

    A scan of the key columns finds the month partitions that contain restated lines, and only those and
    the feed's own months are rewritten. Every join is against deduplicated keys, so rows never fan out and
    Spark can split a skewed key across tasks. The key set grows with the feed but compresses so well that
    Spark underestimates its size, so a sort-merge hint prevents it from being broadcast.
    """
    feed_keys_df = hint_sort_merge(feed_df.select(*MERGE_KEY).distinct())
    stored_keys_df = (
        history_table.read().select(*MERGE_KEY, "order_date", "outcome").distinct()
    )
    matched_df = materialize(
        null_safe_join(stored_keys_df, feed_keys_df, MERGE_KEY, "semi"),
        "restated-lines",
    )
    affected_months = history_table.partitions_of(
        matched_df.select("order_date").union(feed_df.select("order_date"))
    )

    updated_keys_df = (
        matched_df.filter(F.col("outcome") != "inserted")
        .select(*MERGE_KEY, F.lit("updated").alias("outcome"))
        .distinct()
    )
    upserts_df = null_safe_join(
        feed_df, hint_sort_merge(updated_keys_df), MERGE_KEY, "left"
    ).fillna({"outcome": "inserted"})
    unchanged_df = null_safe_join(
        history_table.read(affected_months), feed_keys_df, MERGE_KEY, "anti"
    )
    history_table.replace(
        unchanged_df.unionByName(upserts_df, allowMissingColumns=True), affected_months
    )
