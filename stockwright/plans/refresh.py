"""Incremental intraday refresh of the stored plan by region."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import month_of
from stockwright.functions.numbers import sum_or_zero
from stockwright.functions.text import folded, replace_values
from stockwright.operators import masters, stock
from stockwright.plans.layout import REGION_FOLDER_SQL, SortSpec
from stockwright.plans.replenishment import PLAN_TABLES, plan_rows
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import create_scratch_folder, materialize
from stockwright.sources.stored import Partitioning, StoredTable
from stockwright.sources.warehouse import (
    Location,
    check_append_only,
    content_checksum,
    read_tables,
    stream_tables,
)
from stockwright.streaming.runner import (
    AVAILABLE_NOW,
    BatchAggregator,
    entries,
    aggregate_stream,
)

log = logging.getLogger(__name__)

REGION_PARTITIONING = Partitioning(REGION_FOLDER_SQL)
SALES_KEY = ["distributor_name", "product_id", "brand"]


def plan_regional_refresh(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the plan stored at `output` with newly loaded sales, and return it.

    New sales are detected by file, regardless of their load timestamp. Each file is read once and
    aggregated into a sales ledger stored alongside the plan, which all planning reads from. The first
    call runs a full refresh, as does any call after the settings or another source have changed.
    Otherwise only the regions affected by new sales are recomputed and overwritten. Either way the
    result matches a full run.

    The plan is committed together with the ID of the last sales batch it includes, so the next call
    recovers from an interrupted one.
    """
    tables = read_tables(spark, location, *PLAN_TABLES)
    output = output or create_scratch_folder(spark, "plan")
    sales_stream = stream_tables(spark, location, "sell_through")["sell_through"]
    ledger = _update_sales_ledger(
        sales_stream, tables["stock_counts"], settings, f"{output}/sales"
    )
    (ingested_row_count,) = entries(ledger).agg(sum_or_zero("lines")).first()
    check_append_only(
        spark,
        location,
        "sell_through",
        tables["sell_through"].count(),
        ingested_row_count,
    )
    other_tables = {
        name: table for name, table in tables.items() if name != "sell_through"
    }
    fingerprints = {
        "settings": settings.fingerprint,
        "sources": content_checksum(other_tables),
    }
    tables["sell_through"] = entries(ledger)
    plan_table = StoredTable(spark, output, REGION_PARTITIONING)
    commit_metadata = {"batch": ledger.marks["batch"], **fingerprints}
    build_plan = partial(
        plan_rows, tables, settings, arrangement=SortSpec.REGIONS_TOGETHER
    )
    if any(plan_table.marks.get(name) != value for name, value in fingerprints.items()):
        plan_table.replace(build_plan(), marks=commit_metadata)
    elif plan_table.marks != commit_metadata:
        new_sales = entries(ledger).filter(F.col("batch") > plan_table.marks["batch"])
        regions = materialize(
            find_affected_regions(new_sales, tables["distributors"], settings),
            "regions",
        )
        partitions = plan_table.partitions_of(regions)
        plan_table.replace(
            build_plan(regions=regions) if partitions else plan_table.read([]),
            partitions,
            commit_metadata,
        )
        log.info("refreshed %d regions of the plan", len(partitions))
    return plan_table.read()


def find_affected_regions(
    new_sales: DataFrame, distributors: DataFrame, settings: Settings
) -> DataFrame:
    """Return the regions whose plan may be affected by `new_sales`.

    The refresh works per region because new-product quotas are shared among a region's distributors.
    Sales outside the demand period and its prior period are ignored, unless they may be later than a
    stock count.
    """
    in_demand_window = settings.demand_period.with_prior.holds("calendar_date")
    may_follow_count = (F.col("brand") == settings.lead_brand) & (
        F.col("calendar_date") <= settings.run_date
    )
    distributor_key = folded("distributor_name")
    distributor_names = (
        new_sales.filter(in_demand_window | may_follow_count)
        .select("distributor_name")
        .distinct()
    )
    affected_keys = distributor_names.select(
        F.explode(
            F.array(
                distributor_key, replace_values(distributor_key, settings.successors)
            )
        ).alias("distributor_key")
    )
    active_distributors = masters.get_active_distributors(distributors, settings)
    return (
        masters.include_same_name_distributors(affected_keys, active_distributors)
        .select("region")
        .distinct()
    )


def _update_sales_ledger(
    sales_stream: DataFrame, stock_counts: DataFrame, settings: Settings, output: str
) -> StoredTable:
    """Aggregate new sales into the ledger, at a grain that yields the same plan as the raw rows.

    Totals are daily for sales that may be later than a stock count, and monthly otherwise.
    """
    earliest_date = stock.earliest_count_date(
        stock.count_dates(stock_counts, settings), otherwise=settings.run_date
    )
    needs_daily_grain = (F.col("brand") == settings.lead_brand) & (
        F.col("calendar_date") > earliest_date
    )
    date_bucket = (
        F.when(needs_daily_grain, F.col("calendar_date"))
        .otherwise(month_of("calendar_date"))
        .alias("calendar_date")
    )

    def aggregate_sales(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("quantity").alias("quantity"),
            F.sum("lines").alias("lines"),
            F.max("batch").alias("batch"),
        ]
        return df.groupBy(*SALES_KEY, "calendar_date").agg(*agg_exprs)

    aggregator = BatchAggregator(
        aggregate_sales,
        aggregate_sales,
        {"lead_brand": settings.lead_brand},
        earliest_date,
    )
    return aggregate_stream(
        sales_stream.select(
            *SALES_KEY, date_bucket, "quantity", F.lit(1).alias("lines")
        ),
        aggregator,
        output,
        AVAILABLE_NOW,
    )
