"""Publishing of the replenishment plan for downstream consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.joins import with_row_number
from stockwright.plans.layout import DEFAULT_SORT_COLUMNS, REGION_FOLDER, SortSpec
from stockwright.plans.replenishment import PLAN_TABLES, plan_rows
from stockwright.settings import Settings
from stockwright.sources.published import PublishedTable
from stockwright.sources.scratch import create_scratch_folder, materialize
from stockwright.sources.warehouse import Location, read_tables

# In early December, November's sales are incomplete and its targets and allocations still apply.
EARLY_DECEMBER_SETTINGS = Settings(
    run_date=date(2025, 12, 5),
    last_demand_month=date(2025, 10, 1),
    target_month_offset=-1,
    allocation_month_offset=-1,
)


def plan_publication(
    spark: SparkSession,
    location: Location,
    settings: Settings = EARLY_DECEMBER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the plan as a plain table partitioned by run date and region, and return a summary read back from it.

    The table is `stock_replenishment_plan` under `output`, with all 49 columns and each region sorted in
    display order. A rerun overwrites only its own run date. The summary has one row per region, company,
    distributor and SKU, numbered within the region, with the maximum monthly demand and the maximum
    expected consumption to month end.
    """
    tables = read_tables(spark, location, *PLAN_TABLES)
    plan_table = PublishedTable(
        spark,
        output or create_scratch_folder(spark, "publication"),
        "stock_replenishment_plan",
    )
    plan_df = plan_rows(tables, settings, arrangement=SortSpec.BY_REGION_FOLDER)
    plan_table.publish(settings.run_date, plan_df, split_by=(REGION_FOLDER,))

    metric_cols = ["last_month_st_qty", "expected_consumption_to_month_end"]
    summary_df = (
        plan_table.read(settings.run_date)
        .groupBy(*DEFAULT_SORT_COLUMNS)
        .agg(*(F.max(column).alias(column) for column in metric_cols))
    )
    # Materialize because row numbering reads its input twice and the published table has a file per region.
    summary_df = materialize(summary_df, "published-lines")
    numbered_df = with_row_number(
        summary_df,
        "line_no",
        ["region"],
        ["distributor_company", "distributor"],
        ["sku"],
    )
    return numbered_df.select(*DEFAULT_SORT_COLUMNS, "line_no", *metric_cols)
