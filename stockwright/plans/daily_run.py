"""The daily job, which writes all three reports in full for one run date."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import sum_or_zero
from stockwright.operators.joins import union_all
from stockwright.operators.orders import LINE_KEY
from stockwright.plans.layout import REGION_FOLDER, SortSpec
from stockwright.plans.open_orders import sorted_lines
from stockwright.plans.replenishment import plan_rows
from stockwright.plans.suggestion import suggestion_rows
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.published import PublishedTable
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.scratch import create_scratch_folder
from stockwright.sources.warehouse import Location, check_files, read_tables

log = logging.getLogger(__name__)

PLAN_KEY = ["distributor_code", "sku"]
# Maps each report name to its builder function and business key columns.
REPORTS = {
    "open_order_lines": (partial(sorted_lines, stage=True), LINE_KEY),
    "stock_replenishment_plan": (
        partial(plan_rows, arrangement=SortSpec.BY_REGION_FOLDER),
        PLAN_KEY,
    ),
    "regional_po_suggestion": (
        partial(suggestion_rows, arrangement=SortSpec.BY_REGION_FOLDER),
        PLAN_KEY,
    ),
}


def replenishment_daily_run(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the open order lines, the plan and the suggestion, and return their distinct key and row counts.

    Each report is a plain table under `output`, sorted in display order and partitioned by run date
    and, for the plans, by region. The counts are written last, to the `runs` table. An incomplete run
    with the same settings is resumed, skipping the reports already written. Otherwise the reports for
    the run date are overwritten.
    """
    tables = read_tables(spark, location, *SCHEMAS)
    check_files(spark, location, *SCHEMAS)
    output = output or create_scratch_folder(spark, "daily-run")
    run_date = settings.run_date
    runs_table = PublishedTable(spark, output, "runs")
    run_marker = {
        "number": (runs_table.mark(run_date) or {"number": 0})["number"] + 1,
        "settings": settings.fingerprint,
    }

    report_counts = []
    for name, (build_report, key_cols) in REPORTS.items():
        report_table = PublishedTable(spark, output, name)
        if report_table.mark(run_date) == run_marker:
            log.info("%s of %s was stored before the run stopped", name, run_date)
        else:
            report_df = build_report(tables, settings)
            report_table.publish(
                run_date,
                report_df,
                run_marker,
                split_by=(REGION_FOLDER,) if REGION_FOLDER in report_df.columns else (),
            )
            log.info("stored %s of %s", name, run_date)
        report_counts.append(
            _count_keys_and_rows(report_table.read(run_date), key_cols).select(
                F.lit(name).alias("report"), "*"
            )
        )

    runs_table.publish(run_date, union_all(report_counts), run_marker)
    return runs_table.read(run_date).select(
        "report", F.lit(run_date).alias("run_date"), "key_count", "row_count"
    )


def _count_keys_and_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    counts_per_key = df.groupBy(*key_cols).count()
    return counts_per_key.agg(
        F.count("*").alias("key_count"), sum_or_zero("count").alias("row_count")
    )
