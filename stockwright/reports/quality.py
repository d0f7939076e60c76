"""Data quality checks on the source tables: missing values, duplicate keys and inconsistent spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import format_year_month
from stockwright.functions.numbers import all_not_null, sum_or_zero
from stockwright.functions.text import (
    date_sql,
    folded,
    number_sql,
    parse_date,
    strip_whitespace_sql,
)
from stockwright.operators import demand, orders
from stockwright.operators.joins import pair_key_columns, union_all
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.schemas import ORDER_TABLES, SCHEMAS
from stockwright.sources.warehouse import Location, check_files, read_tables

# Parsers for the string columns that hold a date or a number.
PARSERS = {
    ("stock_counts", "count_date"): date_sql,
    ("targets", "calendar_date"): date_sql,
    ("distributors", "lead_time_week"): number_sql,
}
# The distributor name column of each fact table.
NAME_COLUMNS = {
    "sell_through": "distributor_name",
    "stock_counts": "distributor",
    "targets": "distributor",
    **dict.fromkeys(ORDER_TABLES, "distributor_name"),
}
MATCH_LEVELS = ["exact", "upper", "folded"]


def source_load_validation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null, whitespace-padded and unparsable values in each column of every source table.

    Raises SchemaError before profiling if any file has a missing or wrongly typed column, or if the
    order feeds have mismatched schemas.
    """
    tables = read_tables(spark, location, *SCHEMAS)
    check_files(spark, location, *SCHEMAS)
    profiles = [
        df.selectExpr(
            f"array({', '.join(_profile_sql(name, column) for column in SCHEMAS[name])}) AS columns"
        )
        for name, df in tables.items()
    ]
    return union_all(profiles).select(F.inline("columns"))


def _profile_sql(table: str, column: str) -> str:
    parser = PARSERS.get((table, column))
    padded_count = (
        f"count_if({column} <> {strip_whitespace_sql(column)})"
        if SCHEMAS[table][column] == "string"
        else "0L"
    )
    unparsable_count = f"count({column}) - count({parser(column)})" if parser else "0L"
    return f"""struct(
        '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, {padded_count} AS padded_count, {unparsable_count} AS unparsable_count
    )"""


def duplicate_source_keys(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys in the lookup tables used by the plans.

    `distinct_rows` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    keys_by_table = {
        "distributors": [folded("distributor")],
        "products": [folded("sku")],
        "supply_status": [folded("sku")],
        "product_woi": [folded("sku")],
        "stock_counts": [folded("distributor"), folded("prod_id"), folded("tagging")],
        "targets": [
            folded("distributor"),
            folded("type_subject"),
            format_year_month(parse_date("calendar_date")),
        ],
        "npd_allocation": [
            folded("region"),
            folded("sku"),
            format_year_month("calendar_date"),
        ],
    }
    key_names = ["table_name", "key_1", "key_2", "key_3"]
    null_padding = [F.lit(None).cast("string")] * 2
    row_counts = []
    for name, df in read_tables(spark, location, *keys_by_table).items():
        key_columns = map(
            Column.alias, [F.lit(name), *keys_by_table[name], *null_padding], key_names
        )
        row_counts.append(
            df.groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
            .select(*key_columns, "_copies")
        )
    return (
        union_all(row_counts)
        .groupBy(*key_names)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def distributor_name_audit(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each distributor spelling in the fact tables with its strictest match level against the master.

    Some plan lookups are exact and others only ignore case, so any level but `exact` loses data in some lookup.
    """
    tables = read_tables(spark, location, "distributors", *NAME_COLUMNS)
    spellings = [
        tables[name].select(
            F.lit(name).alias("table_name"), F.col(column).alias("spelling")
        )
        for name, column in NAME_COLUMNS.items()
    ]
    spelling_counts = (
        union_all(spellings)
        .groupBy("table_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    master_variants = (
        tables["distributors"]
        .select(_explode_name_variants("distributor"))
        .distinct()
        .withColumn("found", F.col("level"))
    )
    strictest_match = F.get(F.lit(MATCH_LEVELS), F.min("found"))
    return (
        spelling_counts.select("*", _explode_name_variants("spelling"))
        .join(master_variants, ["level", "form"], "left")
        .groupBy(*spelling_counts.columns)
        .agg(F.coalesce(strictest_match, F.lit("none")).alias("match_level"))
    )


def _explode_name_variants(column: str) -> Column:
    return F.posexplode(F.array(column, F.upper(column), folded(column))).alias(
        "level", "form"
    )


def sell_through_spelling_splits(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs whose recent sales are split across multiple sales groups, each producing its own plan row."""
    sales = read_tables(spark, location, "sell_through")["sell_through"]
    sales_lines = demand.select_sales_group_lines(
        sales.filter(all_not_null("distributor_name", "product_id")),
        settings.demand_period,
    )
    group_totals = sales_lines.groupBy(*demand.SALES_GROUP_KEYS).agg(
        sum_or_zero("quantity").alias("qty")
    )
    # Each pair has only a few groups here. Repartitioning by pair avoids a second shuffle for the distinct count.
    return (
        group_totals.select(
            *pair_key_columns("distributor_name", "item_id"), "brand", "qty"
        )
        .repartition("distributor_key", "sku_key")
        .groupBy("distributor_key", "sku_key")
        .agg(
            F.count("*").alias("group_count"),
            (
                F.count_distinct("brand") + F.bool_or(F.isnull("brand")).cast("int")
            ).alias("brand_count"),
            F.sum("qty").alias("total_qty"),
            F.max("qty").alias("largest_group_qty"),
        )
        .filter(F.col("group_count") > 1)
    )


def order_source_overlap(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count order lines by the set of feeds that report them.

    `conflicting_keys` have differing quantities, so the choice of feed matters. `tied_keys` occur more
    than once in their highest-priority feed, so deduplication drops some of that feed's lines.
    """
    order_lines = orders.union_purchase_feeds(
        read_tables(spark, location, *ORDER_TABLES), settings
    )
    key_stats = order_lines.groupBy(*orders.LINE_KEY).agg(
        F.count("*").alias("lines"),
        (F.min("in_transit_qty") != F.max("in_transit_qty")).alias("conflicting"),
        *(
            F.sum(F.when(F.col("source_priority") == priority, 1)).alias(
                f"in_{priority}"
            )
            for priority in orders.PRIORITIES
        ),
    )
    feed_set = F.concat_ws(
        ",",
        *(
            F.when(F.isnotnull(f"in_{priority}"), str(priority))
            for priority in orders.PRIORITIES
        ),
    )
    top_priority_count = F.coalesce(
        *(f"in_{priority}" for priority in orders.PRIORITIES)
    )
    return key_stats.groupBy(feed_set.alias("feed_set")).agg(
        F.count("*").alias("key_count"),
        F.sum("lines").alias("line_count"),
        F.count_if("conflicting").alias("conflicting_keys"),
        F.count_if(top_priority_count > 1).alias("tied_keys"),
    )
