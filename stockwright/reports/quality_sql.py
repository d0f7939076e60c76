"""DuckDB SQL implementations of the data quality reports."""

from stockwright.sources.schemas import ORDER_TABLES, SCHEMAS
from stockwright.sql_fragments import (
    AUGUST_TO_OCTOBER,
    FEEDS_CTE,
    as_date,
    as_number,
    normalize_key,
    pieces,
    strip,
)

_PARSE_EXPRESSIONS = {
    "stock_counts.count_date": as_date("count_date"),
    "targets.calendar_date": as_date("calendar_date"),
    "distributors.lead_time_week": as_number("lead_time_week"),
}


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    is_padded = f"{column} <> {strip(column)}" if data_type == "string" else "false"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(*) FILTER ({is_padded}) AS padded_count,
    count({column}) - count({_PARSE_EXPRESSIONS.get(f"{table}.{column}", column)}) AS unparsable_count
FROM {table}
"""


def _duplicate_keys_sql(
    table: str, key_1: str, key_2: str = "NULL::VARCHAR", key_3: str = "NULL::VARCHAR"
) -> str:
    return f"""
SELECT '{table}' AS table_name, {normalize_key(key_1)} AS key_1, {normalize_key(key_2)} AS key_2, {normalize_key(key_3)} AS key_3,
    count(*) AS row_count, count(DISTINCT entry) AS distinct_rows
FROM {table} entry GROUP BY ALL HAVING count(*) > 1
"""


_SPELLINGS_SUBQUERY = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, COLUMNS('^distributor(_name)?$') AS spelling FROM {table}"
    for table in ("sell_through", "stock_counts", "targets", *ORDER_TABLES)
)

SOURCE_LOAD_VALIDATION_SQL = "UNION ALL".join(
    _column_profile_sql(table, column, data_type)
    for table, columns in SCHEMAS.items()
    for column, data_type in columns.items()
)

DUPLICATE_SOURCE_KEYS_SQL = "UNION ALL".join(
    [
        _duplicate_keys_sql("distributors", "distributor"),
        _duplicate_keys_sql("products", "sku"),
        _duplicate_keys_sql("supply_status", "sku"),
        _duplicate_keys_sql("product_woi", "sku"),
        _duplicate_keys_sql("stock_counts", "distributor", "prod_id", "tagging"),
        _duplicate_keys_sql(
            "targets",
            "distributor",
            "type_subject",
            f"strftime({as_date('calendar_date')}, '%Y-%m')",
        ),
        _duplicate_keys_sql(
            "npd_allocation", "region", "sku", "strftime(calendar_date, '%Y-%m')"
        ),
    ]
)

DISTRIBUTOR_NAME_AUDIT_SQL = f"""
SELECT *, CASE
    WHEN spelling IN (SELECT distributor FROM distributors) THEN 'exact'
    WHEN upper(spelling) IN (SELECT upper(distributor) FROM distributors) THEN 'upper'
    WHEN {normalize_key("spelling")} IN (SELECT {normalize_key("distributor")} FROM distributors) THEN 'folded'
    ELSE 'none' END AS match_level
FROM (SELECT table_name, spelling, count(*) AS row_count FROM ({_SPELLINGS_SUBQUERY}) GROUP BY ALL)
"""

SELL_THROUGH_SPELLING_SPLITS_SQL = f"""
SELECT {strip("seller")} AS distributor_key, {strip("item")} AS sku_key, count(*) AS group_count,
    count(DISTINCT [brand]) AS brand_count, {pieces("qty")} AS total_qty, max(qty) AS largest_group_qty
FROM (
    SELECT upper(distributor_name) AS seller, upper(product_id) AS item, brand, {pieces("quantity")} AS qty
    FROM sell_through WHERE {AUGUST_TO_OCTOBER} AND distributor_name || product_id IS NOT NULL GROUP BY ALL
) GROUP BY ALL HAVING count(*) > 1
"""

ORDER_SOURCE_OVERLAP_SQL = f"""
WITH {FEEDS_CTE}, line_keys AS (
    SELECT list(priority ORDER BY priority) AS seen_in, count(DISTINCT qty) AS quantities
    FROM feeds GROUP BY order_no, po_root, sku
)
SELECT array_to_string(list_sort(list_distinct(seen_in)), ',') AS feed_set, count(*) AS key_count,
    {pieces("len(seen_in)")} AS line_count, count(*) FILTER (quantities > 1) AS conflicting_keys,
    count(*) FILTER (seen_in[1] = seen_in[2]) AS tied_keys
FROM line_keys GROUP BY ALL
"""
