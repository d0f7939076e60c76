"""Reference SQL for the load jobs: one DuckDB query per job that computes its result from the full source."""

from stockwright.sql_fragments import (
    LINE_QTY,
    SALES_MONTH,
    as_date,
    normalize_key,
    pieces,
    to_utc,
)

STOCK_SHEET_INGEST_SQL = f"""
SELECT nullif({normalize_key("distributor")}, '') AS distributor_key, nullif({normalize_key("prod_id")}, '') AS sku_key,
    nullif({normalize_key("tagging")}, '') AS tag, stock, {as_date("count_date")} AS stock_date,
    CASE WHEN distributor_key IS NULL THEN 'no_distributor' WHEN sku_key IS NULL THEN 'no_sku'
        WHEN count_date IS NOT NULL AND stock_date IS NULL THEN 'bad_date' ELSE 'accepted' END AS verdict
FROM stock_counts
"""

MONTHLY_SELL_THROUGH_UPSERT_SQL = f"""
SELECT {normalize_key("distributor_name")} AS distributor_key, {normalize_key("product_id")} AS sku_key, {SALES_MONTH} AS sales_month,
    {pieces("quantity")} AS net_qty, count(*) AS line_count, max({to_utc("loaded_at")}) AS last_loaded_at
FROM sell_through WHERE distributor_name || product_id IS NOT NULL AND calendar_date IS NOT NULL GROUP BY ALL
"""

ORDER_TRACKING_UPSERT_SQL = f"""
WITH merged AS (
    SELECT *, CASE WHEN bool_and(fresh) OVER line THEN 'inserted' WHEN fresh THEN 'updated' ELSE 'kept' END AS outcome
    FROM (SELECT *, false AS fresh FROM po_tracking_all UNION ALL BY NAME SELECT *, true AS fresh FROM po_tracking_mtd)
    WINDOW line AS (PARTITION BY order_no, customer_order_no, sku)
    QUALIFY fresh = bool_or(fresh) OVER line
)
SELECT order_no, customer_order_no, sku, outcome, count(*) AS line_count, sum(order_qty)::BIGINT AS order_qty,
    sum({LINE_QTY})::BIGINT AS effective_qty, max({to_utc("sign_off_time")}) AS last_sign_off
FROM merged GROUP BY ALL
"""
