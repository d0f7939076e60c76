"""DuckDB reference queries that compute each streaming job's caught-up result from the full source tables."""

from stockwright.sql_fragments import (
    OPEN_LINES_CTE,
    STOCK_COUNTS_CTE,
    USES_QUOTA,
    normalize_key,
    pieces,
    to_utc,
)

STREAM_DAILY_SELL_THROUGH_SQL = f"""
WITH prices AS (SELECT {normalize_key("sku")} AS sk, max(price_for_store) AS price FROM products GROUP BY ALL)
SELECT {normalize_key("distributor_name")} AS distributor_key, upper(brand) AS brand, calendar_date, count(*) AS line_count,
    count(*) FILTER ({to_utc("loaded_at")}::DATE > calendar_date + 1) AS late_count, {pieces("quantity")} AS net_qty,
    coalesce(sum(quantity * price), 0) AS net_value
FROM sell_through LEFT JOIN prices ON sk = {normalize_key("product_id")}
WHERE distributor_name IS NOT NULL AND calendar_date IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_STOCK_DEPLETION_SQL = f"""
WITH {STOCK_COUNTS_CTE}, daily AS (
    SELECT dk, {normalize_key("product_id")} AS sk, calendar_date, {pieces("quantity")} AS sold
    FROM sell_through JOIN counts ON dk = {normalize_key("distributor_name")}
    WHERE calendar_date BETWEEN stock_date + 1 AND DATE '2025-11-25' GROUP BY ALL
), running AS (
    SELECT *, sum(sold) OVER (PARTITION BY dk, sk ORDER BY calendar_date) AS sold_so_far FROM daily
)
SELECT dk AS distributor_key, sk AS sku_key, stock_date, counted AS counted_qty, {pieces("sold")} AS sold_qty,
    counted - sold_qty AS remaining_qty,
    if(counted <= 0, stock_date, min(calendar_date) FILTER (sold_so_far >= counted)) AS out_of_stock_on
FROM held JOIN counts USING (dk) LEFT JOIN running USING (dk, sk)
WHERE has_count AND sk IS NOT NULL AND stock_date IS NOT NULL GROUP BY dk, sk, stock_date, counted
"""

STREAM_OPEN_ORDER_LINES_SQL = f"""
WITH {OPEN_LINES_CTE}
SELECT order_no, po_root, sku, priority AS source_priority, qty AS in_transit_qty FROM open_lines
"""

STREAM_NPD_DRAWDOWN_SQL = f"""
WITH granted AS (
    SELECT region, sku, {pieces("allocation")} AS allocated_qty FROM npd_allocation
    WHERE strftime(calendar_date, '%Y-%m') = '2025-11' AND region || sku IS NOT NULL GROUP BY ALL
)
SELECT region, sku, allocated_qty, {pieces("order_qty")} AS ordered_qty,
    count(DISTINCT {normalize_key("distributor_name")}) AS buyer_count,
    greatest(allocated_qty - ordered_qty, 0) AS remaining_qty, greatest(ordered_qty - allocated_qty, 0) AS overdrawn_qty
FROM granted LEFT JOIN (SELECT * FROM po_tracking_mtd WHERE {USES_QUOTA}) USING (region, sku)
GROUP BY region, sku, allocated_qty
"""
