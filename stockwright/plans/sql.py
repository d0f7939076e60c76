"""DuckDB reference queries for open order lines, the suggestion's base rows and plan publication."""

from stockwright.reports.demand_sql import L3M_AVERAGES_SQL
from stockwright.sql_fragments import (
    IS_TIERED_BRAND,
    MARCH_TO_AUGUST,
    OPEN_LINES_CTE,
    PAIRS_CTE,
    STOCK_COUNTS_CTE,
    USED_STOCK_DATE,
    floor_zero,
    normalize_key,
    pieces,
    to_utc,
)

OPEN_ORDER_LINES_SQL = f"""
WITH {OPEN_LINES_CTE}
SELECT order_no, po_root, sku, customer_order_no, distributor_name, region, brand, sales_order_type, remark, order_date,
    {to_utc("sign_off_time")} AS sign_off_time, order_qty, delivery_notice_qty, prepare_qty, outbound_qty,
    qty AS in_transit_qty, stock_date AS current_stock_date,
    ['in_transit_from_it', 'in_transit_from_mtd', 'in_transit_from_lm_shipment', 'in_transit_from_lm_shipment_all',
        'in_transit_from_lm_tracking_all'][priority] AS source_table,
    priority AS source_priority
FROM open_lines
"""

PLANNING_BASE_SQL = f"""
WITH {PAIRS_CTE}, months AS (
    SELECT upper(distributor_name) AS seller, upper(product_id) AS item, brand, month(calendar_date) > 5 AS recent,
        month(calendar_date), sum(quantity)::BIGINT AS net
    FROM sell_through WHERE {MARCH_TO_AUGUST} GROUP BY ALL
), totals AS (
    SELECT {normalize_key("seller")} AS dk, {normalize_key("item")} AS sk, {pieces("net")} AS total
    FROM months WHERE recent GROUP BY seller, item, brand
), peaks AS (
    SELECT {normalize_key("seller")} AS dk, {normalize_key("item")} AS sk,
        coalesce(nullif(max(net) FILTER (recent), 0), max(net) FILTER (NOT recent)) AS peak
    FROM months GROUP BY seller, item, brand, CASE WHEN brand IS NULL THEN recent END
), sheets AS (
    SELECT upper(distributor) AS holder, upper(prod_id) AS item, {pieces("stock")} AS stock
    FROM stock_counts GROUP BY distributor, prod_id
)
SELECT distributor_code, sku, supply_control_status_gt, sku_rank, coalesce(stock, 0) AS total_stock,
    coalesce(total, 0) AS l3m_qty, coalesce(peak, 0) AS peak_month_qty
FROM (SELECT *, upper(distributor) AS holder, upper(sku) AS item FROM pairs WHERE {IS_TIERED_BRAND})
LEFT JOIN (SELECT {normalize_key("sku")} AS sk, supply_control_status_gt FROM supply_status) USING (sk)
LEFT JOIN (SELECT upper(sku) AS item, sku_rank FROM product_woi) USING (item)
LEFT JOIN sheets USING (holder, item) LEFT JOIN totals USING (dk, sk) LEFT JOIN peaks USING (dk, sk)
"""

PLAN_PUBLICATION_SQL = f"""
WITH {PAIRS_CTE}, {STOCK_COUNTS_CTE}, demand AS (
    SELECT {normalize_key("distributor_name")} AS dk, {normalize_key("item_id")} AS sk, max(total_qty) AS q
    FROM ({L3M_AVERAGES_SQL}) GROUP BY ALL
)
SELECT region, distributor_company, distributor, sku,
    row_number() OVER (PARTITION BY region ORDER BY distributor_company NULLS FIRST, distributor, sku) AS line_no,
    coalesce(q, 0) / 3 AS last_month_st_qty,
    ceil(last_month_st_qty / 30 * {floor_zero(f"DATE '2025-12-31' - {USED_STOCK_DATE}")})::BIGINT
        AS expected_consumption_to_month_end
FROM (SELECT DISTINCT region, distributor_company, distributor, sku, dk, sk FROM pairs WHERE dk IS NOT NULL)
    LEFT JOIN demand USING (dk, sk) LEFT JOIN counts USING (dk)
"""
