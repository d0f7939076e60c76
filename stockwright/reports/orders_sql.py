"""DuckDB SQL implementations of the purchase order reports."""

from stockwright.sql_fragments import (
    IS_PURCHASE,
    LINE_QTY,
    PO_ROOT,
    normalize_key,
    pieces,
)

IN_TRANSIT_AGEING_SQL = f"""
SELECT {normalize_key("distributor_name")} AS distributor_key, floor((DATE '2025-11-25' - order_date) / 7)::INT AS age_weeks,
    count(*) AS line_count, {pieces(LINE_QTY)} AS open_qty,
    coalesce(sum({LINE_QTY} * price_for_distri), 0) AS open_value
FROM po_in_transit LEFT JOIN (SELECT DISTINCT sku, price_for_distri FROM products) USING (sku)
WHERE sign_off_time IS NULL AND {IS_PURCHASE} GROUP BY ALL
"""

CUSTOMER_PO_FILL_RATE_SQL = f"""
SELECT order_no, {PO_ROOT} AS po_root, count(DISTINCT customer_order_no) AS version_count, count(*) AS line_count,
    {pieces("order_qty")} AS ordered_qty, {pieces("outbound_qty")} AS shipped_qty, {pieces(LINE_QTY)} AS effective_qty,
    shipped_qty / nullif(ordered_qty, 0) AS fill_rate
FROM po_tracking_all WHERE {IS_PURCHASE} GROUP BY 1, 2
"""

PO_VALUE_MTD_SQL = """
SELECT distributor_name, line.brand, coalesce(sum(order_qty * price_for_distri), 0) AS order_value
FROM po_tracking_mtd line LEFT JOIN products USING (sku) GROUP BY ALL
"""
