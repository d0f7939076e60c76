"""DuckDB SQL equivalents of the valuation reports."""

from stockwright.sql_fragments import (
    LINE_QTY,
    STOCK_COUNTS_CTE,
    IN_TRANSIT_CTE,
    normalize_key,
    pieces,
    to_utc,
)

CHANNEL_STOCK_VALUATION_SQL = f"""
WITH {IN_TRANSIT_CTE}, goods(dk, sk, here, coming) AS (
    SELECT dk, sk, counted, 0 FROM held WHERE has_count
    UNION ALL SELECT dk, {normalize_key("sku")}, 0, qty FROM transit
    UNION ALL SELECT dk, {normalize_key("product_id")}, -quantity, 0
    FROM sell_through JOIN counts ON dk = {normalize_key("distributor_name")}
    WHERE brand = 'QUORELLE' AND calendar_date BETWEEN stock_date + 1 AND DATE '2025-11-25'
), owners AS (
    SELECT DISTINCT ON (dk) {normalize_key("distributor")} AS dk, region, distributor_company
    FROM distributors ORDER BY distributor_code
), prices AS (
    SELECT {normalize_key("sku")} AS sk, max(price_for_distri)::DOUBLE AS price FROM products GROUP BY ALL
)
SELECT ['company', 'region', NULL, 'nation'][grouping(region, distributor_company) + 1] AS level,
    region, distributor_company, {pieces("here")} AS on_hand_qty, {pieces("coming")} AS in_transit_qty,
    coalesce(sum(here * price), 0) AS on_hand_value, coalesce(sum(coming * price), 0) AS in_transit_value
FROM goods LEFT JOIN owners USING (dk) LEFT JOIN prices USING (sk)
GROUP BY ROLLUP (region, distributor_company)
"""

STOCK_MOVEMENT_LEDGER_SQL = f"""
WITH {STOCK_COUNTS_CTE}, moves AS (
    SELECT * FROM (
        SELECT {normalize_key("distributor_name")}, {normalize_key("sku")}, {to_utc("sign_off_time")}::DATE, {LINE_QTY}, 0
        FROM po_shipments WHERE feed = 'all'
        UNION ALL SELECT {normalize_key("distributor_name")}, {normalize_key("product_id")}, calendar_date, 0, quantity FROM sell_through
    ) lines(dk, sk, moved_on, came, went)
    WHERE moved_on BETWEEN DATE '2025-08-01' AND DATE '2025-11-25'
), known AS (
    SELECT dk, sk FROM moves UNION SELECT dk, sk FROM held WHERE has_count
), months AS (
    SELECT make_date(2025, number, 1) AS stock_month FROM range(8, 12) numbers(number)
)
SELECT dk AS distributor_key, sk AS sku_key, stock_month,
    coalesce(max(counted), 0) - {pieces("came", "moved_on < stock_date")} + {pieces("went", "moved_on <= stock_date")}
        + {pieces("came", "moved_on < stock_month")} - {pieces("went", "moved_on < stock_month")} AS opening_qty,
    {pieces("came", "month(moved_on) = month(stock_month)")} AS received_qty,
    {pieces("went", "month(moved_on) = month(stock_month)")} AS sold_qty,
    opening_qty + received_qty - sold_qty AS closing_qty
FROM known JOIN counts USING (dk) LEFT JOIN held USING (dk, sk) LEFT JOIN moves USING (dk, sk), months
WHERE sk IS NOT NULL AND stock_date IS NOT NULL
GROUP BY dk, sk, stock_month
"""
