"""DuckDB SQL implementations of the stock reports."""

from stockwright.sql_fragments import (
    AUGUST_TO_OCTOBER,
    PAIRS_CTE,
    PLANNING_PAIRS_CTE,
    STOCK_COUNTS_CTE,
    IN_TRANSIT_CTE,
    USED_STOCK_DATE,
    floor_zero,
    normalize_key,
    pieces,
    sales,
)

_SOLD_SINCE_CTE = f"""sold_since AS (
    SELECT dk, {normalize_key("product_id")} AS sk, stock_date, sum(quantity)::BIGINT AS sold_qty
    FROM sell_through JOIN counts ON dk = {normalize_key("distributor_name")}
    WHERE brand = 'QUORELLE' AND calendar_date BETWEEN stock_date + 1 AND DATE '2025-11-25' GROUP BY ALL
)"""

STOCK_DATES_SQL = f"""
WITH {STOCK_COUNTS_CTE}, dated AS (
    SELECT DISTINCT distributor_code, stock_date AS own_stock_date,
        (SELECT max(stock_date) FROM counts) AS national_stock_date, {USED_STOCK_DATE} AS used_stock_date
    FROM distributors LEFT JOIN counts ON dk = {normalize_key("distributor")}
)
SELECT *, {floor_zero("DATE '2025-11-30' - used_stock_date")}::INT AS days_to_run_month_end,
    (last_day(used_stock_date) - used_stock_date)::INT AS days_to_stock_month_end
FROM dated
"""

IN_TRANSIT_TOTALS_SQL = f"""
WITH {IN_TRANSIT_CTE}
SELECT dk AS distributor_key, sku, count(*) AS line_count, sum(qty)::BIGINT AS in_transit_qty FROM transit GROUP BY ALL
"""

STOCK_POSITION_WITH_ORDERS_SQL = f"""
WITH {IN_TRANSIT_CTE}, entries(distributor, sku, here, coming) AS (
    SELECT distributor, prod_id, stock, 0 FROM stock_counts WHERE tagging = 'CURRENT STOCK'
    UNION ALL SELECT dk, sku, 0, qty FROM transit
)
SELECT distributor, sku, sum(here)::BIGINT AS on_hand_qty, sum(coming)::BIGINT AS in_transit_qty,
    on_hand_qty + in_transit_qty AS total_stock
FROM entries GROUP BY distributor, sku
"""

STOCK_POSITION_BY_TAG_SQL = f"""
SELECT distributor, prod_id, sum(if(tagging = 'CURRENT STOCK', stock, 0))::BIGINT AS on_hand_qty,
    sum(if(tagging = 'IN TRANSIT', stock, 0))::BIGINT AS in_transit_qty, {pieces("stock")} AS total_stock
FROM stock_counts GROUP BY ALL
"""

SALES_SINCE_STOCK_DATE_SQL = f"""
WITH {STOCK_COUNTS_CTE}, {_SOLD_SINCE_CTE}
SELECT dk AS distributor_key, sk AS sku_key, stock_date, sold_qty FROM sold_since
"""

STOCK_ADJUSTED_SINCE_COUNT_SQL = f"""
WITH {PAIRS_CTE}, {STOCK_COUNTS_CTE}, {_SOLD_SINCE_CTE}
SELECT distributor_code, sku, {USED_STOCK_DATE} AS used_stock_date, coalesce(counted, 0) AS counted_qty,
    coalesce(sold_qty, 0) AS sold_since_qty, counted_qty - sold_since_qty AS current_qty,
    counted_qty * price_for_distri AS counted_value, current_qty * price_for_distri AS current_value
FROM pairs LEFT JOIN counts USING (dk) LEFT JOIN held USING (dk, sk)
    LEFT JOIN (SELECT dk, sk, sold_qty FROM sold_since) USING (dk, sk)
"""

WEEKS_OF_INVENTORY_SQL = f"""
WITH {PAIRS_CTE}, {IN_TRANSIT_CTE}, {_SOLD_SINCE_CTE}, {sales(AUGUST_TO_OCTOBER)}
SELECT distributor_code, sku, coalesce(counted, 0) - coalesce(sold_qty, 0) + coalesce(coming, 0) AS total_stock,
    if(q <> 0, total_stock / (q / m / 30 * 7), 0) AS woi_am, if(q <> 0, total_stock / (q / 3 / 30 * 7), 0) AS woi_lm
FROM pairs LEFT JOIN held USING (dk, sk) LEFT JOIN sold_since USING (dk, sk) LEFT JOIN sales USING (dk, sk)
    LEFT JOIN (SELECT dk, {normalize_key("sku")} AS sk, {pieces("qty")} AS coming FROM transit GROUP BY ALL) USING (dk, sk)
"""

DISTRIBUTOR_BRAND_WOI_SQL = f"""
WITH {PLANNING_PAIRS_CTE}, brands AS (
    SELECT distributor_code, upper(brand) AS brand, {pieces("t")} AS total_stock,
        {pieces("q * 6 // nullif(m, 0)")} / 6 / 30 * 7 AS weekly_am_qty, {pieces("q")} / 3 / 30 * 7 AS weekly_lm_qty
    FROM planned GROUP BY 1, 2
)
SELECT *, total_stock / nullif(weekly_am_qty, 0) AS woi_am, total_stock / nullif(weekly_lm_qty, 0) AS woi_lm,
    coalesce(woi_lm >= 24, false) AS capped
FROM brands
"""
