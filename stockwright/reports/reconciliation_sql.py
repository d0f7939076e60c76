"""DuckDB SQL implementations of the reconciliation reports."""

from stockwright.sql_fragments import PAIRS_CTE, IN_TRANSIT_CTE, normalize_key, pieces

STOCK_JOIN_FANOUT_SQL = f"""
WITH {PAIRS_CTE}, {IN_TRANSIT_CTE}, spellings(holder, item) AS (
    SELECT distributor, prod_id FROM stock_counts WHERE tagging = 'CURRENT STOCK' UNION SELECT dk, sku FROM transit
)
SELECT distributor_code, sku,
    count(*) FILTER (upper(holder) = upper(distributor) AND upper(item) = upper(sku)) AS upper_matches,
    count(*) AS folded_matches, greatest(upper_matches, 1) * folded_matches AS row_copies
FROM pairs JOIN spellings ON dk = {normalize_key("holder")} AND sk = {normalize_key("item")}
GROUP BY distributor_code, sku HAVING count(*) > 1
"""

ORPHAN_IN_TRANSIT_SQL = f"""
WITH {PAIRS_CTE}, {IN_TRANSIT_CTE}
SELECT dk AS distributor_key, sku, {pieces("qty")} AS in_transit_qty
FROM transit ANTI JOIN pairs ON lower(distributor) = lower(transit.dk) AND lower(pairs.sku) = lower(transit.sku)
WHERE NOT starts_with(sku, 'QRL') GROUP BY ALL HAVING sum(qty) <> 0
"""

IN_TRANSIT_RECONCILIATION_SQL = f"""
WITH {PAIRS_CTE}, {IN_TRANSIT_CTE}, copied AS (
    SELECT dk, qty,
        (SELECT count(*) FROM pairs WHERE upper(distributor) = line.dk AND upper(pairs.sku) = upper(line.sku))
        * (SELECT greatest(count(*), 1) FROM supply_status s WHERE {normalize_key("s.sku")} = {normalize_key("line.sku")})
        * (SELECT greatest(count(*), 1) FROM product_woi w WHERE upper(w.sku) = upper(line.sku)) AS copies
    FROM transit line
)
SELECT dk AS distributor_key, {pieces("qty")} AS source_qty, {pieces("qty * copies")} AS joined_qty,
    {pieces("qty", "copies = 0")} AS lost_qty, {pieces("qty * (copies - 1)", "copies > 1")} AS inflated_qty
FROM copied GROUP BY ALL
"""

IN_TRANSIT_SOURCE_GAP_SQL = f"""
WITH {IN_TRANSIT_CTE}, by_sheet AS (
    SELECT {normalize_key("distributor")} AS dk, {normalize_key("prod_id")} AS sk, {pieces("stock")} AS sheet
    FROM stock_counts WHERE tagging = 'IN TRANSIT' GROUP BY ALL
), by_line AS (
    SELECT dk, {normalize_key("sku")} AS sk, {pieces("qty")} AS ordered FROM transit GROUP BY ALL
)
SELECT dk AS distributor_key, sk AS sku_key, coalesce(sheet, 0) AS sheet_qty, coalesce(ordered, 0) AS order_line_qty,
    order_line_qty - sheet_qty AS gap_qty
FROM by_sheet FULL JOIN by_line USING (dk, sk) WHERE dk || sk IS NOT NULL AND gap_qty <> 0
"""
