"""DuckDB SQL implementations of the target reports."""

from stockwright.reports.orders_sql import PO_VALUE_MTD_SQL
from stockwright.sql_fragments import (
    IS_TOP_ASSORTMENT,
    NO_REORDER,
    PAIRS_CTE,
    PLANNING_PAIRS_CTE,
    as_date,
    floor_zero,
    normalize_key,
)

_TARGETS_CTE = f"""goals AS (
    SELECT {normalize_key("distributor")} AS dk, quorelle_target, mivanto_target, tuzelia_target FROM targets
    WHERE upper(type_subject) = 'SELL IN' AND strftime({as_date("calendar_date")}, '%Y-%m') = '2025-10'
)"""
_BRAND_TARGET = """CASE upper(pair.brand) WHEN 'QUORELLE' THEN quorelle_target WHEN 'MIVANTO' THEN mivanto_target
    WHEN 'TUZELIA' THEN tuzelia_target END"""


def _buffer(rate: str) -> str:
    return f"if({NO_REORDER}, 0, greatest({rate} * s - t, 0)) * price_for_distri"


def _headroom_sql(rate: str) -> str:
    return floor_zero(
        f"(s + 2 - if(q = 0, 0, t / r)) * {rate} * price_for_distri - {_buffer(rate)}"
    )


# CTE `valued`: each pair with its buffer value `b`, headroom value `h`, month-to-date order value and brand target.
_PAIR_VALUES_CTE = f"""{PLANNING_PAIRS_CTE}, {_TARGETS_CTE}, valued AS (
    SELECT pair.*, {_buffer("r")} AS b, if({IS_TOP_ASSORTMENT}, {_headroom_sql("r")}, 0) AS h,
        coalesce(placed_qty * price_for_distri, 0) AS placed, {_BRAND_TARGET} AS target
    FROM planned pair
    LEFT JOIN (SELECT dk, max(COLUMNS('_target')) FROM goals GROUP BY dk) USING (dk)
    LEFT JOIN (
        SELECT {normalize_key("distributor_name")} AS dk, {normalize_key("sku")} AS sk, sum(order_qty) AS placed_qty
        FROM po_tracking_mtd GROUP BY ALL
    ) USING (dk, sk)
)"""
_BRAND_WINDOW = "WINDOW same_brand AS (PARTITION BY distributor_code, upper(brand))"

TARGET_REMAINING_SQL = f"""
WITH {PAIRS_CTE}, {_TARGETS_CTE}
SELECT distributor_code, pair.brand, {_BRAND_TARGET} AS target_value, coalesce(order_value, 0) AS po_value,
    {floor_zero("target_value - po_value")} AS remaining_value
FROM (SELECT DISTINCT distributor_code, distributor, dk, brand FROM pairs) pair
LEFT JOIN goals USING (dk)
LEFT JOIN ({PO_VALUE_MTD_SQL}) placed ON distributor_name = distributor AND placed.brand = pair.brand
"""

SKU_HEADROOM_SQL = f"""
WITH {PLANNING_PAIRS_CTE}
SELECT distributor_code, sku, if({IS_TOP_ASSORTMENT}, headroom_all_am, 0) AS headroom_am,
    if({IS_TOP_ASSORTMENT}, headroom_all_lm, 0) AS headroom_lm, headroom_all_am, headroom_all_lm
FROM (SELECT *, {_headroom_sql("r_am")} AS headroom_all_am, {_headroom_sql("r")} AS headroom_all_lm FROM planned)
"""

BRAND_TARGET_GAP_SQL = f"""
WITH {_PAIR_VALUES_CTE}, brands AS (
    SELECT distributor_code, upper(brand) AS brand, coalesce(sum(b), 0) AS buffer_value,
        coalesce(sum(h), 0) AS headroom_value, sum(placed) AS po_value, max(target) AS target_value
    FROM valued GROUP BY 1, 2
)
SELECT *, {floor_zero("target_value - po_value")} - buffer_value AS spare_value,
    {floor_zero("spare_value - headroom_value")} AS unreachable_value
FROM brands
"""

TARGET_ALLOCATION_SQL = f"""
WITH {_PAIR_VALUES_CTE}, totalled AS (
    SELECT *, sum(t) OVER same_brand / nullif(sum(q) OVER same_brand / 3 / 30 * 7, 0) AS cover,
        {floor_zero("target - sum(placed) OVER same_brand")} - coalesce(sum(b) OVER same_brand, 0) AS gap,
        coalesce(sum(h) OVER same_brand, 0) AS all_headroom,
        sum(q) FILTER (h > 0) OVER same_brand / 3 / 30 * 7 AS open_rate
    FROM valued {_BRAND_WINDOW}
)
SELECT distributor_code, sku, b AS buffer_value, h AS headroom_value,
    CASE WHEN cover >= 24 THEN 0 WHEN all_headroom < gap OR h IS NULL THEN b + h
        ELSE b + least(h, coalesce(greatest(r * gap, 0) / nullif(open_rate, 0), 0)) END AS planned_value
FROM totalled
"""

HEADROOM_REDISTRIBUTION_SQL = f"""
WITH {_PAIR_VALUES_CTE}, takers AS (
    SELECT *, greatest(target - sum(placed) OVER same_brand - coalesce(sum(b) OVER same_brand, 0), 0) AS gap
    FROM valued {_BRAND_WINDOW} QUALIFY r > 0 AND price_for_distri > 0 AND s > 0 AND {IS_TOP_ASSORTMENT}
), tried AS (
    -- A sku is full if raising every sku of the brand to its level costs no more than there is.
    SELECT *, gap >= (
        SELECT sum(least(other.h, one.h / one.r * other.r)) FROM takers other
        WHERE other.distributor_code = one.distributor_code AND upper(other.brand) = upper(one.brand)
    ) AS is_full
    FROM takers one
)
SELECT distributor_code, sku, h AS headroom_value,
    if(is_full, h, r * (gap - sum(if(is_full, h, 0)) OVER same_brand) / sum(if(is_full, 0, r)) OVER same_brand)
        AS extra_value
FROM tried {_BRAND_WINDOW}
"""

TARGET_ATTAINMENT_SQL = f"""
WITH entries AS (
    SELECT {normalize_key("distributor")} AS distributor_key,
        date_trunc('month', {as_date("calendar_date")})::DATE AS target_month, upper(type_subject) AS target_type,
        unnest(['QUORELLE', 'MIVANTO', 'TUZELIA']) AS brand,
        unnest([quorelle_target, mivanto_target, tuzelia_target]) AS goal
    FROM targets
), goals AS (
    SELECT * EXCLUDE (goal), max(goal) AS target_value FROM entries
    WHERE COLUMNS(*) IS NOT NULL AND target_type IN ('SELL IN', 'SELL OUT') GROUP BY ALL
), lines(target_type, seller, item, dated, qty) AS (
    SELECT 'SELL OUT', distributor_name, product_id, calendar_date, quantity FROM sell_through
    UNION ALL SELECT 'SELL IN', distributor_name, sku, order_date, order_qty FROM po_tracking_all
    WHERE order_date < DATE '2025-11-01'
    UNION ALL SELECT 'SELL IN', distributor_name, sku, order_date, order_qty FROM po_tracking_mtd
    WHERE order_date >= DATE '2025-11-01'
), actuals AS (
    SELECT {normalize_key("seller")} AS distributor_key, date_trunc('month', dated)::DATE AS target_month, target_type,
        upper(brand) AS brand, sum(qty * if(target_type = 'SELL IN', price_for_distri, price_for_store)) AS actual
    FROM lines JOIN (SELECT DISTINCT * FROM products) ON {normalize_key("item")} = {normalize_key("sku")}
    WHERE dated <= DATE '2025-11-25' GROUP BY 1, 2, 3, 4
)
SELECT goals.*, coalesce(actual, 0) AS actual_value, actual_value / nullif(target_value, 0) AS attainment
FROM goals LEFT JOIN actuals USING (distributor_key, target_month, target_type, brand)
"""
