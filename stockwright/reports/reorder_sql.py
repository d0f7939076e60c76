"""DuckDB SQL implementations of the reorder reports."""

from stockwright.sql_fragments import (
    AUGUST_TO_OCTOBER,
    IS_TIERED_BRAND,
    JUNE_TO_AUGUST,
    NO_REORDER,
    PAIRS_CTE,
    PLANNING_PAIRS_CTE,
    STOCK_COUNTS_CTE,
    IS_BLOCKING_STATUS,
    IN_TRANSIT_CTE,
    USED_STOCK_DATE,
    floor_zero,
    normalize_key,
    pieces,
    sales,
)

_EXPECTED_USE_QTY = "ceil(q / 3 / 30 * days_left)::BIGINT"
_SHORTFALL_TODAY = f"if({NO_REORDER}, 0, greatest(r * s - t, 0))"
_SHORTFALL_AT_MONTH_END = (
    f"if({NO_REORDER}, 0, {floor_zero(f'r * s - (t - {_EXPECTED_USE_QTY})')})"
)

INITIAL_BUFFER_SQL = f"""
WITH {PLANNING_PAIRS_CTE}
SELECT distributor_code, sku, t AS total_stock, s AS standard_weeks, blocked,
    if({NO_REORDER} OR t / r_am >= s, 0, greatest(ceil(r_am * s - greatest(t, 0)), 0))::BIGINT AS buffer_am_qty,
    if({NO_REORDER} OR t / r >= s, 0, greatest(ceil(r * s - greatest(t, 0)), 0))::BIGINT AS buffer_lm_qty,
    buffer_am_qty * price_for_distri AS buffer_am_value, buffer_lm_qty * price_for_distri AS buffer_lm_value
FROM planned
"""

MONTH_END_PROJECTION_SQL = f"""
WITH {PLANNING_PAIRS_CTE}
SELECT distributor_code, sku, days_left AS days_remaining, {_EXPECTED_USE_QTY} AS expected_use_qty, t AS total_stock,
    t - expected_use_qty AS projected_stock, coalesce(r * s, 0) AS required_stock
FROM planned
"""

GAP_ADJUSTED_BUFFER_SQL = f"""
WITH {PLANNING_PAIRS_CTE}
SELECT distributor_code, sku, {_SHORTFALL_AT_MONTH_END} AS buffer_qty, buffer_qty * price_for_distri AS buffer_value
FROM planned
"""

INNER_PACK_ROUNDING_SQL = f"""
WITH {PLANNING_PAIRS_CTE}
SELECT distributor_code, sku, {_SHORTFALL_TODAY} * price_for_distri AS planned_value,
    if(inner_pcs <> 0 AND inner_pcs <= 50, inner_pcs, 1) AS pack_size,
    if(price_for_distri <> 0, ceil(planned_value / price_for_distri / pack_size) * greatest(pack_size, 1), 0)::BIGINT
        AS order_qty,
    order_qty * price_for_distri AS order_value
FROM planned
"""

POST_PLAN_COVER_SQL = f"""
WITH {PLANNING_PAIRS_CTE}
SELECT distributor_code, sku, coalesce(ceil({_SHORTFALL_AT_MONTH_END}), 0)::BIGINT AS order_qty,
    order_qty * price_for_distri AS order_value, coalesce((t + order_qty) / nullif(r, 0), 0) AS woi_after_order,
    coalesce({floor_zero(f"t + order_qty - {_EXPECTED_USE_QTY}")} / nullif(r, 0), 0) AS woi_month_end
FROM planned
"""

SELL_THROUGH_POTENTIAL_SQL = f"""
WITH {PLANNING_PAIRS_CTE}, ordered AS (
    SELECT *, if(inner_pcs BETWEEN 1 AND 50, inner_pcs, 1) AS pack,
        (ceil({_SHORTFALL_TODAY} / pack) * pack)::BIGINT AS order_qty, (order_qty + t) / nullif(r, 0) AS w
    FROM planned
)
SELECT distributor_code, sku, order_qty, if(w > s, round((w - s) * r), 0)::BIGINT AS potential_qty,
    potential_qty * price_for_store AS potential_value
FROM ordered
"""

STOCKOUT_RISK_SQL = f"""
WITH {PAIRS_CTE}, {IN_TRANSIT_CTE}, {sales(AUGUST_TO_OCTOBER)}, moves(dk, sk, qty) AS (
    SELECT dk, sk, counted FROM held
    UNION ALL SELECT dk, {normalize_key("sku")}, qty FROM transit
    UNION ALL SELECT dk, {normalize_key("product_id")}, -quantity
    FROM sell_through JOIN counts ON dk = {normalize_key("distributor_name")}
    WHERE calendar_date BETWEEN stock_date + 1 AND DATE '2025-11-25'
)
SELECT region, distributor_code, sku, coalesce(t, 0) AS total_stock, greatest(lead_time_week, 0) * 7 AS days_to_bridge,
    ceil(q / 3 / 30 * days_to_bridge)::BIGINT - greatest(t, 0) AS lost_qty, lost_qty * price_for_store AS lost_value
FROM pairs JOIN sales USING (dk, sk)
    LEFT JOIN (SELECT dk, sk, {pieces("qty")} AS t FROM moves GROUP BY ALL) USING (dk, sk)
WHERE lost_qty > 0
"""

BLOCKED_DEMAND_SQL = f"""
WITH {PLANNING_PAIRS_CTE}, wanted AS (
    SELECT *, if(r * s <> 0, ceil(greatest(r * s - t, 0)), 0) AS qty FROM planned WHERE blocked
)
SELECT sku, count(*) FILTER (qty > 0) AS waiting_distributors, sum(qty)::BIGINT AS withheld_qty,
    sum(qty * price_for_distri) AS withheld_value
FROM wanted GROUP BY sku
"""

SCOPED_ORDER_QUANTITY_SQL = f"""
WITH {PAIRS_CTE}, {STOCK_COUNTS_CTE}, {sales(JUNE_TO_AUGUST)}, stocked AS (
    SELECT pairs.*, coalesce(q / nullif(m, 0), 0) AS a, coalesce(all_tags, 0) AS t, {USED_STOCK_DATE} AS counted_on,
        sk IN (SELECT {normalize_key("sku")} FROM supply_status WHERE {IS_BLOCKING_STATUS}) AS blocked
    FROM pairs LEFT JOIN sales USING (dk, sk) LEFT JOIN held USING (dk, sk) LEFT JOIN counts USING (dk)
    WHERE {IS_TIERED_BRAND}
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY distributor_code ORDER BY a DESC, sku) AS place,
        t - ceil(a / 30 * (last_day(counted_on) - counted_on)) AS left_over
    FROM stocked
)
SELECT region, distributor_code, sku, if(place <= 16, 8, if(place <= 46, 6, 4)) + lead_time_week AS woi_standard,
    t AS total_stock,
    if(blocked OR a = 0 OR woi_standard = 0, 0, ceil({floor_zero("a / 30 * 7 * woi_standard - left_over")}))::BIGINT
        AS order_qty
FROM ranked WHERE upper(brand) = 'QUORELLE' AND regexp_matches(upper(region), 'WEST COAST|METRO')
"""
