"""DuckDB reference query for the reorder policy backtest."""

from stockwright.sql_fragments import PAIRS_CTE, normalize_key, pieces

REORDER_POLICY_BACKTEST_SQL = f"""
WITH RECURSIVE {PAIRS_CTE}, tested AS (
    SELECT distributor_code, sku, dk, sk, w, greatest(lead_time_week, 0) AS l,
        if(inner_pcs BETWEEN 1 AND 50, inner_pcs, 1) AS p
    FROM pairs JOIN (SELECT {normalize_key("sku")} AS sk, max(woi_standard) AS w FROM product_woi GROUP BY ALL) USING (sk)
    WHERE w > 0
), calendar AS (
    SELECT n, DATE '2025-06-02' + 7 * n::INT AS monday, date_trunc('month', monday) AS first_day FROM range(25) weeks(n)
), lines AS MATERIALIZED (
    SELECT {normalize_key("distributor_name")} AS dk, {normalize_key("product_id")} AS sk, calendar_date AS sold_on, quantity
    FROM sell_through
), sold AS (
    SELECT dk, sk, n, {pieces("quantity", "sold_on < first_day")} AS q, {pieces("quantity", "sold_on >= monday")} AS net
    FROM lines JOIN calendar ON sold_on BETWEEN first_day - INTERVAL 3 MONTH AND monday + 6 GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT distributor_code, sku, n, l, p, greatest(net, 0) AS wanted,
        greatest(ceil(q / 3 / 30 * 7 * (w + l)), 0)::BIGINT AS aim
    FROM (FROM tested, calendar) LEFT JOIN sold USING (dk, sk, n)
), replay(distributor_code, sku, n, placed, wanted, balance) AS (
    SELECT distributor_code, sku, n, []::BIGINT[], 0::BIGINT, aim FROM steps WHERE n = 0
    UNION ALL
    SELECT distributor_code, sku, n + 1, placed, wanted, stock + if(n >= ceil(l), placed[due], 0) - wanted
    FROM (
        SELECT distributor_code, sku, n, l, steps.wanted, greatest(balance, 0) AS stock,
            greatest(n + 1 - ceil(l), 1)::BIGINT AS due, list_append(
                replay.placed,
                (ceil(greatest(aim - stock - coalesce(list_sum(replay.placed[due:]), 0), 0) / p) * p)::BIGINT
            ) AS placed
        FROM replay JOIN steps USING (distributor_code, sku, n)
    )
)
SELECT distributor_code, sku, {pieces("wanted")} AS demand_qty, {pieces("placed[-1]")} AS ordered_qty,
    {pieces("-balance", "balance < 0")} AS lost_qty, (count(*) FILTER (balance < 0))::INT AS short_weeks,
    avg(greatest(balance, 0)) AS avg_stock_qty
FROM replay WHERE n > 0 GROUP BY ALL
"""
