"""DuckDB SQL implementations of the demand reports."""

from stockwright.sql_fragments import (
    AUGUST_TO_OCTOBER,
    IS_TIERED_BRAND,
    JUNE_TO_AUGUST,
    PAIRS_CTE,
    SALES_MONTH,
    floor_zero,
    normalize_key,
    pieces,
    sales,
    resolve_successor,
)

ELIGIBLE_ASSORTMENT_SQL = f"""
WITH {PAIRS_CTE}
SELECT region, distributor_company, distributor_code, distributor, distributor_brand, lead_time_week, brand, sku,
    product_name, price_for_distri, price_for_store, category, assortment, moq, inner_pcs
FROM pairs
"""

MONTHLY_SELL_THROUGH_SQL = f"""
SELECT {resolve_successor("upper(distributor_name)")} AS distributor_name, upper(product_id) AS item_id, brand,
    {SALES_MONTH} AS sales_month, sum(quantity)::BIGINT AS monthly_qty
FROM sell_through WHERE {AUGUST_TO_OCTOBER} GROUP BY 1, 2, 3, 4
"""

L3M_AVERAGES_SQL = f"""
SELECT *, coalesce(total_qty / nullif(active_months, 0), 0) AS avg_active_month_qty,
    total_qty / 3 AS avg_calendar_month_qty
FROM (
    SELECT distributor_name, item_id, brand, {pieces("monthly_qty")} AS total_qty,
        (count(*) FILTER (monthly_qty <> 0))::INT AS active_months
    FROM ({MONTHLY_SELL_THROUGH_SQL}) GROUP BY ALL
)
"""

PEAK_MONTH_FALLBACK_SQL = f"""
WITH months AS (
    SELECT *, true AS recent FROM ({MONTHLY_SELL_THROUGH_SQL})
    UNION ALL
    SELECT upper(distributor_name), upper(product_id), brand, {SALES_MONTH}, sum(quantity)::BIGINT, false
    FROM sell_through WHERE calendar_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-31' GROUP BY 1, 2, 3, 4
), peaks AS (
    SELECT distributor_name, item_id, brand, max(monthly_qty) FILTER (recent) AS recent_peak_qty,
        max(monthly_qty) FILTER (NOT recent) AS prior_peak_qty
    FROM months GROUP BY 1, 2, 3, CASE WHEN distributor_name || item_id || brand IS NULL THEN recent END
)
SELECT *, coalesce(nullif(recent_peak_qty, 0), prior_peak_qty) AS peak_qty, {floor_zero("peak_qty")} AS floored_peak_qty
FROM peaks
"""

WEEKLY_RATES_SQL = f"""
WITH {PAIRS_CTE}, {sales(AUGUST_TO_OCTOBER, resolve_successor(normalize_key("distributor_name")))}
SELECT distributor_code, sku, coalesce(q, 0) AS total_qty, coalesce(m, 0) AS active_months,
    coalesce(q / nullif(m, 0), 0) / 30 * 7 AS weekly_am_qty, total_qty / 3 / 30 * 7 AS weekly_lm_qty,
    weekly_am_qty * price_for_store AS weekly_am_value, weekly_lm_qty * price_for_store AS weekly_lm_value
FROM pairs LEFT JOIN sales USING (dk, sk)
"""

ASSORTMENT_TIERS_SQL = f"""
WITH {PAIRS_CTE}, {sales(JUNE_TO_AUGUST)}, averaged AS (
    SELECT *, coalesce(q / nullif(m, 0), 0) AS average FROM pairs LEFT JOIN sales USING (dk, sk) WHERE {IS_TIERED_BRAND}
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY upper(distributor) ORDER BY average DESC, sku, distributor_code) AS place
    FROM averaged
)
SELECT distributor_code, sku, average AS avg_active_month_qty, place::INT AS sales_rank, tier,
    tier_weeks + lead_time_week AS woi_standard
FROM ranked ASOF JOIN (
    VALUES (1, 'Must Have SKU', 8), (17, 'Best Selling SKU', 6), (47, 'Popular SKU', 4), (113, 'Others SKU', 4)
) tiers(first_place, tier, tier_weeks) ON place >= first_place
"""

DEMAND_RULE_BACKTEST_SQL = f"""
WITH months AS (
    SELECT {normalize_key("distributor_name")} AS distributor_key, {normalize_key("product_id")} AS sk, {SALES_MONTH} AS sales_month,
        sum(quantity)::BIGINT AS net
    FROM sell_through WHERE distributor_name || product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
), aged AS (
    SELECT *, date_diff('month', sales_month, target_month) AS age
    FROM (SELECT *, unnest([DATE '2025-09-01', DATE '2025-10-01']) AS target_month FROM months)
), trials AS (
    SELECT distributor_key, sk, target_month, {pieces("net", "age = 0")} AS actual,
        {pieces("net", "age BETWEEN 1 AND 3")} / 3 AS calendar_average,
        coalesce(avg(net) FILTER (age BETWEEN 1 AND 3 AND net <> 0), 0) AS active_average,
        coalesce(nullif(max(net) FILTER (age BETWEEN 1 AND 3), 0), max(net) FILTER (age BETWEEN 4 AND 6), 0)::DOUBLE
            AS peak_month
    FROM aged GROUP BY ALL HAVING bool_or(age BETWEEN 1 AND 6)
)
SELECT distributor_key, target_month, demand_rule, count(*) AS pair_count, sum(actual)::BIGINT AS actual_qty,
    sum(predicted) AS predicted_qty, sum(abs(predicted - actual)) AS abs_error
FROM trials UNPIVOT (predicted FOR demand_rule IN (calendar_average, active_average, peak_month))
GROUP BY ALL
"""
