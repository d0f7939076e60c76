"""DuckDB SQL implementations of the new product (NPD) reports."""

from stockwright.sql_fragments import (
    AUGUST_TO_OCTOBER,
    MARCH_TO_AUGUST,
    NO_REORDER,
    PAIRS_CTE,
    PLANNING_PAIRS_CTE,
    SALES_MONTH,
    IS_BLOCKING_STATUS,
    USES_QUOTA,
    floor_zero,
    normalize_key,
    pieces,
    sales,
)

# CTE `members`: lead-brand distributors, weighted by the quantity column `q` of the `sales` CTE.
_MEMBERS_CTE = f"""members AS (
    SELECT *, (sum(weight) OVER (PARTITION BY region))::BIGINT AS region_weight FROM (
        SELECT region, distributor_code, distributor, (
            SELECT {pieces("q")} FROM sales JOIN catalogue USING (sk)
            WHERE sales.dk = accounts.dk AND upper(brand) = 'QUORELLE'
        ) AS weight
        FROM accounts WHERE contains(upper(distributor_brand), 'QRL')
    )
)"""
_NOVEMBER_TOTALS_SUBQUERY = """(
    SELECT region, sku, sum(allocation)::BIGINT AS allocation FROM npd_allocation
    WHERE strftime(calendar_date, '%Y-%m') = '2025-11' GROUP BY ALL
)"""
_BASE_QTY = "round(allocation * (weight / nullif(region_weight, 0)))::BIGINT"


def _quotas_cte(month: str) -> str:
    return f"""{_MEMBERS_CTE}, quotas AS (
    SELECT *, {_BASE_QTY} AS base_qty FROM npd_allocation JOIN members USING (region)
    WHERE strftime(calendar_date, '%Y-%m') = '{month}'
)"""


def _ordered_qty_subquery(condition: str) -> str:
    return f"(SELECT {pieces('order_qty')} FROM po_tracking_mtd line WHERE line.sku = quotas.sku AND {condition})"


REGIONAL_CONTRIBUTION_SQL = f"""
WITH {PAIRS_CTE}, {sales(AUGUST_TO_OCTOBER)}, {_MEMBERS_CTE}
SELECT distributor_code, region, weight / 3 AS contribution_qty, region_weight / 3 AS region_qty,
    weight / nullif(region_weight, 0) AS contribution_share
FROM members
"""

NPD_BASE_ALLOCATION_SQL = f"""
WITH {PAIRS_CTE}, {sales(AUGUST_TO_OCTOBER)}, {_quotas_cte("2025-11")}
SELECT region, sku, distributor_code, allocation, base_qty FROM quotas
"""

NPD_WHOLE_PIECE_ALLOCATION_SQL = f"""
WITH {PAIRS_CTE}, {sales(AUGUST_TO_OCTOBER)}, {_MEMBERS_CTE}, weighted AS (
    SELECT {normalize_key("region")} AS area, distributor_code,
        if(max(weight) OVER (PARTITION BY {normalize_key("region")}) > 0, greatest(weight, 0), 1) AS own
    FROM members
), lined_up AS (
    SELECT *, sum(own) OVER (PARTITION BY area) AS everyone,
        sum(own) OVER (PARTITION BY area ORDER BY md5(distributor_code)) AS so_far
    FROM weighted
), granted(area, item, pieces) AS (
    SELECT {normalize_key("region")}, {normalize_key("sku")}, {pieces("allocation")}
    FROM npd_allocation WHERE strftime(calendar_date, '%Y-%m') = '2025-11' GROUP BY ALL
)
SELECT area AS region, item AS sku, distributor_code, pieces AS allocation,
    pieces * coalesce(own / everyone, 1) AS exact_qty,
    coalesce(round(pieces * (so_far / everyone)) - round(pieces * ((so_far - own) / everyone)), pieces)::BIGINT
        AS quota_qty
FROM granted LEFT JOIN lined_up USING (area)
"""

NPD_ORDERED_QTY_SQL = f"""
SELECT distributor_name, region, sku, sum(order_qty)::BIGINT AS ordered_qty,
    (sum(sum(order_qty)) OVER (PARTITION BY region, sku))::BIGINT AS region_ordered_qty
FROM po_tracking_mtd WHERE {USES_QUOTA} GROUP BY distributor_name, region, sku
"""

NPD_NETTED_ALLOCATION_SQL = f"""
WITH {PAIRS_CTE}, {sales(AUGUST_TO_OCTOBER)}, {_quotas_cte("2025-11")}, used AS (
    SELECT *, {_ordered_qty_subquery(f"distributor_name = distributor AND {USES_QUOTA}")} AS ordered_qty FROM quotas
), netted AS (
    SELECT *, sum({floor_zero("base_qty - ordered_qty")}) OVER pool AS under,
        sum({floor_zero("ordered_qty - base_qty")}) OVER pool AS beyond
    FROM used WINDOW pool AS (PARTITION BY region, sku)
)
SELECT region, sku, distributor_code, base_qty, ordered_qty,
    if(base_qty > ordered_qty, (base_qty - ordered_qty) * (greatest(under - beyond, 0) / under), 0) AS remaining_qty,
    {floor_zero("under - beyond")}::BIGINT AS region_remaining_qty
FROM netted
"""

NPD_SIMPLE_REMAINING_SQL = f"""
WITH {PAIRS_CTE}, sales AS (
    SELECT dk, sk, coalesce(
        nullif(max(net) FILTER (month(sales_month) > 5), 0), max(net) FILTER (month(sales_month) <= 5)
    ) AS q
    FROM (
        SELECT {normalize_key("distributor_name")} AS dk, {normalize_key("product_id")} AS sk, {SALES_MONTH} AS sales_month,
            sum(quantity) AS net
        FROM sell_through WHERE {MARCH_TO_AUGUST} GROUP BY ALL
    ) GROUP BY ALL
), {_quotas_cte("2025-09")}, used AS (
    SELECT *, {_ordered_qty_subquery("distributor_name = distributor")} AS own, {_ordered_qty_subquery("line.region = quotas.region")} AS regional
    FROM quotas
)
SELECT region, sku, distributor_code, base_qty, {floor_zero("base_qty - own")} AS remaining_qty,
    {floor_zero("allocation - regional")} AS region_remaining_qty
FROM used
"""

NPD_PLAN_OVERRIDE_SQL = f"""
WITH {PLANNING_PAIRS_CTE}, {_MEMBERS_CTE}, quotas AS (
    SELECT *, {_BASE_QTY} AS base_qty FROM members JOIN {_NOVEMBER_TOTALS_SUBQUERY} USING (region)
), balances AS (
    SELECT distributor_code, sku, base_qty - {_ordered_qty_subquery("distributor_name = distributor")} AS balance FROM quotas
)
SELECT distributor_code, sku, if({NO_REORDER}, 0, ceil(greatest(r * s - t, 0)))::BIGINT AS regular_qty,
    {floor_zero("balance")} AS quota_qty,
    if(sku IN (SELECT sku FROM supply_status WHERE {IS_BLOCKING_STATUS}), 0, coalesce(quota_qty, regular_qty)) AS final_qty
FROM planned LEFT JOIN balances USING (distributor_code, sku)
"""
