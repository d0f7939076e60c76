"""DuckDB SQL that traces how join fan-out multiplies the plan rows of each distributor and SKU."""

from stockwright.reports.demand_sql import L3M_AVERAGES_SQL, PEAK_MONTH_FALLBACK_SQL
from stockwright.reports.launches_sql import NPD_ORDERED_QTY_SQL
from stockwright.reports.reconciliation_sql import STOCK_JOIN_FANOUT_SQL
from stockwright.sql_fragments import PAIRS_CTE, as_date, normalize_key

_PAIR_JOIN_CONDITION = f"{normalize_key('o.distributor_name')} = p.dk AND {normalize_key('o.item_id')} = p.sk"
_IS_TARGET = f"upper(type_subject) = 'SELL IN' AND strftime({as_date('calendar_date')}, '%Y-%m') = '2025-10'"
_ALLOCATION_JOIN_CONDITION = "o.region = p.region AND o.sku = p.sku AND strftime(calendar_date, '%Y-%m') = '2025-11'"


def _match_count_subquery(table: str, condition: str) -> str:
    return f"(SELECT greatest(count(*), 1) FROM {table} o WHERE {condition})"


PLAN_ROW_TRACE_SQL = f"""
WITH {PAIRS_CTE}, traced AS (
    SELECT distributor_code, sku,
        {_match_count_subquery("supply_status", normalize_key("o.sku") + " = p.sk")} * {_match_count_subquery("supply_status", "o.sku = p.sku")}
            AS status_copies,
        {_match_count_subquery("product_woi", "upper(o.sku) = upper(p.sku)")} AS standard_copies,
        {_match_count_subquery("targets", normalize_key("o.distributor") + " = p.dk AND " + _IS_TARGET)} AS target_copies,
        {_match_count_subquery(f"({L3M_AVERAGES_SQL})", _PAIR_JOIN_CONDITION)} AS demand_copies,
        {_match_count_subquery(f"({PEAK_MONTH_FALLBACK_SQL})", _PAIR_JOIN_CONDITION)} AS peak_copies,
        coalesce(row_copies, 1) AS stock_copies,
        CASE WHEN EXISTS (FROM npd_allocation o WHERE {_ALLOCATION_JOIN_CONDITION}) AND EXISTS (
            FROM pairs o WHERE o.distributor = p.distributor AND o.region = p.region AND upper(o.brand) = 'QUORELLE'
        ) THEN {_match_count_subquery("npd_allocation", _ALLOCATION_JOIN_CONDITION)}
            * {_match_count_subquery(f"({NPD_ORDERED_QTY_SQL})", "o.distributor_name = p.distributor AND o.sku = p.sku")}
        ELSE 1 END AS quota_copies
    FROM pairs p LEFT JOIN ({STOCK_JOIN_FANOUT_SQL}) USING (distributor_code, sku)
    WHERE distributor IS NOT NULL
)
SELECT *, status_copies * standard_copies * target_copies * demand_copies * peak_copies * stock_copies * quota_copies
    AS plan_rows
FROM traced
"""
