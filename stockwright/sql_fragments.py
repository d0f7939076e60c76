"""DuckDB SQL shared by the `sql` modules, which hold reference queries for the jobs under the default settings.

The queries read views named after the source tables. They favour readability over speed and share
no code with the Spark jobs, so the tests can cross-check the two implementations.
"""

AUGUST_TO_OCTOBER = "calendar_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'"
JUNE_TO_AUGUST = "calendar_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'"
MARCH_TO_AUGUST = "calendar_date BETWEEN DATE '2025-03-01' AND DATE '2025-08-31'"
SALES_MONTH = "date_trunc('month', calendar_date)::DATE"
IS_PURCHASE = "upper(sales_order_type) = 'GT DIRECT PURCHASE'"
LINE_QTY = "coalesce(nullif(outbound_qty, 0), nullif(prepare_qty, 0), nullif(delivery_notice_qty, 0), order_qty)"
PO_ROOT = "regexp_replace(customer_order_no, '_RES[0-9]?$', '')"
USES_QUOTA = "(sku NOT IN ('QRL-117', 'QRL-118', 'QRL-119', 'QRL-120') OR order_date >= DATE '2025-11-20')"
IS_TOP_ASSORTMENT = "assortment IN ('Must Have SKU', 'Best Selling SKU')"
IS_TIERED_BRAND = "upper(brand) IN ('QUORELLE', 'MIVANTO', 'TUZELIA')"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalize_key(expr: str) -> str:
    """Return SQL that upper-cases and trims `expr`."""
    return strip(f"upper({expr})")


def as_date(expr: str) -> str:
    """Return SQL that casts `expr` to a date, or null if it is not a valid year-month-day."""
    has_valid_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND {expr} >= '0001'"
    return f"(CASE WHEN {has_valid_format} THEN try_cast({expr} AS DATE) END)"


def as_number(expr: str) -> str:
    """Return SQL that casts `expr` to a double, or null if it is not a finite decimal number."""
    has_valid_format = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {has_valid_format} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts `timestamp` to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def pieces(quantity: str, condition: str = "true") -> str:
    """Return SQL that sums `quantity` over the rows matching `condition`, as a BIGINT that defaults to 0."""
    return f"coalesce(sum({quantity}) FILTER ({condition}), 0)::BIGINT"


def floor_zero(value: str) -> str:
    """Return SQL for max(value, 0) that preserves nulls."""
    return f"(CASE WHEN ({value}) <= 0 THEN 0 ELSE {value} END)"


def resolve_successor(name: str) -> str:
    """Return SQL that maps a retired distributor's name to its successor's and leaves other names unchanged."""
    when_clauses = "WHEN 'BRAMVIK DEPOT' THEN 'KELDORVA DEPOT' WHEN 'SOLTHREN DEPOT' THEN 'NUVRESK DEPOT'"
    return f"(CASE {name} {when_clauses} ELSE {name} END)"


def sales(period: str, name: str = normalize_key("distributor_name")) -> str:
    """Return the `sales` CTE: quantity `q` and active month count `m` per distributor key `dk` and SKU key `sk`."""
    return f"""sales AS (
    SELECT dk, sk, {pieces("net")} AS q, (count(*) FILTER (net <> 0))::INT AS m
    FROM (
        SELECT {name} AS dk, {normalize_key("product_id")} AS sk, {SALES_MONTH}, sum(quantity) AS net
        FROM sell_through WHERE {period} GROUP BY ALL
    ) GROUP BY ALL
)"""


IS_BLOCKING_STATUS = (
    f"{normalize_key('supply_control_status_gt')} IN ('DISCONTINUED', 'STOP PO', 'OOS')"
)

PAIRS_CTE = f"""accounts AS (
    SELECT DISTINCT region, distributor_company, distributor_code, distributor, brand AS distributor_brand,
        coalesce({as_number("lead_time_week")}, 0) AS lead_time_week, {normalize_key("distributor")} AS dk
    FROM distributors WHERE status = 'Active'
), catalogue AS (
    SELECT DISTINCT *, {normalize_key("sku")} AS sk FROM products
), pairs AS (
    SELECT * FROM accounts JOIN catalogue ON contains(upper(distributor_brand), CASE upper(brand)
        WHEN 'QUORELLE' THEN 'QRL' WHEN 'MIVANTO' THEN 'MVT' WHEN 'TUZELIA' THEN 'TZL'
        WHEN 'DREVOSSA' THEN 'DV' WHEN 'HOXMIRA' THEN 'HX' END)
)"""

STOCK_COUNTS_CTE = f"""counts AS (
    SELECT {normalize_key("distributor")} AS dk, max({as_date("count_date")}) AS stock_date
    FROM stock_counts WHERE upper(tagging) = 'CURRENT STOCK' GROUP BY ALL
), held AS (
    SELECT {normalize_key("distributor")} AS dk, {normalize_key("prod_id")} AS sk, {pieces("stock")} AS all_tags,
        {pieces("stock", "tagging = 'CURRENT STOCK'")} AS counted, bool_or(tagging = 'CURRENT STOCK') AS has_count
    FROM stock_counts GROUP BY ALL
)"""

USED_STOCK_DATE = "coalesce(stock_date, (SELECT max(stock_date) FROM counts))"

IN_TRANSIT_CTE = f"""{STOCK_COUNTS_CTE}, transit AS (
    SELECT {normalize_key("distributor_name")} AS dk, sku, {LINE_QTY} AS qty
    FROM po_in_transit LEFT JOIN counts ON counts.dk = {normalize_key("distributor_name")}
    WHERE sign_off_time IS NULL OR {to_utc("sign_off_time")}::DATE >= stock_date
)"""

# The `planned` CTE has each distributor-SKU pair with its total stock `t`, weekly sales rates `r` (calendar months)
# and `r_am` (active months), and weeks-of-inventory standard plus lead time `s`.
PLANNING_PAIRS_CTE = f"""{PAIRS_CTE}, {STOCK_COUNTS_CTE}, {sales(AUGUST_TO_OCTOBER)}, planned AS (
    SELECT pairs.*, coalesce(q, 0) AS q, coalesce(m, 0) AS m, coalesce(all_tags, 0) AS t,
        coalesce(q, 0) / 3 / 30 * 7 AS r, coalesce(q / nullif(m, 0), 0) / 30 * 7 AS r_am,
        (SELECT max(woi_standard) FROM product_woi w WHERE {normalize_key("w.sku")} = pairs.sk) + lead_time_week AS s,
        pairs.sk IN (SELECT {normalize_key("sku")} FROM supply_status WHERE {IS_BLOCKING_STATUS}) AS blocked,
        {floor_zero(f"DATE '2025-11-30' - {USED_STOCK_DATE}")}::INT AS days_left
    FROM pairs LEFT JOIN sales USING (dk, sk) LEFT JOIN held USING (dk, sk) LEFT JOIN counts USING (dk)
)"""

NO_REORDER = "blocked OR coalesce(s, 0) = 0 OR q = 0"

FEEDS_CTE = f"""feeds AS (
    SELECT *, {PO_ROOT} AS po_root, {LINE_QTY} AS qty FROM (
        SELECT *, 1 AS priority FROM po_in_transit
        UNION ALL BY NAME SELECT *, 2 AS priority FROM po_tracking_mtd
        UNION ALL BY NAME SELECT *, 3 AS priority FROM po_shipments WHERE feed = 'mtd'
        UNION ALL BY NAME SELECT *, 4 AS priority FROM po_shipments WHERE feed = 'all'
        UNION ALL BY NAME SELECT *, 5 AS priority FROM po_tracking_all
    ) WHERE {IS_PURCHASE}
)"""

OPEN_LINES_CTE = f"""{STOCK_COUNTS_CTE}, {FEEDS_CTE}, open_lines AS (
    SELECT DISTINCT ON (order_no, po_root, sku) *
    FROM feeds LEFT JOIN counts ON priority > 1 AND dk = {normalize_key("distributor_name")}
    WHERE (priority = 1 OR {to_utc("sign_off_time")}::DATE >= stock_date OR priority = 5 AND sign_off_time IS NULL)
        AND (priority < 3 OR strftime(order_date, '%Y-%m') = '2025-10')
    ORDER BY priority, qty DESC, customer_order_no DESC, distributor_name DESC, region DESC, brand DESC,
        sales_order_type DESC, remark DESC, order_date DESC, sign_off_time DESC, order_qty DESC,
        delivery_notice_qty DESC, prepare_qty DESC, outbound_qty DESC
)"""
