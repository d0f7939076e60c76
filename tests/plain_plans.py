"""Row-by-row Python reference implementations of the replenishment plan and the order suggestion.

Both use the default settings. They share no logic with the Spark jobs and are not optimized: every
combination of lookup matches is expanded into its own row up front, and totals are exact fractions.
"""

import calendar
import math
import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import product
from types import SimpleNamespace as Row

from stockwright.settings import DEFAULTS


def upper(text):
    return text and text.upper()


def normalize_key(text):
    return text and text.upper().strip()


def multiply_nullable(qty, price):
    return None if qty is None or price is None else qty * price


def compute_stock_cover(stock, rate):
    return stock / rate if rate and stock is not None else 0.0


def round_half_up(value):
    return int(math.copysign(math.floor(abs(Fraction(value)) + Fraction(1, 2)), value))


def parse_date(text):
    try:
        return date(*map(int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text).groups()))
    except (AttributeError, TypeError, ValueError):
        return None


def parse_weeks(text):
    try:
        return float(text) if math.isfinite(float(text)) else 0.0
    except (TypeError, ValueError):
        return 0.0


def is_blocked_status(status):
    return normalize_key(status) in DEFAULTS.blocked_statuses


def get_line_qty(line):
    return (
        line.outbound_qty
        or line.prepare_qty
        or line.delivery_notice_qty
        or line.order_qty
    )


def drop_nulls(values):
    return [value for value in values if value is not None]


def sum_non_null(values):
    non_null = drop_nulls(values)
    return sum(non_null) if non_null else None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def build_lookup(rows, key):
    """Return a function that looks up rows by join key. As in SQL, a key containing a null matches nothing."""
    groups = group_by(rows, key)
    return lambda *parts: [] if None in parts else groups.get(parts, [])


class SourceTables:
    """The source tables and the lookups shared by both plans."""

    def __init__(self, tables):
        vars(self).update(
            {name: [Row(**row) for row in rows] for name, rows in tables.items()}
        )
        self.statuses = build_lookup(
            self.supply_status, lambda entry: (normalize_key(entry.sku),)
        )
        self.exact_statuses = build_lookup(
            self.supply_status, lambda entry: (entry.sku,)
        )
        self.standards = build_lookup(
            self.product_woi, lambda entry: (upper(entry.sku),)
        )
        counts = [
            c
            for c in self.stock_counts
            if upper(c.tagging) == "CURRENT STOCK" and parse_date(c.count_date)
        ]
        by_name = group_by(counts, lambda count: normalize_key(count.distributor))
        self.counted_on = {
            name: max(parse_date(c.count_date) for c in group)
            for name, group in by_name.items()
        }
        self.latest_count = max(self.counted_on.values(), default=None)
        self.counted_on.pop(None, None)

    def pairs(self, brand_codes):
        distributors = {
            d.distributor_code: d for d in self.distributors if d.status == "Active"
        }
        items = {p.sku: p for p in self.products}
        for distributor, item in product(distributors.values(), items.values()):
            if any(
                code in (upper(distributor.brand) or "") and upper(item.brand) == b
                for code, b in brand_codes.items()
            ):
                yield distributor, item

    def status_entries(self, item, exact=False):
        entries = (
            self.exact_statuses(item.sku)
            if exact
            else self.statuses(normalize_key(item.sku))
        )
        return [entry.supply_control_status_gt for entry in entries] or [None]

    def standard_entries(self, item):
        return self.standards(upper(item.sku)) or [
            Row(sku_rank=None, woi_standard=None)
        ]

    def sales_groups(self, first_month, successors):
        """Return a lookup from normalized (distributor, SKU) to groups of monthly sales for the recent and prior quarters."""
        groups = {}
        for sale in self.sell_through:
            month_offset = (
                sale.calendar_date
                and (sale.calendar_date.year - 2025) * 12
                + sale.calendar_date.month
                - first_month
            )
            if month_offset is None or not -3 <= month_offset < 3:
                continue
            name = upper(sale.distributor_name)
            name = successors.get(name, name) if month_offset >= 0 else name
            key = (
                name,
                upper(sale.product_id),
                sale.brand,
                sale.brand is None and month_offset >= 0,
            )
            group = groups.setdefault(
                key,
                Row(
                    pair=(normalize_key(name), normalize_key(sale.product_id)),
                    recent={},
                    prior={},
                ),
            )
            monthly_totals = group.recent if month_offset >= 0 else group.prior
            monthly_totals[month_offset] = sum_non_null(
                [monthly_totals.get(month_offset), sale.quantity]
            )
        for group in groups.values():
            active = [qty for qty in group.recent.values() if qty]
            group.am, group.lm = Fraction(sum(active), len(active) or 1), Fraction(
                sum(active), 3
            )
            group.peak = max(drop_nulls(group.recent.values()), default=0) or max(
                drop_nulls(group.prior.values()), default=0
            )
        return build_lookup(groups.values(), lambda group: group.pair)

    def quotas(self, rows, month, weight_fn):
        """Split each allocation for `month` among its region's lead-brand distributors, weighted by `weight_fn`."""
        weights = defaultdict(Counter)
        for row in rows:
            if "QUORELLE" in upper(row.item.brand) and row.seller.region is not None:
                weights[row.seller.region][row.seller.distributor] += weight_fn(row)
        for entry in self.npd_allocation:
            if entry.calendar_date and (
                entry.calendar_date.year,
                entry.calendar_date.month,
            ) == (2025, month):
                total = sum(weights[entry.region].values())
                can_allocate = total and entry.allocation is not None
                for name, weight in weights[entry.region].items():
                    base = (
                        round_half_up(entry.allocation * float(weight / total))
                        if can_allocate
                        else None
                    )
                    yield Row(
                        region=entry.region,
                        sku=entry.sku,
                        name=name,
                        allocation=entry.allocation,
                        base=base,
                    )

    def ordered(self, lines, key, group_column):
        """Return a function that looks up order quantity totals by key, one per distinct value of `group_column`."""
        find_lines = build_lookup(lines, key)

        def get_totals(*parts):
            groups = group_by(
                find_lines(*parts), lambda line: getattr(line, group_column)
            )
            return [
                sum(line.order_qty or 0 for line in group) for group in groups.values()
            ] or [0]

        return get_totals


NO_SALES = Row(am=Fraction(0), lm=Fraction(0), peak=0)
NO_STOCK = Row(here=0, coming=0, total=0)


def build_stock_lookups(positions):
    by_upper_key = build_lookup(
        positions, lambda stock: (upper(stock.name), upper(stock.sku))
    )
    by_normalized_key = build_lookup(
        positions, lambda stock: (normalize_key(stock.name), normalize_key(stock.sku))
    )
    return (
        lambda distributor, item: by_upper_key(
            upper(distributor.distributor), upper(item.sku)
        )
        or [NO_STOCK],
        lambda distributor, item: by_normalized_key(
            normalize_key(distributor.distributor), normalize_key(item.sku)
        )
        or [NO_STOCK],
    )


def get_master_data_values(row, assortment, status):
    distributor, item = row.seller, row.item
    return (
        *(
            distributor.region,
            distributor.distributor_company,
            distributor.distributor_code,
            distributor.distributor,
            distributor.brand,
        ),
        *(
            item.brand,
            item.sku,
            item.product_name,
            item.category,
            assortment,
            row.weeks,
            item.moq,
        ),
        *(row.standard.sku_rank, status, item.price_for_distri, item.price_for_store),
    )


def interleave_qty_and_value(price, *quantities):
    return [
        value for qty in quantities for value in (qty, multiply_nullable(qty, price))
    ]


def compute_month_end_need(row, monthly_demand, opening_stock, days):
    """Return the projected consumption and the unrounded quantity needed to restore standard cover afterwards."""
    consumption = None if days is None else math.ceil(float(monthly_demand) / 30 * days)
    if is_blocked_status(row.status) or not row.weeks or not monthly_demand:
        return consumption, 0.0
    return consumption, (
        None
        if consumption is None
        else max(
            float(monthly_demand) / 30 * 7 * row.weeks
            - ((opening_stock or 0) - consumption),
            0.0,
        )
    )


def replenishment_plan(tables, in_transit=None):
    """Return the plan rows. `in_transit` overrides the in-transit feed with (distributor name, SKU, quantity) tuples."""
    sources = SourceTables(tables)
    rows = list(_build_plan_positions(sources, in_transit))
    for brand_rows in group_by(
        rows, lambda row: (row.seller.distributor, row.item.brand)
    ).values():
        for rule in ("am", "lm"):
            _spread_target(brand_rows, rule)
    quotas = build_lookup(
        _compute_net_quotas(sources, rows),
        lambda quota: (quota.region, quota.name, quota.sku),
    )
    return [
        _build_plan_row(row, quota, status)
        for row in rows
        for quota in quotas(row.seller.region, row.seller.distributor, row.item.sku)
        or [None]
        for status in sources.status_entries(row.item, exact=True)
    ]


def _aggregate_plan_stock(sources, in_transit):
    if in_transit is None:
        in_transit = [
            (line.distributor_name, line.sku, get_line_qty(line))
            for line in sources.po_in_transit
            if not line.sign_off_time
            or line.sign_off_time.date()
            >= sources.counted_on.get(normalize_key(line.distributor_name), date.max)
        ]
    entries = [
        (c.distributor, c.prod_id, c.stock, 0)
        for c in sources.stock_counts
        if c.tagging == "CURRENT STOCK"
    ]
    entries += [(normalize_key(name), sku, 0, qty) for name, sku, qty in in_transit]
    for (name, sku), group in group_by(entries, lambda entry: entry[:2]).items():
        on_hand = sum_non_null(entry[2] for entry in group)
        inbound = sum_non_null(entry[3] for entry in group)
        yield Row(
            name=name,
            sku=sku,
            here=on_hand,
            coming=inbound,
            total=None if None in (on_hand, inbound) else on_hand + inbound,
        )


def _build_plan_positions(sources, in_transit):
    groups = sources.sales_groups(8, DEFAULTS.successors)
    stock_by_upper_key, stock_by_normalized_key = build_stock_lookups(
        list(_aggregate_plan_stock(sources, in_transit))
    )
    sales = build_lookup(
        sources.sell_through,
        lambda sale: (
            normalize_key(sale.distributor_name),
            normalize_key(sale.product_id),
            sale.brand,
        ),
    )
    mtd_orders = build_lookup(
        sources.po_tracking_mtd, lambda line: (line.distributor_name, line.brand)
    )
    prices = build_lookup(sources.products, lambda item: (item.sku,))
    october_targets = [
        t
        for t in sources.targets
        if f"{parse_date(t.calendar_date)}".startswith("2025-10")
    ]
    targets = build_lookup(
        october_targets,
        lambda target_row: (
            normalize_key(target_row.distributor),
            upper(target_row.type_subject),
        ),
    )

    for distributor, item in sources.pairs(DEFAULTS.brand_codes):
        if distributor.distributor is None:
            continue
        join_key = normalize_key(distributor.distributor), normalize_key(item.sku)
        distributor_count_date = sources.counted_on.get(join_key[0])
        count_date = distributor_count_date or sources.latest_count
        dated_sales = [
            sale
            for sale in sales(*join_key, "QUORELLE")
            if distributor_count_date and sale.calendar_date
        ]
        sold_qty = sum(
            sale.quantity or 0
            for sale in dated_sales
            if distributor_count_date < sale.calendar_date <= DEFAULTS.run_date
        )
        lines = mtd_orders(distributor.distributor, item.brand)
        ordered_value = math.fsum(
            multiply_nullable(line.order_qty, p.price_for_distri) or 0
            for line in lines
            for p in prices(line.sku)
        )
        for status, standard, group, _, stock, opening_stock, target_row in product(
            sources.status_entries(item),
            sources.standard_entries(item),
            [group for group in groups(*join_key) if group.recent] or [NO_SALES],
            groups(*join_key) or [NO_SALES],
            stock_by_upper_key(distributor, item),
            stock_by_normalized_key(distributor, item),
            targets(join_key[0], "SELL IN") or [None],
        ):
            row = Row(
                seller=distributor,
                item=item,
                status=status,
                standard=standard,
                sold=sold_qty,
                counted_on=count_date,
            )
            target = getattr(target_row, f"{item.brand.lower()}_target", None)
            row.target_left = None if target is None else max(target - ordered_value, 0)
            lead_time = parse_weeks(distributor.lead_time_week)
            row.weeks = (
                None
                if standard.woi_standard is None
                else standard.woi_standard + lead_time
            )
            row.counted, row.coming = stock.here or 0, stock.coming or 0
            row.stock = row.counted - sold_qty + row.coming
            row.monthly = {"am": group.am, "lm": group.lm}
            _add_replenishment_needs(row, opening_stock.total)
            yield row


def _add_replenishment_needs(row, opening_stock):
    price = row.item.price_for_distri
    row.rate = {
        rule: float(monthly_demand) / 30 * 7
        for rule, monthly_demand in row.monthly.items()
    }
    days = row.counted_on and max((date(2025, 11, 30) - row.counted_on).days, 0)
    row.use, month_end_need = compute_month_end_need(
        row, row.monthly["lm"], opening_stock, days
    )
    is_understocked = (
        row.weeks
        and row.rate["am"]
        and not is_blocked_status(row.status)
        and row.stock / row.rate["am"] < row.weeks
    )
    current_need = (
        max(math.ceil(row.rate["am"] * row.weeks - max(row.stock, 0)), 0)
        if is_understocked
        else 0
    )
    row.buffer = {
        "am": multiply_nullable(current_need, price),
        "lm": multiply_nullable(month_end_need, price),
    }
    row.headroom, row.order = {}, {}
    for rule, rate in row.rate.items():
        if row.item.assortment not in DEFAULTS.headroom_assortments:
            row.headroom[rule] = 0.0
        elif row.weeks is None or price is None:
            row.headroom[rule] = None
        else:
            max_order_value = (
                (row.weeks + 2 - compute_stock_cover(row.stock, row.rate["lm"]))
                * rate
                * price
            )
            row.headroom[rule] = max(max_order_value - (row.buffer[rule] or 0), 0.0)


def _spread_target(rows, rule):
    brand_rate = float(sum(row.monthly[rule] for row in rows)) / 30 * 7
    eligible_rate = (
        float(sum(row.monthly[rule] for row in rows if row.headroom[rule])) / 30 * 7
    )
    is_overstocked = (
        compute_stock_cover(sum(row.stock for row in rows), brand_rate) >= 24
    )
    targets = drop_nulls(row.target_left for row in rows)
    target_gap = (
        max(targets) - math.fsum(row.buffer[rule] or 0 for row in rows)
        if targets
        else 0.0
    )
    use_all_headroom = math.fsum(row.headroom[rule] or 0 for row in rows) < target_gap
    for row in rows:
        buffer = row.buffer[rule]
        headroom = row.headroom[rule]
        price = row.item.price_for_distri
        if is_overstocked or not price or None in (buffer, headroom):
            row.order[rule] = 0
            continue
        extra_value = (
            headroom
            if use_all_headroom
            else min(
                headroom,
                compute_stock_cover(max(row.rate[rule] * target_gap, 0), eligible_rate),
            )
        )
        pack_size = (
            row.item.inner_pcs if row.item.inner_pcs and row.item.inner_pcs <= 50 else 1
        )
        row.order[rule] = math.ceil((buffer + extra_value) / price / pack_size) * max(
            pack_size, 1
        )


def _compute_net_quotas(sources, rows):
    lines = [
        line
        for line in sources.po_tracking_mtd
        if line.sku not in DEFAULTS.launch_skus
        or (line.order_date or date.min) >= DEFAULTS.launch_date
    ]
    order_totals = sources.ordered(
        lines, lambda line: (line.distributor_name, line.sku), "region"
    )
    quotas = [
        Row(**vars(quota), balance=None if quota.base is None else quota.base - qty)
        for quota in sources.quotas(rows, 11, lambda row: row.monthly["lm"])
        for qty in order_totals(quota.name, quota.sku)
    ]
    for region_quotas in group_by(
        quotas, lambda quota: (quota.region, quota.sku)
    ).values():
        balances = drop_nulls(quota.balance for quota in region_quotas)
        unused_qty = sum(b for b in balances if b > 0)
        overage_qty = -sum(b for b in balances if b < 0)
        for quota in region_quotas:
            quota.region_left = max(unused_qty - overage_qty, 0) if balances else None
            quota.left = (
                quota.balance * (quota.region_left / unused_qty)
                if (quota.balance or 0) > 0
                else 0.0
            )
    return quotas


def _build_plan_row(row, quota, exact_status):
    distributor_price = row.item.price_for_distri
    store_price = row.item.price_for_store
    rates = list(row.rate.values())
    orders = [
        row.order["am"],
        (
            0.0
            if is_blocked_status(exact_status)
            else float(quota.left if quota else row.order["lm"])
        ),
    ]
    post_order_cover = [
        compute_stock_cover(row.stock + order, rate)
        for order, rate in zip(orders, rates)
    ]
    surplus = [
        (
            round_half_up((weeks - row.weeks) * rate)
            if rate and row.weeks is not None and weeks > row.weeks
            else 0
        )
        for weeks, rate in zip(post_order_cover, rates)
    ]
    return (
        *get_master_data_values(
            row,
            row.item.assortment,
            "UNAVAILABLE" if row.status is None else row.status,
        ),
        *interleave_qty_and_value(
            store_price, *map(float, row.monthly.values()), *rates
        ),
        *interleave_qty_and_value(distributor_price, row.counted),
        row.sold,
        row.counted_on,
        *interleave_qty_and_value(
            distributor_price, row.counted - row.sold, row.coming, row.stock
        ),
        *(compute_stock_cover(row.stock, rate) for rate in rates),
        *interleave_qty_and_value(distributor_price, *orders),
        *post_order_cover,
        row.use,
        (
            0.0
            if row.use is None
            else compute_stock_cover(max(row.stock + orders[1] - row.use, 0), rates[1])
        ),
        quota and quota.region_left,
        *interleave_qty_and_value(store_price, *surplus),
    )


def order_suggestion(tables):
    """Return the order suggestion rows."""
    sources = SourceTables(tables)
    stock_by_upper_key, stock_by_normalized_key = build_stock_lookups(
        list(_aggregate_suggestion_stock(sources))
    )
    groups = sources.sales_groups(6, {})
    rows = [
        Row(
            seller=distributor,
            item=item,
            status=status,
            standard=standard,
            average=group.am,
            peak=peak_group.peak,
            held=stock,
        )
        for distributor, item in sources.pairs(DEFAULTS.tiered_brand_codes)
        for matched_groups in [
            groups(normalize_key(distributor.distributor), normalize_key(item.sku))
        ]
        for status, standard, group, peak_group, stock in product(
            sources.status_entries(item),
            sources.standard_entries(item),
            [group for group in matched_groups if group.recent] or [NO_SALES],
            matched_groups or [NO_SALES],
            stock_by_upper_key(distributor, item),
        )
    ]
    for distributor_rows in group_by(
        rows, lambda row: upper(row.seller.distributor)
    ).values():
        for rank, row in enumerate(sorted(distributor_rows, key=_ranking_key), start=1):
            tier = next(
                tier for tier in DEFAULTS.tiers if rank <= (tier.last_rank or rank)
            )
            row.tier, row.weeks = tier.name, tier.weeks + parse_weeks(
                row.seller.lead_time_week
            )
    rows = [
        Row(**vars(row), opening=stock.total)
        for row in rows
        for stock in stock_by_normalized_key(row.seller, row.item)
    ]

    distributor_totals = sources.ordered(
        sources.po_tracking_mtd, lambda line: (line.distributor_name, line.sku), "brand"
    )
    region_totals = sources.ordered(
        sources.po_tracking_mtd, lambda line: (line.region, line.sku), "brand"
    )
    remaining_quotas = [
        Row(
            **vars(quota),
            left=_remaining_quota(quota.base, distributor_qty),
            region_left=_remaining_quota(quota.allocation, region_qty),
        )
        for quota in sources.quotas(rows, 9, lambda row: Fraction(row.peak))
        for distributor_qty, region_qty in product(
            distributor_totals(quota.name, quota.sku),
            region_totals(quota.region, quota.sku),
        )
    ]
    quotas = build_lookup(
        remaining_quotas, lambda quota: (quota.region, quota.name, quota.sku)
    )
    return [
        _build_suggestion_row(row, sources, quota, status)
        for row in rows
        if upper(row.item.brand) == "QUORELLE"
        and re.search("WEST COAST|METRO", upper(row.seller.region) or "")
        for quota in quotas(row.seller.region, row.seller.distributor, row.item.sku)
        or [None]
        for status in sources.status_entries(row.item, exact=True)
    ]


def _remaining_quota(allocated_qty, ordered_qty):
    return None if allocated_qty is None else max(allocated_qty - ordered_qty, 0)


def _aggregate_suggestion_stock(sources):
    for (name, sku), entries in group_by(
        sources.stock_counts, lambda count: (count.distributor, count.prod_id)
    ).items():
        by_tag = Counter()
        for entry in entries:
            by_tag[entry.tagging] += entry.stock or 0
        yield Row(
            name=name,
            sku=sku,
            here=by_tag["CURRENT STOCK"],
            coming=by_tag["IN TRANSIT"],
            total=by_tag.total(),
        )


def _ranking_key(row):
    tiebreakers = (
        row.status,
        row.standard.sku_rank,
        row.held.total,
        row.held.here,
        row.held.coming,
        row.peak,
    )
    return (
        -row.average,
        row.item.sku,
        row.seller.distributor_code,
        [(value is not None, value) for value in tiebreakers],
    )


def _build_suggestion_row(row, sources, quota, exact_status):
    count_date = sources.counted_on.get(
        normalize_key(row.seller.distributor), sources.latest_count
    )
    days = (
        count_date
        and calendar.monthrange(count_date.year, count_date.month)[1] - count_date.day
    )
    consumption, need = compute_month_end_need(row, row.average, row.opening, days)
    order = None if need is None else math.ceil(need)
    rate = float(row.average) / 30 * 7
    _, peak_need = compute_month_end_need(row, row.peak, row.opening, days)
    quota_or_peak_need = peak_need if not quota or quota.left is None else quota.left
    suppress_month_end_cover = (
        is_blocked_status(exact_status)
        or quota_or_peak_need == 0
        or None in (order, consumption)
    )
    return (
        *get_master_data_values(row, row.tier, row.status),
        *interleave_qty_and_value(row.item.price_for_store, float(row.average), rate),
        *interleave_qty_and_value(
            row.item.price_for_distri, row.held.here, row.held.coming, row.held.total
        ),
        compute_stock_cover(row.held.total, rate),
        *interleave_qty_and_value(row.item.price_for_distri, order),
        0.0 if order is None else compute_stock_cover(row.held.total + order, rate),
        consumption,
        (
            0.0
            if suppress_month_end_cover
            else compute_stock_cover(row.held.total + order - consumption, rate)
        ),
        quota and quota.region_left,
    )
