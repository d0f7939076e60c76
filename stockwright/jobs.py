"""Registry of jobs by name. Each job takes a session, the source location and optional settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwright.loading import monthly_sales, order_history, stock_sheets
from stockwright.models import delivery as delivery_model
from stockwright.models import demand as demand_model
from stockwright.plans import (
    consolidated,
    daily_run,
    open_orders,
    publication,
    refresh,
    replenishment,
    suggestion,
)
from stockwright.reports import (
    backtest,
    demand,
    distributions,
    launches,
    orders,
    quality,
    reconciliation,
    reorder,
    stock,
    targets,
    trace,
    valuation,
)
from stockwright.streaming import orders as order_streams
from stockwright.streaming import sales as sales_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        demand.eligible_assortment,
        demand.monthly_sell_through,
        demand.l3m_averages,
        demand.peak_month_fallback,
        demand.weekly_rates,
        demand.assortment_tiers,
        demand.demand_rule_backtest,
        stock.stock_dates,
        stock.in_transit_totals,
        stock.stock_position_with_orders,
        stock.stock_position_by_tag,
        stock.sales_since_stock_date,
        stock.stock_adjusted_since_count,
        stock.weeks_of_inventory,
        stock.distributor_brand_woi,
        valuation.channel_stock_valuation,
        valuation.stock_movement_ledger,
        orders.in_transit_ageing,
        orders.customer_po_fill_rate,
        orders.po_value_mtd,
        reorder.initial_buffer,
        reorder.month_end_projection,
        reorder.gap_adjusted_buffer,
        reorder.inner_pack_rounding,
        reorder.post_plan_cover,
        reorder.sell_through_potential,
        reorder.stockout_risk,
        reorder.blocked_demand,
        reorder.scoped_order_quantity,
        backtest.reorder_policy_backtest,
        targets.target_remaining,
        targets.target_attainment,
        targets.sku_headroom,
        targets.brand_target_gap,
        targets.target_allocation,
        targets.headroom_redistribution,
        launches.regional_contribution,
        launches.npd_base_allocation,
        launches.npd_whole_piece_allocation,
        launches.npd_ordered_qty,
        launches.npd_netted_allocation,
        launches.npd_simple_remaining,
        launches.npd_plan_override,
        quality.source_load_validation,
        quality.duplicate_source_keys,
        quality.distributor_name_audit,
        quality.sell_through_spelling_splits,
        quality.order_source_overlap,
        reconciliation.stock_join_fanout,
        reconciliation.orphan_in_transit,
        reconciliation.in_transit_reconciliation,
        reconciliation.in_transit_source_gap,
        trace.plan_row_trace,
        distributions.woi_quantiles,
        distributions.delivery_time_quantiles,
        distributions.sku_store_reach,
        open_orders.open_order_lines,
        suggestion.planning_base,
        suggestion.regional_po_suggestion,
        replenishment.stock_replenishment_plan,
        replenishment.plan_with_merged_orders,
        consolidated.consolidated_replenishment_plan,
        consolidated.plan_consolidation_impact,
        daily_run.replenishment_daily_run,
        publication.plan_publication,
        refresh.plan_regional_refresh,
        stock_sheets.stock_sheet_ingest,
        monthly_sales.monthly_sell_through_upsert,
        order_history.order_tracking_upsert,
        order_streams.stream_open_order_lines,
        order_streams.stream_npd_drawdown,
        sales_streams.stream_daily_sell_through,
        sales_streams.stream_stock_depletion,
        demand_model.demand_forecast,
        delivery_model.delivery_time_model,
    )
}
