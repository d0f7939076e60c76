"""Base DataFrames for most reports, with one row per distributor code and SKU it carries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.operators import demand, masters, stock, supply
from stockwright.operators.joins import with_pair_totals
from stockwright.settings import Settings
from stockwright.sources.warehouse import Tables

MASTER_TABLES = ("distributors", "products")
STOCK_PAIR_TABLES = (*MASTER_TABLES, "sell_through", "stock_counts")
PLANNING_PAIR_TABLES = (*STOCK_PAIR_TABLES, "product_woi", "supply_status")
PAIR_ID = ["distributor_code", "sku"]


def get_distributors_with_stock_dates(tables: Tables, settings: Settings) -> DataFrame:
    """Return the active distributors with their stock dates."""
    active_distributors = masters.get_active_distributors(
        tables["distributors"], settings
    )
    return stock.with_stock_date(
        active_distributors, stock.count_dates(tables["stock_counts"], settings)
    )


def build_carried_pairs(
    tables: Tables,
    settings: Settings,
    distributors: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Join `distributors` to the `products` they carry, keeping all columns.

    Defaults to all active distributors and the product master.
    """
    if distributors is None:
        distributors = masters.get_active_distributors(tables["distributors"], settings)
    if products is None:
        products = masters.build_product_master(tables["products"])
    return masters.join_carried_products(distributors, products, settings.brand_codes)


def build_stock_pairs(
    tables: Tables,
    settings: Settings,
    distributors: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Extend `build_carried_pairs` with demand columns and `total_stock` summed over all tags."""
    period = settings.demand_period
    monthly_sales = demand.pair_months(tables["sell_through"], period)
    pairs = demand.with_demand(
        build_carried_pairs(tables, settings, distributors, products),
        monthly_sales,
        period,
        settings,
    )
    return with_pair_totals(
        pairs, stock.sum_stock_by_pair(tables["stock_counts"], "total_stock")
    )


def build_planning_pairs(
    tables: Tables,
    settings: Settings,
    distributors: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Extend `build_stock_pairs` with `standard_weeks` and `blocked`, the remaining inputs to the reorder rules."""
    pairs = supply.with_standard_weeks(
        build_stock_pairs(tables, settings, distributors, products),
        tables["product_woi"],
    )
    return supply.with_blocked(pairs, tables["supply_status"], settings)
