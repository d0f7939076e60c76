"""Channel inventory reports: current stock valuation and the monthly stock movement ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import to_utc_date
from stockwright.functions.numbers import (
    all_not_null,
    deterministic_sum,
    sum_or_zero,
    zero_if_null,
)
from stockwright.functions.reorder import purchase_value
from stockwright.operators import masters, orders, stock
from stockwright.operators.joins import (
    DISTRIBUTOR_SKU_KEYS,
    pair_key_columns,
    salted_join,
    union_all,
)
from stockwright.periods import Period
from stockwright.reports.pairs import STOCK_PAIR_TABLES
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, read_tables

VALUATION_TABLES = (*STOCK_PAIR_TABLES, "po_in_transit")
OWNER_COLUMNS = ["region", "distributor_company"]
ROLLUP_LEVELS = {"company": OWNER_COLUMNS, "region": OWNER_COLUMNS[:1], "nation": []}
STOCK_CATEGORIES = ("on_hand", "in_transit")


def channel_stock_valuation(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return on-hand and in-transit quantities and their value at distributor prices, by company, region and nation.

    On-hand stock is the counted quantity minus lead-brand sales since the count. Each distributor name maps
    to the region and company of its lowest distributor code, active or not. Names missing from the master
    get a null region and company, so no stock is dropped. Each SKU is valued at its highest price.
    """
    tables = read_tables(spark, location, *VALUATION_TABLES)
    stock_counts = tables["stock_counts"]
    zero = F.lit(0)
    count_dates = materialize(stock.count_dates(stock_counts, settings), "count-dates")
    counted_stock = stock.sum_stock_by_pair(
        stock_counts, "on_hand_qty", settings.on_hand_tag
    )
    sales_since_count = stock.lead_sales_since_count(
        tables["sell_through"], count_dates, settings
    )
    in_transit = orders.sum_in_transit_by_pair(
        orders.get_in_transit_lines(tables["po_in_transit"], count_dates)
    )
    inventory = union_all(
        [
            counted_stock.select(
                *DISTRIBUTOR_SKU_KEYS, "on_hand_qty", zero.alias("in_transit_qty")
            ),
            sales_since_count.select(*DISTRIBUTOR_SKU_KEYS, -F.col("sold_qty"), zero),
            in_transit.select(*DISTRIBUTOR_SKU_KEYS, zero, "in_transit_qty"),
        ]
    )
    products_by_sku = masters.build_product_master(tables["products"]).groupBy(
        "sku_key"
    )
    prices = products_by_sku.agg(F.max("price_for_distri").alias("price_for_distri"))
    distributors_by_key = masters.build_distributor_master(
        tables["distributors"]
    ).groupBy("distributor_key")
    owners = distributors_by_key.agg(
        *(F.min_by(name, "distributor_code").alias(name) for name in OWNER_COLUMNS)
    )
    inventory = salted_join(
        inventory,
        prices,
        ["sku_key"],
        "left",
        spread_by=["distributor_key"],
        small=True,
    )
    inventory = salted_join(
        inventory, owners, ["distributor_key"], "left", spread_by=["sku_key"]
    )

    qty_aggs = [
        sum_or_zero(f"{name}_qty").alias(f"{name}_qty") for name in STOCK_CATEGORIES
    ]
    value_aggs = [
        deterministic_sum(purchase_value(F.col(f"{name}_qty"))).alias(f"{name}_value")
        for name in STOCK_CATEGORIES
    ]
    company_totals = materialize(
        inventory.groupBy(*OWNER_COLUMNS).agg(*qty_aggs, *value_aggs), "company-stock"
    )
    value_aggs = [
        zero_if_null(deterministic_sum(F.col(f"{name}_value"))).alias(f"{name}_value")
        for name in STOCK_CATEGORIES
    ]
    # Unlike a rollup, a global aggregation returns the national total row even when the input is empty.
    return union_all(
        company_totals.groupBy(*keys)
        .agg(
            *(
                F.lit(None).cast("string").alias(name)
                for name in OWNER_COLUMNS[len(keys) :]
            ),
            *qty_aggs,
            *value_aggs,
        )
        .select(F.lit(level).alias("level"), "*")
        for level, keys in ROLLUP_LEVELS.items()
    )


def stock_movement_ledger(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return opening stock, receipts, sales and closing stock per distributor, SKU and month, up to the run date.

    The ledger starts with the demand period and is anchored at the distributor's latest stock count, which
    includes that day's sales but not its receipts. Distributors without a dated count are excluded.
    """
    tables = read_tables(
        spark, location, "stock_counts", "po_shipments", "sell_through"
    )
    period = Period(settings.demand_period.first, settings.run_date)
    null = F.lit(None)
    on_hand_counts = tables["stock_counts"].filter(
        F.col("tagging") == settings.on_hand_tag
    )
    receipts = (
        tables["po_shipments"]
        .filter(F.col("feed") == "all")
        .withColumn("day", to_utc_date("sign_off_time"))
    )
    sales = tables["sell_through"].filter(period.holds("calendar_date"))
    entries = union_all(
        [
            on_hand_counts.select(
                *pair_key_columns("distributor", "prod_id"), null, "stock", null, null
            ),
            receipts.filter(period.holds("day")).select(
                *pair_key_columns("distributor_name", "sku"),
                "day",
                null,
                orders.effective_qty(),
                null,
            ),
            sales.select(
                *pair_key_columns("distributor_name", "product_id"),
                "calendar_date",
                null,
                null,
                "quantity",
            ),
        ]
    ).toDF(*DISTRIBUTOR_SKU_KEYS, "day", "counted", "received", "sold")
    count_dates = stock.count_dates(tables["stock_counts"], settings).filter(
        all_not_null("stock_date")
    )
    # The join co-locates each distributor-SKU pair's entries, so partial aggregation emits only one row per pair.
    entries = salted_join(
        entries.filter(all_not_null("sku_key")),
        count_dates,
        ["distributor_key"],
        "inner",
        spread_by=["sku_key"],
    )

    def sum_if(name: str, condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col(name)))

    day = F.col("day")
    count_date = F.col("stock_date")
    balance = (
        sum_or_zero("counted")
        - sum_if("received", day < count_date)
        + sum_if("sold", day <= count_date)
    )
    month_structs = []
    for month in period.months:
        received, sold = (
            sum_if(name, month.holds("day")) for name in ("received", "sold")
        )
        opening = balance
        balance = balance + received - sold
        metrics = {
            "opening_qty": opening,
            "received_qty": received,
            "sold_qty": sold,
            "closing_qty": balance,
        }
        month_structs.append(
            F.struct(
                F.lit(month.first).alias("stock_month"),
                *(v.alias(k) for k, v in metrics.items()),
            )
        )
    return (
        entries.groupBy(*DISTRIBUTOR_SKU_KEYS)
        .agg(F.array(*month_structs).alias("months"))
        .select(*DISTRIBUTOR_SKU_KEYS, F.inline_outer("months"))
    )
