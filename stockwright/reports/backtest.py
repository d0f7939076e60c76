"""Backtest of the reorder policy against historical sales."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions import reorder
from stockwright.functions.dates import DAYS_PER_WEEK
from stockwright.operators import demand, supply
from stockwright.operators.joins import DISTRIBUTOR_SKU_KEYS, with_pair_totals
from stockwright.periods import Period
from stockwright.reports.pairs import MASTER_TABLES, PAIR_ID, build_carried_pairs
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.warehouse import Location, read_tables

OUTCOME_SCHEMA = (
    "distributor_code string, sku string, demand_qty bigint, ordered_qty bigint, lost_qty bigint, "
    "short_weeks int, avg_stock_qty double"
)


def reorder_policy_backtest(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    tested_weeks: int = 25,
) -> DataFrame:
    """Simulate a weekly order-up-to policy over the last full weeks and report lost sales and average stock.

    Every Monday, each distributor-SKU pair orders enough whole packs to bring on-hand stock plus open
    orders to its order-up-to level: the weeks-of-inventory standard at the calendar-month sales rate
    known on that date. Orders arrive after the lead time, rounded up to whole weeks, and unmet demand
    is lost. Initial stock equals the first week's order-up-to level.
    """
    tables = read_tables(spark, location, *MASTER_TABLES, "product_woi", "sell_through")
    this_monday = settings.run_date - timedelta(days=settings.run_date.weekday())
    mondays = [
        this_monday - timedelta(weeks=weeks_ago)
        for weeks_ago in range(tested_weeks, 0, -1)
    ]
    weeks = [
        Period(monday, monday + timedelta(days=DAYS_PER_WEEK - 1)) for monday in mondays
    ]
    lookbacks = [week.months_before(settings.demand_months) for week in weeks]
    weekly_sum_exprs = [
        f"sum(if({week.holds_sql('calendar_date')}, quantity, 0)) AS week_{n}"
        for n, week in enumerate(weeks)
    ]
    lines = tables["sell_through"].filter(
        Period(lookbacks[0].first, weeks[-1].last).holds("calendar_date")
    )
    monthly_sums = demand.monthly_sum_columns(
        Period(lookbacks[0].first, lookbacks[-1].last), "calendar_date"
    )
    sales = demand.group_sales_by_pair(lines).agg(
        *monthly_sums, *map(F.expr, weekly_sum_exprs)
    )
    rows = build_carried_pairs(tables, settings).withColumn(
        "lead_time_week", _clip_at_zero(F.col("lead_time_week"))
    )
    rows = supply.with_standard_weeks(rows, tables["product_woi"]).filter(
        F.col("sku_weeks") > 0
    )
    pack_size = F.greatest(reorder.pack_size(settings), F.lit(1)).alias("pack")
    rows = with_pair_totals(
        rows.select(
            *PAIR_ID,
            *DISTRIBUTOR_SKU_KEYS,
            "standard_weeks",
            "lead_time_week",
            pack_size,
        ),
        sales,
    )

    def order_up_to_level(lookback: Period) -> Column:
        weekly_rate = reorder.weekly_rate(
            demand.calendar_month_average(lookback), settings
        )
        return _clip_at_zero(F.ceil(weekly_rate * F.col("standard_weeks")))

    distinct_lookbacks = list(dict.fromkeys(lookbacks))
    simulation_inputs = rows.select(
        *PAIR_ID,
        "pack",
        F.ceil(F.least("lead_time_week", F.lit(tested_weeks))).alias("delay"),
        *(
            order_up_to_level(lookback).alias(f"level_{n}")
            for n, lookback in enumerate(distinct_lookbacks)
        ),
        *(
            _clip_at_zero(F.col(f"week_{n}")).alias(f"demand_{n}")
            for n in range(tested_weeks)
        ),
    )
    return _simulate_orders(
        simulation_inputs,
        [
            (f"level_{distinct_lookbacks.index(lookback)}", f"demand_{n}")
            for n, lookback in enumerate(lookbacks)
        ],
    )


def _simulate_orders(
    simulation_inputs: DataFrame, weekly_columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Simulate weekly ordering and return one `OUTCOME_SCHEMA` row per pair.

    Orders are rounded up to multiples of `pack` and arrive after `delay` weeks, which must not exceed
    the number of simulated weeks. `weekly_columns` names each week's order-up-to level and demand
    columns. Each weekly step is vectorized across all pairs in an Arrow batch.
    """

    def simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pack_size = batch["pack"].to_numpy()
            lead_time = batch["delay"].to_numpy()
            weekly_values = np.array(
                [[batch[name].to_numpy() for name in week] for week in weekly_columns]
            )
            # NumPy integers overflow silently, so switch to Python integers well before a total could overflow.
            if weekly_values.max(initial=0) > 2**61 // len(weekly_columns):
                weekly_values = weekly_values.astype(object)
                pack_size = pack_size.astype(object)
            pair_indices = np.arange(len(batch))
            on_hand = weekly_values[0, 0]
            arrivals = np.zeros(
                (2 * len(weekly_columns), len(batch)), weekly_values.dtype
            )
            ordered, delivered, lost_sales, stockout_weeks, on_hand_sum = np.zeros(
                (5, len(batch)), weekly_values.dtype
            )
            for week, (level, demand_qty) in enumerate(weekly_values):
                shortfall = np.maximum(level - on_hand - ordered + delivered, 0)
                order_qty = (shortfall + pack_size - 1) // pack_size * pack_size
                arrivals[week + lead_time, pair_indices] = order_qty
                balance = on_hand + arrivals[week] - demand_qty
                on_hand = np.maximum(balance, 0)
                ordered += order_qty
                delivered += arrivals[week]
                lost_sales += on_hand - balance
                stockout_weeks += balance < 0
                on_hand_sum += on_hand
            totals = {
                "demand_qty": weekly_values[:, 1].sum(axis=0),
                "ordered_qty": ordered,
                "lost_qty": lost_sales,
            }
            yield pa.RecordBatch.from_pydict(
                {
                    **{name: batch[name] for name in PAIR_ID},
                    **{
                        name: pa.array(total, pa.int64())
                        for name, total in totals.items()
                    },
                    "short_weeks": stockout_weeks.astype(np.int32),
                    "avg_stock_qty": on_hand_sum.astype(np.float64)
                    / len(weekly_columns),
                }
            )

    return simulation_inputs.mapInArrow(simulate_batches, OUTCOME_SCHEMA)


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0))
