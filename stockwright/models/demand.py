"""Regression-based demand forecast, as an alternative to the fixed averages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import clip_at_zero, all_not_null, deterministic_sum
from stockwright.models.regression import HoldoutResult, LinearModel, fit_median, score
from stockwright.operators import demand
from stockwright.operators.joins import DISTRIBUTOR_SKU_KEYS, with_group_totals
from stockwright.periods import Period
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, read_tables

log = logging.getLogger(__name__)

FEATURES = [
    "last_qty",
    "baseline_qty",
    "level",
    "last_lines",
    "usual_lines",
    "sparse_level",
    "lapsed_level",
    "trend_level",
]
# Pseudo-count added to the numerator and denominator of a SKU's trend, so SKUs with few sales lines stay near 1.
TREND_SMOOTHING = 3


def demand_forecast(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast, actual and baseline sales per distributor and SKU for the last complete month.

    The baseline is the average used by the plans. Forecast and baseline errors are logged and stored in
    the column metadata of `forecast_qty`. Use `forecast_month` for any other month.
    """
    sales_df = read_tables(spark, location, "sell_through")["sell_through"]
    holdout = forecast_month(sales_df, settings.run_month.prior, settings)
    log.info("demand forecast: %s", holdout)
    return holdout.predictions


def forecast_month(
    sell_through: DataFrame, month: Period, settings: Settings
) -> HoldoutResult:
    """Forecast `month` for every distributor-SKU pair with sales lines in the preceding months.

    A single model is trained across all pairs to predict the previous month from the history before it.
    It uses median regression because demand is intermittent for most pairs, so a mean would overestimate.
    For an incomplete month, `actual_qty` and the errors reflect only sales to date.
    """
    train_month = month.prior
    period = Period(
        train_month.months_before(2 * settings.demand_months).first, month.last
    )
    line_count_exprs = [
        f"count_if(quantity > 0 AND {m.holds_sql('calendar_date')}) AS {_line_count_column_name(m)}"
        for m in period.months
    ]
    sales_df = sell_through.filter(
        all_not_null("distributor_name", "product_id")
    ).filter(period.holds("calendar_date"))
    pairs_df = demand.group_sales_by_pair(sales_df).agg(
        F.min("calendar_date").alias("first_day"),
        *demand.monthly_sum_columns(period, "calendar_date"),
        *map(F.expr, line_count_exprs),
    )
    pairs_df = materialize(pairs_df, "pair-months")
    train_df = _build_features(pairs_df, train_month, settings)
    model = fit_median(
        train_df, FEATURES, "actual_qty", LinearModel(0.0, {"baseline_qty": 1.0})
    )
    forecasts_df = _build_features(pairs_df, month, settings).select(
        *DISTRIBUTOR_SKU_KEYS,
        clip_at_zero(model.prediction()).alias("forecast_qty"),
        "actual_qty",
        "baseline_qty",
    )
    return score(forecasts_df, "actual_qty", "forecast_qty", F.col("baseline_qty"))


def _line_count_column_name(month: Period) -> str:
    return f"lines_{month.first:%Y_%m}"


def _build_features(pairs: DataFrame, month: Period, settings: Settings) -> DataFrame:
    """Build lagged features and the label (sales in `month`) for pairs first seen before `month`.

    `level` is the monthly average since the pair started selling. Interaction features multiply it by the
    probability of a month without sales, by whether the last month had none, and by the SKU's national trend.
    """
    recent_period = month.months_before(settings.demand_months)
    history_period = recent_period.with_prior
    line_counts = [F.col(_line_count_column_name(m)) for m in history_period.months]
    months_on_sale = F.coalesce(
        *(
            F.when(count > 0, len(line_counts) - i)
            for i, count in enumerate(line_counts)
        ),
        F.lit(1),
    )
    features_df = pairs.filter(F.col("first_day") < month.first).select(
        *DISTRIBUTOR_SKU_KEYS,
        demand.total_qty(month).alias("actual_qty"),
        demand.total_qty(month.prior).alias("last_qty"),
        demand.calendar_month_average(recent_period).alias("baseline_qty"),
        (clip_at_zero(demand.total_qty(history_period)) / months_on_sale).alias(
            "level"
        ),
        line_counts[-1].alias("last_lines"),
        (sum(line_counts) / months_on_sale).alias("usual_lines"),
    )
    trend = (F.sum("last_lines") + TREND_SMOOTHING) / (
        deterministic_sum(F.col("usual_lines")) + TREND_SMOOTHING
    )
    level = F.col("level")
    features_df = with_group_totals(
        features_df,
        ["sku_key"],
        trend.alias("trend"),
        spread_by=["distributor_key"],
        small=True,
    )
    return features_df.withColumns(
        {
            "sparse_level": level * F.exp(-F.col("usual_lines")),
            "lapsed_level": F.when(F.col("last_lines") == 0, level).otherwise(0.0),
            "trend_level": level * F.col("trend"),
        }
    )
