"""Delivery time model trained on received orders."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import DAYS_PER_WEEK, to_utc_date
from stockwright.functions.numbers import clip_at_zero, all_not_null, zero_if_null
from stockwright.models.regression import HoldoutResult, LinearModel, fit_median, score
from stockwright.operators import masters, orders
from stockwright.operators.joins import salted_join
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.scratch import materialize
from stockwright.sources.warehouse import Location, read_tables

log = logging.getLogger(__name__)

FEATURES = ["lead_weeks", "lead_unknown"]
# Prior weight of the global model, as a pseudo-count of a distributor's orders, with and without a master lead time.
ORDERS_WITH_LEAD_TIME = 3.0
ORDERS_WITHOUT_LEAD_TIME = 0.5


def delivery_time_model(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return predicted and, where known, actual delivery days for orders placed since the start of last month.

    The error on received orders is logged and stored in the column metadata of `predicted_days`.
    Use `predict_deliveries` for a custom cutoff date.
    """
    tables = read_tables(spark, location, "po_tracking_all", "distributors")
    cutoff = settings.run_month.prior.first
    holdout = predict_deliveries(
        tables["po_tracking_all"], tables["distributors"], cutoff, settings
    )
    log.info("delivery times: %s", holdout)
    return holdout.predictions


def predict_deliveries(
    lines: DataFrame, distributors: DataFrame, cutoff: date, settings: Settings
) -> HoldoutResult:
    """Train on received orders placed before `cutoff`, and predict all orders placed on or after it.

    A global regression maps the lead time in the distributor master to delivery days. Each distributor's
    median residual is then added as a correction, shrunk toward zero. The correction gets more weight
    when the distributor has more orders or no master lead time. The baseline is the training set mean.
    """
    orders_df = materialize(
        _orders_with_lead_time(lines, distributors, settings), "orders"
    )
    train_df = orders_df.filter(
        (F.col("ordered_on") < cutoff) & F.isnotnull("actual_days")
    )
    initial_model = LinearModel(0.0, {"lead_weeks": DAYS_PER_WEEK})
    global_prediction = fit_median(
        train_df, FEATURES, "actual_days", initial_model
    ).prediction()

    prior_weight = F.when(
        F.max("lead_unknown") == 1, ORDERS_WITHOUT_LEAD_TIME
    ).otherwise(ORDERS_WITH_LEAD_TIME)
    correction_weight = F.count("*") / (F.count("*") + prior_weight)
    median_residual = F.percentile_approx(F.col("actual_days") - global_prediction, 0.5)
    corrections_df = train_df.groupBy("distributor_key").agg(
        (correction_weight * median_residual).alias("correction")
    )

    holdout_df = orders_df.filter(F.col("ordered_on") >= cutoff)
    predictions_df = salted_join(
        holdout_df, corrections_df, ["distributor_key"], "left", spread_by=["order_no"]
    ).select(
        "order_no",
        "distributor_key",
        "ordered_on",
        "actual_days",
        clip_at_zero(global_prediction + zero_if_null("correction")).alias(
            "predicted_days"
        ),
    )
    (mean_days,) = train_df.agg(zero_if_null(F.avg("actual_days"))).first()
    return score(predictions_df, "actual_days", "predicted_days", F.lit(mean_days))


def _orders_with_lead_time(
    lines: DataFrame, distributors: DataFrame, settings: Settings
) -> DataFrame:
    orders_df = (
        lines.filter(orders.is_purchase(settings))
        .filter(all_not_null("order_no", "distributor_name", "order_date"))
        .groupBy("order_no", orders.buyer_key())
        .agg(
            F.min("order_date").alias("ordered_on"),
            F.datediff(to_utc_date(F.min("sign_off_time")), F.min("order_date")).alias(
                "actual_days"
            ),
        )
    )
    lead_weeks = F.col("lead_time_week")
    lead_times_df = (
        masters.build_distributor_master(distributors)
        .filter((lead_weeks > 0) & (lead_weeks <= settings.max_lead_weeks))
        .groupBy("distributor_key")
        .agg(F.max(lead_weeks).alias("lead_weeks"))
    )
    return salted_join(
        orders_df, lead_times_df, ["distributor_key"], "left", spread_by=["order_no"]
    ).withColumns(
        {
            "lead_unknown": F.isnull("lead_weeks").cast("int"),
            "lead_weeks": zero_if_null("lead_weeks"),
        }
    )
