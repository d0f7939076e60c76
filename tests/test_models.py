"""Tests for model accuracy on holdout data and for target leakage."""

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stockwright import Period
from stockwright.models import delivery, demand, regression
from stockwright.models.delivery import delivery_time_model, predict_deliveries
from stockwright.models.demand import demand_forecast, forecast_month
from stockwright.models.regression import LinearModel, fit_median
from stockwright.operators.orders import buyer_key
from stockwright.settings import DEFAULTS
from stockwright.sources.warehouse import read_tables
from stockwright.sql_fragments import IS_PURCHASE, normalize_key, pieces, to_utc
from tests.comparison import assert_same_rows, connect_duckdb, create_df, collect_rows
from tests.warehouse import single_depot_tables, write_warehouse

OCTOBER = date(2025, 10, 1)
ORDERS_SQL = f"""
    SELECT order_no, {normalize_key("distributor_name")}, min(order_date) AS ordered_on,
        min({to_utc("sign_off_time")})::DATE - min(order_date) AS days
    FROM po_tracking_all WHERE {IS_PURCHASE} AND order_no || distributor_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
"""
DISTRIBUTOR_SKU_SQL = f"""
    SELECT {normalize_key("distributor_name")}, {normalize_key("product_id")}, {pieces("quantity", "month(calendar_date) = 10")},
        {pieces("quantity", "month(calendar_date) BETWEEN 7 AND 9")} / 3
    FROM sell_through WHERE distributor_name || product_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(month(calendar_date) BETWEEN 3 AND 9)
"""


def test_median_regression_is_robust_to_outliers(spark):
    points_df = create_df(
        spark,
        "x int, y int",
        [(x, 3 + 2 * x + (500 if x % 10 == 0 else 0)) for x in range(100)],
    )
    model = fit_median(points_df, ["x"], "y", LinearModel(0.0, {}))
    assert (model.intercept, model.coefficients["x"]) == pytest.approx((3, 2), abs=0.2)


@pytest.mark.parametrize(
    ("module", "job"), [(demand, demand_forecast), (delivery, delivery_time_model)]
)
def test_extra_iterations_do_not_change_coefficients(
    spark, data_dir, monkeypatch, module, job
):
    models = []

    def fit_twice(train_df, features, label, initial_model):
        models.append(fit_median(train_df, features, label, initial_model))
        models.append(fit_median(train_df, features, label, models[0], tolerance=1e-18))
        return models[0]

    monkeypatch.setattr(module, "fit_median", fit_twice)
    predictions_df = job(spark, data_dir / "sf0.01")
    fit_params, refit_params = (
        {"": model.intercept, **model.coefficients} for model in models
    )
    assert refit_params == pytest.approx(fit_params, abs=1e-5)
    (metrics,) = (field.metadata for field in predictions_df.schema if field.metadata)
    assert metrics["model_error"] < metrics["baseline_error"]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(regression, "PASSES_BEFORE_GIVING_UP", 1)
    with pytest.raises(ArithmeticError, match="has not converged"):
        fit_median(
            create_df(spark, "x int, y int", [(x, x**3) for x in range(20)]),
            ["x"],
            "y",
            LinearModel(0.0, {}),
        )


@pytest.mark.parametrize("month", [9, 10])
def test_forecast_outperforms_average_baseline(spark, data_dir, month):
    sales_df = read_tables(spark, data_dir / "sf0.01", "sell_through")["sell_through"]
    holdout = forecast_month(sales_df, Period.month_of(date(2025, month, 1)), DEFAULTS)
    rows = holdout.predictions.collect()
    assert holdout.scored_rows == len(rows) > 5000
    assert holdout.model_error == pytest.approx(
        fmean(abs(row.forecast_qty - row.actual_qty) for row in rows)
    )
    assert holdout.baseline_error == pytest.approx(
        fmean(abs(row.baseline_qty - row.actual_qty) for row in rows)
    )
    assert holdout.model_error < 0.95 * holdout.baseline_error


def test_forecast_covers_known_distributor_skus_without_target_leakage(
    spark, messy_dir
):
    forecast_df = demand_forecast(spark, messy_dir)
    assert_same_rows(
        collect_rows(forecast_df.drop("forecast_qty")),
        connect_duckdb(messy_dir).sql(DISTRIBUTOR_SKU_SQL).fetchall(),
    )
    assert all(0 <= row.forecast_qty < math.inf for row in forecast_df.collect())
    history_df = read_tables(spark, messy_dir, "sell_through")["sell_through"].filter(
        F.col("calendar_date") < OCTOBER
    )
    history_only_forecast_df = demand_forecast(spark, {"sell_through": history_df})
    assert_same_rows(
        collect_rows(history_only_forecast_df.drop("actual_qty")),
        collect_rows(forecast_df.drop("actual_qty")),
    )


def test_delivery_predictions_outperform_mean_baseline(spark, data_dir):
    warehouse_dir = data_dir / "sf0.01"
    order_lines_df, distributors_df = read_tables(
        spark, warehouse_dir, "po_tracking_all", "distributors"
    ).values()
    holdout = predict_deliveries(order_lines_df, distributors_df, OCTOBER, DEFAULTS)
    received = holdout.predictions.dropna(subset="actual_days").collect()
    [(mean_days,)] = (
        connect_duckdb(warehouse_dir)
        .sql(f"SELECT avg(days) FROM ({ORDERS_SQL}) WHERE ordered_on < '{OCTOBER}'")
        .fetchall()
    )
    assert holdout.scored_rows == len(received) > 200
    assert holdout.model_error == pytest.approx(
        fmean(abs(row.predicted_days - row.actual_days) for row in received)
    )
    assert holdout.baseline_error == pytest.approx(
        fmean(abs(mean_days - row.actual_days) for row in received)
    )
    assert holdout.model_error < 0.8 * holdout.baseline_error


def test_delivery_predictions_cover_holdout_orders_without_target_leakage(
    spark, messy_dir
):
    predictions_df = delivery_time_model(spark, messy_dir)
    holdout_orders = (
        connect_duckdb(messy_dir)
        .sql(f"FROM ({ORDERS_SQL}) WHERE ordered_on >= '{OCTOBER}'")
        .fetchall()
    )
    assert_same_rows(
        collect_rows(predictions_df.drop("predicted_days")), holdout_orders
    )
    assert all(0 <= row.predicted_days < math.inf for row in predictions_df.collect())

    tables = read_tables(spark, messy_dir, "po_tracking_all", "distributors")
    is_holdout = F.concat_ws("|", "order_no", buyer_key()).isin(
        [f"{order_no}|{name}" for order_no, name, *_ in holdout_orders]
    )
    masked_lines_df = tables["po_tracking_all"].withColumn(
        "sign_off_time", F.when(~is_holdout, F.col("sign_off_time"))
    )
    masked_predictions_df = delivery_time_model(
        spark, {**tables, "po_tracking_all": masked_lines_df}
    )
    assert_same_rows(
        collect_rows(masked_predictions_df.drop("actual_days")),
        collect_rows(predictions_df.drop("actual_days")),
    )


def test_models_fall_back_to_plan_assumptions_without_training_data(spark, tmp_path):
    tables = single_depot_tables()
    first_sale = {
        **tables["sell_through"][0],
        "calendar_date": date(2025, 9, 9),
        "quantity": 30,
    }
    write_warehouse(
        tmp_path,
        {
            **tables,
            "sell_through": [first_sale],
            "po_tracking_all": tables["po_in_transit"],
        },
    )
    assert [row.forecast_qty for row in demand_forecast(spark, tmp_path).collect()] == [
        10.0
    ]
    assert [
        row.predicted_days for row in delivery_time_model(spark, tmp_path).collect()
    ] == [7.0]
