"""Tests for forecast accuracy on holdout data and for the optimality conditions of fitted trends."""

from datetime import date, timedelta

import numpy as np
import pytest

from martforge.forecasting import curves, queries
from martforge.forecasting.linear import backtest_linear, forecast_linear
from martforge.forecasting.seasonal import (
    backtest_seasonal,
    changepoint_trends,
    forecast_seasonal,
)
from martforge.forecasting.series import build_daily_series
from martforge.mart import Mart
from martforge.sql_definitions import sql_for_name
from tests.support.compare import assert_same_rows, run_sql

START_DATE = date(2021, 1, 1)


def series_of(spark, revenues):
    rows = [
        (START_DATE + timedelta(day_offset), float(revenue))
        for day_offset, revenue in enumerate(revenues)
    ]
    return build_daily_series(
        spark.createDataFrame(rows, "full_date date, total_item_value double")
    )


def query_daily_revenues(data_dir) -> np.ndarray:
    return (
        run_sql(data_dir, sql_for_name("daily_revenue"))
        .sort_by("full_date")["revenue"]
        .to_numpy()
    )


def test_forecast_captures_trend_and_weekly_and_yearly_seasonality():
    days = np.arange(3 * 365 + 90)
    signal = (
        (500 + days / 2)
        * (1 - 0.3 * (days % 7 > 4))
        * (1 + 0.2 * np.sin(2 * np.pi * days / 365.25))
    )
    observed = signal + np.random.default_rng(0).normal(0, 30, len(days))
    predicted, lower, upper = curves.forecast(observed[:-90], 90)
    assert np.abs(predicted / signal[-90:] - 1).mean() < 0.04
    assert 0.6 < np.mean((lower <= observed[-90:]) & (observed[-90:] <= upper)) < 0.97


@pytest.mark.parametrize(
    "history",
    [
        np.zeros(20),
        np.ones(14),
        np.arange(100.0)[::-1],
        np.eye(800)[799] * 1e9,
        np.tile([0, 0, 0, 7.5], 200),
    ],
    ids=["nothing", "constant", "falling to zero", "one huge day", "sparse"],
)
def test_edge_case_histories_produce_finite_ordered_bounds(history):
    predicted, lower, upper = curves.forecast(history, 90)
    assert np.isfinite([predicted, lower, upper]).all()
    assert ((0 <= lower) & (lower <= predicted) & (predicted <= upper)).all()


@pytest.mark.parametrize(
    ("size", "allowance"), [("sf0.001", 1.3), ("sf0.01", 1.3), ("sf0.1", 1.0)]
)
def test_holdout_error_is_within_tolerance_of_recent_mean_baseline(
    spark, test_data, size, allowance
):
    revenues = query_daily_revenues(test_data / size)
    holdout_pdf = (
        queries.forecast_holdout(spark, str(test_data / size))
        .toPandas()
        .sort_values("full_date")
    )
    errors = np.abs(holdout_pdf["actual"] - holdout_pdf["predicted"])
    assert holdout_pdf["actual"].tolist() == pytest.approx(revenues[-90:])
    assert holdout_pdf["mae"].tolist() == pytest.approx([errors.mean()] * 90)
    assert holdout_pdf["mape"].tolist() == pytest.approx(
        [100 * (errors / holdout_pdf["actual"])[holdout_pdf["actual"] > 0].mean()] * 90
    )
    assert (
        errors.mean()
        < allowance * np.abs(revenues[-90:] - revenues[-180:-90].mean()).mean()
    )


def test_backtest_does_not_leak_holdout_data(spark):
    revenues = np.random.default_rng(0).gamma(5, 100, 200)
    histories = [
        series_of(spark, np.r_[revenues[:110], revenues[110:] * factor])
        for factor in (1, 1_000)
    ]
    assert_same_rows(
        *(
            backtest_seasonal(history).select("full_date", "predicted")
            for history in histories
        )
    )


def test_forecast_covers_next_90_days_and_stays_near_recent_mean(spark, sample):
    history = run_sql(sample, sql_for_name("daily_revenue")).sort_by("full_date")
    forecast_df = queries.forecast_revenue(spark, sample)
    forecast_pdf = forecast_df.toPandas().sort_values("forecast_date")
    last_date = history["full_date"][-1].as_py()
    recent_mean = history["revenue"].to_numpy()[-90:].mean()
    assert list(zip(forecast_pdf["horizon"], forecast_pdf["forecast_date"])) == [
        (n, last_date + timedelta(n)) for n in range(1, 91)
    ]
    assert (
        forecast_pdf["forecast"]
        .between(forecast_pdf["lower_bound"], forecast_pdf["upper_bound"])
        .all()
    )
    assert recent_mean / 2 < forecast_pdf["forecast"].mean() < recent_mean * 2
    assert_same_rows(
        forecast_df,
        forecast_seasonal(
            build_daily_series(Mart(spark, sample).sales()), max_change=None
        ),
    )


def test_max_change_clamps_only_dense_series_and_logs_it(caplog):
    # A single outlier day accounts for nearly all recent revenue, and the model does not predict another.
    dense_series = np.r_[np.full(199, 10.0), 1e5]
    assert (
        curves.forecast(dense_series, 90)[0].mean() < dense_series[-90:].mean() / 2
        and not caplog.text
    )
    assert curves.forecast(dense_series, 90, max_change=2)[0].mean() == pytest.approx(
        dense_series[-90:].mean() / 2
    )
    assert "held back" in caplog.text
    sparse_series = dense_series * (np.arange(200) % 10 == 9)
    np.testing.assert_array_equal(
        curves.forecast(sparse_series, 90, max_change=2),
        curves.forecast(sparse_series, 90),
    )


@pytest.mark.parametrize(
    ("model", "days_needed"),
    [
        (forecast_linear, 1),
        (forecast_seasonal, 14),
        (changepoint_trends, 60),
        (backtest_linear, 104),
        (backtest_seasonal, 104),
    ],
)
def test_insufficient_history_returns_no_rows(spark, model, days_needed):
    assert model(series_of(spark, [5.0] * (days_needed - 1))).count() == 0
    assert model(series_of(spark, [5.0] * days_needed)).count() > 0


def test_linear_forecast_extrapolates_below_zero(spark):
    forecast_df = forecast_linear(series_of(spark, [30, 20, 10]), horizon=2)
    assert_same_rows(
        forecast_df,
        [(date(2021, 1, 4), 0.0, 0.0, 0.0), (date(2021, 1, 5), -10.0, 0.0, -10.0)],
    )


def test_changepoint_trends_minimise_objective(spark, any_folder):
    trends_pdf = (
        queries.revenue_trend_changepoints(spark, any_folder)
        .toPandas()
        .sort_values("full_date")
    )
    state_summary = run_sql(
        any_folder, sql_for_name("customer_state_summary")
    ).to_pydict()
    assert trends_pdf.groupby("customer_state")[
        "revenue"
    ].sum().to_dict() == pytest.approx(
        dict(zip(state_summary["customer_state"], state_summary["total_revenue"]))
    )

    for _, state_pdf in trends_pdf.groupby("customer_state"):
        assert len(state_pdf) == trends_pdf["full_date"].nunique()
        observed, fitted = (
            state_pdf[column].to_numpy() / state_pdf["revenue"].max()
            for column in ("revenue", "trend")
        )
        time = np.linspace(0, 1, len(observed))
        basis = np.column_stack(
            [time**0, time, *(np.maximum(0, time - 0.8 * j / 25) for j in range(1, 26))]
        )
        l1_penalty = (
            np.mean((observed - np.polyval(np.polyfit(time, observed, 1), time)) ** 2)
            / 0.05
        )
        slope_changes = np.linalg.lstsq(basis, fitted)[0][2:]
        neg_gradient = basis.T @ (observed - fitted)

        # The problem is convex, so these KKT conditions are necessary and sufficient for a minimum.
        is_active = np.abs(slope_changes) > 1e-7
        assert neg_gradient[:2] == pytest.approx(0, abs=1e-7)
        assert neg_gradient[2:][is_active] == pytest.approx(
            l1_penalty * np.sign(slope_changes[is_active]), abs=1e-7
        )
        assert np.abs(neg_gradient[2:]).max() <= l1_penalty + 1e-7
        objective = (
            np.sum((observed - fitted) ** 2) / 2
            + l1_penalty * np.abs(slope_changes).sum()
        )
        assert state_pdf["objective"].to_numpy() == pytest.approx(objective)
