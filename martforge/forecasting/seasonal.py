"""Per-series fitting of the ``curves`` model: a changepoint trend with weekly and yearly seasonality."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.forecasting import curves
from martforge.forecasting.linear import absolute_percentage_error
from martforge.forecasting.series import HORIZON_DAYS, MIN_HISTORY_DAYS, DailySeries

MIN_CHANGEPOINT_DAYS = 60


def forecast_seasonal(
    series: DailySeries, horizon: int = HORIZON_DAYS, max_change: float | None = 2.0
) -> DataFrame:
    """Return the forecast and its 80% prediction interval per series and future day.

    Args:
        max_change: Maximum factor by which the mean forecast of a series with steady sales may differ from its
            trailing 90-day mean. The task logs a warning when a forecast is clamped. None disables the limit.
    """

    def fit(revenue: np.ndarray) -> dict:
        point, lower, upper = curves.forecast(revenue, horizon, max_change)
        return {
            "day": len(revenue) + np.arange(horizon),
            "forecast": point,
            "lower_bound": lower,
            "upper_bound": upper,
        }

    value_cols = ("forecast", "lower_bound", "upper_bound")
    return _fit_per_series(series, MIN_HISTORY_DAYS, fit, value_cols).select(
        *series.key,
        series.date_of(F.col("day")).alias("forecast_date"),
        (F.col("day") - series.days + 1).alias("horizon"),
        *value_cols,
    )


def backtest_seasonal(series: DailySeries, holdout: int = HORIZON_DAYS) -> DataFrame:
    """Return actuals and out-of-sample predictions for the last ``holdout`` days, with MAE and MAPE per series."""

    def fit(revenue: np.ndarray) -> dict:
        holdout_days = np.arange(len(revenue) - holdout, len(revenue))
        predicted = curves.forecast(revenue[:-holdout], holdout)[0]
        return {
            "day": holdout_days,
            "actual": revenue[holdout_days],
            "predicted": predicted,
        }

    actual = F.col("actual")
    predicted = F.col("predicted")
    series_window = Window.partitionBy(*series.key)
    return _fit_per_series(
        series, holdout + MIN_HISTORY_DAYS, fit, ("actual", "predicted")
    ).select(
        *series.key,
        series.date_of(F.col("day")).alias("full_date"),
        actual,
        predicted,
        F.avg(F.abs(actual - predicted)).over(series_window).alias("mae"),
        F.avg(absolute_percentage_error(actual, predicted))
        .over(series_window)
        .alias("mape"),
    )


def changepoint_trends(series: DailySeries) -> DataFrame:
    """Return each series' daily trend with sparse changepoints and its objective value, skipping all-zero series."""

    def fit(revenue: np.ndarray) -> dict:
        if not revenue.any():
            return {}
        trend, objective = curves.fit_trend(revenue)
        return {
            "day": np.arange(len(revenue)),
            "revenue": revenue,
            "trend": trend,
            "objective": objective,
        }

    value_cols = ("revenue", "trend", "objective")
    return _fit_per_series(series, MIN_CHANGEPOINT_DAYS, fit, value_cols).select(
        *series.key, series.date_of(F.col("day")).alias("full_date"), *value_cols
    )


def _fit_per_series(
    series: DailySeries,
    min_days: int,
    fit: Callable[[np.ndarray], dict],
    value_cols: tuple,
) -> DataFrame:
    """Apply ``fit`` to each series' revenue in date order. It must return day numbers and ``value_cols``."""
    key = series.key
    df = series.if_at_least(min_days)
    schema = df.selectExpr(
        *key, "int(NULL) AS day", *(f"double(NULL) AS {name}" for name in value_cols)
    ).schema

    def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
        fitted_pdf = pd.DataFrame(
            fit(pdf.sort_values("full_date")["revenue"].to_numpy()),
            columns=["day", *value_cols],
        )
        return fitted_pdf.assign(**{name: pdf[name].iloc[0] for name in key})

    return df.groupBy(*key).applyInPandas(fit_series, schema)
