"""Revenue time series and forecast queries over the mart tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.cleaning.products import ENGLISH_CATEGORY
from martforge.dashboard import measures
from martforge.forecasting.linear import backtest_linear, forecast_linear
from martforge.forecasting.seasonal import (
    backtest_seasonal,
    changepoint_trends,
    forecast_seasonal,
)
from martforge.forecasting.series import build_daily_series
from martforge.mart import Mart


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and item count for every day from the first sale to the last."""
    sales_df = Mart(spark, folder).sales()
    series = build_daily_series(
        sales_df, order_count=measures.order_count(), item_count=F.count("*")
    )
    return series.rows.orderBy("full_date")


def forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast total daily revenue for the next 90 days from trend and seasonality, with an 80% prediction interval."""
    return forecast_seasonal(build_daily_series(Mart(spark, folder).sales()))


def forecast_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the ``forecast_revenue`` model, holding out the last 90 days."""
    return backtest_seasonal(build_daily_series(Mart(spark, folder).sales()))


def forecast_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily revenue per category for the next 90 days from a linear trend and weekday effects."""
    return forecast_linear(
        build_daily_series(
            Mart(spark, folder).sales(ENGLISH_CATEGORY), [ENGLISH_CATEGORY]
        )
    )


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE and MAPE of the trend-plus-weekday model on the last 90 days, overall and per customer state."""
    sales_df = Mart(spark, folder).sales("customer_state")
    scoped_df = sales_df.selectExpr(
        "*", "stack(2, 'total', '', 'state', customer_state) AS (scope, state)"
    )
    return backtest_linear(
        build_daily_series(scoped_df.where("state IS NOT NULL"), ["scope", "state"])
    )


def revenue_trend_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per customer state and its piecewise linear trend with sparse changepoints."""
    series = build_daily_series(
        Mart(spark, folder).sales("customer_state"), ["customer_state"]
    )
    return changepoint_trends(series).where("customer_state IS NOT NULL")
