"""Linear trend plus weekday effects: a baseline forecast for many sparse series, implemented in Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.forecasting.series import HORIZON_DAYS, MIN_HISTORY_DAYS, DailySeries
from martforge.functions.numbers import percent
from martforge.operators.combine import union_all


def forecast_linear(series: DailySeries, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the trend, weekday effect and their sum per series and future day. Forecasts are not clipped at zero."""
    future_day = F.explode(
        F.sequence(F.lit(series.days), F.lit(series.days + horizon - 1))
    )
    history_df = series.rows.withColumn("day", series.day_number)
    future_df = history_df.where("day = 0").select(*series.key, future_day.alias("day"))
    return _fit_predict(
        union_all([history_df, future_df], allow_missing=True), series.key, series.days
    ).select(
        *series.key,
        series.date_of(F.col("day")).alias("forecast_date"),
        "trend",
        "weekday_effect",
        "forecast"
    )


def backtest_linear(series: DailySeries, holdout: int = HORIZON_DAYS) -> DataFrame:
    """Compute MAE and MAPE per series on the last ``holdout`` days, which are excluded from training."""
    history_df = series.if_at_least(holdout + MIN_HISTORY_DAYS).withColumn(
        "day", series.day_number
    )
    actual = F.col("revenue")
    predicted = F.col("forecast")
    return (
        _fit_predict(history_df, series.key, series.days - holdout)
        .groupBy(*series.key)
        .agg(
            F.avg(F.abs(actual - predicted)).alias("mae"),
            F.avg(absolute_percentage_error(actual, predicted)).alias("mape"),
            F.count_if(actual != 0).cast("int").alias("mape_days"),
        )
        .where("mae IS NOT NULL")
    )


def absolute_percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a percentage of ``actual``, or null if ``actual`` is zero."""
    return percent(F.abs(actual - predicted), actual)


def _fit_predict(df: DataFrame, key: tuple[str, ...], training_days: int) -> DataFrame:
    """Fit on the first ``training_days`` and return the later days with their predictions."""
    day = F.col("day")
    train_revenue = F.when(day < training_days, F.col("revenue"))
    series_window = Window.partitionBy(*key)
    weekday_window = Window.partitionBy(*key, day % 7)
    slope = F.zeroifnull(F.regr_slope(train_revenue, day).over(series_window))
    trend = F.avg(train_revenue).over(series_window) + slope * (
        day - (training_days - 1) / 2
    )
    return (
        df.withColumn("trend", trend)
        .withColumn(
            "weekday_effect",
            F.zeroifnull(F.avg(train_revenue - F.col("trend")).over(weekday_window)),
        )
        .where(day >= training_days)
        .withColumn("forecast", F.col("trend") + F.col("weekday_effect"))
    )
