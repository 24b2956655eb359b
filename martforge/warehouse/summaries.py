"""Two small summary tables published with the fact table so downstream reports can avoid scanning it."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.skew import sample_key_frequencies
from martforge.runtime import run_concurrently
from martforge.sources.store import Load
from martforge.warehouse.dates import Calendar
from martforge.warehouse.fact import ID_COLUMNS, PURCHASE_MONTH
from martforge.warehouse.schema import DIMENSIONS

DAILY_SALES = "daily_sales"
HOT_KEYS = "fact_hot_keys"


def write_summaries(load: Load, fact_df: DataFrame) -> None:
    """Write the daily totals of the full fact table and the hot keys that need salting in joins."""
    run_concurrently(
        fact_df.sparkSession,
        lambda: load.replace(DAILY_SALES, _totals_per_day(fact_df)),
        lambda: load.replace(
            HOT_KEYS, sample_key_frequencies(fact_df, [[name] for name in ID_COLUMNS])
        ),
    )


def update_daily_sales(
    load: Load, rewritten_df: DataFrame, months: Collection[int]
) -> None:
    """Recompute daily totals for the given months. `rewritten_df` must contain all fact rows for those months."""
    unchanged_df = load.store.read(DAILY_SALES).where(
        ~F.col(PURCHASE_MONTH).isin(*months)
    )
    load.replace(
        DAILY_SALES,
        unchanged_df.unionByName(_totals_per_day(rewritten_df)).repartition(1),
    )


def selling_days(daily_sales_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return daily totals in the calendar range with date attributes. The data is small enough for one partition."""
    date_key = "purchase_date_key"
    return (
        daily_sales_df.coalesce(1)
        .where(f"{date_key} {calendar.covers}")
        .selectExpr(
            "*",
            f"int({date_key} div 10000) AS year",
            f"int({date_key} div 100 % 100) AS month_num",
        )
        .withColumn(
            "full_date", F.expr(f"make_date(year, month_num, {date_key} % 100)")
        )
    )


def _totals_per_day(fact_df: DataFrame) -> DataFrame:
    """Aggregate sales by day, with no calendar filter. Order counts are additive, as an order has one purchase date."""
    return (
        fact_df.dropna(subset=[dimension.key for dimension in DIMENSIONS])
        .groupBy(PURCHASE_MONTH, "purchase_date_key")
        .agg(
            F.sum("total_item_value").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count("*").alias("items"),
        )
    )
