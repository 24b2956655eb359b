"""Flag columns to review before cleaning, based on their profile statistics."""

from pyspark.sql import DataFrame

# Alert name -> (measure expression, trigger condition).
ALERTS = {
    "constant": ("distinct_count", "distinct_count = 1"),
    "unique": (
        "distinct_count",
        "distinct_count > 1 AND distinct_count = row_count - missing_count",
    ),
    "high_cardinality": (
        "distinct_count",
        "data_type = 'string' AND distinct_count > 50",
    ),
    "missing": (
        "try_divide(missing_count, row_count)",
        "missing_count * 100 > row_count",
    ),
    "zeros": ("try_divide(zero_count, row_count)", "zero_count * 100 > row_count"),
    "skewed": ("skewness", "abs(nanvl(skewness, 0)) > 20"),
}


def column_alerts(summary_df: DataFrame, moments_df: DataFrame) -> DataFrame:
    """Return one row per column and triggered alert, given ``values.column_summary`` and ``numeric.moments`` output."""
    join_keys = ["table_name", "column_name"]
    stack_args = ", ".join(
        f"'{alert}', double({measure}), {condition}"
        for alert, (measure, condition) in ALERTS.items()
    )
    return (
        summary_df.join(
            moments_df.select(*join_keys, "zero_count", "skewness"), join_keys, "left"
        )
        .selectExpr(
            *join_keys, f"stack({len(ALERTS)}, {stack_args}) AS (alert, measure, fires)"
        )
        .where("fires")
        .drop("fires")
    )
