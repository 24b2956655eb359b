"""Approximate statistics with known error bounds, for when exact statistics are too expensive.

Each task keeps a fixed-size sketch per column, and only the sketches are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import finite_or_null
from martforge.profiling.columns import IS_MISSING, SLOT, ColumnSet
from martforge.profiling.numeric import PERCENTILES

# Gives a standard error of 0.8%; estimates are nearly exact at low cardinality.
LOG2_REGISTERS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Counts are overestimated by at most 3.5 / TRACKED_VALUES of the column's value count, regardless of row order.
TRACKED_VALUES = 6_000
HEAVY_HITTER_SHARE = 0.003


def estimate_distinct_counts(columns: ColumnSet) -> DataFrame:
    """Return the exact non-missing count and a HyperLogLog distinct count estimate for each column."""
    sketch = F.hll_sketch_agg(F.xxhash64("text", "number"), LOG2_REGISTERS)
    estimates = (
        columns.cells()
        .where(f"NOT ({IS_MISSING})")
        .groupBy(SLOT)
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )
    return columns.one_row_each(estimates).fillna(0)


def estimate_quantiles(columns: ColumnSet) -> DataFrame:
    """Return one estimate per numeric column and percentile, drawn from the column's finite values."""
    numeric_columns = columns.numbers()
    value = finite_or_null(F.col("number"))
    estimates = (
        numeric_columns.cells()
        .groupBy(SLOT)
        .agg(
            F.count(value).alias("value_count"),
            F.percentile_approx(
                value, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    return (
        numeric_columns.one_row_each(estimates)
        .select("*", F.posexplode(F.lit(list(PERCENTILES))).alias("index", "percent"))
        .selectExpr(
            "table_name",
            "column_name",
            "percent",
            "value_count",
            "estimates[index] AS estimate",
        )
        .fillna(0, ["value_count"])
    )


def find_heavy_hitters(
    columns: ColumnSet, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find strings exceeding ``min_share`` of a column's non-null values: the hot keys that skew joins.

    Counts are never underestimated, so there are no false negatives. Values slightly below the
    threshold may be included.
    """
    # Fewer than 1 / min_share values can exceed the threshold, so keeping twice that many captures them all.
    top_k = F.expr(f"approx_top_k(text, {round(2 / min_share)}, {TRACKED_VALUES})")
    estimates = (
        columns.texts()
        .cells()
        .where("text IS NOT NULL")
        .groupBy(SLOT)
        .agg(F.count("*").alias("value_count"), top_k.alias("top"))
    )
    candidates = estimates.selectExpr(
        SLOT, "inline(top) AS (value, approx_count)", "value_count"
    )
    return columns.label(
        candidates.where(F.col("approx_count") > F.col("value_count") * min_share)
    )
