"""Distribution statistics for numeric columns: moments, exact quantiles and histograms of finite values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import finite_or_null, safe_divide
from martforge.operators.combine import union_all
from martforge.operators.ordering import exact_quantiles
from martforge.profiling.columns import SLOT, ColumnSet
from martforge.runtime import materialize

PERCENTILES = (5, 25, 50, 75, 95)
HISTOGRAM_BINS = 50


def moments(columns: ColumnSet) -> DataFrame:
    """Compute descriptive statistics per numeric column, including sample variance, skewness and kurtosis."""
    numeric_columns = columns.numbers()
    cells = numeric_columns.weighted_cells().withColumn(
        "value", finite_or_null(F.col("number"))
    )
    value_count = _count_rows_where("value IS NOT NULL")
    total = F.expr("sum(value * rows)")
    mean = safe_divide(total, value_count)
    if numeric_columns.stored_counts is None:
        raw_variance = F.var_samp("value")
        skewness = F.skewness("value")
        kurtosis = F.kurtosis("value")
    else:
        # The built-in aggregates do not support weights. Two passes over the counts cost less than a table rescan.
        cells = cells.join(
            F.broadcast(cells.groupBy(SLOT).agg(mean.alias("centre"))), SLOT
        )
        m2, m3, m4 = (
            safe_divide(F.expr(f"sum(rows * pow(value - centre, {k}))"), value_count)
            for k in (2, 3, 4)
        )
        raw_variance = m2 * safe_divide(value_count, value_count - 1)
        skewness = safe_divide(m3, m2**1.5)
        kurtosis = safe_divide(m4, m2**2) - 3
    variance = F.when(
        value_count > 1,
        F.when(F.expr("min(value) = max(value)"), 0.0).otherwise(raw_variance),
    )
    stats = cells.groupBy(SLOT).agg(
        value_count.alias("value_count"),
        _count_rows_where("number IS NOT NULL AND value IS NULL").alias(
            "infinite_count"
        ),
        _count_rows_where("value = 0").alias("zero_count"),
        _count_rows_where("value < 0").alias("negative_count"),
        total.alias("total"),
        mean.alias("mean"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("max(value) - min(value) AS value_range"),
        variance.alias("variance"),
        F.sqrt(variance).alias("std_dev"),
        safe_divide(F.sqrt(variance), mean).alias("cv"),
        skewness.alias("skewness"),
        kurtosis.alias("kurtosis"),
    )
    n = F.col("value_count").cast("double")

    def guard_shape_statistic(min_count: int, statistic: Column) -> Column:
        return F.when(
            n >= min_count, F.when(F.col("value_range") == 0, 0.0).otherwise(statistic)
        )

    corrected_stats = stats.withColumns(
        {
            "skewness": guard_shape_statistic(
                3, safe_divide(F.col("skewness") * F.sqrt(n * (n - 1)), n - 2)
            ),
            "kurtosis": guard_shape_statistic(
                4,
                safe_divide(
                    (n - 1) * ((n + 1) * F.col("kurtosis") + 6), (n - 2) * (n - 3)
                ),
            ),
        }
    )
    zero_fill_columns = [
        "value_count",
        "infinite_count",
        "zero_count",
        "negative_count",
        "total",
    ]
    return numeric_columns.one_row_each(corrected_stats).fillna(0, zero_fill_columns)


def _count_rows_where(condition: str) -> Column:
    return F.expr(f"sum(if({condition}, rows, 0))")


def quantiles(columns: ColumnSet) -> DataFrame:
    """Compute exact quantiles, interquartile range and median absolute deviation per numeric column.

    The source tables are scanned once. Both passes (the median, then the deviations from it) run
    over the materialized value counts.
    """
    numeric_columns = columns.numbers().with_stored_counts()
    counts = (
        numeric_columns.value_counts()
        .select(SLOT, finite_or_null(F.col("number")).alias("value"), "rows")
        .dropna()
    )
    quantiles_df = materialize(
        exact_quantiles(
            counts,
            [SLOT],
            {f"p{percent:02d}": percent / 100 for percent in PERCENTILES},
        )
    )
    deviations = (
        counts.join(F.broadcast(quantiles_df.select(SLOT, "p50")), SLOT)
        .groupBy(SLOT, F.expr("abs(value - p50) AS value"))
        .agg(F.sum("rows").alias("rows"))
    )
    mad_df = exact_quantiles(deviations, [SLOT], {"mad": 0.5}).select(SLOT, "mad")
    stats = quantiles_df.withColumn("iqr", F.expr("p75 - p25")).join(
        F.broadcast(mad_df), SLOT
    )
    return numeric_columns.one_row_each(
        stats.withColumnRenamed("group_rows", "value_count")
    ).fillna(0, ["value_count"])


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return a value's zero-based bin index. ``high`` maps to the last bin, or to bin 0 if it equals ``low``."""
    return F.least(
        F.zeroifnull(F.floor(safe_divide((value - low) * num_bins, high - low))),
        F.lit(num_bins - 1),
    ).cast("int")


def histograms(columns: ColumnSet, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram from min to max for each numeric column, including empty bins."""
    values = (
        columns.numbers()
        .weighted_cells()
        .select(SLOT, finite_or_null(F.col("number")).alias("value"), "rows")
        .dropna()
    )
    bounds = materialize(
        values.groupBy(SLOT).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )

    binned_df = values.join(F.broadcast(bounds), SLOT).select(
        SLOT,
        equal_width_bin(F.col("value"), F.col("low"), F.col("high"), num_bins).alias(
            "bin"
        ),
        "rows",
    )
    all_bins = bounds.selectExpr(
        SLOT,
        f"explode(sequence(0, if(low = high, 0, {num_bins - 1}))) AS bin",
        "0 AS rows",
    )
    bin_counts = (
        union_all([binned_df, all_bins])
        .groupBy(SLOT, "bin")
        .agg(F.sum("rows").alias("value_count"))
    )
    return columns.label(
        bin_counts.join(F.broadcast(bounds), SLOT).selectExpr(
            SLOT,
            "bin",
            f"low + bin * (high - low) / {num_bins} AS lower_edge",
            f"low + (bin + 1) * (high - low) / {num_bins} AS upper_edge",
            "value_count",
        )
    )
