"""Statistics derived from value counts: cardinality, imbalance, and frequent and extreme values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import nan_to_null, percent
from martforge.operators.combine import union_all
from martforge.operators.dedup import top_n_per_group
from martforge.profiling.columns import IS_MISSING, SLOT, ColumnSet

TOP_N_VALUES = 10


def column_counts(columns: ColumnSet) -> DataFrame:
    """Count rows and missing, distinct and singleton values per column, plus total characters for text columns."""
    counts = (
        columns.value_counts()
        .groupBy(SLOT)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr(f"sum(rows) FILTER (WHERE {IS_MISSING}) AS missing_count"),
            F.expr(f"count_if(NOT ({IS_MISSING})) AS distinct_count"),
            F.expr(f"count_if(NOT ({IS_MISSING}) AND rows = 1) AS single_count"),
            F.expr("sum(rows * length(text)) AS total_chars"),
        )
    )
    labelled_counts = columns.one_row_each(counts, with_type=True).fillna(0)
    return labelled_counts.withColumn(
        "total_chars", F.expr("if(data_type = 'string', total_chars, NULL)")
    )


def column_summary(columns: ColumnSet) -> DataFrame:
    """Summarize the data type, completeness and cardinality of each column."""
    row_count = F.col("row_count")
    missing_count = F.col("missing_count")
    distinct_count = F.col("distinct_count")
    return column_counts(columns).select(
        "table_name",
        "column_name",
        "data_type",
        row_count,
        missing_count,
        percent(missing_count, row_count).alias("missing_pct"),
        distinct_count,
        percent(distinct_count, row_count - missing_count).alias("distinct_pct"),
        "single_count",
    )


def imbalance(columns: ColumnSet) -> DataFrame:
    """Compute each column's entropy and an imbalance score from 0 (uniform) to 1 (dominated by one value)."""
    entropy_df = (
        columns.value_counts()
        .where(f"NOT ({IS_MISSING})")
        .groupBy(SLOT)
        .agg(
            F.expr("count(*) AS distinct_count"),
            F.expr(
                "greatest(log2(sum(rows)) - sum(rows * log2(rows)) / sum(rows), 0) AS entropy_bits"
            ),
        )
    )
    scores = entropy_df.withColumn(
        "imbalance", F.expr("1 - try_divide(entropy_bits, log2(distinct_count))")
    )
    return columns.one_row_each(scores).fillna(0, ["distinct_count"])


def frequent_values(columns: ColumnSet, top_n: int = TOP_N_VALUES) -> DataFrame:
    """Return the most frequent values of each text and integer column, with their percentage of table rows."""
    discrete_columns = columns.where(
        lambda column: column.is_integer or not column.is_number
    )
    counts = discrete_columns.value_counts().where(f"NOT ({IS_MISSING})")
    counts = counts.selectExpr(
        SLOT, "coalesce(text, string(bigint(number))) AS value", "rows AS value_count"
    )
    top_values = top_n_per_group(
        counts, [SLOT], [F.desc("value_count"), "value"], top_n
    )
    table_rows = union_all(
        df.select(F.lit(name).alias("table_name"))
        for name, df in columns.tables.items()
    )
    return (
        discrete_columns.label(
            top_values.select(SLOT, "position", "value", "value_count")
        )
        .join(F.broadcast(table_rows.groupBy("table_name").count()), "table_name")
        .withColumn("share_pct", percent(F.col("value_count"), F.col("count")))
        .drop("count")
    )


def extreme_values(columns: ColumnSet, top_n: int = TOP_N_VALUES) -> DataFrame:
    """Return the lowest and highest distinct values of each numeric column, with their counts."""
    counts = columns.numbers().value_counts().where("number IS NOT NULL")
    candidates = counts.selectExpr(
        "*", "stack(2, 'low', number, 'high', -number) AS (side, distance)"
    )
    extremes = top_n_per_group(candidates, [SLOT, "side"], ["distance"], top_n)
    return columns.label(
        extremes.selectExpr(
            SLOT, "side", "position", "number AS value", "rows AS value_count"
        )
    )


def top_rows_by_measure(
    df: DataFrame, measures: Sequence[str], tiebreaker: str, top_n: int = TOP_N_VALUES
) -> DataFrame:
    """Return the top rows by each measure with all columns, to help distinguish outliers from data entry errors."""
    normalized_df = df.withColumns({name: nan_to_null(name) for name in measures})
    stack_args = ", ".join(f"'{name}', {name}" for name in measures)
    unpivoted_df = normalized_df.selectExpr(
        "*", f"stack({len(measures)}, {stack_args}) AS (measure, size)"
    ).where("size IS NOT NULL")
    return top_n_per_group(
        unpivoted_df, ["measure"], [F.desc("size"), tiebreaker], top_n
    ).select("measure", "position", *df.columns)
