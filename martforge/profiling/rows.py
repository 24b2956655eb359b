"""Row-level profiling: table sizes, exact duplicates and missing-value patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import nan_to_null, percent, safe_divide
from martforge.operators.combine import literal_table, union_all
from martforge.profiling.association import PAIR, ColumnPairs
from martforge.profiling.columns import ColumnSet, ProfiledColumn


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count in ``copies``. NaN is treated as null."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    normalized_df = df.withColumns({name: nan_to_null(name) for name in float_columns})
    return (
        normalized_df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )


def find_all_duplicate_rows(columns: ColumnSet) -> DataFrame:
    """Run ``find_duplicate_rows`` on each table and return ``table_name``, ``row`` (as JSON) and ``copies``."""
    return union_all(
        find_duplicate_rows(df).select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*df.columns)).alias("row"),
            "copies",
        )
        for table, df in columns.tables.items()
    )


def table_overview(
    columns: ColumnSet, duplicates: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Summarize the size, missing cells and duplicate rows of each table.

    ``duplicates`` comes from ``find_all_duplicate_rows`` and ``patterns`` from ``count_missing_patterns``.
    """
    column_counts = [
        (table, len(table_columns))
        for table, table_columns in columns.by_table().items()
    ]
    all_tables = literal_table(
        columns.spark, {"table_name": "string", "column_count": "int"}, column_counts
    )
    row_count = F.zeroifnull(F.sum("row_count"))
    column_count = F.max("column_count")
    missing_cells = F.expr("zeroifnull(sum(row_count * missing_count))")
    duplicate_count = F.expr("zeroifnull(sum(copies - 1))")
    return (
        union_all([all_tables, patterns, duplicates], allow_missing=True)
        .groupBy("table_name")
        .agg(
            row_count.alias("row_count"),
            column_count.alias("column_count"),
            missing_cells.alias("missing_cells"),
            percent(missing_cells, row_count * column_count).alias("missing_pct"),
            F.expr(
                "zeroifnull(sum(row_count) FILTER (WHERE missing_count > 0)) AS rows_with_missing"
            ),
            duplicate_count.alias("duplicate_rows"),
            percent(duplicate_count, row_count).alias("duplicate_pct"),
        )
    )


def missing_patterns(patterns: DataFrame) -> DataFrame:
    """Add each pattern's percentage of table rows to the output of ``count_missing_patterns``."""
    share = F.expr("100D * row_count / sum(row_count) OVER (PARTITION BY table_name)")
    return patterns.withColumn("share_pct", share)


def missing_correlation(columns: ColumnSet, patterns: DataFrame) -> DataFrame:
    """Compute the nullity correlation for each pair of partially missing columns within a table.

    Column pairs are joined to the small set of missing-value patterns rather than to the source rows.
    """
    a_is_missing, b_is_missing = (
        f"find_in_set(column_{side}, missing_columns) > 0" for side in "ab"
    )
    pair_names = ColumnPairs.within_tables(columns).names().drop(PAIR)
    pair_counts = (
        patterns.join(F.broadcast(pair_names), "table_name")
        .groupBy(*pair_names.columns)
        .agg(
            F.expr("sum(row_count) AS size"),
            F.expr(f"sum(if({a_is_missing}, row_count, 0)) AS missing_a"),
            F.expr(f"sum(if({b_is_missing}, row_count, 0)) AS missing_b"),
            F.expr(
                f"sum(if({a_is_missing} AND {b_is_missing}, row_count, 0)) AS missing_both"
            ),
        )
    )
    n, n_a, n_b, n_both = (
        F.col(name).cast("double")
        for name in ("size", "missing_a", "missing_b", "missing_both")
    )
    correlation = safe_divide(
        n * n_both - n_a * n_b, F.sqrt(n_a * (n - n_a) * (n_b * (n - n_b)))
    )
    return (
        pair_counts.withColumn("correlation", correlation)
        .where("correlation IS NOT NULL")
        .drop("size")
    )


def count_missing_patterns(columns: ColumnSet) -> DataFrame:
    """Count rows by table and exact set of columns with missing values. Complete rows have an empty pattern."""

    def build_row_patterns(
        table: str, table_columns: list[ProfiledColumn]
    ) -> DataFrame:
        sorted_columns = sorted(table_columns, key=lambda column: column.name)
        names_sql = ", ".join(
            f"if({column.value} IS NULL, '{column.name}', NULL)"
            for column in sorted_columns
        )
        count_sql = " + ".join(
            f"int({column.value} IS NULL)" for column in table_columns
        )
        return columns.tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"concat_ws(',', {names_sql}) AS missing_columns",
            f"{count_sql} AS missing_count",
        )

    patterns = union_all(
        build_row_patterns(table, table_columns)
        for table, table_columns in columns.by_table().items()
    )
    return patterns.groupBy(*patterns.columns).agg(F.count("*").alias("row_count"))
