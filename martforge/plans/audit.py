"""Control totals computed from the stored layers for reconciliation with the source system."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.jobs import JOBS
from martforge.mart import Layers
from martforge.operators.combine import literal_table, quoted, union_all
from martforge.profiling.columns import ColumnSet
from martforge.profiling.values import column_counts
from martforge.runtime import map_concurrently
from martforge.sources.schemas import EXPORTS, LOADED_AT
from martforge.sources.store import Store
from martforge.warehouse.schema import STAR


def staging_column_stats(staging: Store) -> DataFrame:
    """Count rows, nulls, distinct values and characters per staged column to detect lost or corrupted text."""
    return column_counts(ColumnSet.staged(staging.read)).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "missing_count AS null_count",
        "distinct_count",
        "total_chars",
    )


def compute_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, type, counts and numeric min/max of each column in the given staged tables."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        fields = [
            (position, name, data_type)
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        stack_args = ", ".join(
            f"{position}, {_typed_value_sql(quoted(name), data_type)}"
            for position, name, data_type in fields
        )
        stats_df = (
            df.selectExpr(
                f"stack({len(fields)}, {stack_args}) AS (position, text, whole, number)"
            )
            .groupBy("position", "text", "whole", "number")
            .count()
            .withColumn("number", F.expr("coalesce(number, double(whole))"))
            .groupBy("position")
            .agg(
                F.expr("sum(count) AS row_count"),
                F.expr(
                    "sum(count) FILTER (WHERE text IS NULL AND number IS NULL) AS null_count"
                ),
                F.expr(
                    "count_if(text IS NOT NULL OR number IS NOT NULL) AS distinct_count"
                ),
                F.expr("min(number) AS min_number"),
                F.expr("max(number) AS max_number"),
            )
        )
        metadata_schema = {
            "position": "int",
            "column_name": "string",
            "data_type": "string",
        }
        return (
            literal_table(df.sparkSession, metadata_schema, fields)
            .join(stats_df, "position", "left")
            .fillna(0, ["row_count", "null_count", "distinct_count"])
            .select(
                F.lit(table).alias("table_name"),
                "column_name",
                "position",
                "data_type",
                *stats_df.columns[1:],
            )
        )

    return union_all(
        profile_table(table, df.drop(LOADED_AT)) for table, df in tables.items()
    )


def compute_layer_stats(
    layers: Layers, layer_names: Sequence[str] = Layers._fields
) -> DataFrame:
    """Count rows and null cells per table in the given layers, reading the Parquet paths as an external tool would."""
    table_specs = [
        *(("staging", table, None) for table in EXPORTS),
        *(("clean", table, None) for table in JOBS),
        *(("warehouse", table.name, list(table.columns)) for table in STAR),
    ]

    def compute_totals(layer: str, table: str, columns: list[str] | None) -> DataFrame:
        store = getattr(layers, layer)
        df = store.spark.read.parquet(store.path(table)).drop(LOADED_AT)
        null_count_sql = " + ".join(
            f"int({quoted(name)} IS NULL)" for name in columns or df.columns
        )
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"zeroifnull(sum({null_count_sql})) AS null_cells",
        )

    selected_specs = [spec for spec in table_specs if spec[0] in layer_names]
    return union_all(
        map_concurrently(
            layers.clean.spark, lambda spec: compute_totals(*spec), selected_specs
        )
    )


def _typed_value_sql(column: str, data_type: str) -> str:
    """Build SQL for a (string, bigint, double) triple with two nulls. Doubles alone lose precision on large integers."""
    if data_type in ("int", "bigint"):
        return f"string(NULL), bigint({column}), double(NULL)"
    if data_type == "double":
        return f"string(NULL), bigint(NULL), {column}"
    return f"string({column}), bigint(NULL), double(NULL)"
