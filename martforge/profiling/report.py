"""Build the full profile of a set of tables as a single report with one row per metric."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martforge.operators.combine import union_all
from martforge.operators.dedup import top_n_per_group
from martforge.profiling import association, numeric, rows, text, values
from martforge.profiling.alerts import column_alerts
from martforge.profiling.association import ColumnPairs
from martforge.profiling.columns import ColumnSet
from martforge.runtime import map_concurrently, materialize, run_concurrently
from martforge.sources.schemas import REVIEW_COMMENTS
from martforge.sources.store import TableLayout, Store

# Non-categorical text columns other than IDs and timestamps: free-text comments and an amount stored as a string.
HIGH_CARDINALITY_COLUMNS = (*REVIEW_COMMENTS, "payment_value")

# Dirty columns need profiling the most, so a simple majority of values is enough to infer the type.
_IS_TIME = "time_count > integer_count + decimal_count + text_count"
_IS_FREE_TEXT = "text_count > integer_count + decimal_count + time_count AND NOT endswith(column_name, '_id')"
_COLUMN = ("column_name",)
_PAIR = ("column_a", "column_b")


class Section(NamedTuple):
    """A report section. ``subject`` and ``item`` list its key columns within a table; the rest are metrics."""

    name: str
    compute: Callable[[], DataFrame]
    subject: Sequence[str] = _COLUMN
    item: Sequence[str] = ()


def build_full_report(
    columns: ColumnSet,
    non_categorical: Collection[str] = HIGH_CARDINALITY_COLUMNS,
    top_n_words: int = text.TOP_N_WORDS,
    top_n_duplicates: int = values.TOP_N_VALUES,
) -> DataFrame:
    """Compute all sections for all tables as ``table_name, section, subject, item, metric, number, text``.

    ``subject`` is the column or column pair, and ``item`` is the bin, rank or code point within it.
    A first pass counts values, numeric pairs, duplicate rows and missing-value patterns, and detects
    text columns that hold timestamps. The sections then run concurrently, mostly reusing those counts.

    Args:
        non_categorical: Text columns to exclude from categorical statistics. All other text columns except
            IDs and timestamps are treated as categorical, regardless of cardinality.
        top_n_words: Number of most frequent words to report per column.
        top_n_duplicates: Number of most duplicated rows to report per table. Totals include all duplicates.
    """
    counted_columns, numeric_columns, numeric_pairs, duplicates, patterns = (
        run_concurrently(
            columns.spark,
            columns.with_stored_counts,
            columns.numbers().with_stored_counts,
            lambda: ColumnPairs.within_tables(columns.numbers()).with_stored_counts(
                association.NUMBERS
            ),
            lambda: materialize(rows.find_all_duplicate_rows(columns)),
            lambda: materialize(rows.count_missing_patterns(columns)),
        )
    )
    summary, types, moments = run_concurrently(
        columns.spark,
        lambda: materialize(values.column_summary(counted_columns)),
        lambda: materialize(text.infer_text_types(counted_columns)),
        lambda: materialize(numeric.moments(numeric_columns)),
    )
    time_columns = _filter_columns(columns, types.where(_IS_TIME))
    free_text_columns = _filter_columns(
        columns, types.where(_IS_FREE_TEXT)
    ).with_stored_counts()
    categorical_columns = counted_columns.texts().where(
        lambda col: not (
            col.name.endswith("_id")
            or col.name in non_categorical
            or col in time_columns.columns
        )
    )
    categorical_pairs = ColumnPairs.within_tables(categorical_columns)
    mixed_pairs = ColumnPairs.texts_with_numbers(
        columns.where(lambda col: col.is_number or col in categorical_columns.columns)
    )

    def compute_mixed_associations() -> DataFrame:
        return association.mixed_associations(
            mixed_pairs.with_stored_counts(association.MIXED)
        )

    sections = [
        Section("correlation", lambda: association.correlations(numeric_pairs), _PAIR),
        Section(
            "association",
            lambda: association.category_associations(categorical_pairs),
            _PAIR,
        ),
        Section("mixed_association", compute_mixed_associations, _PAIR),
        Section(
            "interactions",
            lambda: association.interactions(numeric_pairs),
            _PAIR,
            ["bin_a", "bin_b"],
        ),
        Section("quantiles", lambda: numeric.quantiles(numeric_columns)),
        Section("histogram", lambda: numeric.histograms(numeric_columns), item=["bin"]),
        Section(
            "extreme_values",
            lambda: values.extreme_values(numeric_columns),
            item=["side", "position"],
        ),
        Section(
            "top_values",
            lambda: values.frequent_values(counted_columns),
            item=["position"],
        ),
        Section("imbalance", lambda: values.imbalance(categorical_columns)),
        Section(
            "overview", lambda: rows.table_overview(columns, duplicates, patterns), ()
        ),
        Section(
            "duplicates",
            lambda: _top_duplicates(duplicates, top_n_duplicates),
            (),
            ["position"],
        ),
        Section(
            "missing_patterns",
            lambda: rows.missing_patterns(patterns),
            ["missing_columns"],
        ),
        Section(
            "missing_correlation",
            lambda: rows.missing_correlation(columns, patterns),
            _PAIR,
        ),
        Section("text_length", lambda: text.length_stats(counted_columns)),
        Section("times", lambda: text.time_coverage(time_columns)),
        Section(
            "words",
            lambda: text.frequent_words(free_text_columns, top_n_words),
            item=["position"],
        ),
        Section(
            "characters",
            lambda: text.characters(free_text_columns),
            item=["code_point"],
        ),
        Section(
            "character_classes",
            lambda: text.character_classes(free_text_columns),
            item=["character_class"],
        ),
        Section("columns", lambda: summary),
        Section("text_types", lambda: types),
        Section("moments", lambda: moments),
        Section("alerts", lambda: column_alerts(summary, moments), item=["alert"]),
    ]
    return union_all(
        map_concurrently(
            columns.spark,
            lambda section: materialize(_unpivot_metrics(section)),
            sections,
        )
    )


def save_report(store: Store, name: str, report: DataFrame) -> DataFrame:
    """Overwrite the named report, partitioned by ``table_name``, and return the saved data."""
    return store.replace(
        name, report.repartition("table_name"), TableLayout("table_name")
    )


def _filter_columns(columns: ColumnSet, selection_df: DataFrame) -> ColumnSet:
    selected_keys = set(
        map(tuple, selection_df.select("table_name", "column_name").collect())
    )
    return columns.where(lambda column: (column.table, column.name) in selected_keys)


def _top_duplicates(duplicates: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(duplicates, ["table_name"], [F.desc("copies"), "row"], top_n)


def _unpivot_metrics(section: Section) -> DataFrame:
    results = section.compute()
    metric_exprs = [
        (
            f"'{field.name}', double({field.name}), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', double(NULL), string({field.name})"
        )
        for field in results.schema
        if field.name not in ("table_name", *section.subject, *section.item)
    ]
    return results.select(
        "table_name",
        F.lit(section.name).alias("section"),
        F.concat_ws(",", *section.subject).alias("subject"),
        F.concat_ws(",", *section.item).alias("item"),
        F.expr(
            f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (metric, number, text)"
        ),
    )
