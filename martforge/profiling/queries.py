"""Queries that compute each profile section from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.mart import Mart
from martforge.profiling import association, numeric, rows, sketches, text, values
from martforge.profiling.alerts import column_alerts
from martforge.profiling.association import ColumnPairs
from martforge.profiling.columns import ColumnSet, ColumnSelection
from martforge.profiling.report import build_full_report, save_report
from martforge.sources.schemas import (
    EXPORTS,
    PRODUCT_COUNTS,
    PRODUCT_SIZES,
    REVIEW_COMMENTS,
    SOURCE_ROW,
    TIME_COLUMNS,
)
from martforge.sources.store import scratch_store

NUMERIC_TABLES = (
    "customers",
    "geolocation",
    "order_items",
    "reviews",
    "products",
    "sellers",
)
MULTI_NUMERIC_TABLES = ("order_items", "products", "geolocation")
FREE_TEXT_COLUMNS = {
    "reviews": REVIEW_COMMENTS,
    "customers": ["customer_city"],
    "sellers": ["seller_city"],
    "geolocation": ["geolocation_city"],
    "products": ["product_category_name"],
}
CATEGORICAL_COLUMNS = {
    "customers": ["customer_city", "customer_state"],
    "sellers": ["seller_city", "seller_state"],
    "geolocation": ["geolocation_city", "geolocation_state"],
    "payments": ["payment_type", "payment_installments", "payment_sequential"],
}
MIXED_ASSOCIATION_COLUMNS = {
    "products": ["product_category_name", *PRODUCT_SIZES, *PRODUCT_COUNTS],
    "geolocation": [
        "geolocation_state",
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ],
}
JOIN_KEY_COLUMNS = {
    "order_items": ["order_id", "product_id", "seller_id"],
    "customers": ["customer_unique_id"],
}


def _load_columns(
    spark: SparkSession, folder: str, wanted: ColumnSelection = tuple(EXPORTS)
) -> ColumnSet:
    return ColumnSet.staged(Mart(spark, folder).exported, wanted)


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Save a report of each staged column's type, missing values and cardinality, partitioned by table."""
    return save_report(
        scratch_store(spark, "reports"),
        "columns",
        values.column_summary(_load_columns(spark, folder)),
    )


def profile_full_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the full profile of all staged tables as a single report with one row per metric."""
    return save_report(
        scratch_store(spark, "reports"),
        "profile",
        build_full_report(_load_columns(spark, folder)),
    )


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, missing cells and duplicate rows of each staged table."""
    columns = _load_columns(spark, folder)
    return rows.table_overview(
        columns,
        rows.find_all_duplicate_rows(columns),
        rows.count_missing_patterns(columns),
    )


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicate rows in the geolocation table, which has no primary key."""
    return rows.find_duplicate_rows(Mart(spark, folder).staged("geolocation"))


def profile_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each combination of missing values occurs in each staged table."""
    return rows.missing_patterns(
        rows.count_missing_patterns(_load_columns(spark, folder))
    )


def profile_missing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nullity correlation between column pairs."""
    columns = _load_columns(spark, folder)
    return rows.missing_correlation(columns, rows.count_missing_patterns(columns))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute descriptive statistics, skewness and kurtosis for each numeric column."""
    return numeric.moments(_load_columns(spark, folder, NUMERIC_TABLES))


def profile_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles, IQR and median absolute deviation for each numeric column."""
    return numeric.quantiles(_load_columns(spark, folder, NUMERIC_TABLES))


def profile_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column."""
    return numeric.histograms(_load_columns(spark, folder, NUMERIC_TABLES))


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent values of each text and integer column."""
    return values.frequent_values(_load_columns(spark, folder))


def profile_extreme_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 lowest and 10 highest distinct values of each numeric column."""
    return values.extreme_values(_load_columns(spark, folder, NUMERIC_TABLES))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 staged products by each of weight, length, height and width, flagging incomplete rows."""
    attribute_columns = ("product_category_name", *PRODUCT_SIZES)
    products = (
        Mart(spark, folder)
        .staged("products")
        .select(SOURCE_ROW, "product_id", *attribute_columns)
    )
    top_products = values.top_rows_by_measure(products, PRODUCT_SIZES, SOURCE_ROW)
    return top_products.withColumn(
        "is_incomplete", F.greatest(*map(F.isnull, attribute_columns))
    )


def profile_text_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer which text columns contain numbers or timestamps."""
    return text.infer_text_types(_load_columns(spark, folder))


def profile_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute length statistics for each text column."""
    return text.length_stats(_load_columns(spark, folder))


def profile_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range and date coverage of each timestamp column."""
    return text.time_coverage(_load_columns(spark, folder, TIME_COLUMNS))


def profile_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent words in review titles and in review messages."""
    return text.frequent_words(
        _load_columns(spark, folder, {"reviews": REVIEW_COMMENTS})
    ).drop("table_name")


def profile_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute character frequencies in free-text columns to reveal unusual whitespace and Unicode scripts."""
    return text.characters(_load_columns(spark, folder, FREE_TEXT_COLUMNS))


def profile_character_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of letters, digits, punctuation, symbols and spaces in each free-text column."""
    return text.character_classes(_load_columns(spark, folder, FREE_TEXT_COLUMNS))


def profile_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the class imbalance of each categorical column."""
    return values.imbalance(
        _load_columns(spark, folder, CATEGORICAL_COLUMNS | {"orders": ["order_status"]})
    )


def profile_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10x10 histogram for each pair of numeric columns within a table."""
    return association.interactions(
        ColumnPairs.within_tables(
            _load_columns(spark, folder, MULTI_NUMERIC_TABLES).numbers()
        )
    )


def profile_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the numeric columns of each table."""
    return association.correlations(
        ColumnPairs.within_tables(
            _load_columns(spark, folder, MULTI_NUMERIC_TABLES).numbers()
        )
    )


def profile_cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association between categorical columns using Cramér's V."""
    return association.category_associations(
        ColumnPairs.in_order(_load_columns(spark, folder, CATEGORICAL_COLUMNS))
    )


def profile_mixed_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association between a categorical column and each binned numeric column."""
    columns = _load_columns(spark, folder, MIXED_ASSOCIATION_COLUMNS)
    return association.mixed_associations(ColumnPairs.texts_with_numbers(columns))


def profile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag constant, unique, skewed and high-cardinality columns, and those with many missing values or zeros."""
    columns = _load_columns(spark, folder)
    return column_alerts(values.column_summary(columns), numeric.moments(columns))


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each column without shuffling its values."""
    return sketches.estimate_distinct_counts(_load_columns(spark, folder))


def profile_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quantiles of each numeric column without sorting."""
    return sketches.estimate_quantiles(_load_columns(spark, folder, NUMERIC_TABLES))


def profile_frequent_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the join key columns without computing an exact count per key."""
    return sketches.find_heavy_hitters(_load_columns(spark, folder, JOIN_KEY_COLUMNS))
