"""Data quality checks on raw staged rows, before deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.cleaning import orders, reviews
from martforge.cleaning.jobs import JOBS
from martforge.cleaning.products import CATEGORY
from martforge.functions.numbers import parse_number
from martforge.functions.text import normalize_label
from martforge.functions.times import parse_time, seconds_between
from martforge.operators.combine import aggregate_rows, literal_table, union_all
from martforge.operators.skew import HotKeys
from martforge.profiling.columns import SLOT, ColumnSet
from martforge.runtime import map_concurrently
from martforge.sources.raw import Tables, raw_name
from martforge.sources.schemas import (
    PAYMENT_NUMBERS,
    PRODUCT_COUNTS,
    PRODUCT_SIZES,
    SOURCE_ROW,
    TIME_COLUMNS,
    business_columns,
)

TIMELINES = {
    "orders": orders.TIMELINE_FLAGS,
    "reviews": {"answer_before_review_creation": (reviews.ANSWERED, reviews.CREATED)},
}

# SQL comparisons that flag a value as (too low, too high), per column.
OUT_OF_RANGE = {
    "products": dict.fromkeys(PRODUCT_SIZES, ("<= 0", None))
    | dict.fromkeys(PRODUCT_COUNTS, ("< 0", None)),
    "order_items": {"price": ("<= 0", None), "freight_value": ("< 0", None)},
    "reviews": {"review_score": ("< 1", "> 5")},
}

# Lookup joins used by cleaning and the warehouse: (left table, right table, join key).
LOOKUPS = {
    "items_orders": ("order_items", "orders", "order_id"),
    "orders_customers": ("orders", "customers", "customer_id"),
    "items_products": ("order_items", "products", "product_id"),
    "items_sellers": ("order_items", "sellers", "seller_id"),
    "products_categories": ("products", "categories", CATEGORY),
}


def find_duplicate_keys(staging: Tables) -> DataFrame:
    """Return duplicate business keys with their row count and number of distinct versions."""
    keyed_tables = [
        (table, staging(table), job.screen.key)
        for table, job in JOBS.items()
        if job.screen.key
    ]
    return union_all(
        map_concurrently(
            staging("orders").sparkSession,
            lambda args: _find_duplicate_keys(*args),
            keyed_tables,
        )
    )


def _find_duplicate_keys(
    table: str, staged_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    versions_df = (
        HotKeys(staged_df)
        .cluster(staged_df.dropna(subset=key_columns), *key_columns)
        .groupBy(*business_columns(staged_df.columns))
        .agg(F.count("*").alias("copies"), F.min(SOURCE_ROW).alias(SOURCE_ROW))
    )
    return (
        versions_df.groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min(SOURCE_ROW).alias(SOURCE_ROW),
        )
        .where("copies > 1")
        .selectExpr(
            f"'{raw_name(table)}' AS table_name",
            f"{key_columns[0]} AS key_id",
            (
                f"string({key_columns[1]}) AS key_part"
                if key_columns[1:]
                else "'' AS key_part"
            ),
            "copies",
            "versions",
            f"{SOURCE_ROW} AS first_source_row",
        )
    )


def count_parse_failures(staging: Tables) -> DataFrame:
    """Count parse failures per timestamp or numeric column and report the most frequent invalid value."""
    columns = ColumnSet.staged(staging, {**TIME_COLUMNS, "payments": PAYMENT_NUMBERS})
    text = F.col("text")
    is_number = columns.named(*PAYMENT_NUMBERS).owns_cell()
    is_parsed = F.when(is_number, parse_number(text).isNotNull()).otherwise(
        parse_time(text).isNotNull()
    )
    # Collapse valid values into one group per column so that only invalid values are shuffled.
    outcomes_df = (
        columns.cells()
        .select(
            SLOT,
            text.isNull().alias("is_null"),
            F.when(~is_parsed, text).alias("failure"),
        )
        .groupBy(SLOT, "is_null", "failure")
        .agg(F.count("*").alias("rows"))
    )
    top_failure = F.expr(
        "min(struct(-rows AS rarity, failure)) FILTER (WHERE failure IS NOT NULL)"
    )
    counts_df = outcomes_df.groupBy(SLOT).agg(
        F.expr("sum(rows) FILTER (WHERE is_null) AS null_count"),
        F.expr(
            "sum(rows) FILTER (WHERE NOT is_null AND failure IS NULL) AS parsed_count"
        ),
        F.expr("sum(rows) FILTER (WHERE failure IS NOT NULL) AS failed_count"),
        top_failure["failure"].alias("commonest_failure"),
        (-top_failure["rarity"]).alias("commonest_count"),
    )
    return columns.one_row_each(counts_df).fillna(0)


def count_timeline_violations(staging: Tables) -> DataFrame:
    """Count out-of-order timestamps per event pair and report the largest violation in seconds."""

    def check_table(table: str) -> DataFrame:
        parsed_df = staging(table).withColumns(
            {name: parse_time(F.col(name)) for name in TIME_COLUMNS[table]}
        )
        time_diffs_df = parsed_df.select(
            [
                seconds_between(*map(F.col, time_columns)).alias(rule)
                for rule, time_columns in TIMELINES[table].items()
            ]
        )
        return aggregate_rows(
            time_diffs_df,
            (
                f"'{rule}' AS rule, count({rule}) AS rows_compared, count_if({rule} > 0) AS violations,"
                f" max({rule}) FILTER (WHERE {rule} > 0) AS worst_seconds"
                for rule in TIMELINES[table]
            ),
        )

    return union_all(map(check_table, TIMELINES))


def values_out_of_range(staging: Tables) -> DataFrame:
    """Report missing and out-of-range counts, plus the min and max, for each size, amount and score column."""

    def build_range_check_sql(
        table: str, name: str, too_low: str, too_high: str | None
    ) -> str:
        value = f"nanvl(double({name}), NULL)"
        return (
            f"'{raw_name(table)}' AS table_name, '{name}' AS column_name, count_if({value} IS NULL) AS missing_count,"
            f" count_if({value} {too_low}) AS too_low, count_if({value} {too_high or '= NULL'}) AS too_high,"
            f" min({value}) AS min_value, max({value}) AS max_value"
        )

    return union_all(
        aggregate_rows(
            staging(table),
            (
                build_range_check_sql(table, name, *limits)
                for name, limits in columns.items()
            ),
        )
        for table, columns in OUT_OF_RANGE.items()
    )


def lookup_fan_out(staging: Tables) -> DataFrame:
    """Report the fan-out and unmatched rows each lookup would have on staged data without deduplication.

    The joins are not executed: their cardinality is derived from the row counts per key on each side.
    """

    def select_join_keys(
        name: str, table: str, join_key: str, is_left: bool
    ) -> DataFrame:
        return staging(table).select(
            F.lit(name).alias("lookup"),
            (
                normalize_label(join_key) if join_key == CATEGORY else F.col(join_key)
            ).alias("key"),
            F.lit(is_left).alias("is_left"),
        )

    join_key_dfs = [
        select_join_keys(name, table, join_key, is_left)
        for name, (left, right, join_key) in LOOKUPS.items()
        for table, is_left in ((left, True), (right, False))
    ]
    lookup_names_df = literal_table(
        join_key_dfs[0].sparkSession, {"lookup": "string"}, zip(LOOKUPS)
    )
    key_counts_df = (
        union_all([*join_key_dfs, lookup_names_df], allow_missing=True)
        .groupBy("lookup", "key")
        .agg(
            F.expr("count_if(is_left) AS rows"),
            F.expr("count_if(NOT is_left AND key IS NOT NULL) AS matches"),
        )
    )

    def sum_left_rows(weight: str) -> Column:
        return F.expr(f"sum(rows * bigint({weight}))")

    return key_counts_df.groupBy("lookup").agg(
        sum_left_rows("1").alias("left_rows"),
        sum_left_rows("matches = 0").alias("unmatched_rows"),
        sum_left_rows("matches > 1").alias("multiplied_rows"),
        sum_left_rows("greatest(matches, 1)").alias("joined_rows"),
        F.expr("max(if(rows > 0, matches, 0)) AS max_matches"),
        (sum_left_rows("matches > 1") == 0).alias("keeps_row_count"),
    )
