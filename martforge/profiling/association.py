"""Pairwise association measures for the columns of a table: correlations and Cramer's V.

The number of column pairs depends only on the schema. Each pair's rows are first aggregated into
joint value counts. A value that co-occurs with many distinct values is still a hot key downstream,
so the counts are joined to their marginal totals with the skew-aware ``lookup``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import safe_divide
from martforge.operators.combine import literal_table, union_all
from martforge.operators.lookup import lookup
from martforge.operators.ordering import rank_values
from martforge.operators.skew import HotKeys
from martforge.profiling.columns import ColumnSet, ProfiledColumn
from martforge.profiling.numeric import equal_width_bin
from martforge.runtime import spill

PAIR = "pair"
ASSOCIATION_BINS = 10
NUMBERS = ("double", "double")
TEXTS = ("string", "string")
MIXED = ("string", "double")
_SIDES = ("a", "b")


@dataclass(frozen=True)
class ColumnPairs:
    """Pairs of columns from the same table. Precomputed joint counts avoid a scan for each statistic."""

    columns: ColumnSet
    pairs: Sequence[tuple[ProfiledColumn, ProfiledColumn]]
    stored_counts: DataFrame | None = None

    @classmethod
    def within_tables(cls, columns: ColumnSet) -> "ColumnPairs":
        """Build all column pairs within each table, ordering each pair by column name."""
        sorted_groups = (
            sorted(group, key=lambda column: column.name)
            for group in columns.by_table().values()
        )
        return cls(
            columns,
            [pair for group in sorted_groups for pair in combinations(group, 2)],
        )

    @classmethod
    def in_order(cls, columns: ColumnSet) -> "ColumnPairs":
        """Build all column pairs within each table, preserving schema order."""
        return cls(
            columns,
            [
                pair
                for group in columns.by_table().values()
                for pair in combinations(group, 2)
            ],
        )

    @classmethod
    def texts_with_numbers(cls, columns: ColumnSet) -> "ColumnPairs":
        """Pair each text column with each numeric column in the same table."""
        numeric_by_table = columns.numbers().by_table()
        return cls(
            columns,
            [
                (a, b)
                for a in columns.texts().columns
                for b in numeric_by_table.get(a.table, ())
            ],
        )

    def values(self, data_types: tuple[str, str]) -> DataFrame:
        """Return ``pair``, ``a``, ``b`` and the weight ``rows``, excluding rows with a null or non-finite value."""
        if self.stored_counts is not None:
            return self.stored_counts
        unpivoted_dfs = [
            literal_table(
                self.columns.spark, {PAIR: "int", **dict(zip(_SIDES, data_types))}, []
            )
        ]
        for table, df in self.columns.tables.items():
            stack_args = [
                f"{pair_id}, {a.value}, {b.value}"
                for pair_id, (a, b) in enumerate(self.pairs)
                if a.table == table
            ]
            if stack_args:
                unpivoted_dfs.append(
                    df.selectExpr(
                        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({PAIR}, a, b)"
                    )
                )
        validity_conditions = (
            (
                f"abs({side}) < double('inf')"
                if data_type == "double"
                else f"{side} IS NOT NULL"
            )
            for side, data_type in zip(_SIDES, data_types)
        )
        return (
            union_all(unpivoted_dfs)
            .where(" AND ".join(validity_conditions))
            .withColumn("rows", F.lit(1))
        )

    def with_stored_counts(self, data_types: tuple[str, str]) -> "ColumnPairs":
        """Return these pairs with their joint counts materialized for reuse across passes."""
        return (
            replace(self, stored_counts=_contingency_counts(self.values(data_types)))
            if self.stored_counts is None
            else self
        )

    def names(self) -> DataFrame:
        """Return one row per pair with ``pair``, ``table_name``, ``column_a`` and ``column_b``."""
        return literal_table(
            self.columns.spark,
            {
                PAIR: "int",
                "table_name": "string",
                "column_a": "string",
                "column_b": "string",
            },
            [
                (pair_id, a.table, a.name, b.name)
                for pair_id, (a, b) in enumerate(self.pairs)
            ],
        )

    def one_row_each(self, results_df: DataFrame) -> DataFrame:
        """Replace ``pair`` with table and column names in per-pair results. Pairs with no result get nulls."""
        return self.names().join(F.broadcast(results_df), PAIR, "left").drop(PAIR)


def correlations(pairs: ColumnPairs) -> DataFrame:
    """Compute Pearson and Spearman correlations for pairs of numeric columns.

    Ranks are exact, ties get their average rank, and only rows with both values present are
    ranked. Values are centered before squaring to avoid precision loss on large numbers.
    """
    counts_df = pairs.with_stored_counts(NUMBERS).values(NUMBERS)
    grouped_values = counts_df.unpivot(
        [PAIR, "rows"], list(_SIDES), "side", "value"
    ).groupBy(PAIR, "side", "value")
    ranks_df = rank_values(
        grouped_values.agg(F.sum("rows").alias("rows")), [PAIR, "side"]
    )
    ranks_df = spill(
        ranks_df.selectExpr(
            PAIR, "side", "value", "rows_below + (rows - group_rows) / 2 AS rank"
        )
    )

    # Use a null mean for constant columns so that their coefficients are null.
    means_df = counts_df.groupBy(PAIR).agg(
        F.expr("if(min(a) < max(a), sum(rows * a) / sum(rows), NULL) AS mean_a"),
        F.expr("if(min(b) < max(b), sum(rows * b) / sum(rows), NULL) AS mean_b"),
    )
    ranked_df = counts_df
    for side in _SIDES:
        side_ranks_df = ranks_df.where(F.col("side") == side).selectExpr(
            PAIR, f"value AS {side}", f"rank AS rank_{side}"
        )
        ranked_df = lookup(
            ranked_df,
            side_ranks_df,
            [PAIR, side],
            "inner",
            spread_by=_SIDES,
            hot=HotKeys(counts_df),
        )
    results_df = (
        ranked_df.join(F.broadcast(means_df), PAIR)
        .groupBy(PAIR)
        .agg(
            F.sum("rows").alias("pair_count"),
            _weighted_correlation(F.expr("a - mean_a"), F.expr("b - mean_b")).alias(
                "pearson"
            ),
            _weighted_correlation(F.col("rank_a"), F.col("rank_b")).alias("spearman"),
        )
    )
    return pairs.one_row_each(results_df).fillna(0, ["pair_count"])


def category_associations(pairs: ColumnPairs) -> DataFrame:
    """Compute chi-square and Cramer's V for pairs of text columns."""
    return _cramers_v(pairs, pairs.values(TEXTS))


def mixed_associations(
    pairs: ColumnPairs, num_bins: int = ASSOCIATION_BINS
) -> DataFrame:
    """Compute chi-square and Cramer's V for text/numeric pairs, using equal-width bins for the numeric column."""
    values_df = pairs.values(MIXED)
    bounds_df = values_df.groupBy(PAIR).agg(
        F.min("b").alias("low"), F.max("b").alias("high")
    )
    bin_index = equal_width_bin(F.col("b"), F.col("low"), F.col("high"), num_bins)
    return _cramers_v(
        pairs, values_df.join(F.broadcast(bounds_df), PAIR).withColumn("b", bin_index)
    )


def interactions(pairs: ColumnPairs, num_bins: int = ASSOCIATION_BINS) -> DataFrame:
    """Compute a 2D histogram for each numeric pair as an alternative to a scatter plot. Empty bins are omitted."""
    values_df = pairs.values(NUMBERS)
    bounds_df = values_df.groupBy(PAIR).agg(
        *(F.array(F.min(side), F.max(side)).alias(f"range_{side}") for side in _SIDES)
    )

    def assign_bin(side: str) -> Column:
        low, high = (F.col(f"range_{side}")[index] for index in (0, 1))
        return equal_width_bin(F.col(side), low, high, num_bins).alias(f"bin_{side}")

    grouped_bins = values_df.join(F.broadcast(bounds_df), PAIR).groupBy(
        PAIR, *map(assign_bin, _SIDES)
    )
    return (
        F.broadcast(pairs.names())
        .join(grouped_bins.agg(F.sum("rows").alias("row_count")), PAIR)
        .drop(PAIR)
    )


def _contingency_counts(values_df: DataFrame) -> DataFrame:
    return spill(values_df.groupBy(PAIR, *_SIDES).agg(F.sum("rows").alias("rows")))


def _weighted_correlation(x: Column, y: Column) -> Column:
    """Build an aggregate expression for the correlation of centered values, weighted by ``rows``."""
    weight = F.col("rows")
    correlation = safe_divide(
        F.sum(weight * x * y),
        F.sqrt(F.sum(weight * x * x)) * F.sqrt(F.sum(weight * y * y)),
    )
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def _cramers_v(pairs: ColumnPairs, values_df: DataFrame) -> DataFrame:
    """Compute chi-square and Cramer's V from a sparse contingency table.

    Only observed cells are built, so cost is bounded by the row count even for high-cardinality columns.
    An empty cell contributes its expected count to chi-square. Expected counts sum to the row count,
    so the empty cells contribute the row count minus the expected counts of the observed cells.
    """
    counts_df = _contingency_counts(values_df)
    contingency_df = counts_df
    for side in _SIDES:
        marginals_df = counts_df.groupBy(PAIR, side).agg(
            F.sum("rows").alias(f"rows_{side}")
        )
        contingency_df = lookup(
            contingency_df,
            marginals_df,
            [PAIR, side],
            "inner",
            spread_by=_SIDES,
            hot=HotKeys(counts_df),
        )
    totals_df = counts_df.groupBy(PAIR).agg(F.sum("rows").alias("pair_count"))
    sums_df = (
        contingency_df.join(F.broadcast(totals_df), PAIR)
        .withColumn("expected", F.expr("double(rows_a) * rows_b / pair_count"))
        .groupBy(PAIR, "pair_count")
        .agg(
            # Cell proportions sum to one within each level, so their total is the number of levels.
            F.expr("bigint(rint(sum(rows / rows_a))) AS levels_a"),
            F.expr("bigint(rint(sum(rows / rows_b))) AS levels_b"),
            F.expr("sum(pow(rows - expected, 2) / expected) AS from_filled"),
            F.expr(
                "sum(cast(rows_a AS decimal(18)) * cast(rows_b AS decimal(18))) AS filled_weight"
            ),
        )
    )
    total_weight_sql = (
        "cast(pair_count AS decimal(18)) * cast(pair_count AS decimal(18))"
    )
    empty_term_sql = f"double({total_weight_sql} - filled_weight) / pair_count"
    results_df = (
        sums_df.withColumn(
            "chi_square",
            F.expr(
                f"if(least(levels_a, levels_b) > 1, from_filled + {empty_term_sql}, NULL)"
            ),
        )
        .withColumn(
            "cramers_v",
            F.expr(
                "sqrt(try_divide(chi_square / pair_count, least(levels_a, levels_b) - 1))"
            ),
        )
        .drop("from_filled", "filled_weight")
    )
    return pairs.one_row_each(results_df).fillna(
        0, ["pair_count", "levels_a", "levels_b"]
    )
