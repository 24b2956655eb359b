"""Global row numbers, ranks and quantiles without a single-partition sort.

Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding
partitions. Spark samples the range bounds, so the partitions are materialized first to keep counting
and numbering consistent even if executors are added or lost. There are only one or two offsets per
partition regardless of row count, so they are safe to collect and broadcast.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.combine import nested_literal
from martforge.runtime import materialize

_RANGE_COLUMN = "_range"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``."""
    range_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = []
    for index, min_id, count in sorted(
        range_df.groupBy(_RANGE_COLUMN).agg(F.min("_serial"), F.count("*")).collect()
    ):
        # Empty partitions are missing from the aggregate but still need an entry in the offset list.
        offsets += [start - min_id] * (index + 1 - len(offsets))
        start += count
    row_number = F.col("_serial") + F.get(
        nested_literal(offsets, "array<bigint>"), F.col(_RANGE_COLUMN)
    )
    return range_df.select(row_number.alias(output_col), *df.columns)


def rank_values(
    counts: DataFrame, keys: Sequence[str], positions: Iterable[Column] | None = None
) -> DataFrame:
    """Rank each distinct value within its group.

    ``counts`` contains the grouping ``keys``, ``value`` and ``rows`` (the value's frequency). The result
    adds ``rows_below`` (the number of rows in the group with a smaller value) and ``group_rows``.
    Repeated values are pre-aggregated and large groups span multiple partitions, so neither causes skew.

    ``positions`` are zero-based positions expressed in terms of ``group_rows``. If provided, partitions
    of a large group that contain none of them are pruned before sorting.
    """
    range_df = materialize(
        counts.repartitionByRange(*keys, "value").withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    range_df = range_df.withColumn("_piece", F.struct(_RANGE_COLUMN, *keys))

    group_window = Window.partitionBy(*(f"_piece.{name}" for name in keys))
    offsets_df = (
        range_df.groupBy("_piece")
        .agg(F.sum("rows").alias("_size"))
        .withColumn(
            "_earlier",
            F.sum("_size").over(group_window.orderBy(f"_piece.{_RANGE_COLUMN}"))
            - F.col("_size"),
        )
        .withColumn("group_rows", F.sum("_size").over(group_window))
        .where("_size < group_rows")
    )
    joined_df = range_df.join(F.broadcast(offsets_df), "_piece", "left")
    if positions is not None:
        in_range = (
            position.between(F.col("_earlier"), F.expr("_earlier + _size - 1"))
            for position in positions
        )
        joined_df = joined_df.where(reduce(or_, in_range, F.isnull("group_rows")))

    window = Window.partitionBy("_piece")
    return joined_df.select(
        *counts.columns,
        (
            F.sum("rows").over(window.orderBy("value"))
            - F.col("rows")
            + F.zeroifnull("_earlier")
        ).alias("rows_below"),
        F.coalesce("group_rows", F.sum("rows").over(window)).alias("group_rows"),
    )


def get_values_at_positions(
    counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with ``group_rows`` and the value at each named position in ascending order.

    See ``rank_values`` for the format of ``counts`` and the positions.
    """
    values = (
        F.max(F.when(F.col("rows_below") <= pos, F.col("value"))).alias(name)
        for name, pos in positions.items()
    )
    return (
        rank_values(counts, keys, positions.values())
        .groupBy(*keys, "group_rows")
        .agg(*values)
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``group_rows`` and a linearly interpolated quantile for each probability.

    See ``rank_values`` for the format of ``counts``. Spark's ``percentile`` gives the same results but
    holds all of a group's distinct values in one task's memory.
    """
    bounds, quantiles = {}, []
    for name, prob in probabilities.items():
        position = (F.col("group_rows") - 1) * prob
        lower = F.col(f"{name}_lower")
        upper = F.col(f"{name}_upper")
        bounds |= {
            f"{name}_lower": F.floor(position),
            f"{name}_upper": F.ceil(position),
        }
        weight = position % 1
        quantiles.append(
            F.when(lower == upper, lower)
            .otherwise(lower * (1 - weight) + upper * weight)
            .alias(name)
        )
    return get_values_at_positions(counts, keys, bounds).select(
        *keys, "group_rows", *quantiles
    )
