"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``allow_missing`` is set."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def aggregate_rows(df: DataFrame, select_lists: Iterable[str]) -> DataFrame:
    """Return one row per SQL select list of aggregates, computed in a single pass over ``df``."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return df.selectExpr(f"array({structs}) AS results").selectExpr("inline(results)")


def collect_distinct_elements(df: DataFrame, array_col: str) -> list:
    """Collect an array column's distinct elements to the driver. Use only for low-cardinality values, e.g. months."""
    return [value for (value,) in df.select(F.explode(array_col)).distinct().collect()]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls that ``lit`` would make."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals inlined in the query plan, so no Python worker is needed."""
    fields = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    records = nested_literal(
        [dict(zip(schema, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
