"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "doc version count place row hash hashes digest label value spans runs item size words shingle found slot "
    "row_hash kept score containment section content page a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to expose column name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return table(spark, "doc_id long, text string", rows).select("*", *extra_columns)


def words(count: int, seed: object) -> list[str]:
    """Generate random words that are unique with high probability, both within and across seeds."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=7)) for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))
