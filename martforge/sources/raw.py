"""Readers for pre-staged Parquet tables, stored as ``raw_<table>.parquet`` in a single folder."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martforge.sources.schemas import SCHEMAS
from martforge.sources.store import NotLoadedError

# A callable that returns a table by name, such as ``Mart.staged`` or ``Store.read``.
Tables = Callable[[str], DataFrame]

MAX_BYTES_PER_TRIGGER = 64 * 2**30


def raw_name(table: str) -> str:
    """Return the name used for a staged table in file names and reports."""
    return f"raw_{table}"


def declared_columns(staging: Tables) -> Tables:
    """Wrap a staging reader to drop any export columns that are not in the declared schema."""

    def select_declared_columns(table: str) -> DataFrame:
        df, columns = staging(table), SCHEMAS[table].names
        return df if df.columns == columns else df.selectExpr(*columns)

    return select_declared_columns


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table from the folder. The explicit schema avoids a Spark job for schema inference."""
    path = f"{folder}/{raw_name(table)}.parquet"
    try:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise NotLoadedError(
                f"{table} is not staged in {folder}, and there is no {path}"
            ) from None
        raise


def raw_stream(
    spark: SparkSession, folder: str, table: str, max_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Read a raw table as a stream, with roughly ``max_bytes`` of input per micro-batch."""
    # Spark's file source needs a folder or glob rather than a single file; the braces make the path a glob.
    pattern = f"{folder}/{{{raw_name(table)}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(pattern)
    )
