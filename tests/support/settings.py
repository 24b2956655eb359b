"""Helpers for inspecting and controlling Spark execution in tests."""

import contextlib
import io
import threading
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextlib.contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextlib.contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output up to three times while the block runs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    finished = threading.Event()

    def unregister_shuffle_outputs() -> None:
        for _ in range(3):
            if not finished.wait(0.7):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_shuffle_outputs)
        try:
            yield
        finally:
            finished.set()
    future.result()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncating metadata."""
    with sql_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with contextlib.redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)
