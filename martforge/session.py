"""Spark session setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding both sorts, if every partition on one side fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Every layer reuses the same few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are partitioned by month; listing up to 200 partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
INPUT_BYTES_PER_PARTITION = 256 * 2**20


def build_session(
    app_name: str = "martforge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, sizing and ``spark.checkpoint.dir`` come from the cluster.

    No result depends on ``SETTINGS``, so the library also runs on a session made elsewhere.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the total input size, unless it is already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        spark.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
