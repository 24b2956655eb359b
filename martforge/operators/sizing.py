"""Scale the partition count with input size to keep the data per task bounded."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from martforge.operators.skew import get_shuffle_partitions
from martforge.runtime import setting

# In sorts and distinct counts, narrow rows take 10-20x their compressed size in memory.
BYTES_PER_TASK = 8 * 2**20
# Shuffle files compress less efficiently than the source Parquet files.
SHUFFLE_EXPANSION_FACTOR = 2
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit file and shuffle reads to about ``BYTES_PER_TASK`` per task for actions run in this context.

    The shuffle partition count is derived from the largest input's source file size, and AQE coalesces partitions
    only up to the target size. Session settings that already give smaller tasks or more partitions are preserved.
    """
    spark = inputs[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    required_partitions = (
        SHUFFLE_EXPANSION_FACTOR * max(map(_input_size_bytes, inputs)) // BYTES_PER_TASK
    )
    with ExitStack() as stack:
        if required_partitions > get_shuffle_partitions(inputs[0]):
            stack.enter_context(
                setting(spark, "spark.sql.shuffle.partitions", required_partitions)
            )
        for conf_key in _PARTITION_SIZE_CONFS:
            if parse_bytes(spark.conf.get(conf_key)) > BYTES_PER_TASK:
                stack.enter_context(setting(spark, conf_key, BYTES_PER_TASK))
        yield


def _input_size_bytes(rows: DataFrame) -> int:
    """Sum the source file sizes. Spark's plan estimate is unsuitable because it multiplies the sizes of join inputs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
