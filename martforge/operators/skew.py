"""Table size estimation and key skew detection, used to choose a shuffle strategy."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_BYTES_PER_PARTITION = 16 * 2**10
MIN_SAMPLE_FRACTION = 1e-4
# Keys with fewer sampled rows than this may appear hot because of sampling noise.
MIN_SAMPLED_ROWS = 20


class HotKeys:
    """Detects key values, including null, that would each fill more than half a shuffle partition.

    Hot keys are detected lazily by sampling the key columns. They only affect partitioning,
    so a key missed by the sample hurts performance but never changes the result.

    Args:
        expected: Columns expected to be checked for skew, so that a single scan covers all of them.
        frequencies_df: Precomputed ``sample_key_frequencies`` output for those columns, used instead of a scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        expected: Sequence[str] = (),
        frequencies_df: DataFrame | None = None,
    ):
        self._rows = rows
        self._expected = expected
        self._saved = frequencies_df
        self._found: dict[str, dict[int, float]] = {}
        self._finding = threading.Lock()

    def sizes(self, key_columns: Sequence[str]) -> dict[int, float]:
        """Map the ``xxhash64`` of each hot key to the number of partitions it would fill."""
        key_name = ",".join(key_columns)
        with self._finding:
            if key_name not in self._found:
                self._found |= self._find(
                    self._expected if key_name in self._expected else [key_name]
                )
        return self._found[key_name]

    def cluster(self, rows: DataFrame, *key_columns: str) -> DataFrame:
        """Repartition by key so that downstream steps share one shuffle, unless the key is skewed."""
        return rows if self.sizes(key_columns) else rows.repartition(*key_columns)

    def _find(self, key_names: Sequence[str]) -> dict[str, dict[int, float]]:
        use_saved = self._saved is not None and key_names is self._expected
        counts_df = (
            self._saved
            if use_saved
            else sample_key_frequencies(
                self._rows, [name.split(",") for name in key_names]
            )
        )
        counts = counts_df.collect()
        hot_keys = {name: {} for name in key_names}
        rows_per_partition = max(
            (count for *_, count in counts), default=0
        ) / get_shuffle_partitions(self._rows)
        for name, key_hash, count in counts:
            if name and count > rows_per_partition / 2:
                hot_keys[name][key_hash] = count / rows_per_partition
        return hot_keys


def sample_key_frequencies(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return the most frequent values of several keys from one sample, as ``key`` (column names), ``hash`` and ``count``.

    The row with an empty ``key`` holds the sample size. Fewer than ``2 * num_partitions`` values per key can each
    fill more than half a partition, so the limit leaves room for all hot keys.
    """
    num_partitions = get_shuffle_partitions(rows)
    fraction = (
        num_partitions * SAMPLE_BYTES_PER_PARTITION / max(estimated_bytes(rows), 1)
    )
    stack_args = [
        "'', 0L",
        *(f"'{','.join(key)}', xxhash64({','.join(key)})" for key in keys),
    ]
    return (
        rows.sample(min(1.0, max(MIN_SAMPLE_FRACTION, fraction)), seed=0)
        .selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key, hash)")
        .groupBy("key", "hash")
        .count()
        .where(f"count >= {MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions * len(keys) + 1)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count."""
    return _get_sql_conf(rows).numShufflePartitions()


def _get_sql_conf(rows: DataFrame):
    """Return the session's JVM ``SQLConf``, which resolves units and fallback values."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
