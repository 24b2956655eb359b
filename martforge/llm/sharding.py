"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each shard is named after the hash prefix its rows share. Only buckets over the size limit are split on
the next bit. As the data grows, a row therefore either stays in its shard or moves to one whose name
extends the old name, and a key can be looked up without reading unrelated shards.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from martforge.llm.common.documents import unique_column_name
from martforge.operators.combine import quoted
from martforge.runtime import workspace

# The leading hash bits come from the key and the rest from the whole row, so hot keys can also be split.
KEY_BITS, ROW_BITS = 36, 24
HASH_BITS = KEY_BITS + ROW_BITS
# Capped because the directory, with a few entries per shard, is collected to the driver and broadcast.
MAX_SHARDS = 2**20
_MIN_COUNTERS = 2**12


class Bucket(NamedTuple):
    """A bucket of rows whose hashes start with the same ``depth``-bit ``prefix``."""

    prefix: int
    depth: int
    n_bytes: int

    @property
    def name(self) -> str:
        """The shard name: ``s`` followed by the prefix in binary."""
        return "s" + f"{1 << self.depth | self.prefix:b}"[1:]


@dataclass(frozen=True)
class Directory:
    """Buckets covering the hash space, paged by increasing depth so that deep buckets do not inflate other pages."""

    pages: Sequence[Sequence[Bucket]]

    @property
    def buckets(self) -> list[Bucket]:
        return [bucket for page in self.pages for bucket in page]

    def assign(self, rows: DataFrame, row_hash: Column) -> DataFrame:
        """Add a ``shard`` column by looking up the leading bits of ``row_hash`` in each page."""
        hash_col, slot_col, match_col = (
            unique_column_name(rows, name) for name in ("row_hash", "slot", "found")
        )
        rows = rows.withColumns(
            {hash_col: row_hash, "shard": F.lit(None).cast("string")}
        )
        for page in self.pages:
            depth = max(bucket.depth for bucket in page)
            entries = {
                index: bucket.name
                for bucket in page
                for index in range(
                    bucket.prefix << depth - bucket.depth,
                    bucket.prefix + 1 << depth - bucket.depth,
                )
            }
            lookup = rows.sparkSession.createDataFrame(
                pa.table({slot_col: list(entries), match_col: list(entries.values())})
            )
            rows = rows.join(
                F.broadcast(lookup),
                F.shiftright(hash_col, HASH_BITS - depth) == F.col(slot_col),
                "left",
            )
            rows = rows.withColumn("shard", F.coalesce("shard", match_col)).drop(
                slot_col, match_col
            )
        return rows.drop(hash_col)

    def partition(self, assigned: DataFrame) -> DataFrame:
        """Repartition to one partition per shard. Hash partitioning by name would put several shards in one task."""
        id_col = unique_column_name(assigned, "number")
        names = [bucket.name for bucket in self.buckets]
        partition_ids = pa.table(
            {"shard": names, id_col: pa.array(range(len(names)), pa.int32())}
        )
        indexed = assigned.join(
            F.broadcast(assigned.sparkSession.createDataFrame(partition_ids)), "shard"
        )
        return indexed.repartitionById(len(names), F.col(id_col)).select(
            *map(quoted, assigned.columns)
        )


def assign_shards(
    rows: DataFrame, key_cols: Sequence[str], max_bytes: int = 256 * 2**20
) -> DataFrame:
    """Add ``n_bytes`` (uncompressed row size) and ``shard`` columns so that no shard exceeds ``max_bytes``.

    Strings count as their UTF-8 length, fixed-width values as 8 bytes and nulls as 0. Null keys are treated
    like any other key. The only exception to the limit is a row that exceeds it alone or together with its
    exact duplicates, which hashing cannot separate: it gets a dedicated shard.
    """
    return _assign_with_directory(rows, key_cols, max_bytes)[0]


def partition_shards(
    rows: DataFrame, key_cols: Sequence[str], max_bytes: int = 256 * 2**20
) -> DataFrame:
    """Like ``assign_shards``, but with one partition per shard, so the byte limit also bounds each task's input."""
    assigned, directory = _assign_with_directory(rows, key_cols, max_bytes)
    return directory.partition(assigned)


def write_shards(
    rows: DataFrame, folder: str, key_cols: Sequence[str], max_bytes: int = 256 * 2**20
) -> DataFrame:
    """Write one Parquet file per shard to ``shard=<name>`` under a new folder, and read the result back."""
    shards = partition_shards(rows, key_cols, max_bytes)
    shards.write.partitionBy("shard").parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(shards.schema).parquet(folder)


def _assign_with_directory(
    rows: DataFrame, key_cols: Sequence[str], max_bytes: int
) -> tuple[DataFrame, Directory]:
    rows = rows.drop("n_bytes", "shard")
    columns = {field.name: F.col(quoted(field.name)) for field in rows.schema}
    sizes = []
    for field in rows.schema:
        if not isinstance(field.dataType, AtomicType):
            columns[field.name] = F.to_json(columns[field.name])
        is_fixed = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, (StringType, BinaryType)
        )
        column = columns[field.name]
        sizes.append(
            F.zeroifnull(
                F.when(column.isNotNull(), 8) if is_fixed else F.octet_length(column)
            ).cast("long")
        )

    key_hash = F.shiftrightunsigned(
        F.xxhash64(*(columns[name] for name in key_cols)), 64 - KEY_BITS
    )
    content_hash = F.shiftrightunsigned(
        F.xxhash64(*columns.values(), *sizes), 64 - ROW_BITS
    )
    row_hash = F.shiftleft(key_hash, ROW_BITS) + content_hash
    sized_rows = rows.withColumn("n_bytes", sum(sizes))
    with workspace(rows.sparkSession, "sharding") as materialize:
        directory = build_directory(
            materialize(sized_rows.select(row_hash.alias("hash"), "n_bytes")), max_bytes
        )
    return directory.assign(sized_rows, row_hash), directory


def build_directory(row_sizes: DataFrame, max_bytes: int) -> Directory:
    """Split buckets until all fit in ``max_bytes``. ``row_sizes`` holds each row's ``hash`` and ``n_bytes``.

    Each pass aggregates the bytes of the remaining oversized buckets by their next few hash bits.
    """
    (total,) = row_sizes.selectExpr("coalesce(sum(n_bytes), 0)").first()
    if max_bytes < 1 or total > MAX_SHARDS * max_bytes:
        raise ValueError(
            f"{total} bytes need a max_bytes of at least {total // MAX_SHARDS + 1}."
        )
    if total <= max_bytes:
        return Directory([[Bucket(0, 0, total)]])

    pages, oversized = [], [Bucket(0, 0, total)]
    while oversized:
        n_counters = max(
            _MIN_COUNTERS, 4 * sum(bucket.n_bytes for bucket in oversized) // max_bytes
        )
        depth = min(
            oversized[0].depth + (n_counters // len(oversized)).bit_length() - 1,
            HASH_BITS,
        )
        histogram = _Histogram(row_sizes, oversized, depth)
        buckets = [
            child
            for bucket in oversized
            for child in histogram.split(bucket, max_bytes)
        ]
        oversized = [
            bucket for bucket in buckets if histogram.must_split(bucket, max_bytes)
        ]
        if page := [
            bucket for bucket in buckets if not histogram.must_split(bucket, max_bytes)
        ]:
            pages.append(page)
    return Directory(pages)


class _Histogram:
    """Total bytes and min/max hash per prefix at a given depth, within parent buckets that share a smaller depth."""

    def __init__(self, row_sizes: DataFrame, buckets: Sequence[Bucket], depth: int):
        parents = row_sizes.sparkSession.createDataFrame(
            pa.table({"parent": [bucket.prefix for bucket in buckets]})
        )
        stats = (
            row_sizes.withColumn(
                "parent", F.shiftright("hash", HASH_BITS - buckets[0].depth)
            )
            .join(F.broadcast(parents), "parent")
            .groupBy(F.shiftright("hash", HASH_BITS - depth).alias("prefix"))
            .agg(F.sum("n_bytes"), F.min("hash"), F.max("hash"))
        )
        self._prefixes, sums, self._lowest, self._highest = (
            stats.toArrow().sort_by("prefix").to_pydict().values()
        )
        self._bytes_before = [0, *accumulate(sums)]
        self._depth = depth

    def must_split(self, bucket: Bucket, max_bytes: int) -> bool:
        start, end = self._counters(bucket.prefix, bucket.depth)
        return (
            bucket.n_bytes > max_bytes and self._lowest[start] < self._highest[end - 1]
        )

    def split(self, bucket: Bucket, max_bytes: int) -> Iterator[Bucket]:
        """Recursively split the bucket as needed, up to the histogram's depth, and yield the leaf buckets."""
        if bucket.depth == self._depth or not self.must_split(bucket, max_bytes):
            yield bucket
            return
        for prefix in (2 * bucket.prefix, 2 * bucket.prefix + 1):
            start, end = self._counters(prefix, bucket.depth + 1)
            child = Bucket(
                prefix,
                bucket.depth + 1,
                self._bytes_before[end] - self._bytes_before[start],
            )
            yield from self.split(child, max_bytes)

    def _counters(self, prefix: int, depth: int) -> tuple[int, int]:
        shift = self._depth - depth
        return bisect_left(self._prefixes, prefix << shift), bisect_left(
            self._prefixes, prefix + 1 << shift
        )
