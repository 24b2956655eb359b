"""A sorted, compressed index of text lines that supports prefix search with a few range reads.

Lines are range-partitioned into shard files. Each shard is a sequence of gzip blocks followed by a sparse
directory of each block's first line and byte range. A small manifest table records each shard's first
line and directory location. The manifest is written last, so a partial index is never visible.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

from pyspark.sql import DataFrame

from martforge.llm.common.batches import map_rows
from martforge.llm.warc.members import MemberReader, MemberWriter

_SHARD_SCHEMA = "first_line string, file string, offset long, length long"
# Lines are printable ASCII, so a prefix plus this character sorts after every line with that prefix.
_UPPER_BOUND_CHAR = "\x7f"


def write_index(lines: DataFrame, folder: str, block_lines: int) -> None:
    """Write an index of the ``line`` column to a new folder. Lines must be printable ASCII."""

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        writer, directory = None, []
        while block := [line for (line,) in islice(rows, block_lines)]:
            writer = writer or MemberWriter(f"{folder}/blocks", level=6)
            directory.append(
                (block[0], *writer.append("\n".join([*block, ""]).encode()))
            )
        if writer:
            byte_range = writer.append(
                "".join("{}\t{}\t{}\n".format(*entry) for entry in directory).encode()
            )
            yield directory[0][0], writer.finish(".cdx.gz"), *byte_range

    sorted_df = (
        lines.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    map_rows(sorted_df, write_shard, _SHARD_SCHEMA).repartition(1).write.parquet(
        f"{folder}/shards"
    )


def search_index(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return every matching index ``line`` for each non-null ``prefix``.

    Lookups are sorted, so a task reads each directory or block once regardless of how many lookups
    hit it. A prefix that spans multiple shards is searched by multiple tasks.
    """
    spark = prefixes.sparkSession
    # Safe to collect: the manifest has one row per writer task, regardless of the number of lines.
    manifest = sorted(
        map(
            tuple,
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect(),
        )
    )
    shards = spark.sparkContext.broadcast(manifest)

    def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_lines = [first_line for first_line, *_ in shards.value]
        return (
            (shard, prefix)
            for (prefix,) in rows
            for shard in find_overlapping_ranges(first_lines, prefix)
        )

    def search_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        with MemberReader(f"{folder}/blocks") as reader:
            searcher = ShardSearcher(reader)
            for shard, prefix in rows:
                yield from (
                    (prefix, line)
                    for line in searcher.lines(prefix, *shards.value[shard][1:])
                )

    routed_df = map_rows(
        prefixes.select("prefix").dropna(), route_to_shards, "shard long, prefix string"
    )
    sorted_df = routed_df.repartitionByRange("shard", "prefix").sortWithinPartitions(
        "shard", "prefix"
    )
    return map_rows(sorted_df, search_shards, "prefix string, line string")


class ShardSearcher:
    """Binary search over a shard's directory and then its blocks, with an LRU cache for each."""

    def __init__(self, reader: MemberReader):
        self._reader = reader
        self._directory, self._block = lru_cache(1)(self._read_directory), lru_cache(2)(
            self._read_lines
        )

    def lines(
        self, prefix: str, file: str, directory_offset: int, directory_length: int
    ) -> Iterator[str]:
        """Yield the shard's lines that start with ``prefix``."""
        first_lines, byte_ranges = self._directory(
            file, directory_offset, directory_length
        )
        for index in find_overlapping_ranges(first_lines, prefix):
            block = self._block(file, *byte_ranges[index])
            yield from block[
                bisect_left(block, prefix) : bisect_left(
                    block, prefix + _UPPER_BOUND_CHAR
                )
            ]

    def _read_directory(
        self, file: str, offset: int, length: int
    ) -> tuple[list[str], list[tuple[int, int]]]:
        entries = [line.split("\t") for line in self._read_lines(file, offset, length)]
        return [first_line for first_line, _, _ in entries], [
            (int(start), int(size)) for _, start, size in entries
        ]

    def _read_lines(self, file: str, offset: int, length: int) -> list[str]:
        return self._reader.read(file, offset, length).decode().splitlines()


def find_overlapping_ranges(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of the sorted ranges that may contain ``prefix`` matches, given their first lines."""
    return range(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + _UPPER_BOUND_CHAR),
    )
