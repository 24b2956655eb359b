"""Write-audit-publish storage for plain Parquet tables, so a failed job cannot corrupt them.

Each table lives in ``<store>/<table>``, which contains only current rows and works with any Parquet
reader. A load is written and validated in ``_pending``. A single rename to ``_publishing`` commits all
its tables, which are then moved into place; an interrupted publish is completed on the next access to
the store. Replaced data moves to ``_retired`` and failed loads to ``_refused``. This module deletes
nothing; ``unused_paths`` lists what cleanup can remove. A table must have only one writer at a time.

Migrating to a catalog or table format only requires changing this module.
"""

import json
import threading
import time
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martforge.operators.combine import union_all
from martforge.operators.skew import estimated_bytes, get_shuffle_partitions
from martforge.runtime import scratch_folder
from martforge.sources.files import Files

# Appended files below this size are compacted, once each, when their count exceeds the limit.
SMALL_FILE_BYTES = 32 * 2**20
MAX_SMALL_FILES = 128
REWRITE_BYTES_PER_TASK = 256 * 2**20
# Sorting narrow rows takes ten times their on-disk size, so cap the row count per task as well.
REWRITE_ROWS_PER_TASK = 2**18
ABANDONED_AFTER_SECONDS = 7 * 86_400
# IDs account for most of the data and compress poorly with Snappy, the default codec.
PARQUET_CODEC = "zstd"
_STATE, _MOVES = "_table.json", "_moves.json"
_locks: dict[str, threading.RLock] = {}


class NotLoadedError(LookupError):
    """Raised when a required table has not been published yet."""


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Attributes:
        partition_by: Partition column. Upserts require a non-null integer column.
        sort_by: Sort order within files, preserved by upserts and compaction.
        options: Parquet writer options.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def order(self) -> list[str]:
        return [name for name in (self.partition_by, *self.sort_by) if name]


@dataclass(frozen=True)
class TableState:
    """Metadata stored alongside a table's files. ``load`` changes whenever the data changes."""

    load: str
    schema: dict
    layout: TableLayout = TableLayout()
    small_files: Sequence[str] = ()
    note: dict = field(default_factory=dict)


class Store:
    """A collection of tables under one root folder, which is created on the first load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = Files(spark)

    def __contains__(self, table: str) -> bool:
        return self.state(table) is not None

    def path(self, table: str) -> str:
        """Return the path where external tools can read the table's current data."""
        return f"{self.folder}/{table}"

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        with self._settled():
            return [name for name in self.files.names(self.folder) if self._state(name)]

    def state(self, table: str) -> TableState | None:
        """Return the table's latest published metadata, or None if it has never been published."""
        with self._settled():
            return self._state(table)

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the published data, valid until overwritten. If ``partitions`` is given, only those are listed."""
        with self._settled():
            if (state := self._state(table)) is None:
                raise NotLoadedError(f"Not loaded in {self.folder}: {table}")
            subpaths = (
                None
                if partitions is None
                else _partition_folders(self, table, state, partitions)
            )
            return _scan(self.spark, self.path(table), state, subpaths)

    def read_together(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables under one lock, so this application cannot publish between the reads."""
        with self._settled():
            return {table: self.read(table) for table in tables}

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the published data."""
        with self.load() as load:
            load.replace(table, df, layout)
        return self.read(table)

    @contextmanager
    def load(self, **note) -> Iterator["Load"]:
        """Start a load and publish it, with ``note`` as metadata, if the block exits without an error.

        Appends and upserts also preserve the table's existing notes.
        """
        load = Load(
            self,
            f"{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}",
            note,
        )
        try:
            yield load
            if load.tables:
                self.files.create_text(
                    f"{load.folder}/{_MOVES}", json.dumps(load.seal())
                )
                with self._settled():
                    self.files.move(
                        load.folder, f"{self.folder}/_publishing/{load.name}"
                    )
                    self._move_into_place(load.name)
        finally:
            if self.files.exists(load.folder):
                self.files.move(load.folder, f"{self.folder}/_refused/{load.name}")

    def unused_paths(self) -> list[str]:
        """List the folders of replaced data, failed loads and pending loads unmodified for a week."""
        retired, failed, pending = (
            self.files.entries(f"{self.folder}/{stage}")
            for stage in ("_retired", "_refused", "_pending")
        )
        abandoned = [
            entry
            for entry in pending
            if time.time() - entry.modified / 1_000 > ABANDONED_AFTER_SECONDS
        ]
        return [entry.path for entry in (*retired, *failed, *abandoned)]

    @contextmanager
    def _settled(self) -> Iterator[None]:
        """Hold the store lock for the block, first completing any interrupted publishes."""
        with _locks.setdefault(self.folder, threading.RLock()):
            for name in self.files.names(f"{self.folder}/_publishing"):
                self._move_into_place(name)
            yield

    def _move_into_place(self, name: str) -> None:
        """Apply the remaining file moves of a committed load."""
        folder = f"{self.folder}/_publishing/{name}"
        moves = json.loads(self.files.read_text(f"{folder}/{_MOVES}"))
        for path in moves["out"]:
            if not self.files.exists(f"{folder}/_old/{path}"):
                self.files.move(f"{self.folder}/{path}", f"{folder}/_old/{path}")
        for path in moves["in"]:
            if self.files.exists(f"{folder}/{path}"):
                self.files.move(f"{folder}/{path}", f"{self.folder}/{path}")
        self.files.move(folder, f"{self.folder}/_retired/{name}")

    def _state(self, table: str) -> TableState | None:
        if not self.files.exists(path := f"{self.path(table)}/{_STATE}"):
            return None
        metadata = json.loads(self.files.read_text(path))
        return TableState(**metadata | {"layout": TableLayout(**metadata["layout"])})


class Load:
    """Uncommitted writes, one per table. The DataFrames they return can be validated until the load ends."""

    def __init__(self, store: Store, name: str, note: dict):
        self.store = store
        self.name = name
        self.note = note
        self.folder = f"{store.folder}/_pending/{name}"
        self.tables: dict[str, TableState] = {}
        self._partial_moves: dict[str, tuple[Sequence[str], Sequence[str]]] = {}

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        written_df = self._write(
            table, df, TableState(self.name, df.schema.jsonValue(), layout)
        )
        if layout.partition_by and not self._written_names(table):
            # Spark writes no partitions for an empty DataFrame, leaving readers no file to infer the schema from.
            written_df.drop(layout.partition_by).write.parquet(
                f"{self.folder}/{table}/{layout.partition_by}=0"
            )
        return written_df

    def append(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Append ``df`` to the table, creating the table with ``layout`` if it does not exist."""
        if (state := self.store.state(table)) is None:
            return self.replace(table, df, layout)
        written_df = self._write(table, df, state)
        file_sizes = self._written_files(table)
        new_small_files = [
            name for name, size in file_sizes.items() if size < SMALL_FILE_BYTES
        ]
        self.tables[table] = replace(
            state, small_files=[*state.small_files, *new_small_files]
        )
        self._partial_moves[table] = ((), list(file_sizes))
        return written_df

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partitions: Collection[int] | None = None,
        layout: TableLayout = TableLayout(),
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the rewritten partitions.

        Only affected partitions are read and written; an unpartitioned table is rewritten in full. ``df``
        is evaluated several times, so it should already be materialized.

        Args:
            partitions: Partitions of both the new rows and the rows they replace. Required if these differ.
            layout: Layout to use if the table does not exist yet.
        """
        state = self.store.state(table)
        if not (partition_col := (state.layout if state else layout).partition_by):
            partitions = None
        elif partitions is None:
            partitions = [
                value for (value,) in df.select(partition_col).distinct().collect()
            ]
        if state is None:
            return self.replace(
                table,
                _repartition_by_range(
                    df, [*layout.order, *key], [df], len(partitions or ())
                ),
                layout,
            )
        existing_df = self.store.read(table, partitions)
        merged_df = existing_df.join(df, list(key), "left_anti").unionByName(
            df.select(*existing_df.columns)
        )
        if not partition_col:
            return self._write(table, merged_df, replace(state, small_files=()))

        replaced_folders = _partition_folders(self.store, table, state, partitions)
        small_files = [
            name
            for name in state.small_files
            if name.partition("/")[0] not in replaced_folders
        ]
        repartitioned_df = _repartition_by_range(
            merged_df, [*state.layout.order, *key], [existing_df, df], len(partitions)
        )
        written_df = self._write(
            table, repartitioned_df, replace(state, small_files=small_files)
        )
        self._partial_moves[table] = (
            replaced_folders,
            [name for name in self._written_names(table) if "=" in name],
        )
        return written_df

    def merge_small_files(self, table: str) -> None:
        """Compact the small files appended since the last compaction, preserving the table's sort order."""
        state = self.store.state(table)
        df = _scan(self.store.spark, self.store.path(table), state, state.small_files)
        repartitioned_df = (
            _repartition_by_range(df, state.layout.order, [df])
            if state.layout.order
            else df.hint("rebalance")
        )
        self._write(table, repartitioned_df, replace(state, small_files=()))
        self._partial_moves[table] = (
            state.small_files,
            list(self._written_files(table)),
        )

    def seal(self) -> dict[str, list[str]]:
        """Write each table's metadata and return the paths to move out of and into the store on publish."""
        moves = {"out": [], "in": []}
        for table, state in self.tables.items():
            final_state = replace(state, load=self.name, note=state.note | self.note)
            self.store.files.create_text(
                f"{self.folder}/{table}/{_STATE}", json.dumps(asdict(final_state))
            )
            if table in self._partial_moves:
                for direction, subpaths in zip(moves, self._partial_moves[table]):
                    moves[direction] += [
                        f"{table}/{subpath}" for subpath in (*subpaths, _STATE)
                    ]
            else:
                moves["out"] += (
                    [table] if self.store.files.exists(self.store.path(table)) else []
                )
                moves["in"].append(table)
        return moves

    def _write(self, table: str, df: DataFrame, state: TableState) -> DataFrame:
        layout = state.layout
        df = df.to(StructType.fromJson(state.schema).toNullable())
        options = {"compression": PARQUET_CODEC, **layout.options}
        writer = (
            df.sortWithinPartitions(*layout.order) if layout.sort_by else df
        ).write.options(**options)
        writer.parquet(f"{self.folder}/{table}", partitionBy=layout.partition_by)
        self.tables[table] = state
        return _scan(self.store.spark, f"{self.folder}/{table}", state)

    def _written_names(self, folder: str) -> list[str]:
        return [
            name
            for name in self.store.files.names(f"{self.folder}/{folder}")
            if not name.startswith("_")
        ]

    def _written_files(self, table: str) -> dict[str, int]:
        """Return the sizes of the newly written files, keyed by path relative to the table folder."""
        folders = [
            f"{name}/" for name in self._written_names(table) if "=" in name
        ] or [""]
        return {
            folder + entry.path.rpartition("/")[2]: entry.size
            for folder in folders
            for entry in self.store.files.entries(f"{self.folder}/{table}/{folder}")
            if entry.path.endswith(".parquet")
        }


def compact(store: Store, table: str, max_small_files: int = MAX_SMALL_FILES) -> None:
    """Compact recently appended small files if their count exceeds the limit. No row is compacted twice."""
    state = store.state(table)
    if state and len(state.small_files) > max_small_files:
        with store.load() as load:
            load.merge_small_files(table)


def scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared scratch folder for a single run's temporary tables."""
    return Store(spark, scratch_folder(spark, label))


def _repartition_by_range(
    df: DataFrame,
    range_cols: Sequence[str],
    sources: Sequence[DataFrame],
    num_folders: int = 1,
) -> DataFrame:
    """Range-partition evenly, so large table partitions span many tasks and small ones are written in parallel."""
    tasks_by_size = sum(map(estimated_bytes, sources)) // REWRITE_BYTES_PER_TASK + 1
    num_tasks = max(
        tasks_by_size, min(num_folders, df.sparkSession.sparkContext.defaultParallelism)
    )
    tasks_by_rows = (
        union_all(source.select() for source in sources).count()
        // REWRITE_ROWS_PER_TASK
        + 1
    )
    return df.repartitionByRange(
        max(tasks_by_rows, min(num_tasks, get_shuffle_partitions(df))),
        *dict.fromkeys(range_cols),
    )


def _partition_folders(
    store: Store, table: str, state: TableState, partitions: Collection[int]
) -> list[str]:
    names = (
        f"{state.layout.partition_by}={value}" for value in sorted(set(partitions))
    )
    return [name for name in names if store.files.exists(f"{store.path(table)}/{name}")]


def _scan(
    spark: SparkSession,
    folder: str,
    state: TableState,
    subpaths: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table folder, or only the given files and subfolders within it."""
    schema = StructType.fromJson(state.schema)
    paths = (
        [folder]
        if subpaths is None
        else [f"{folder}/{subpath}" for subpath in subpaths]
    )
    df = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    return df.select(*schema.names) if state.layout.partition_by else df
