"""Test that a table's directory contains its current rows and that loads are atomic."""

import shutil
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from martforge.sources.files import Files
from martforge.sources.store import TableLayout, NotLoadedError, Store, compact
from tests.support.compare import assert_same_rows
from tests.support.settings import get_physical_plan


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "id int, kind string").coalesce(1)


def list_data_files(store: Store, table_name: str) -> set[Path]:
    return set(Path(store.path(table_name)).rglob("*.parquet"))


def test_external_readers_see_only_current_rows_after_overwrite_and_failed_load(
    spark, store, table
):
    store.replace("things", table((1, "old")))
    store.replace("things", table((2, "good")))
    with pytest.raises(OSError), store.load() as load:
        load.replace("things", table((3, "bad")))
        load.replace("others", table((4, "bad")))
        raise OSError("made-up failure")

    assert store.tables() == ["things"]
    for actual in (
        store.read("things"),
        spark.read.parquet(store.path("things")),
        pq.read_table(store.path("things")),
    ):
        assert_same_rows(actual, [(2, "good")])
    with pytest.raises(NotLoadedError, match="others"):
        store.read("others")
    assert store.unused_paths()[-1].endswith(f"/_refused/{load.name}")


@pytest.mark.parametrize("moves_made", range(6))
def test_publish_is_atomic_across_tables_on_crash(
    spark, store, table, monkeypatch, moves_made
):
    def publish(kind: str) -> None:
        with store.load() as load:
            load.replace("first", table((1, kind)))
            load.replace("second", table((2, kind)))

    def move_until_crash(*args) -> None:
        if next(remaining_moves, None) is None:
            raise OSError("made-up crash")
        original_move(*args)

    publish("old")
    original_move = Files.move
    remaining_moves = iter(range(moves_made))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Files, "move", move_until_crash)
        publish("new")
    first_df, second_df = (
        Store(spark, store.folder).read_together(["first", "second"]).values()
    )
    expected_kind = "new" if moves_made else "old"
    assert_same_rows(
        first_df.union(second_df), [(1, expected_kind), (2, expected_kind)]
    )


@pytest.mark.parametrize("layout", [TableLayout(), TableLayout("id")])
def test_appends_and_upserts_accumulate_across_loads(store, table, layout):
    with store.load(source="first") as load:
        load.replace("things", table(), layout)
    with store.load() as load:
        load.append("things", table((1, "a"), (2, "a"), (3, None)))
    for updates in ([(1, "b"), (4, "b")], [], [(1, "c")]):
        with store.load(step=len(updates)) as load:
            load.upsert("things", table(*updates), ["id"])
    compact(store, "things", max_small_files=0)
    assert store.state("things").note == {"source": "first", "step": 1}
    assert_same_rows(store.read("things"), [(1, "c"), (2, "a"), (3, None), (4, "b")])


def test_upsert_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    as_if_large, spark, store
):
    store.replace(
        "things",
        spark.range(90).selectExpr("id", "id div 30 AS month"),
        TableLayout("month"),
    )
    files_before = list_data_files(store, "things")
    with store.load() as load:
        load.upsert(
            "things",
            spark.sql("SELECT 40L AS id, 7L AS month"),
            ["id"],
            partitions=[1, 7],
        )
    assert {
        path.parent.name for path in files_before ^ list_data_files(store, "things")
    } == {"month=1", "month=7"}
    assert "Exchange" not in get_physical_plan(store.read("things"))
    assert_same_rows(
        store.read("things"), [(id, 7 if id == 40 else id // 30) for id in range(90)]
    )


def test_compaction_merges_only_recent_files_and_preserves_sort_order(store, table):
    def append_and_compact(*ids: int) -> set[Path]:
        for id in ids:
            with store.load() as load:
                load.append("things", table((id, "a")), TableLayout("kind", ["id"]))
            compact(store, "things", max_small_files=2)
        return list_data_files(store, "things")

    files_before = append_and_compact(9, 8, 7, 6)
    (compacted_file,) = append_and_compact(5, 3, 4) ^ files_before
    assert len(files_before) == 2 and pq.read_table(compacted_file)[
        "id"
    ].to_pylist() == [3, 4, 5]
    assert_same_rows(store.read("things"), [(id, "a") for id in range(3, 10)])


def test_metadata_io_does_not_grow_with_load_history(store, table, monkeypatch):
    def measure_metadata_io() -> int:
        costs = []
        list_dir = Files._list
        read_text = Files.read_text
        with monkeypatch.context() as patch:
            patch.setattr(
                Files,
                "_list",
                lambda *args: costs.append(len(list_dir(*args))) or list_dir(*args),
            )
            patch.setattr(
                Files, "read_text", lambda *args: costs.append(1) or read_text(*args)
            )
            with store.load() as load:
                load.append("things", table((1, "a")))
            compact(store, "things")
        return sum(costs)

    store.replace("things", table((0, "a")))
    baseline_io = measure_metadata_io()
    for i in range(10_000):
        Path(store.folder, "_retired", f"earlier-{i}").mkdir()
    assert measure_metadata_io() == baseline_io < 20


def test_removing_unused_paths_does_not_change_tables(spark, store, table, tmp_path):
    for step in range(4):
        with store.load() as load:
            load.append("appended", table((step, "added")))
            load.upsert("merged", table((step % 2, f"version {step}")), ["id"])
            load.replace(f"replaced_{step % 3}", table((step, "whole")))
        compact(store, "appended", max_small_files=1)
    with store.load() as active_load:
        active_load.replace("later", table((0, "unpublished")))
        unused_paths = {urlsplit(path).path for path in store.unused_paths()}
    assert len(unused_paths) == 5 and not any(
        active_load.name in path for path in unused_paths
    )

    def ignore_unused(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in unused_paths]

    cleaned_store = Store(
        spark, shutil.copytree(store.folder, tmp_path / "tidied", ignore=ignore_unused)
    )
    assert cleaned_store.tables() == store.tables()
    for name in store.tables():
        assert_same_rows(cleaned_store.read(name), store.read(name))


def test_concurrent_loads_of_different_tables_succeed(store, table):
    store.replace("things", table((1, "old")))
    with store.load() as first_load, store.load() as second_load:
        first_load.replace("things", table((2, "new")))
        second_load.replace("others", table((3, "new")))
    assert_same_rows(
        store.read("things").union(store.read("others")), [(2, "new"), (3, "new")]
    )


def test_large_partition_of_narrow_rows_is_written_by_multiple_tasks(spark, store):
    df = spark.range(600_000).selectExpr("id", "1 AS hour")
    with store.load() as load:
        load.upsert("t", df, ["id"], [1], TableLayout("hour"))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in list_data_files(store, "t")
    ]
    assert sum(rows_per_file) == 600_000 and max(rows_per_file) < 300_000
