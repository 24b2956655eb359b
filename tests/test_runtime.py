"""Test that intermediate results are written to storage shared by all executors."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from martforge.runtime import (
    map_concurrently,
    materialize,
    shared_folder,
    spill,
    workspace,
)
from martforge.session import size_shuffles


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("keep", [materialize, spill])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(spark.range(10))
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert materialized_df.count() == 10


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            lambda divisor: row_counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(row_counts) == [3, 6]


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    size_shuffles(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    size_shuffles(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "4096"


def test_materialize_uses_updated_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    materialized_df = materialize(session.range(10))
    assert list(tmp_path.rglob("part-*"))
    assert materialized_df.count() == 10


def test_workspace_cleans_up_tables_and_shuffle_files(spark):
    shuffle_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for shuffle_dir in shuffle_dirs
            for path in Path(shuffle_dir).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    with workspace(spark, "steps") as write_intermediate:
        first_file, *_ = write_intermediate(
            spark.range(1_000).repartition(4, "id")
        ).inputFiles()
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - files_before
        assert Path(urlsplit(first_file).path).exists()
    assert not Path(urlsplit(first_file).path).exists()
