"""Helpers for shared scratch storage, checkpointing and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martforge.sources.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Each application's scratch folder, keyed by (application ID, shared folder).
_run_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may fall back to a temporary folder; on a cluster that would lose data.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="martforge-")
    if checkpoint_dir is None or not PurePosixPath(
        urlsplit(checkpoint_dir).path
    ).is_relative_to(urlsplit(folder).path):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    run_key = spark.sparkContext.applicationId, shared_folder(spark)
    if run_key not in _run_folders:
        folder = f"{run_key[1]}/martforge/run-{uuid.uuid4().hex}"
        Files(spark).create_temporary_folder(folder)
        _run_folders[run_key] = folder
    return f"{_run_folders[run_key]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream plans use the actual size instead of an estimate."""
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, "spill"))


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``spill``-like function for a multi-step job, and delete its intermediate tables on exit.

    Within the context, shuffle files are cleaned up as soon as each step finishes, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps.
    """
    folder = scratch_folder(spark, label)
    try:
        with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            yield lambda rows: _materialize_to_parquet(
                rows, f"{folder}/{uuid.uuid4().hex}"
            )
    finally:
        Files(spark).remove(folder)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value. The override is visible to other threads."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose file splits are the same on every read, even if the cluster is resized."""
    new_session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in settings.items() - new_session.conf.getAll.items():
        # Attaching to an existing session can change core configs, which ``conf.set`` would reject.
        new_session._jsparkSession.sessionState().conf().setConfString(key, value)
    return new_session


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently so that small tables don't wait for large ones.

    Results preserve the order of ``items``. An exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
