"""An exactly-once streaming sink that writes to a store."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martforge.sources.store import Load, Store, compact

# State is never evicted, so it has to live on disk and not on the executors' heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def start_store_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, Load], None],
    every: str | None = None,
    before_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` within a single store load.

    The batch ID is committed together with the batch's tables. If Spark stops after the commit but
    before checkpointing, the replayed batch is detected by its ID and is not written twice.

    Args:
        name: A table that every batch writes. Also names the checkpoint folder in the store.
        every: A trigger interval such as ``"5 minutes"``. If omitted, the query processes all available
            data and stops, which suits scheduled runs.
        before_batch: Callback for store updates that must be published before a batch's load starts.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch_store = Store(batch.sparkSession, store.folder)
        state = batch_store.state(name)
        last_published_id = state.note.get("batch", -1) if state else -1
        if batch_id < last_published_id:
            raise RuntimeError(
                f"The saved progress of {name} is behind its tables in {store.folder}."
            )
        if batch_id == last_published_id:
            # A replayed batch must still run, or the state store would miss its rows.
            batch.write.format("noop").mode("append").save()
            return
        before_batch()
        with batch_store.load(batch=batch_id) as load:
            write_batch(batch, load)
        for table in load.tables:
            compact(batch_store, table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
    )
    with _state_settings(stream_df.sparkSession):
        return writer.option(
            "checkpointLocation", f"{store.folder}/_progress/{name}"
        ).start()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset config keys. A query copies the config at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
