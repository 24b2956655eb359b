"""Test that streaming output matches batch output regardless of micro-batch boundaries, arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martforge.mart import Mart
from martforge.sources import review_records
from martforge.sources.files import Files
from martforge.sources.raw import raw_stream
from martforge.sources.schemas import LOADED_AT
from martforge.sql_definitions import sql_for_name
from martforge.streaming import payments, revenue, sink
from martforge.streaming.jobs import STREAMS
from tests.support.compare import assert_same_table, run_sql
from tests.support.settings import sql_settings
from tests.support.tables import generate_edge_case_tables, write_raw_tables


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash(*_) -> None:
    raise OSError("made-up crash")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_publishing(
    spark, awkward, store, tmp_path, monkeypatch, name
):
    job, mart = STREAMS[name], Mart(spark, awkward)
    rows = pq.read_table(f"{awkward}/raw_{job.table}.parquet")
    input_dir = tmp_path / "source" / f"raw_{job.table}.parquet"
    input_dir.mkdir(parents=True)
    # Simulate a clock that jumps forward and backward between micro-batches.
    monkeypatch.setattr(
        payments, "current_hour", lambda: F.abs(F.xxhash64(F.current_timestamp()))
    )

    def write_input_file(part: int) -> None:
        # Rows arrive out of export order, so later files supersede results from earlier ones.
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), input_dir / f"{part}.parquet"
        )

    def run_stream() -> None:
        job.start(
            raw_stream(spark, str(input_dir.parent), job.table, max_bytes=1),
            mart,
            store,
        ).awaitTermination()

    for part, (target, attr_name) in enumerate(
        [(sink, "compact"), (Files, "create_text")]
    ):
        write_input_file(part)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(target, attr_name, crash)
            run_stream()
    write_input_file(2)
    run_stream()
    run_stream()

    assert max(store.state(table).note.get("batch", 0) for table in store.tables()) == 2
    assert_same_table(
        job.result(store), run_sql(awkward, sql_for_name(f"stream_{name}"))
    )
    if name == "review_ingest":
        staged_df = store.read(review_records.STAGED).drop(LOADED_AT)
        assert_same_table(
            staged_df, run_sql(awkward, sql_for_name("ingest_review_csv"))
        )
        rejected_count = sum(
            file_stats.rejected_count for file_stats in job.result(store).collect()
        )
        assert store.read(review_records.QUARANTINED).count() == rejected_count


@pytest.mark.parametrize("name", ["daily_revenue", "payment_summary"])
def test_aggregates_match_batch_when_rows_arrive_in_export_order(
    spark, sample, store, tmp_path, name
):
    job = STREAMS[name]
    rows = pq.read_table(f"{sample}/raw_{job.table}.parquet").sort_by("source_row")
    input_dir = tmp_path / f"raw_{job.table}.parquet"
    input_dir.mkdir()
    for part, batch in enumerate(
        (rows.slice(0, 3_001), rows.slice(0, 0), rows.slice(3_001))
    ):
        pq.write_table(batch, input_dir / f"{part}.parquet")
        job.start(
            raw_stream(spark, str(tmp_path), job.table), Mart(spark, sample), store
        ).awaitTermination()
    assert_same_table(
        job.result(store), run_sql(sample, sql_for_name(f"stream_{name}"))
    )


def test_stream_fails_on_lost_checkpoint_instead_of_duplicating_rows(
    spark, awkward, store
):
    with store.load(batch=7) as load:
        load.replace("reviews", spark.range(1))
    query = STREAMS["clean_reviews"].start(
        raw_stream(spark, awkward, "reviews"), Mart(spark, awkward), store
    )
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        query.awaitTermination()
    assert all(spark.conf.get(key, None) is None for key in sink.STATE_SETTINGS)


def test_unmatched_items_are_aggregated_once_late_orders_and_sellers_arrive(
    spark, awkward, store, tmp_path
):
    tables = generate_edge_case_tables()
    job = STREAMS["daily_revenue"]
    partial_dir = write_raw_tables(
        tmp_path, tables | {name: tables[name][::2] for name in ("orders", "sellers")}
    )
    unmatched_counts = []
    for data_dir in (partial_dir, awkward):
        job.start(
            raw_stream(spark, awkward, job.table), Mart(spark, data_dir), store
        ).awaitTermination()
        assert_same_table(
            job.result(store), run_sql(data_dir, sql_for_name("stream_daily_revenue"))
        )
        unmatched_counts.append(revenue.unmatched_items(store).count())
    assert unmatched_counts[0] > unmatched_counts[1] > 0


def test_review_state_store_contains_digests_instead_of_text(spark, awkward, store):
    query = STREAMS["clean_reviews"].start(
        raw_stream(spark, awkward, "reviews"), Mart(spark, awkward), store
    )
    query.awaitTermination()
    for operator_id in (0, 1):
        state_df = spark.read.format("statestore").load(
            f"{store.folder}/_progress/reviews", operatorId=operator_id
        )
        assert set(state_df.schema["key"].dataType.names) <= {"digest", "salt"}
        assert "string" not in state_df.schema.simpleString()
