"""Streaming review jobs: ingest raw records into staging, and load staged rows into the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.cleaning import reviews
from martforge.operators.combine import union_all
from martforge.runtime import run_concurrently
from martforge.sources import review_records
from martforge.sources.store import Load, Store
from martforge.streaming.sink import start_store_sink

RECORD_COUNTS = "review_record_tally"
CLEAN_REVIEWS = "reviews"
DIGEST_SALTS = 64


def start_review_ingest(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stateless query that stages well-formed records, quarantines malformed ones and counts both."""

    def write_batch(classified_df: DataFrame, load: Load) -> None:
        staged, _ = run_concurrently(
            classified_df.sparkSession,
            lambda: load.append(
                review_records.STAGED, review_records.accepted_reviews(classified_df)
            ),
            lambda: load.append(
                review_records.QUARANTINED,
                review_records.rejected_records(classified_df),
            ),
        )
        count_inputs = [
            classified_df.select("file_name", "outcome"),
            staged.select("file_name", "review_score"),
        ]
        counts_df = (
            union_all(count_inputs, allow_missing=True)
            .groupBy("file_name")
            .agg(
                *(
                    F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                    for name in review_records.OUTCOMES
                ),
                F.count("review_score").alias("scored_count"),
            )
        )
        load.append(RECORD_COUNTS, counts_df)

    return start_store_sink(
        review_records.classify(records), store, RECORD_COUNTS, write_batch, every
    )


def file_tally(store: Store) -> DataFrame:
    """Return cumulative counts per file of accepted, rejected and skipped records, and of scored reviews."""
    counts_df = store.read(RECORD_COUNTS)
    return counts_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )


def start_review_cleaning(
    staged: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that cleans and deduplicates reviews, appending the first occurrence of each.

    The state store holds a SHA-256 digest of each review instead of its text. A first deduplication pass
    is salted by input partition, so a heavily duplicated review does not skew a single task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*reviews.REVIEW_COLUMNS)), 256))
    deduplicated_df = (
        reviews.SCREEN.usable(staged)
        .withColumns({"digest": digest, "salt": F.spark_partition_id() % DIGEST_SALTS})
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
    )
    clean_df = reviews.enrich_reviews(deduplicated_df.drop("digest", "salt"))
    return start_store_sink(
        clean_df,
        store,
        CLEAN_REVIEWS,
        lambda batch, load: load.append(CLEAN_REVIEWS, batch),
        every,
    )


def current_reviews(store: Store) -> DataFrame:
    """Return the cleaned reviews published so far."""
    return store.read(CLEAN_REVIEWS)
