"""Run the streaming jobs over all available data in a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from martforge.mart import Mart
from martforge.sources.raw import raw_stream
from martforge.sources.store import scratch_store
from martforge.streaming.jobs import STREAMS


def _run_stream_to_completion(
    spark: SparkSession, folder: str, job_name: str
) -> DataFrame:
    job = STREAMS[job_name]
    store = scratch_store(spark, job_name)
    job.start(
        raw_stream(spark, folder, job.table), Mart(spark, folder), store
    ).awaitTermination()
    return job.result(store)


def stream_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review records and return the accepted, rejected, skipped and scored counts per file."""
    return _run_stream_to_completion(spark, folder, "review_ingest")


def stream_clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate a stream of reviews and return the result."""
    return _run_stream_to_completion(spark, folder, "clean_reviews")


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's current status and delivery outcome from a stream of out-of-order exports."""
    return _run_stream_to_completion(spark, folder, "order_status")


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and item count per purchase date from a stream of order items."""
    return _run_stream_to_completion(spark, folder, "daily_revenue")


def stream_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment count, total value and installment metrics per method from a stream of payments."""
    return _run_stream_to_completion(spark, folder, "payment_summary")
