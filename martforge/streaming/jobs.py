"""Registry of the five streaming jobs, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martforge.mart import Mart
from martforge.sources.store import Store
from martforge.streaming import order_status, payments, revenue, reviews


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's raw source table, start function and result reader."""

    table: str
    starter: Callable[..., StreamingQuery]
    result: Callable[[Store], DataFrame]
    reads_staging: bool = False

    def start(
        self, stream_df: DataFrame, mart: Mart, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint in ``store``."""
        staging_args = [mart.open_staged, mart.calendar] if self.reads_staging else []
        return self.starter(stream_df, *staging_args, store, every)


STREAMS = {
    "review_ingest": StreamJob(
        "review_csv", reviews.start_review_ingest, reviews.file_tally
    ),
    "clean_reviews": StreamJob(
        "reviews", reviews.start_review_cleaning, reviews.current_reviews
    ),
    "order_status": StreamJob(
        "order_updates",
        order_status.start_order_status,
        order_status.current_order_status,
    ),
    "daily_revenue": StreamJob(
        "order_items",
        revenue.start_daily_revenue,
        revenue.current_daily_revenue,
        reads_staging=True,
    ),
    "payment_summary": StreamJob(
        "payments", payments.start_payment_summary, payments.current_payment_summary
    ),
}
