"""Ingestion queries over the tables in a folder. Output is written to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from martforge.mart import Mart
from martforge.sources.review_records import stage_review_records
from martforge.sources.schemas import LOADED_AT
from martforge.sources.store import scratch_store


def ingest_review_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, stage and return the well-formed raw review records, quarantining the rest."""
    records_df = Mart(spark, folder).staged("review_csv")
    return stage_review_records(records_df, scratch_store(spark, "staging")).drop(
        LOADED_AT
    )
