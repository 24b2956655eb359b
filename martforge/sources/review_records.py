"""Strict parsing of reviews that arrive as raw CSV records, one record per row.

``from_csv`` accepts a record truncated inside quotes and guesses its field boundaries. This module
validates the entire record instead, and quarantines malformed ones with source metadata for repair.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.runtime import run_concurrently
from martforge.sources.csv_entries import FIELD, split_fields
from martforge.sources.csv_exports import tokens_to_null
from martforge.sources.schemas import EXPORTS, LOADED_AT, SOURCE_ROW
from martforge.sources.store import Store

log = logging.getLogger(__name__)

STAGED = "review_records"
QUARANTINED = "rejected_review_records"
OUTCOMES = ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"

FIELDS = tuple(EXPORTS["reviews"].names)
HEADER = ",".join(FIELDS)
_RECORD = rf"\A{FIELD}(?:,{FIELD}){{0,{len(FIELDS) - 1}}}\z"
_SCORE = r"\A-?[0-9]{1,9}\z"


def classify(records: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: skipped (null, empty or header), accepted (well-formed) or rejected."""
    record = F.col("record")
    outcome = (
        F.when(record.isNull() | record.isin("", HEADER), SKIPPED)
        .when(record.rlike(_RECORD), ACCEPTED)
        .otherwise(REJECTED)
    )
    return records.withColumn("outcome", outcome)


def accepted_reviews(classified_df: DataFrame) -> DataFrame:
    """Parse the accepted records into staging rows with a load timestamp."""
    return parse_reviews(
        classified_df.where(F.col("outcome") == ACCEPTED), [SOURCE_ROW, "file_name"]
    )


def parse_reviews(records: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Parse well-formed records and add a load timestamp. Missing trailing fields and null tokens become null."""
    split_df = records.withColumn("fields", split_fields(F.col("record")))
    parsed_df = split_df.select(
        *passthrough_cols,
        *(F.get("fields", i).alias(name) for i, name in enumerate(FIELDS)),
    )
    score = F.col("review_score")
    return tokens_to_null(parsed_df, FIELDS).withColumns(
        {
            "review_score": F.when(score.rlike(_SCORE), score.try_cast("int")),
            LOADED_AT: F.current_timestamp(),
        }
    )


def rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return the malformed records unchanged, with their source row and file name."""
    return classified_df.where(F.col("outcome") == REJECTED).select(
        SOURCE_ROW, "file_name", "record"
    )


def stage_review_records(records: DataFrame, store: Store) -> DataFrame:
    """Overwrite the staging and quarantine tables in a single load and return the staged reviews."""
    classified_df = classify(records)
    with store.load() as load:
        _, rejected_count = run_concurrently(
            store.spark,
            lambda: load.replace(STAGED, accepted_reviews(classified_df)),
            lambda: load.replace(QUARANTINED, rejected_records(classified_df)).count(),
        )
    if rejected_count:
        log.warning(
            "Quarantined %d malformed review records in %s",
            rejected_count,
            store.folder,
        )
    return store.read(STAGED)
