"""Ingest review CSV files that may contain corrupt records or multiple concatenated exports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.combine import union_all
from martforge.operators.rules import report_violations
from martforge.runtime import map_concurrently, spill
from martforge.sources.csv_entries import read_entries, split_fields
from martforge.sources.csv_exports import (
    MALFORMED,
    ExportError,
    describe_first_quarantined,
    require_exports,
)
from martforge.sources.review_records import FIELDS, HEADER, parse_reviews
from martforge.sources.store import Store

log = logging.getLogger(__name__)

# Target table for each entry outcome.
TABLES = {
    "staged": "review_files",
    "skipped": "review_files_skipped",
    "quarantined": "review_files_quarantine",
}
_LOCATION_COLUMNS = ("file_name", "first_line", "line_count")


def stage_review_files(path: str, store: Store, strict: bool = False) -> None:
    """Overwrite the staged, skipped and quarantine tables from the review files under a path.

    Empty lines and headers are skipped wherever they occur. Entries that are malformed or have too many fields
    are quarantined with their raw text; in strict mode they abort the load before any table is written. In
    either mode, the load aborts before writing if a file's entries don't reconcile with its line count.
    """
    require_exports(store.spark, {"reviews": path})
    files = read_entries(store.spark, path)
    record = F.col("record")
    outcome = (
        F.when(record.isin("", HEADER), "skipped")
        .when(
            F.col("is_well_formed") & (F.size(split_fields(record)) <= len(FIELDS)),
            "staged",
        )
        .otherwise("quarantined")
    )
    file_name = F.url_decode(
        F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    entries_df = spill(
        files.entries.withColumns({"outcome": outcome, "file_name": file_name})
    )

    line_deltas_df = files.lines.select("file", "lines").union(
        entries_df.select("file", -F.col("line_count"))
    )
    if (
        mismatch := line_deltas_df.groupBy("file")
        .agg(F.sum("lines").alias("lines"))
        .where("lines != 0")
        .first()
    ):
        raise ExportError(
            f"{mismatch.lines} lines of {mismatch.file} are not accounted for"
        )
    quarantined_df = entries_df.where("outcome = 'quarantined'").select(
        *_LOCATION_COLUMNS, "record"
    )
    if malformed_count := quarantined_df.count():
        report_violations(
            "The export of reviews"
            + describe_first_quarantined(quarantined_df, "file_name"),
            {MALFORMED: malformed_count},
            strict,
        )

    dfs_by_outcome = {
        "staged": parse_reviews(
            entries_df.where("outcome = 'staged'"), _LOCATION_COLUMNS
        ),
        "skipped": entries_df.where("outcome = 'skipped'").select(*_LOCATION_COLUMNS),
        "quarantined": quarantined_df,
    }
    with store.load() as load:
        staged_df, *_ = map_concurrently(
            store.spark,
            lambda name: load.replace(TABLES[name], dfs_by_outcome[name]),
            TABLES,
        )
        log.info("Staged %d reviews from %s", staged_df.count(), path)


def stored_entries(store: Store) -> DataFrame:
    """Return every entry from the latest load with its source location, ``outcome`` and, if staged, review fields."""
    tables = (
        store.read(table).withColumn("outcome", F.lit(outcome))
        for outcome, table in TABLES.items()
    )
    return union_all(tables, allow_missing=True).select(
        *_LOCATION_COLUMNS, "outcome", *FIELDS
    )
