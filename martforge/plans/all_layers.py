"""End-to-end pipeline from CSV exports through the staging, clean and warehouse layers.

Each table is published with metadata identifying its input versions. Tables with unchanged inputs
are skipped, so rerunning the same command resumes an interrupted run, and a new export
rebuilds only its downstream tables.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from martforge.cleaning.jobs import JOBS, run_cleaning
from martforge.mart import Layers
from martforge.runtime import map_concurrently
from martforge.sources.csv_exports import export_paths, require_exports, stage_export
from martforge.sources.files import Files
from martforge.sources.store import Store
from martforge.warehouse.dates import Calendar
from martforge.warehouse.load import CLEAN_INPUTS, create_warehouse, refresh_warehouse
from martforge.warehouse.schema import DIM_DATE, FACT

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """Whether a run built or skipped a table. The fact table represents the entire star schema."""

    layer: str
    table: str
    was_built: bool


def run_all_layers(
    spark: SparkSession,
    exports: str | Mapping[str, str],
    output_folder: str,
    strict: bool = False,
    stop_after: str = "warehouse",
    rebuild: bool = False,
    calendar: Calendar | None = None,
) -> list[Step]:
    """Bring the layers under ``output_folder`` up to date with the exports.

    Args:
        exports: The folder containing the nine ``<table>.csv`` exports, or a mapping of table name to path.
        strict: Fail on a data quality violation, leaving the affected table unchanged.
        stop_after: The last layer to build.
        rebuild: Rebuild tables even if they are up to date, for example after a code change.
        calendar: The date dimension's range. Defaults to the stored range, or 2016 to 2026 for a new dimension.
    """
    if stop_after not in Layers._fields:
        raise ValueError(f"stop_after must be one of {', '.join(Layers._fields)}")
    paths = exports if isinstance(exports, Mapping) else export_paths(exports)
    require_exports(spark, paths)
    layers = Layers.under(spark, output_folder)

    def run_step(
        layer: str, table: str, input_versions: object, build: Callable[..., object]
    ) -> Step:
        state = getattr(layers, layer).state(table)
        is_current = state is not None and state.note.get("inputs") == input_versions
        if is_current and not rebuild and not (strict and state.note["violations"]):
            log.info("%s %s is up to date", layer, table)
            return Step(layer, table, False)
        try:
            build(strict, inputs=input_versions)
        except Exception:
            log.error("%s %s failed and stays as it was", layer, table)
            raise
        return Step(layer, table, True)

    def stage_table(table: str) -> Step:
        listing_hash = hashlib.sha256(
            repr(Files(spark).entries(paths[table])).encode()
        ).hexdigest()
        return run_step(
            "staging",
            table,
            listing_hash,
            partial(stage_export, table, paths[table], layers.staging),
        )

    def clean_table(table: str) -> Step:
        input_versions = _get_load_ids(layers.staging, JOBS[table].inputs)
        return run_step(
            "clean",
            table,
            input_versions,
            partial(run_cleaning, table, layers.staging.read, layers.clean),
        )

    steps = map_concurrently(spark, stage_table, paths)
    if stop_after != "staging":
        steps += map_concurrently(spark, clean_table, JOBS)
    if stop_after == "warehouse":
        create_warehouse(layers.warehouse, calendar)
        refresh = partial(refresh_warehouse, layers.clean.read, layers.warehouse)
        input_versions = _get_load_ids(layers.clean, CLEAN_INPUTS) | _get_load_ids(
            layers.warehouse, [DIM_DATE.name]
        )
        steps.append(run_step("warehouse", FACT.name, input_versions, refresh))
    return steps


def _get_load_ids(store: Store, tables: Iterable[str]) -> dict[str, str]:
    return {table: store.state(table).load for table in tables}
