"""Warehouse creation and full refresh."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import total
from martforge.operators.combine import literal_table, union_all
from martforge.operators.rules import ValidationResult, validate
from martforge.runtime import map_concurrently, run_concurrently
from martforge.sources.raw import Tables
from martforge.sources.store import Load, NotLoadedError, Store
from martforge.warehouse.dates import Calendar, build_calendar
from martforge.warehouse.dimensions import (
    LAYOUT,
    validate_dimension,
    with_key_block,
    write_dimension,
)
from martforge.warehouse.fact import (
    ITEM_INPUTS,
    ORDER_INPUTS,
    build_fact,
    validate_fact,
    write_fact,
)
from martforge.warehouse.schema import (
    DIM_DATE,
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    STAR,
    WarehouseTable,
)
from martforge.warehouse.summaries import HOT_KEYS, write_summaries

log = logging.getLogger(__name__)

# Columns that a load reads from each clean table.
CLEAN_INPUTS = {
    **{dimension.clean_table: dimension.attributes for dimension in DIMENSIONS},
    "orders": ORDER_INPUTS,
    "order_items": ITEM_INPUTS,
}


def create_warehouse(store: Store, calendar: Calendar | None = None) -> None:
    """Create missing tables with no rows and populate the date dimension, keeping its stored range by default."""

    def create_if_missing(table: WarehouseTable) -> None:
        if table.name not in store:
            with store.load(only_created=True) as load:
                if table is FACT:
                    write_fact(load, FACT.empty(store.spark))
                else:
                    load.replace(
                        table.name,
                        with_key_block(table, table.empty(store.spark)),
                        LAYOUT,
                    )

    populate_calendar = partial(set_calendar, store, calendar or stored_calendar(store))
    run_concurrently(
        store.spark,
        populate_calendar,
        *(partial(create_if_missing, table) for table in (*DIMENSIONS, FACT)),
    )


def set_calendar(store: Store, calendar: Calendar) -> None:
    """Set the date dimension's range. The fact table retains rows of any date, so it needs no reload."""
    state = store.state(DIM_DATE.name)
    date_range = [calendar.first.isoformat(), calendar.last.isoformat()]
    if state is None or state.note.get("span") != date_range:
        with store.load(span=date_range) as load:
            dates = load.replace(
                DIM_DATE.name, DIM_DATE.conform(build_calendar(store.spark, calendar))
            )
            result = validate(DIM_DATE.name, dates, DIM_DATE.constraints, strict=True)
        log.info("%s: %d rows", DIM_DATE.name, result.rows)


def stored_calendar(store: Store) -> Calendar:
    """Return the range of the stored date dimension, or the default calendar if there is none."""
    state = store.state(DIM_DATE.name)
    return Calendar(
        *map(date.fromisoformat, state.note.get("span", ()) if state else ())
    )


def refresh_warehouse(
    clean: Tables, store: Store, strict: bool = False, **note
) -> dict[str, ValidationResult]:
    """Rebuild the three dimensions and the fact table from the clean layer, leaving the date dimension unchanged.

    The four tables are validated and then published together, since the fact's foreign keys are only
    valid against dimensions from the same load. On failure, the previous versions remain in place.
    """
    with store.load(**note) as load:
        return write_star(load, clean, strict)


def write_star(
    load: Load, clean: Tables, strict: bool = False
) -> dict[str, ValidationResult]:
    """Write and validate the three dimensions, then the fact table with its summaries, as part of a load."""
    store, spark = load.store, load.store.spark
    if DIM_DATE.name not in store or store.read(DIM_DATE.name).isEmpty():
        raise NotLoadedError(
            f"{DIM_DATE.name} in {store.folder} has no rows; create the warehouse first."
        )

    dimension_dfs = map_concurrently(
        spark,
        lambda table: write_dimension(load, table, clean(table.clean_table)),
        DIMENSIONS,
    )
    dimensions = {table.name: df for table, df in zip(DIMENSIONS, dimension_dfs)}

    def load_fact() -> ValidationResult:
        items = clean("order_items")
        fact = write_fact(load, build_fact(items, clean("orders"), dimensions))
        check = partial(validate_fact, fact, items, stored_calendar(store), strict)
        return run_concurrently(spark, check, lambda: write_summaries(load, fact))[0]

    checks = [
        partial(validate_dimension, table, dimensions[table.name], strict)
        for table in DIMENSIONS
    ]
    results = dict(
        zip([*dimensions, FACT.name], run_concurrently(spark, *checks, load_fact))
    )
    load.note["violations"] = {
        name: result.violations for name, result in results.items() if result.violations
    }
    for name, result in results.items():
        log.info("%s: %d rows", name, result.rows)
    return results


def is_loaded(store: Store) -> bool:
    """Return whether the warehouse has been refreshed at least once, rather than only created."""
    state = store.state(FACT.name)
    return state is not None and not state.note.get("only_created")


def read_star(store: Store) -> dict[str, DataFrame]:
    """Return the five star schema tables by name, plus the fact's hot keys table if it exists."""
    return store.read_together(
        [*(table.name for table in STAR), *([HOT_KEYS] if HOT_KEYS in store else [])]
    )


def warehouse_contents(star: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each table's row count, primary key range and referenced key count, plus the fact's total value.

    Primary and foreign keys are unioned and aggregated together to avoid a skewed join. Keys are
    shuffled as bitmaps of 64 consecutive keys per row.
    """
    fact = star[FACT.name]
    primary_keys = [
        star[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"bigint({table.key}) AS stored",
            f"{'total_item_value' if table is FACT else 'NULL'} AS value",
            "1 AS rows",
        )
        for table in STAR
    ]
    stack_args = ", ".join(
        f"'{dimension.name}', bigint({column})"
        for column, dimension in FOREIGN_KEYS.items()
    )
    foreign_keys = fact.selectExpr(
        f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (table_name, used)"
    )
    table_names = literal_table(
        fact.sparkSession, {"table_name": "string"}, [[table.name] for table in STAR]
    )

    key_bitmaps = (
        union_all([*primary_keys, foreign_keys, table_names], allow_missing=True)
        .groupBy("table_name", F.shiftright(F.coalesce("stored", "used"), 6))
        .agg(
            *(
                F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS {key}")
                for key in ("stored", "used")
            ),
            *(F.sum(name).alias(name) for name in ("rows", "value")),
            F.min("stored").alias("min_key"),
            F.max("stored").alias("max_key"),
        )
    )
    is_fact = F.col("table_name") == FACT.name
    return key_bitmaps.groupBy("table_name").agg(
        F.expr("zeroifnull(sum(rows)) AS row_count"),
        F.expr("zeroifnull(sum(bit_count(stored))) AS distinct_keys"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
        F.when(~is_fact, F.expr("zeroifnull(sum(bit_count(stored & used)))")).alias(
            "referenced_keys"
        ),
        F.when(is_fact, total("value")).alias("total_value"),
    )
