"""Full refresh of the clean layer and warehouse. Nothing is published until all tables have been validated."""

from pyspark.sql import DataFrame

from martforge.cleaning.jobs import JOBS, build_clean_tables
from martforge.cleaning.orders import VERSION_COLUMNS
from martforge.mart import Layers
from martforge.operators.dedup import last_per_key
from martforge.operators.rules import collect_violations, report_violations, validate
from martforge.quality.clean import clean_layer_findings
from martforge.quality.links import fact_findings, check_item_references
from martforge.runtime import map_concurrently, run_concurrently
from martforge.sources.raw import Tables
from martforge.sources.schemas import EXPORTS
from martforge.warehouse.load import create_warehouse, stored_calendar, write_star


def publish_all(staging: Tables, layers: Layers, strict: bool = False) -> None:
    """Build the seven clean tables and the star schema from staging, validate them, then publish them.

    In strict mode, any violation in the clean layer or fact table aborts the entire load before a table is
    written, raising a ``DataQualityError`` that lists the failed rules. Otherwise violations are logged.
    """
    spark = layers.clean.spark
    create_warehouse(layers.warehouse)
    if strict:
        clean_violations, fact_violations = run_concurrently(
            spark,
            lambda: collect_violations(
                clean_layer_findings(staging, build_clean_tables(staging))
            ),
            lambda: collect_violations(
                fact_findings(
                    check_item_references(staging), stored_calendar(layers.warehouse)
                )
            ),
        )
        report_violations("The load", clean_violations | fact_violations, strict)
    with layers.warehouse.load() as star_load, layers.clean.load() as clean_load:

        def write_clean_table(table: str) -> DataFrame:
            written_df = clean_load.replace(table, build_clean_tables(staging)(table))
            validate(f"clean {table}", written_df, JOBS[table].rules.all)
            return written_df

        write_star(
            star_load,
            dict(zip(JOBS, map_concurrently(spark, write_clean_table, JOBS))).get,
        )


def with_order_updates(staging: Tables) -> Tables:
    """Return a staging reader with the latest update for each order upserted into ``orders``."""
    columns = EXPORTS["orders"].names
    latest_df = last_per_key(
        staging("order_updates").dropna(subset="order_id"),
        ["order_id"],
        *VERSION_COLUMNS,
    ).select(*columns)
    orders_df = (
        staging("orders")
        .select(*columns)
        .join(latest_df, "order_id", "left_anti")
        .unionByName(latest_df)
    )
    return lambda table: orders_df if table == "orders" else staging(table)
