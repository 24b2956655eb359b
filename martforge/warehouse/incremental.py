"""Incrementally update the star schema from the clean layer after a new batch, preserving surrogate keys."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.operators.combine import collect_distinct_elements
from martforge.operators.lookup import prefilter_lookup
from martforge.operators.ordering import add_row_numbers
from martforge.operators.rules import validate
from martforge.runtime import map_concurrently, spill, run_concurrently
from martforge.sources.raw import Tables
from martforge.sources.store import Load, Store
from martforge.warehouse import fact
from martforge.warehouse.dimensions import validate_dimension
from martforge.warehouse.load import stored_calendar
from martforge.warehouse.merges import PURCHASE_MONTH_HISTORY, upsert_members
from martforge.warehouse.schema import DIMENSIONS, FACT, WarehouseTable
from martforge.warehouse.summaries import update_daily_sales

log = logging.getLogger(__name__)


def upsert_star(
    store: Store,
    clean: Tables,
    members: Mapping[str, DataFrame],
    order_ids: DataFrame,
    strict: bool = False,
) -> int:
    """Upsert the dimensions, rebuild affected fact rows and return the number of fact rows inserted or updated.

    Affected rows are the items of ``order_ids`` and of any order that still has a null dimension key.
    The four tables are validated and published together.

    Args:
        clean: The clean layer with the batch merged in; orders must include their history columns.
        members: Potentially new or changed dimension rows, keyed by clean table name.
    """
    spark = store.spark
    stored_fact = store.read(FACT.name)
    unresolved_ids = stored_fact.where(
        " OR ".join(f"{dimension.key} IS NULL" for dimension in DIMENSIONS)
    ).select("order_id")
    affected_ids = spill(order_ids.union(unresolved_ids).distinct())
    inputs = clean("orders").select(*fact.ORDER_INPUTS, PURCHASE_MONTH_HISTORY), clean(
        "order_items"
    ).select(*fact.ITEM_INPUTS)
    orders, items = map_concurrently(
        spark, lambda df: spill(df.join(affected_ids, "order_id", "left_semi")), inputs
    )
    months = collect_distinct_elements(orders, PURCHASE_MONTH_HISTORY)

    with store.load() as load:
        merged = map_concurrently(
            spark,
            lambda table: _upsert_dimension(
                load, table, members[table.clean_table], strict
            ),
            DIMENSIONS,
        )
        dimension_lookups = {
            dimension.name: prefilter_lookup(
                df,
                orders if "customer_id" in df.columns else items,
                dimension.natural_key,
            )
            for dimension, df in zip(DIMENSIONS, merged)
        }
        changes = _fact_changes(
            fact.fact_rows(items, orders, dimension_lookups),
            store.read(FACT.name, months),
            stored_fact.count(),
        )
        months = collect_distinct_elements(changes, PURCHASE_MONTH_HISTORY)
        rewritten = load.upsert(FACT.name, changes, ITEM_KEY, months)
        full_fact = stored_fact.where(
            ~F.col(fact.PURCHASE_MONTH).isin(months)
        ).unionByName(rewritten)
        # An order's rows share one partition, so only the surrogate key needs validating across the full table.
        rules = [
            rule
            for rule in fact.rules(stored_calendar(store))
            if rule.column != FACT.key
        ]
        run_concurrently(
            spark,
            lambda: validate(FACT.name, rewritten, rules, strict),
            lambda: validate(
                FACT.name,
                full_fact,
                [rule for rule in FACT.constraints if rule.column == FACT.key],
                strict,
            ),
            lambda: update_daily_sales(load, rewritten, months),
        )
    changed_count = changes.count()
    log.info(
        "%s: %d rows added or changed in %d months",
        FACT.name,
        changed_count,
        len(months),
    )
    return changed_count


def _upsert_dimension(
    load: Load, dimension: WarehouseTable, clean: DataFrame, strict: bool
) -> DataFrame:
    """Upsert new and changed members, then validate and return the merged dimension."""
    incoming = dimension.typed(clean.select(*dimension.attributes))
    stored = prefilter_lookup(
        load.store.read(dimension.name), incoming, dimension.natural_key
    )
    merged = upsert_members(
        load, dimension, incoming.subtract(stored.select(*dimension.attributes))
    )
    validate_dimension(dimension, merged, strict)
    return merged


def _fact_changes(
    incoming: DataFrame, stored: DataFrame, stored_count: int
) -> DataFrame:
    """Return new and changed fact rows with their surrogate keys and their old and new month partitions."""
    values = F.struct(*FACT.attributes)
    previous = stored.select(
        *ITEM_KEY,
        FACT.key,
        values.alias("before"),
        F.col(fact.PURCHASE_MONTH).alias("old_month"),
    )
    changes = spill(
        fact.with_purchase_month(incoming.join(previous, list(ITEM_KEY), "left"))
        .where(~values.eqNullSafe(F.col("before")))
        .withColumn(
            PURCHASE_MONTH_HISTORY,
            F.array_compact(F.array(fact.PURCHASE_MONTH, "old_month")),
        )
        .drop("before", "old_month")
    )
    new_rows = changes.where(F.isnull(FACT.key)).drop(FACT.key)
    inserts = add_row_numbers(
        new_rows, ["purchase_date_key", *ITEM_KEY], FACT.key, stored_count + 1
    )
    return changes.where(F.isnotnull(FACT.key)).unionByName(inserts)
