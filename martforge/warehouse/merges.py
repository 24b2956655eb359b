"""Merge incremental exports into stored tables without a full reload.

Merges are copy-on-write: only partitions with changed rows (purchase months or key blocks) are rewritten,
so reading a merged table remains a plain scan. Merges are also atomic and idempotent: an interrupted
merge leaves the table unchanged, and repeating one has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.orders import PURCHASED, VERSION_COLUMNS, get_latest_versions
from martforge.functions.times import date_key
from martforge.operators.combine import collect_distinct_elements
from martforge.operators.lookup import lookup, prefilter_lookup
from martforge.operators.ordering import add_row_numbers
from martforge.operators.rules import ValidationResult
from martforge.operators.skew import get_shuffle_partitions
from martforge.runtime import materialize, spill, run_concurrently
from martforge.sources.store import TableLayout, Load, Store
from martforge.warehouse import dimensions
from martforge.warehouse.fact import (
    DELIVERY_MEASURES,
    PURCHASE_MONTH,
    month_folder,
    with_date_keys,
)
from martforge.warehouse.schema import WarehouseTable

ORIGIN = "origin"
INSERTED, UPDATED = "inserted", "updated"
# Purchase months across all versions of an order. Its fact rows can only be in these partitions.
PURCHASE_MONTH_HISTORY = "purchase_months"
ORDER_LAYOUT = TableLayout(PURCHASE_MONTH)


def with_order_history(orders: DataFrame) -> DataFrame:
    """Add the history columns that ``merge_orders`` maintains to clean orders."""
    history_exprs = (
        "cast(NULL AS timestamp_ntz) AS exported_at",
        "bigint(NULL) AS source_row",
        f"'base' AS {ORIGIN}",
    )
    return _with_month(orders.selectExpr("*", *history_exprs)).withColumn(
        PURCHASE_MONTH_HISTORY, F.array(PURCHASE_MONTH)
    )


def write_mergeable_orders(store: Store, table: str, orders: DataFrame, **note) -> None:
    """Overwrite a table with clean orders and their history columns, partitioned by purchase month."""
    # Salt each month across an eighth of the shuffle partitions to split large months while limiting small files.
    num_partitions = get_shuffle_partitions(orders)
    salt = F.pmod(F.xxhash64("order_id"), F.lit(max(num_partitions // 8, 1)))
    with store.load(**note) as load:
        load.replace(
            table,
            with_order_history(orders).repartition(
                num_partitions, PURCHASE_MONTH, salt
            ),
            ORDER_LAYOUT,
        )


def ensure_mergeable_orders(store: Store, table: str) -> DataFrame:
    """Return the stored orders, rewriting the table once to add the history columns if they are missing."""
    if ORIGIN not in (stored := store.read(table)).columns:
        write_mergeable_orders(store, table, stored, **store.state(table).note)
        return store.read(table)
    return stored


def merge_orders(store: Store, table: str, updates: DataFrame) -> DataFrame:
    """Upsert the latest exported version of each order and return the upserted rows.

    A version no newer than the stored one is ignored, so exports may be merged in any order.
    """
    stored = ensure_mergeable_orders(store, table)
    latest = _with_month(get_latest_versions(updates))
    month_history = F.array_union(
        F.array(PURCHASE_MONTH),
        F.coalesce(f"stored.{PURCHASE_MONTH_HISTORY}", F.array()),
    )
    changes = spill(
        _join_stored_row(
            latest,
            stored,
            ["order_id"],
            [ORIGIN, PURCHASE_MONTH_HISTORY, *VERSION_COLUMNS],
        )
        .where(
            F.struct(*VERSION_COLUMNS)
            > F.struct(*(f"stored.{name}" for name in VERSION_COLUMNS))
        )
        .withColumns({ORIGIN: _origin(), PURCHASE_MONTH_HISTORY: month_history})
        .drop("stored")
    )
    if affected_months := collect_distinct_elements(changes, PURCHASE_MONTH_HISTORY):
        with store.load() as load:
            load.upsert(table, changes, ["order_id"], affected_months)
    return changes


def merge_deliveries(
    store: Store, table: str, orders: DataFrame, flag: str | None = None
) -> DataFrame:
    """Update a stored fact table's delivery measures from the current version of the given clean orders.

    No rows are inserted. Updated rows are returned, with the ``flag`` column set to true if one is given.
    If the orders include their history columns, the fact scan is pruned to their month partitions.
    """
    fact = store.read(
        table,
        (
            collect_distinct_elements(orders, PURCHASE_MONTH_HISTORY)
            if PURCHASE_MONTH_HISTORY in orders.columns
            else None
        ),
    )
    measures = [name for name in DELIVERY_MEASURES if name in fact.columns]
    latest = with_date_keys(orders).select(
        "order_id", F.struct(*measures).alias("latest")
    )
    changes = spill(
        lookup(fact, latest, "order_id", "inner", spread_by=ITEM_KEY)
        .where(F.struct(*measures) != F.col("latest"))
        .withColumns(
            {name: F.col(f"latest.{name}") for name in measures}
            | ({flag: F.lit(True)} if flag else {})
        )
        .drop("latest")
    )
    with store.load() as load:
        load.upsert(table, changes, ITEM_KEY)
    return changes


def merge_dimension(
    store: Store, dimension: WarehouseTable, clean: DataFrame, strict: bool = False
) -> ValidationResult:
    """Upsert a batch of clean rows into a dimension, preserving existing surrogate keys (SCD Type 1).

    Existing members have their attributes overwritten. New members get sequential keys after the current
    maximum. A dimension created by this function also records each row's ``origin``.
    """
    with store.load() as load:
        if dimension.name in store:
            merged = upsert_members(load, dimension, clean)
        else:
            initial_rows = dimensions.build_dimension(dimension, clean).withColumn(
                ORIGIN, F.lit("first")
            )
            merged = load.replace(
                dimension.name,
                dimensions.with_key_block(dimension, initial_rows),
                dimensions.LAYOUT,
            )
        return dimensions.validate_dimension(dimension, merged, strict)


def upsert_members(
    load: Load, dimension: WarehouseTable, clean: DataFrame
) -> DataFrame:
    """Upsert members into a stored dimension as part of a load and return the merged dimension."""
    stored = load.store.read(dimension.name)
    changes = dimensions.with_key_block(
        dimension, _dimension_changes(dimension, stored, clean)
    ).select(*stored.columns)
    affected_blocks = [
        block for (block,) in changes.select(dimensions.KEY_BLOCK).distinct().collect()
    ]
    rewritten = load.upsert(dimension.name, changes, [dimension.key], affected_blocks)
    return stored.where(~F.col(dimensions.KEY_BLOCK).isin(affected_blocks)).unionByName(
        rewritten
    )


def _dimension_changes(
    dimension: WarehouseTable, stored: DataFrame, clean: DataFrame
) -> DataFrame:
    if ORIGIN not in stored.columns:
        stored = stored.withColumn(ORIGIN, F.lit("first"))
    incoming, [(max_key,)] = run_concurrently(
        stored.sparkSession,
        lambda: materialize(
            _join_stored_row(
                dimension.typed(clean),
                stored,
                dimension.natural_key,
                [dimension.key, ORIGIN],
            )
        ),
        stored.agg(F.max(dimension.key)).collect,
    )
    updates = incoming.where("stored IS NOT NULL").withColumn(
        dimension.key, F.col(f"stored.{dimension.key}")
    )
    inserts = add_row_numbers(
        incoming.where("stored IS NULL"),
        dimension.natural_key,
        dimension.key,
        (max_key or 0) + 1,
    )
    return updates.unionByName(inserts).withColumn(ORIGIN, _origin())


def _join_stored_row(
    df: DataFrame, stored: DataFrame, join_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join on a unique key, adding the stored row's ``columns`` as a ``stored`` struct (null if unmatched)."""
    candidates = prefilter_lookup(stored, df, join_key)
    return df.join(
        candidates.select(*join_key, F.struct(*columns).alias("stored")),
        list(join_key),
        "left",
    )


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(PURCHASE_MONTH, month_folder(date_key(PURCHASED)))


def _origin() -> Column:
    """Return the ``origin`` of a merged row. Rows inserted by a merge stay ``inserted`` in later merges."""
    return F.when(F.col(f"stored.{ORIGIN}") != INSERTED, UPDATED).otherwise(INSERTED)
