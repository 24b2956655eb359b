"""Incremental batches (deliveries) between full exports: new sales, order updates and late-arriving dimensions.

Each batch is merged into the clean layer, and the affected keys are then upserted from there into the
star schema. Every step is idempotent, so an interrupted merge can safely be rerun.
"""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from martforge.cleaning.jobs import JOBS, run_cleaning
from martforge.mart import Layers
from martforge.operators.combine import union_all
from martforge.operators.lookup import prefilter_lookup
from martforge.runtime import run_concurrently
from martforge.sources.schemas import LOADED_AT, SCHEMAS
from martforge.sources.store import Store, compact
from martforge.warehouse.incremental import upsert_star
from martforge.warehouse.merges import (
    merge_orders,
    ensure_mergeable_orders,
    with_order_history,
)

log = logging.getLogger(__name__)

DELIVERED_TABLES = (
    "orders",
    "order_updates",
    "order_items",
    "customers",
    "products",
    "sellers",
)


class DeliveryReport(NamedTuple):
    """Counts of fact rows inserted or updated by a batch, and of clean items with no matching order yet."""

    changed_items: int
    waiting_items: int


def merge_delivery(
    layers: Layers, batch: Mapping[str, DataFrame], strict: bool = False
) -> DeliveryReport:
    """Merge staged rows for any of ``DELIVERED_TABLES`` into the stored layers without a full reload.

    The batch is treated as arriving after all stored data, so duplicate keys keep their existing row; only
    ``order_updates`` overwrite rows. The resulting star schema matches a full load except for surrogate keys.
    """
    spark = layers.clean.spark
    clean_store = layers.clean
    staged = {
        table: (
            batch[table].select(*schema.names)
            if table in batch
            else spark.read.schema(schema).parquet()
        )
        for table, schema in SCHEMAS.items()
        if table in DELIVERED_TABLES
    }

    def clean_and_insert(table: str) -> None:
        _insert_new_keys(clean_store, table, JOBS[table].clean(staged[table]))

    def upsert_orders() -> None:
        ensure_mergeable_orders(clean_store, "orders")
        _insert_new_keys(
            clean_store,
            "orders",
            with_order_history(JOBS["orders"].clean(staged["orders"])),
        )
        merge_orders(clean_store, "orders", staged["order_updates"])

    def refresh_products() -> None:
        # New products change the medians used to impute missing sizes, so clean the whole table again.
        if "products" in batch:
            products_df = (
                staged["products"]
                .dropna(subset="product_id")
                .selectExpr("*", f"now() AS {LOADED_AT}")
            )
            _insert_new_keys(layers.staging, "products", products_df)
            run_cleaning("products", layers.staging.read, clean_store, strict)

    insert_tasks = (
        partial(clean_and_insert, table)
        for table in ("order_items", "customers", "sellers")
    )
    run_concurrently(spark, upsert_orders, refresh_products, *insert_tasks)

    dims = {
        table: _filter_by_delivered_keys(clean_store.read(table), staged[table], table)
        for table in ("customers", "sellers")
    }
    dims["products"] = clean_store.read("products")
    order_ids_df = union_all(
        staged[table].select("order_id")
        for table in ("orders", "order_updates", "order_items")
    )
    unmatched_df = clean_store.read("order_items").join(
        clean_store.read("orders"), "order_id", "left_anti"
    )
    report = DeliveryReport(
        *run_concurrently(
            spark,
            lambda: upsert_star(
                layers.warehouse, clean_store.read, dims, order_ids_df, strict
            ),
            unmatched_df.count,
        )
    )
    log.info("%s", report)
    return report


def _insert_new_keys(store: Store, table: str, df: DataFrame) -> None:
    key_columns = list(JOBS[table].screen.key)
    with store.load() as load:
        load.append(
            table,
            df.join(
                prefilter_lookup(store.read(table), df, key_columns),
                key_columns,
                "left_anti",
            ),
        )
    compact(store, table)


def _filter_by_delivered_keys(
    stored_df: DataFrame, batch_df: DataFrame, table: str
) -> DataFrame:
    key_columns = list(JOBS[table].screen.key)
    return stored_df.join(
        batch_df.select(*key_columns).distinct(), key_columns, "left_semi"
    )
