"""Join staged orders and items to the tables they reference on natural keys, without a warehouse load.

Dimension joins run before deduplication, so the deduplication shuffle on order ID can be reused
by the join of items to orders and by any downstream distinct count of orders.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning import order_items, orders, parties, products
from martforge.cleaning.order_items import ITEM_KEY
from martforge.operators.lookup import lookup
from martforge.operators.skew import HotKeys, fits_broadcast
from martforge.runtime import run_concurrently
from martforge.sources.raw import Tables
from martforge.sources.schemas import SOURCE_ROW
from martforge.warehouse.fact import ITEM_LINKS, with_date_keys
from martforge.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    WarehouseTable,
)

_ORDER_JOIN_KEY = ["order_id"]
_DIMENSION_SOURCES = {
    DIM_CUSTOMER.name: lambda staging: parties.clean_customers(staging("customers")),
    DIM_PRODUCT.name: lambda staging: products.categorize_products(
        staging("products"), staging("categories")
    ),
    DIM_SELLER.name: lambda staging: parties.clean_sellers(staging("sellers")),
}


def dimension_members(
    staging: Tables, dimension: WarehouseTable, *attributes: str
) -> DataFrame:
    """Return the dimension's natural keys from staging, with any requested attributes that belong to it."""
    columns = [
        name
        for name in attributes
        if name in dimension.columns and name not in dimension.natural_key
    ]
    if not columns:
        return (
            staging(dimension.clean_table)
            .select(*dimension.natural_key)
            .dropna()
            .distinct()
        )
    return _DIMENSION_SOURCES[dimension.name](staging).select(
        *dimension.natural_key, *columns
    )


def linked_orders(staged: DataFrame, staging: Tables, *attributes: str) -> DataFrame:
    """Return clean orders with ``full_date``, date keys, customer attributes and ``has_customer`` (true or null)."""
    joined = _join_dimension(
        orders.SCREEN.usable(staged), staging, DIM_CUSTOMER, attributes, HotKeys(staged)
    )
    enriched = with_date_keys(orders.enrich_orders(orders.SCREEN.first_copies(joined)))
    return enriched.withColumn("full_date", F.col(orders.PURCHASED).cast("date"))


def linked_items(
    staging: Tables, plan_orders: Callable[[], DataFrame], how: str, *attributes: str
) -> DataFrame:
    """Join clean items to their orders, adding attributes, ``has_seller`` and ``has_product`` (true or null).

    Planning either side may block on hot key sampling, so ``plan_orders`` is called concurrently.
    """
    staged = staging("order_items")
    # If even the products table can be broadcast, only the order join needs skew detection.
    hot_keys = HotKeys(
        staged, () if fits_broadcast(staging("products")) else ITEM_LINKS
    )

    def plan_items() -> DataFrame:
        with_sellers = _join_dimension(
            order_items.CLEANING_SPEC.usable(staged),
            staging,
            DIM_SELLER,
            attributes,
            hot_keys,
        )
        return _join_dimension(with_sellers, staging, DIM_PRODUCT, attributes, hot_keys)

    hot_orders, item_rows, order_rows = run_concurrently(
        staged.sparkSession,
        lambda: hot_keys.sizes(_ORDER_JOIN_KEY),
        plan_items,
        plan_orders,
    )
    items = order_items.enrich_items(
        order_items.CLEANING_SPEC.first_copies(item_rows, hot_keys)
    )
    if hot_orders:
        return lookup(
            items, order_rows, _ORDER_JOIN_KEY, how, spread_by=ITEM_KEY, hot=hot_keys
        )
    # Deduplication leaves both sides partitioned and sorted by order ID, so a sort-merge join needs no shuffle.
    return items.join(order_rows.hint("merge"), _ORDER_JOIN_KEY, how)


def _join_dimension(
    df: DataFrame,
    staging: Tables,
    dimension: WarehouseTable,
    attributes: tuple[str, ...],
    hot_keys: HotKeys,
) -> DataFrame:
    match_flag = dimension.name.replace("dim_", "has_")
    members = dimension_members(staging, dimension, *attributes).withColumn(
        match_flag, F.lit(True)
    )
    staged = staging(dimension.clean_table)
    return lookup(
        df,
        members,
        dimension.natural_key,
        spread_by=[SOURCE_ROW],
        hot=hot_keys,
        sized_like=staged,
    )
