"""Build, validate and write the order-item fact table, with a layout optimized for data skipping.

The table is partitioned by purchase month and sorted by purchase date and order, so purchase date
filters benefit from partition pruning. Delivery dates correlate closely with purchase dates, so Parquet
statistics also skip most row groups for delivery date ranges. Bloom filters cover point lookups by ID.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.orders import DELIVERED, PURCHASED
from martforge.functions.times import date_key
from martforge.operators.lookup import lookup
from martforge.operators.ordering import add_row_numbers
from martforge.operators.rules import (
    Rule,
    ValidationResult,
    filled,
    in_range,
    report_violations,
    validate,
)
from martforge.operators.skew import HotKeys
from martforge.runtime import run_concurrently
from martforge.sources.store import TableLayout, Load
from martforge.warehouse.dates import Calendar
from martforge.warehouse.schema import (
    AMOUNT_LIMIT,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT,
    WarehouseTable,
)

log = logging.getLogger(__name__)

FITS_FACT = f"total_item_value < {AMOUNT_LIMIT}"
ITEM_AMOUNTS = ("price", "freight_value", "total_item_value")
DELIVERY_MEASURES = (
    "delivery_date_key",
    "days_to_deliver",
    "delivered_on_time",
    "has_timeline_issue",
)
ITEM_LINKS = ("order_id", "product_id", "seller_id")
ITEM_INPUTS = (*ITEM_KEY, "product_id", "seller_id", *ITEM_AMOUNTS)
ORDER_INPUTS = ("order_id", "customer_id", PURCHASED, DELIVERED, *DELIVERY_MEASURES[1:])

PURCHASE_MONTH = "purchase_month"
ID_COLUMNS = ("customer_key", "product_key", "seller_key", "order_id")
PARQUET_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{f"parquet.bloom.filter.enabled#{name}": "true" for name in ID_COLUMNS},
}
LAYOUT = TableLayout(PURCHASE_MONTH, ("purchase_date_key", FACT.key), PARQUET_OPTIONS)
# Clamp null and out-of-range dates to these months to limit the number of partitions.
FIRST_MONTH, LAST_MONTH = 200001, 209912


def rules(calendar: Calendar) -> list[Rule]:
    """Return the fact's validation rules. Key lookups never drop rows; item key uniqueness rules out join fan-out."""
    return [
        *FACT.constraints,
        *filled("customer_key", "product_key", "seller_key", "purchase_date_key"),
        *in_range(calendar.covers, "purchase_date_key", "delivery_date_key"),
        *in_range("> 0", "price", "total_item_value"),
        *in_range(">= 0", "freight_value"),
    ]


def with_date_keys(orders: DataFrame) -> DataFrame:
    """Add purchase and delivery date keys to clean orders and cast columns to the fact table's types."""
    return FACT.typed(
        orders.withColumns(
            {
                "purchase_date_key": date_key(PURCHASED),
                "delivery_date_key": date_key(DELIVERED),
            }
        )
    )


def items_with_orders(
    items: DataFrame, orders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Inner join clean items below the amount limit to ``orders``."""
    return lookup(
        items.where(FITS_FACT),
        orders,
        "order_id",
        "inner",
        spread_by=ITEM_KEY,
        hot=hot_keys,
    )


def build_fact(
    items: DataFrame, orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``fact_rows`` with surrogate keys assigned in purchase date and item key order."""
    return add_row_numbers(
        fact_rows(items, orders, dimensions), ["purchase_date_key", *ITEM_KEY], FACT.key
    )


def fact_rows(
    items: DataFrame, orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per clean item that has a matching order and is below the amount limit.

    An unmatched customer, product or seller yields a null foreign key; the row is kept for validation to report.
    """

    def lookup_surrogate_key(
        df: DataFrame, dimension: WarehouseTable, hot_keys: HotKeys, row_key: tuple
    ) -> DataFrame:
        keys = dimensions[dimension.name].select(dimension.key, *dimension.natural_key)
        return lookup(
            df, keys, dimension.natural_key, spread_by=row_key, hot=hot_keys
        ).drop(*dimension.natural_key)

    item_hot_keys = HotKeys(items, ITEM_LINKS)
    order_rows = with_date_keys(orders).select(
        "order_id", "customer_id", "purchase_date_key", *DELIVERY_MEASURES
    )
    order_rows = lookup_surrogate_key(
        order_rows, DIM_CUSTOMER, HotKeys(orders), ("order_id",)
    )
    item_rows = lookup_surrogate_key(
        lookup_surrogate_key(items, DIM_PRODUCT, item_hot_keys, ITEM_KEY),
        DIM_SELLER,
        item_hot_keys,
        ITEM_KEY,
    )
    return FACT.typed(
        items_with_orders(item_rows, order_rows, item_hot_keys).select(*FACT.attributes)
    )


def write_fact(load: Load, fact: DataFrame) -> DataFrame:
    """Write the fact table as part of a load and return the written rows.

    Surrogate key assignment has already range-partitioned the rows evenly by date, so no shuffle
    is needed and a high-volume month is written by many tasks.
    """
    return load.replace(FACT.name, with_purchase_month(fact), LAYOUT)


def validate_fact(
    fact: DataFrame, items: DataFrame, calendar: Calendar, strict: bool = False
) -> ValidationResult:
    """Validate the fact table and report how many clean items were excluded from it."""
    result, (within_limit_count, overflow_count) = run_concurrently(
        fact.sparkSession,
        lambda: validate(FACT.name, fact, rules(calendar), strict),
        items.selectExpr(f"count_if({FITS_FACT})", f"count_if(NOT {FITS_FACT})").first,
    )
    log.info(
        "Left out of the fact: %d items of unknown orders, %d too large",
        within_limit_count - result.rows,
        overflow_count,
    )
    overflow_violations = (
        {"total_item_value:too_large": overflow_count} if overflow_count else {}
    )
    report_violations("clean order_items", overflow_violations, strict)
    return ValidationResult(result.rows, result.violations | overflow_violations)


def with_purchase_month(df: DataFrame) -> DataFrame:
    """Add the ``purchase_month`` partition column, derived from ``purchase_date_key``."""
    return df.withColumn(PURCHASE_MONTH, month_folder(F.col("purchase_date_key")))


def purchased_between(
    stored_fact: DataFrame, start_key: int, end_key: int
) -> DataFrame:
    """Filter the stored fact table to an inclusive range of purchase date keys, with partition pruning."""
    partition_filter = F.col(PURCHASE_MONTH).between(
        month_folder(F.lit(start_key)), month_folder(F.lit(end_key))
    )
    return stored_fact.where(
        partition_filter & F.col("purchase_date_key").between(start_key, end_key)
    )


def month_folder(key: Column) -> Column:
    """Return the ``yyyyMM`` partition value for a date key; never null."""
    return F.least(
        F.greatest((key / 100).cast("int"), F.lit(FIRST_MONTH)), F.lit(LAST_MONTH)
    )
