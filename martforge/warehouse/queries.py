"""Warehouse jobs that read the tables in an input directory and write to the shared scratch directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.orders import get_latest_versions
from martforge.dashboard import reports
from martforge.functions.numbers import total
from martforge.mart import Mart
from martforge.operators.combine import union_all
from martforge.runtime import run_concurrently
from martforge.sources.schemas import ORDER_TIMES
from martforge.sources.store import TableLayout, scratch_store
from martforge.warehouse import fact, merges
from martforge.warehouse.dates import Calendar
from martforge.warehouse.dimensions import (
    dimension_keys,
    validate_dimension,
    write_dimension,
)
from martforge.warehouse.links import dimension_members
from martforge.warehouse.load import (
    create_warehouse,
    read_star,
    refresh_warehouse,
    set_calendar,
    warehouse_contents,
)
from martforge.warehouse.sales import VIEW_ATTRIBUTES, sales_from_star
from martforge.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT,
    WarehouseTable,
)

PURCHASE_DATE_RANGE = (20221101, 20221130)
DELIVERY_DATE_RANGE = (20230101, 20230107)
WIDE_CALENDAR = Calendar(last=date(2099, 12, 31))


def _stored_dimension(
    spark: SparkSession, folder: str, dimension: WarehouseTable
) -> DataFrame:
    store = scratch_store(spark, "warehouse")
    with store.load() as load:
        df = write_dimension(
            load, dimension, Mart(spark, folder).clean(dimension.clean_table)
        )
        validate_dimension(dimension, df)
    return store.read(dimension.name).select(*dimension.columns)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with surrogate keys 1..n in ID order."""
    return _stored_dimension(spark, folder, DIM_CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with surrogate keys 1..n in ID order, English categories and imputed sizes."""
    return _stored_dimension(spark, folder, DIM_PRODUCT)


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension with surrogate keys 1..n in ID order."""
    return _stored_dimension(spark, folder, DIM_SELLER)


def _stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    mart = Mart(spark, folder)
    store = scratch_store(spark, "warehouse")
    items, orders, *key_lookups = run_concurrently(
        spark,
        partial(mart.warehouse_input, "order_items"),
        partial(mart.warehouse_input, "orders"),
        *(
            partial(
                dimension_keys, dimension, dimension_members(mart.staged, dimension)
            )
            for dimension in DIMENSIONS
        ),
    )
    dimensions = {dimension.name: df for dimension, df in zip(DIMENSIONS, key_lookups)}
    with store.load() as load:
        fact.validate_fact(
            fact.write_fact(load, fact.build_fact(items, orders, dimensions)),
            items,
            mart.calendar,
        )
    return store.read(FACT.name)


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order-item fact table with surrogate keys, date keys, amounts and delivery measures."""
    return _stored_fact(spark, folder).select(*FACT.columns)


def fact_selective_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count, order count and revenue for two date range scans and four point lookups on the fact."""
    stored = _stored_fact(spark, folder)
    min_ids = stored.agg(*map(F.min, fact.ID_COLUMNS)).collect()[0]
    reads = {
        "purchase_date_key": fact.purchased_between(stored, *PURCHASE_DATE_RANGE),
        "delivery_date_key": stored.where(
            F.col("delivery_date_key").between(*DELIVERY_DATE_RANGE)
        ),
        **{
            name: stored.where(F.col(name) == value)
            for name, value in zip(fact.ID_COLUMNS, min_ids)
        },
    }
    return union_all(
        df.agg(
            F.lit(name).alias("read_by"),
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("total_item_value").alias("revenue"),
        )
        for name, df in reads.items()
    )


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh twice and return summary statistics for each warehouse table."""
    store = scratch_store(spark, "warehouse")
    clean, _ = run_concurrently(
        spark, Mart(spark, folder).warehouse_inputs, lambda: create_warehouse(store)
    )
    refresh_warehouse(clean, store)
    refresh_warehouse(clean, store)
    return warehouse_contents(read_star(store))


def extend_calendar(
    spark: SparkSession, folder: str, calendar: Calendar = WIDE_CALENDAR
) -> DataFrame:
    """Load the warehouse, change the date dimension's range and return every date with its sales."""
    mart = Mart(spark, folder)
    store = scratch_store(spark, "warehouse")
    clean, _ = run_concurrently(
        spark, mart.warehouse_inputs, lambda: create_warehouse(store)
    )
    refresh_warehouse(clean, store)
    set_calendar(store, calendar)
    star = read_star(store)
    return reports.summarize_daily_activity(
        sales_from_star(star, mart.clean), star[DIM_DATE.name]
    )


def bi_fact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denormalized sales table used by every dashboard tab."""
    return Mart(spark, folder).sales(*VIEW_ATTRIBUTES)


def star_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same rows as ``bi_fact_view``, always joining the five stored tables on their surrogate keys."""
    mart = Mart(spark, folder)
    return sales_from_star(mart.star(), mart.clean, *VIEW_ATTRIBUTES)


def star_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and orders, always computed from the stored fact table and date dimension."""
    mart = Mart(spark, folder)
    return reports.monthly_revenue(sales_from_star(mart.star(), mart.clean))


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incremental exports into the stored clean orders and return the merged table."""
    mart = Mart(spark, folder)
    store = scratch_store(spark, "clean")
    merges.write_mergeable_orders(store, "orders", mart.clean("orders"))
    merges.merge_orders(store, "orders", mart.staged("order_updates"))
    return store.read("orders").select(
        "order_id",
        "customer_id",
        "order_status",
        *ORDER_TIMES,
        "days_to_deliver",
        "delivered_on_time",
        merges.ORIGIN,
    )


def fact_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incremental order exports into the fact's stored delivery measures and return the result."""
    mart = Mart(spark, folder)
    store = scratch_store(spark, "warehouse")
    measures = ("delivery_date_key", "days_to_deliver", "delivered_on_time")
    month_col = fact.PURCHASE_MONTH
    orders = fact.with_purchase_month(fact.with_date_keys(mart.clean("orders"))).select(
        "order_id", *measures, month_col
    )
    items = fact.items_with_orders(
        mart.clean("order_items"), orders, mart.hot_keys("order_items")
    )
    deliveries = items.select(
        *ITEM_KEY, *measures, F.lit(False).alias("changed"), month_col
    )
    store.replace(
        "deliveries", deliveries.hint("rebalance", month_col), TableLayout(month_col)
    )
    merges.merge_deliveries(
        store,
        "deliveries",
        get_latest_versions(mart.staged("order_updates")),
        flag="changed",
    )
    return store.read("deliveries").drop(month_col)
