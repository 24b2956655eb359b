"""Denormalized sales table for reports and models, with one row per item sold.

A sale is a fact row that matches all four dimensions. The same rows can be built from the stored
star schema or, when no warehouse has been loaded, directly from staging.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.products import ENGLISH_CATEGORY
from martforge.operators.lookup import lookup
from martforge.operators.skew import HotKeys
from martforge.sources.raw import Tables
from martforge.warehouse.dates import Calendar
from martforge.warehouse.fact import (
    DELIVERY_MEASURES,
    FITS_FACT,
    ID_COLUMNS,
    ITEM_AMOUNTS,
    PURCHASE_MONTH,
    with_purchase_month,
)
from martforge.warehouse.links import linked_items, linked_orders
from martforge.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT,
)
from martforge.warehouse.summaries import HOT_KEYS

DATE_ATTRIBUTES = ("full_date", "year", "month_num", "month_name")
VIEW_ATTRIBUTES = (
    ENGLISH_CATEGORY,
    "customer_state",
    "customer_city_state",
    "seller_state",
    "seller_city_state",
)
MEASURES = (
    *ITEM_AMOUNTS,
    "days_to_deliver",
    "delivered_on_time",
    "delivery_date_key",
    "has_timeline_issue",
)


def sales_from_star(
    star: Mapping[str, DataFrame], clean: Tables, *attributes: str
) -> DataFrame:
    """Return the item key, purchase date, measures and requested attributes of every sale.

    The fact and dimensions are published together, so a non-null foreign key always has a match.
    Joins to dimensions with no requested attributes are therefore skipped. ``order_status`` is not
    in the star schema and is looked up from the clean orders.
    """
    fact = star[FACT.name]
    hot_keys = HotKeys(fact, ID_COLUMNS, star.get(HOT_KEYS))
    dates = star[DIM_DATE.name].select(
        F.col(DIM_DATE.key).alias("purchase_date_key"), *DATE_ATTRIBUTES
    )
    # Including the month in the join key enables dynamic partition pruning for filters on any date attribute.
    # The date dimension has one row per day regardless of fact size, so it is always broadcast.
    sales = fact.join(
        F.broadcast(with_purchase_month(dates)), [PURCHASE_MONTH, "purchase_date_key"]
    )
    for dimension in (DIM_SELLER, DIM_PRODUCT, DIM_CUSTOMER):
        sales = sales.where(f"{dimension.key} IS NOT NULL")
        if columns := [name for name in attributes if name in dimension.columns]:
            dimension_df = star[dimension.name].select(dimension.key, *columns)
            sales = lookup(
                sales,
                dimension_df,
                dimension.key,
                "inner",
                spread_by=ITEM_KEY,
                hot=hot_keys,
            )
    if "order_status" in attributes:
        statuses = clean("orders").select("order_id", "order_status")
        sales = lookup(sales, statuses, "order_id", spread_by=ITEM_KEY, hot=hot_keys)
    return sales.select(*ITEM_KEY, *DATE_ATTRIBUTES, *attributes, *MEASURES)


def sales_from_staging(
    staging: Tables, calendar: Calendar, *attributes: str
) -> DataFrame:
    """Return the same rows as ``sales_from_star``, joining on natural keys to avoid generating surrogate keys.

    Supported attributes are the customer and seller columns, the category names and ``order_status``.
    """
    items = linked_items(
        staging,
        lambda: eligible_orders(staging, calendar, *attributes),
        "inner",
        *attributes,
    )
    sales = items.where(f"has_seller AND has_product AND {FITS_FACT}")
    return FACT.typed(
        sales.selectExpr(
            *ITEM_KEY,
            "full_date",
            "year(full_date) AS year",
            "month(full_date) AS month_num",
            "date_format(full_date, 'MMMM') AS month_name",
            *attributes,
            *MEASURES,
        )
    )


def eligible_orders(staging: Tables, calendar: Calendar, *attributes: str) -> DataFrame:
    """Return orders with a matching customer and a purchase date within the calendar range."""
    orders = linked_orders(staging("orders"), staging, *attributes)
    eligible = orders.where(f"has_customer AND purchase_date_key {calendar.covers}")
    columns = [name for name in attributes if name in orders.columns]
    return eligible.select("order_id", "full_date", *DELIVERY_MEASURES, *columns)
