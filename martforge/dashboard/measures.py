"""Shared business measures, defined as aggregate expressions over sales or clean payments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.numbers import mean, percent, total

IS_DELIVERED = "delivery_date_key IS NOT NULL"


def revenue() -> Column:
    """Sum price plus freight, exact to the cent."""
    return total("total_item_value")


def order_count() -> Column:
    """Count distinct orders. Spark shuffles by order ID, so large groups do not cause skew."""
    return F.count_distinct("order_id")


def delivered_items() -> Column:
    """Count items with a delivery date, regardless of order status."""
    return F.count("delivery_date_key")


def avg_days_to_deliver() -> Column:
    """Return the item-weighted mean days from purchase to delivery, excluding undelivered items."""
    return mean("days_to_deliver")


def on_time_rate() -> Column:
    """Return the percentage of delivered items that arrived by the estimated date, or null if none were delivered."""
    return percent(F.count_if("delivered_on_time"), delivered_items())
