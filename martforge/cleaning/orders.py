"""Clean orders: parse timestamps and derive progress flags, timeline flags, durations and on-time delivery.

A null timestamp means the order has not reached that step, and out-of-sequence events need
review, so both cases are flagged and retained rather than corrected or dropped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.screen import CleaningSpec, TableRules
from martforge.functions.times import days_between, is_before, is_not_after, parse_time
from martforge.operators.dedup import last_per_key
from martforge.operators.rules import filled, in_range, unique
from martforge.sources.schemas import ORDER_TIMES, SOURCE_ROW

PURCHASED, APPROVED, HANDED_OVER, DELIVERED, ESTIMATED = ORDER_TIMES

PROGRESS_FLAGS = {
    "is_approved": APPROVED,
    "is_delivered_to_carrier": HANDED_OVER,
    "is_delivered_to_customer": DELIVERED,
}
# Each flag marks an invalid sequence, where the first timestamp precedes the second.
TIMELINE_FLAGS = {
    "approved_before_purchase": (APPROVED, PURCHASED),
    "carrier_before_purchase": (HANDED_OVER, PURCHASED),
    "customer_delivery_before_purchase": (DELIVERED, PURCHASED),
    "customer_delivery_before_carrier": (DELIVERED, HANDED_OVER),
    "estimated_delivery_before_purchase": (ESTIMATED, PURCHASED),
}
DURATIONS = {
    "days_to_approve": (PURCHASED, APPROVED),
    "days_to_carrier": (PURCHASED, HANDED_OVER),
    "days_to_deliver": (PURCHASED, DELIVERED),
    "days_carrier_to_customer": (HANDED_OVER, DELIVERED),
}
# Sort key for an order's exported versions: higher values are newer, and nulls are oldest.
VERSION_COLUMNS = ("exported_at", SOURCE_ROW)


def _parse_timestamps(staged: DataFrame) -> DataFrame:
    return staged.withColumns({name: parse_time(F.col(name)) for name in ORDER_TIMES})


SCREEN = CleaningSpec(key=("order_id",), parse=_parse_timestamps)
RULES = TableRules(
    guaranteed=[*filled("order_id"), unique("order_id")],
    expected=in_range(">= 0", "days_to_deliver"),
)


def clean_orders(staged: DataFrame) -> DataFrame:
    """Clean orders, keeping the first staged row per ``order_id``."""
    return enrich_orders(SCREEN.apply(staged))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest exported version of each order, cleaned and including its ``VERSION_COLUMNS``."""
    return enrich_orders(
        last_per_key(SCREEN.usable(updates), SCREEN.key, *VERSION_COLUMNS)
    )


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Add row-level flags and durations derived from the parsed timestamps."""
    timestamps = {name: F.col(name) for name in ORDER_TIMES}
    issues = {
        flag: is_before(timestamps[end], timestamps[start])
        for flag, (end, start) in TIMELINE_FLAGS.items()
    }
    return orders.withColumns(
        {
            **{
                flag: timestamps[step].isNotNull()
                for flag, step in PROGRESS_FLAGS.items()
            },
            **issues,
            "has_timeline_issue": reduce(or_, issues.values()),
            **{
                name: days_between(timestamps[start], timestamps[end])
                for name, (start, end) in DURATIONS.items()
            },
            "delivered_on_time": is_not_after(
                timestamps[DELIVERED], timestamps[ESTIMATED]
            ),
        }
    )


def delivery_status(is_delivered: Column) -> Column:
    """Classify rows as ``undelivered``, ``on_time`` or ``late``. Requires a ``delivered_on_time`` column."""
    return (
        F.when(~is_delivered, "undelivered")
        .when(F.col("delivered_on_time"), "on_time")
        .otherwise("late")
    )
