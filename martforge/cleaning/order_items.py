"""Clean order items: drop rows whose amounts are not valid revenue and add each item's total value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.screen import CleaningSpec, TableRules
from martforge.functions.numbers import round_to_cents
from martforge.functions.times import parse_time
from martforge.operators.rules import filled, in_range, unique
from martforge.operators.skew import HotKeys

ITEM_KEY = ("order_id", "order_item_id")


def _parse_deadline(staged: DataFrame) -> DataFrame:
    return staged.withColumn(
        "shipping_limit_date", parse_time(F.col("shipping_limit_date"))
    )


CLEANING_SPEC = CleaningSpec(
    key=ITEM_KEY,
    parse=_parse_deadline,
    # Spark treats NaN as greater than any number, so it must be excluded explicitly.
    filters={
        "price": "price > 0 AND NOT isnan(price)",
        "freight": "freight_value >= 0 AND NOT isnan(freight_value)",
    },
)
RULES = TableRules(
    guaranteed=[
        *filled(*ITEM_KEY),
        unique(*ITEM_KEY),
        *in_range("> 0", "price"),
        *in_range(">= 0", "freight_value"),
    ],
    expected=[*filled("product_id", "seller_id"), *in_range("> 0", "total_item_value")],
)


def clean_order_items(staged: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Clean order items, keeping each item's first staged row with a positive price and non-negative freight."""
    return enrich_items(CLEANING_SPEC.apply(staged, hot))


def enrich_items(items: DataFrame) -> DataFrame:
    """Add ``total_item_value`` (price plus freight) to each row."""
    return items.withColumn(
        "total_item_value", round_to_cents(F.col("price") + F.col("freight_value"))
    )
