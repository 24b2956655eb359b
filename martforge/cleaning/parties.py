"""Clean customers and sellers: standardize city and state names so reports group them consistently."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.screen import CleaningSpec, TableRules
from martforge.functions.text import title_cased, trimmed
from martforge.operators.rules import filled, unique


def _standardize_location(role: str, parties: DataFrame) -> DataFrame:
    city, state = f"{role}_city", f"{role}_state"
    return parties.withColumns(
        {city: title_cased(trimmed(city)), state: F.upper(trimmed(state))}
    )


def _add_location_label(role: str, parties: DataFrame) -> DataFrame:
    return parties.withColumn(
        f"{role}_city_state", F.concat(f"{role}_city", F.lit(", "), f"{role}_state")
    )


CUSTOMER_CLEANING_SPEC = CleaningSpec(
    key=("customer_id",), parse=partial(_standardize_location, "customer")
)
CUSTOMER_RULES = TableRules(
    guaranteed=[*filled("customer_id"), unique("customer_id")],
    expected=filled(
        "customer_unique_id", "customer_city", "customer_state", "customer_city_state"
    ),
)

SELLER_CLEANING_SPEC = CleaningSpec(
    key=("seller_id",), parse=partial(_standardize_location, "seller")
)
SELLER_RULES = TableRules(
    guaranteed=[*filled("seller_id"), unique("seller_id")],
    expected=filled("seller_city", "seller_state", "seller_city_state"),
)


def clean_customers(staged: DataFrame) -> DataFrame:
    """Clean customers, keeping the first staged row per ``customer_id``."""
    return _add_location_label("customer", CUSTOMER_CLEANING_SPEC.apply(staged))


def clean_sellers(staged: DataFrame) -> DataFrame:
    """Clean sellers, keeping the first staged row per ``seller_id``."""
    return _add_location_label("seller", SELLER_CLEANING_SPEC.apply(staged))
