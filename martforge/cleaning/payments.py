"""Clean payments: parse numbers, drop invalid rows, standardize payment methods and add installment features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.screen import CleaningSpec, TableRules
from martforge.functions.numbers import parse_number, safe_divide, round_to_cents
from martforge.functions.text import normalize_label
from martforge.operators.rules import filled, in_range, unique
from martforge.operators.skew import HotKeys
from martforge.sources.schemas import PAYMENT_NUMBERS

PAYMENT_KEY = ("order_id", "payment_sequential")


def _parse_numbers(staged: DataFrame) -> DataFrame:
    # The inline() generator stops the optimizer from duplicating the parsing in each downstream filter.
    parsed = F.inline(
        F.array(
            F.struct(
                *(parse_number(F.col(name)).alias(name) for name in PAYMENT_NUMBERS)
            )
        )
    )
    other_columns = [name for name in staged.columns if name not in PAYMENT_NUMBERS]
    return staged.select(*other_columns, parsed).select(*staged.columns)


SCREEN = CleaningSpec(
    key=PAYMENT_KEY,
    parse=_parse_numbers,
    filters={
        "missing_number": " AND ".join(
            f"{name} IS NOT NULL" for name in PAYMENT_NUMBERS
        ),
        "sequence": "payment_sequential > 0",
        "installments": "payment_installments >= 0",
        "value": "payment_value > 0",
    },
)
RULES = TableRules(
    guaranteed=[
        *filled("order_id", "payment_type", *PAYMENT_NUMBERS),
        unique(*PAYMENT_KEY),
        *in_range("> 0", "payment_sequential", "payment_value"),
        *in_range(">= 0", "payment_installments"),
    ],
    expected=[],
)


def clean_payments(staged: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Clean payments, keeping the first valid staged row per order and payment sequence number."""
    return enrich_payments(SCREEN.apply(staged, hot))


def enrich_payments(payments: DataFrame) -> DataFrame:
    """Standardize the payment method and add row-level installment features."""
    installments = F.col("payment_installments")
    return payments.withColumns(
        {
            "payment_type": F.coalesce(
                normalize_label("payment_type"), F.lit("unknown")
            ),
            "is_installment_payment": installments > 1,
            "payment_value_per_installment": round_to_cents(
                safe_divide(F.col("payment_value"), installments)
            ),
        }
    )
