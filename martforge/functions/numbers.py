"""Safe numeric parsing, currency rounding and zero-safe division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(number, F.lit(None))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal literal as a double, or return null. A plain cast would accept ``NaN`` or ``1d``."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_cents(amount: Column) -> Column:
    """Convert the amount to whole cents using half-even rounding."""
    return F.rint(amount * 100)


def round_to_cents(amount: Column) -> Column:
    """Round the amount to two decimal places using half-even rounding."""
    return to_cents(amount) / 100


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    return F.try_divide(part.cast("double") * 100, whole)


def total(amount: Column | str) -> Column:
    """Return the group's sum as a double, or 0 if it has no values. Decimals are summed exactly before the cast."""
    return F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))


def mean(amount: Column | str) -> Column:
    """Return the group's mean as a double. ``avg`` would limit a decimal mean to a few decimal places."""
    return safe_divide(F.sum(amount), F.count(amount))


def variance(amount: Column | str) -> Column:
    """Return the group's sample variance. Constant values give exactly 0, avoiding ``var_samp`` rounding error."""
    is_constant = (F.count(amount) > 1) & (F.min(amount) == F.max(amount))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(amount))


def mean_sort_key(decimal_sum: Column, count: Column) -> Column:
    """Build a sort key for decimal means so that equal means tie regardless of their counts."""
    cents = decimal_sum * 100
    return F.struct(
        F.call_function("div", cents, count), safe_divide(cents % count, count)
    )
