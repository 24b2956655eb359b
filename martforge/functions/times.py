"""Parsing, durations and date keys for timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in exactly ``TIME_FORMAT``, or return null. A plain cast accepts many other formats."""
    return F.when(
        (F.octet_length(text) == len(TIME_FORMAT)) & text.rlike(_TIMESTAMP_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, treating every day as 86,400 seconds."""
    return (end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``, rounded half-even to one decimal place."""
    tenths = F.rint(seconds_between(start, end) / (SECONDS_PER_DAY // 10))
    return tenths.cast("long") / 10


def is_before(first: Column, second: Column) -> Column:
    """Return whether ``first`` is strictly before ``second``, or false if either is null."""
    return (first < second).eqNullSafe(True)


def is_not_after(first: Column, second: Column) -> Column:
    """Return whether ``first`` is at or before ``second``, or false if either is null."""
    return (first <= second).eqNullSafe(True)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as a chart label such as ``Jan 2022``."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMM yyyy")
