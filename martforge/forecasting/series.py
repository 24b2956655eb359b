"""Gap-filled daily time series. Days without sales are treated as zeros rather than missing observations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.dashboard import measures
from martforge.operators.combine import union_all
from martforge.runtime import materialize
from martforge.warehouse.dates import Calendar

HORIZON_DAYS = 90
MIN_HISTORY_DAYS = 14


@dataclass(frozen=True)
class DailySeries:
    """Time series sharing a date range of length ``days``. ``rows`` holds ``key``, ``full_date`` and the measures."""

    rows: DataFrame
    key: tuple[str, ...]
    first_day: date
    days: int

    @property
    def day_number(self) -> Column:
        """The zero-based index of ``full_date`` in the series."""
        return F.datediff("full_date", F.lit(self.first_day))

    def date_of(self, day_number: Column) -> Column:
        """Return the date for a day index, which may be past the end of the series."""
        return F.date_add(F.lit(self.first_day), day_number)

    def if_at_least(self, min_days: int) -> DataFrame:
        """Return all rows, or an empty DataFrame if the series are shorter than ``min_days``."""
        return self.rows.where(F.lit(self.days >= min_days))


def build_daily_series(
    sales_df: DataFrame, key: Sequence[str] = (), **extra_measures: Column
) -> DailySeries:
    """Aggregate ``revenue`` and any extra measures per key and day, zero-filled over the date range of all sales."""
    aggregates = {"revenue": measures.revenue(), **extra_measures}
    daily_df = materialize(
        sales_df.groupBy(*key, "full_date").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    min_date, max_date = daily_df.agg(F.min("full_date"), F.max("full_date")).collect()[
        0
    ]
    if min_date is None:
        return DailySeries(daily_df, tuple(key), Calendar().first, 0)

    date_spine = F.explode(F.sequence(F.lit(min_date), F.lit(max_date))).alias(
        "full_date"
    )
    filled_df = (
        union_all(
            [
                daily_df,
                daily_df.select(*key, F.lit(0)).distinct().select(*key, date_spine),
            ],
            allow_missing=True,
        )
        .groupBy(*key, "full_date")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in aggregates))
    )
    return DailySeries(filled_df, tuple(key), min_date, (max_date - min_date).days + 1)
