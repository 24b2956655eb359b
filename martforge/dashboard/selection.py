"""Cascading dashboard filters and their available options."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.cleaning.products import ENGLISH_CATEGORY

# Maps filter name to sales column, in cascade order.
FILTER_COLUMNS = {
    "year": "year",
    "category": ENGLISH_CATEGORY,
    "customer_state": "customer_state",
    "seller_state": "seller_state",
}
FILTER_ATTRIBUTES = (ENGLISH_CATEGORY, "customer_state", "seller_state")


@dataclass(frozen=True)
class Selection:
    """The filter values selected by a user.

    The purchase date range is inclusive and applies only if both bounds are set. A list filter set to
    None selects all options, which excludes nulls. An empty list disables the filter.
    """

    start: date | None = None
    end: date | None = None
    years: Sequence[int] | None = None
    categories: Sequence[str] | None = None
    customer_states: Sequence[str] | None = None
    seller_states: Sequence[str] | None = None

    @property
    def attributes(self) -> list[str]:
        """The dimension attributes required by ``apply``. Lookups for the others can be skipped."""
        return [
            name
            for name in FILTER_ATTRIBUTES
            if self._picks[name] is None or self._picks[name]
        ]

    def apply(self, sales: DataFrame) -> DataFrame:
        """Return the sales that match all filters."""
        return sales.where(self._passed_so_far()[-1])

    def options(self, sales: DataFrame) -> DataFrame:
        """Compute each filter's options, restricted by the preceding filters, in a single scan.

        ``min_date`` and ``max_date`` are the date picker bounds, computed over all sales.
        """
        option_structs = [
            F.when(
                predicate & F.col(column).isNotNull(),
                _build_filter_option(name, F.col(column)),
            )
            for (name, column), predicate in zip(
                FILTER_COLUMNS.items(), self._passed_so_far()
            )
        ]
        option_structs += [
            _build_filter_option("min_date", F.lit(None)),
            _build_filter_option("max_date", F.lit(None)),
        ]
        date_bound = F.when(
            F.col("filter_name") == "min_date", F.min("full_date")
        ).otherwise(F.max("full_date"))
        return (
            sales.select("full_date", F.inline(F.array(*option_structs)))
            .where("filter_name IS NOT NULL")
            .groupBy("filter_name", "choice")
            .agg(F.coalesce("choice", date_bound.cast("string")).alias("option_value"))
            .drop("choice")
            .withColumn(
                "position",
                F.row_number().over(
                    Window.partitionBy("filter_name").orderBy("option_value")
                ),
            )
        )

    @property
    def _picks(self) -> dict[str, Sequence | None]:
        filter_values = (
            self.years,
            self.categories,
            self.customer_states,
            self.seller_states,
        )
        return dict(zip(FILTER_COLUMNS.values(), filter_values))

    def _passed_so_far(self) -> list[Column]:
        """Return cumulative predicates, starting with the date range and adding one filter at a time."""
        has_range = self.start is not None and self.end is not None
        conditions = [
            (
                F.col("full_date").between(self.start, self.end)
                if has_range
                else F.lit(True)
            )
        ]
        for column, selected_values in self._picks.items():
            if selected_values is None:
                conditions.append(F.col(column).isNotNull())
            else:
                conditions.append(
                    F.col(column).isin(*selected_values)
                    if selected_values
                    else F.lit(True)
                )
        return list(accumulate(conditions, and_))


UNFILTERED = Selection(years=(), categories=(), customer_states=(), seller_states=())


def _build_filter_option(name: str, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("filter_name"), value.cast("string").alias("choice")
    )
