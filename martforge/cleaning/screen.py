"""Row filters and data quality rules for clean tables, defined once for cleaning, auditing and validation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame

from martforge.operators.combine import aggregate_rows
from martforge.operators.dedup import first_per_key
from martforge.operators.rules import Rule
from martforge.operators.skew import HotKeys
from martforge.sources.schemas import LOADED_AT, SOURCE_ROW, business_columns

DUPLICATE = "duplicate"


@dataclass(frozen=True)
class TableRules:
    """Data quality rules for a clean table.

    Attributes:
        guaranteed: Rules enforced by the cleaning logic; a violation indicates a bug in the job.
        expected: Rules that depend on source data quality; a violation indicates a problem in the export.
    """

    guaranteed: Sequence[Rule]
    expected: Sequence[Rule]

    @property
    def all(self) -> list[Rule]:
        return [*self.guaranteed, *self.expected]


@dataclass(frozen=True)
class CleaningSpec:
    """Parse, filter, then deduplicate, so a later valid row is kept when the first row for a key is invalid.

    Attributes:
        key: The business key. If empty, rows are deduplicated on all columns.
        filters: Named SQL predicates that a row must satisfy, in audit order.
        parse: Converts strings to typed values. Runs before the shuffle because typed values are smaller.
    """

    key: tuple[str, ...] = ()
    filters: Mapping[str, str] = field(default_factory=dict)
    parse: Callable[[DataFrame], DataFrame] = lambda staged: staged

    @property
    def conditions(self) -> dict[str, str]:
        """The cumulative SQL predicate for each step before deduplication."""
        predicates = dict(self.filters)
        if self.key:
            predicates["null_key"] = " AND ".join(
                f"{name} IS NOT NULL" for name in self.key
            )
        return dict(
            zip(predicates, accumulate(predicates.values(), "({}) AND ({})".format))
        )

    @property
    def _is_usable(self) -> str:
        return next(reversed(self.conditions.values()), "true")

    def usable(self, staged: DataFrame) -> DataFrame:
        """Return parsed rows that pass every filter, including duplicates. Supports streaming DataFrames."""
        return self.parse(staged.drop(LOADED_AT)).where(self._is_usable)

    def apply(self, staged: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Return the first valid row for each key.

        If the staged table's ``hot`` keys are given, rows are partitioned by the first key column
        alone where skew allows, which avoids a shuffle in a subsequent join or aggregation on it.
        """
        return self.first_copies(self.usable(staged), hot)

    def first_copies(
        self, valid_rows: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Run only the deduplication step of ``apply``, for callers that add columns after ``usable``."""
        if not self.key:
            return valid_rows.distinct()
        partitioned = hot.cluster(valid_rows, self.key[0]) if hot else valid_rows
        return first_per_key(partitioned, self.key, SOURCE_ROW).drop(SOURCE_ROW)

    def survivor_counts(self, staged: DataFrame) -> list[int]:
        """Count input rows and rows remaining after each step before deduplication, in one scan with no shuffle."""
        return list(self.parse(staged).selectExpr(*self._counters).collect()[0])

    def accounts(self, staged: DataFrame) -> DataFrame:
        """Return input, removed and output row counts per step, using one scan that shuffles only the keys."""
        dedup_key = ", ".join(self.key or business_columns(staged.columns))
        count_exprs = [
            *self._counters,
            f"count(DISTINCT if({self._is_usable}, struct({dedup_key}), NULL))",
        ]
        steps = zip([*self.conditions, DUPLICATE], pairwise(count_exprs))
        return aggregate_rows(
            self.parse(staged),
            (
                f"{step_no} AS step_no, '{step}' AS step,"
                f" {before} AS rows_in, {before} - {after} AS rows_removed, {after} AS rows_out"
                for step_no, (step, (before, after)) in enumerate(steps, start=1)
            ),
        )

    @property
    def _counters(self) -> list[str]:
        return [
            "count(*)",
            *(f"count_if({condition})" for condition in self.conditions.values()),
        ]
