"""Unpivot columns from multiple tables into one long-format table with a row per cell.

Each statistic is then one aggregation over all columns, needing one scan per table and one shuffle
regardless of the column count. Cells carry an integer column ID (``slot``) instead of names, which
are joined back onto the results. Every DataFrame broadcast in this package has one row per table,
column or column pair, regardless of table size.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from martforge.operators.combine import literal_table, quoted, union_all
from martforge.runtime import materialize
from martforge.sources.raw import Tables, raw_name
from martforge.sources.schemas import EXPORTS, business_columns

SLOT = "slot"
IS_MISSING = "text IS NULL AND number IS NULL"

# Table names to select all their columns, or a mapping of table name to column names.
ColumnSelection = Iterable[str] | Mapping[str, Sequence[str]]


class ProfiledColumn(NamedTuple):
    """Metadata for a profiled column. ``slot`` is its ID in the long-format table."""

    slot: int
    table: str
    name: str
    data_type: DataType

    @property
    def is_number(self) -> bool:
        return isinstance(self.data_type, NumericType)

    @property
    def is_integer(self) -> bool:
        return isinstance(self.data_type, IntegralType)

    @property
    def value(self) -> str:
        """SQL that casts a numeric column to double (NaN becomes null) and any other column to string."""
        return (
            f"nanvl(double(`{self.name}`), NULL)"
            if self.is_number
            else f"string(`{self.name}`)"
        )


@dataclass(frozen=True)
class ColumnSet:
    """Columns selected from one or more tables. Filtering preserves slots and any materialized value counts."""

    tables: Mapping[str, DataFrame]
    columns: tuple[ProfiledColumn, ...]
    stored_counts: DataFrame | None = None

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "ColumnSet":
        """Build a set of all business columns in the tables, using the mapping keys as table names."""
        tables = {name: _sanitize_column_names(df) for name, df in tables.items()}
        fields = [
            (name, field.name, field.dataType)
            for name, df in tables.items()
            for field in df.schema
        ]
        return cls(
            tables,
            tuple(ProfiledColumn(slot, *field) for slot, field in enumerate(fields)),
        )

    @classmethod
    def staged(
        cls, staging: Tables, selection: ColumnSelection = tuple(EXPORTS)
    ) -> "ColumnSet":
        """Build a set from the selected columns of the staged tables."""
        columns_by_table = (
            selection
            if isinstance(selection, Mapping)
            else dict.fromkeys(selection, "*")
        )
        return cls.of(
            {
                raw_name(table): staging(table).select(*names)
                for table, names in columns_by_table.items()
            }
        )

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    def where(self, predicate: Callable[[ProfiledColumn], bool]) -> "ColumnSet":
        """Select the columns that satisfy ``predicate``."""
        return replace(self, columns=tuple(filter(predicate, self.columns)))

    def numbers(self) -> "ColumnSet":
        """Select the numeric columns."""
        return self.where(lambda column: column.is_number)

    def texts(self) -> "ColumnSet":
        """Select the non-numeric columns, which are profiled as text."""
        return self.where(lambda column: not column.is_number)

    def named(self, *names: str) -> "ColumnSet":
        """Select columns by name across all tables."""
        return self.where(lambda column: column.name in names)

    def by_table(self) -> dict[str, list[ProfiledColumn]]:
        """Group the columns by table, omitting tables with no selected columns."""
        return {
            table: list(columns)
            for table, columns in groupby(self.columns, lambda column: column.table)
        }

    def owns_cell(self) -> Column:
        """Build a filter condition matching the cells that belong to these columns."""
        return F.col(SLOT).isin([column.slot for column in self.columns])

    def cells(self) -> DataFrame:
        """Unpivot to one row per cell: ``slot`` and a value in ``text`` or ``number``. Both are null if missing."""

        def unpivot_table(table: str, columns: list[ProfiledColumn]) -> DataFrame:
            stack_args = ", ".join(
                (
                    f"{column.slot}, string(NULL), {column.value}"
                    if column.is_number
                    else f"{column.slot}, {column.value}, double(NULL)"
                )
                for column in columns
            )
            return self.tables[table].selectExpr(
                f"stack({len(columns)}, {stack_args}) AS ({SLOT}, text, number)"
            )

        if not self.columns:
            return literal_table(
                self.spark, {SLOT: "int", "text": "string", "number": "double"}, []
            )
        return union_all(
            unpivot_table(table, columns) for table, columns in self.by_table().items()
        )

    def value_counts(self) -> DataFrame:
        """Count ``rows`` per column and distinct value. Partial aggregation reduces skew before the shuffle."""
        if self.stored_counts is not None:
            return self.stored_counts.where(self.owns_cell())
        return (
            self.cells().groupBy(SLOT, "text", "number").agg(F.count("*").alias("rows"))
        )

    def weighted_cells(self) -> DataFrame:
        """Return cells weighted by ``rows`` without a shuffle: stored counts if available, else each cell with weight 1."""
        return (
            self.cells().withColumn("rows", F.lit(1))
            if self.stored_counts is None
            else self.value_counts()
        )

    def with_stored_counts(self) -> "ColumnSet":
        """Return this set with its value counts materialized for reuse across statistics."""
        return (
            self
            if self.stored_counts is not None
            else replace(self, stored_counts=materialize(self.value_counts()))
        )

    def names(self) -> DataFrame:
        """Return ``slot``, ``table_name``, ``column_name`` and ``data_type`` per column. Small enough to broadcast."""
        return literal_table(
            self.spark,
            {
                SLOT: "int",
                "table_name": "string",
                "column_name": "string",
                "data_type": "string",
            },
            [
                (
                    column.slot,
                    column.table,
                    column.name,
                    column.data_type.simpleString(),
                )
                for column in self.columns
            ],
        )

    def label(self, results_df: DataFrame) -> DataFrame:
        """Replace ``slot`` in the results with ``table_name`` and ``column_name``."""
        return (
            F.broadcast(self.names().drop("data_type"))
            .join(results_df, SLOT)
            .drop(SLOT)
        )

    def one_row_each(self, results_df: DataFrame, with_type: bool = False) -> DataFrame:
        """Replace ``slot`` with table and column names in per-column results. Columns with no result get nulls."""
        names_df = self.names() if with_type else self.names().drop("data_type")
        return names_df.join(F.broadcast(results_df), SLOT, "left").drop(SLOT)


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    """Select business columns, replacing non-word characters in names with underscores and appending more on collision."""
    alias_exprs = {}
    for name in business_columns(df.columns):
        sanitized_name = re.sub(r"\W", "_", name)
        while sanitized_name.lower() in alias_exprs:
            sanitized_name += "_"
        alias_exprs[sanitized_name.lower()] = (
            f"{quoted(name)} AS {quoted(sanitized_name)}"
        )
    return df.selectExpr(*alias_exprs.values())
