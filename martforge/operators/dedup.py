"""One row per key, or the first few.

A filter on a row number is planned as a limit per group that every task applies before the
shuffle. However many rows share a key, only a few from each task ever meet in one place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "position",
) -> DataFrame:
    """The first ``count`` rows of each group, numbered from 1 in the column ``name``."""
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, position).where(f"{name} <= {count}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """The row that comes first in ``order`` for each key. ``order`` must not tie within a key."""
    return top_n_per_group(rows, key, order, 1, "_position").drop("_position")


def last_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """The row that is greatest in the ``order`` columns for each key; null is least."""
    return first_per_key(rows, key, *map(F.desc, order))
