"""Customer, product and seller dimensions, with surrogate keys 1..n assigned in natural key order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.ordering import add_row_numbers
from martforge.operators.rules import ValidationResult, never, validate
from martforge.sources.store import TableLayout, Load
from martforge.warehouse.schema import WarehouseTable

# Partition by surrogate key range so a merge rewrites few partitions; new members all go in the last one.
KEY_BLOCK, KEYS_PER_BLOCK = "key_block", 2**24
LAYOUT = TableLayout(KEY_BLOCK)


def build_dimension(dimension: WarehouseTable, clean: DataFrame) -> DataFrame:
    """Build the dimension. Surrogate keys depend only on the set of natural keys, so reloads are deterministic."""
    return add_row_numbers(
        dimension.typed(clean.select(*dimension.attributes)),
        dimension.natural_key,
        dimension.key,
    )


def dimension_keys(dimension: WarehouseTable, clean: DataFrame) -> DataFrame:
    """Return only the surrogate and natural key columns of ``build_dimension``."""
    return add_row_numbers(
        clean.select(*dimension.natural_key), dimension.natural_key, dimension.key
    )


def write_dimension(
    load: Load, dimension: WarehouseTable, clean: DataFrame
) -> DataFrame:
    """Write the dimension as part of a load and return the written rows."""
    return load.replace(
        dimension.name,
        with_key_block(dimension, build_dimension(dimension, clean)),
        LAYOUT,
    )


def with_key_block(dimension: WarehouseTable, rows: DataFrame) -> DataFrame:
    """Add the ``key_block`` partition column, derived from the surrogate key."""
    return rows.withColumn(KEY_BLOCK, F.expr(f"{dimension.key} div {KEYS_PER_BLOCK}"))


def validate_dimension(
    dimension: WarehouseTable, rows: DataFrame, strict: bool = False
) -> ValidationResult:
    """Validate keys, lengths and precision. Cleaning imputes missing sizes, so a null here means decimal overflow."""
    overflow_rules = [
        never(name, "precision", f"{name} IS NULL") for name in dimension.amounts
    ]
    return validate(
        dimension.name, rows, [*dimension.constraints, *overflow_rules], strict
    )
