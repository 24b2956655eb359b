"""The seven cleaning jobs, each of which cleans, validates and publishes a table and reports its row counts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martforge.cleaning import order_items, orders, parties, payments, products, reviews
from martforge.cleaning.screen import DUPLICATE, CleaningSpec, TableRules
from martforge.operators.combine import union_all
from martforge.operators.rules import ValidationResult, validate
from martforge.runtime import run_concurrently
from martforge.sources.raw import Tables, declared_columns, raw_name
from martforge.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningJob:
    """Job definition for one clean table. ``clean`` takes the staged ``inputs``, with the main table first.

    If ``replaces_values`` is set, ``clean`` also accepts an ``Observation`` that records the number
    of invalid values replaced per column.
    """

    inputs: tuple[str, ...]
    clean: Callable[..., DataFrame]
    screen: CleaningSpec
    rules: TableRules
    replaces_values: bool = False

    @property
    def is_order_detail(self) -> bool:
        """Whether the table has multiple rows per order. If so, ``clean`` also accepts the staged table's hot keys."""
        return len(self.screen.key) > 1


@dataclass(frozen=True)
class CleaningReport:
    """Job metrics: rows removed per step, invalid values replaced per column, and rule violations."""

    table: str
    rows_read: int
    rows_kept: int
    removed: dict[str, int]
    invalid_values: dict[str, int]
    violations: dict[str, int]


JOBS = {
    "orders": CleaningJob(
        ("orders",), orders.clean_orders, orders.SCREEN, orders.RULES
    ),
    "customers": CleaningJob(
        ("customers",),
        parties.clean_customers,
        parties.CUSTOMER_CLEANING_SPEC,
        parties.CUSTOMER_RULES,
    ),
    "order_items": CleaningJob(
        ("order_items",),
        order_items.clean_order_items,
        order_items.CLEANING_SPEC,
        order_items.RULES,
    ),
    "products": CleaningJob(
        ("products", "categories"),
        products.clean_products,
        products.SCREEN,
        products.RULES,
        replaces_values=True,
    ),
    "sellers": CleaningJob(
        ("sellers",),
        parties.clean_sellers,
        parties.SELLER_CLEANING_SPEC,
        parties.SELLER_RULES,
    ),
    "reviews": CleaningJob(
        ("reviews",), reviews.clean_reviews, reviews.SCREEN, reviews.RULES
    ),
    "payments": CleaningJob(
        ("payments",), payments.clean_payments, payments.SCREEN, payments.RULES
    ),
}


def build_clean_tables(staging: Tables) -> Tables:
    """Return a reader that computes clean tables from staging on demand, without publishing them."""
    return lambda table: JOBS[table].clean(
        *map(declared_columns(staging), JOBS[table].inputs)
    )


def run_cleaning(
    table: str, staging: Tables, store: Store, strict: bool = False, **note
) -> CleaningReport:
    """Overwrite one clean table. In strict mode, a rule violation raises and leaves the table unchanged."""
    job = JOBS[table]
    inputs = list(map(declared_columns(staging), job.inputs))
    observation = Observation()

    def write_and_validate() -> ValidationResult:
        with store.load(**note) as load:
            df = load.replace(
                table,
                (
                    job.clean(*inputs, observation)
                    if job.replaces_values
                    else job.clean(*inputs)
                ),
            )
            validation = validate(f"clean {table}", df, job.rules.all, strict)
            load.note["violations"] = validation.violations
        return validation

    validation, row_counts = run_concurrently(
        store.spark, write_and_validate, lambda: job.screen.survivor_counts(inputs[0])
    )
    invalid_values = observation.get if job.replaces_values and validation.rows else {}
    removed_counts = [
        before - after for before, after in pairwise([*row_counts, validation.rows])
    ]
    removed = dict(zip([*job.screen.conditions, DUPLICATE], removed_counts))
    report = CleaningReport(
        table,
        row_counts[0],
        validation.rows,
        removed,
        invalid_values,
        validation.violations,
    )
    log.info("%s", report)
    return report


def audit_removed_rows(staging: Tables) -> DataFrame:
    """Return input, removed and output row counts per table and cleaning step, without running the jobs."""
    return union_all(
        job.screen.accounts(staging(table)).select(
            F.lit(raw_name(table)).alias("table_name"), "*"
        )
        for table, job in JOBS.items()
    )
