"""Validate the clean layer against its data quality rules and the warehouse column limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.jobs import JOBS
from martforge.operators.combine import aggregate_rows, union_all
from martforge.operators.rules import evaluate_rules, never
from martforge.sources.raw import Tables, raw_name
from martforge.sources.schemas import PAYMENT_NUMBERS
from martforge.warehouse.schema import AMOUNT_LIMIT, DIMENSIONS, FACT, WarehouseTable


def clean_layer_findings(staging: Tables, clean: Tables) -> DataFrame:
    """Count staged rows dropped for null IDs and clean rows that fail expectations, by table, column and rule.

    Rules guaranteed by cleaning are skipped because the jobs validate them on every write.
    """
    findings = []
    for table, job in JOBS.items():
        id_columns = [name for name in job.screen.key if name not in PAYMENT_NUMBERS]
        null_key_rules = [
            never(name, "null_key", f"{name} IS NULL") for name in id_columns
        ]
        for layer, rules in ((staging, null_key_rules), (clean, job.rules.expected)):
            if rules:
                findings.append(
                    evaluate_rules(layer(table), rules).select(
                        F.lit(raw_name(table)).alias("table_name"), "*"
                    )
                )
    return union_all(findings)


def oversized_values(clean: Tables) -> DataFrame:
    """Report the clean data's maximum length or amount and overflow count per size-limited warehouse column."""
    return union_all(
        _oversized_values(table, clean(table.clean_table))
        for table in (*DIMENSIONS, FACT)
    )


def _oversized_values(table: WarehouseTable, df: DataFrame) -> DataFrame:
    length_checks = [
        (name, f"length({name})", ">", limit)
        for name, limit in table.max_lengths.items()
    ]
    amount_checks = [(name, name, ">=", AMOUNT_LIMIT) for name in table.amounts]
    return aggregate_rows(
        df,
        (
            f"'clean_{table.clean_table}' AS table_name, '{name}' AS column_name, {limit}L AS size_limit,"
            f" double(max({size_expr})) AS largest, count_if({size_expr} {operator} {limit}) AS violations"
            for name, size_expr, operator, limit in length_checks + amount_checks
        ),
    )
