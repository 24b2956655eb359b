"""Data quality reports computed from the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from martforge.mart import Mart
from martforge.operators.rules import enforce_rules
from martforge.quality import clean, links, staging


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate business keys in staging and whether their rows conflict."""
    return staging.find_duplicate_keys(Mart(spark, folder).staged)


def parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count timestamp and numeric strings that fail to parse, with the most frequent invalid value."""
    return staging.count_parse_failures(Mart(spark, folder).staged)


def dq_timeline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-order event timestamps in staged orders and reviews."""
    return staging.count_timeline_violations(Mart(spark, folder).staged)


def dq_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check staged sizes, amounts and review scores against their allowed ranges."""
    return staging.values_out_of_range(Mart(spark, folder).staged)


def fact_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fan-out and unmatched rows each warehouse lookup would have without deduplication."""
    return staging.lookup_fan_out(Mart(spark, folder).staged)


def dq_clean_layer(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report rule violations in the seven clean tables. Strict mode raises an error listing the failed rules."""
    mart = Mart(spark, folder)
    findings = clean.clean_layer_findings(mart.staged, mart.clean)
    return enforce_rules("The clean layer", findings) if strict else findings


def dq_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report clean-layer values that exceed the warehouse's string length or numeric precision limits."""
    return clean.oversized_values(Mart(spark, folder).clean)


def dq_fact(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report data a fact load would drop or load incorrectly. Strict mode raises an error listing the failed rules."""
    mart = Mart(spark, folder)
    findings = links.fact_findings(
        links.check_item_references(mart.staged), mart.calendar
    )
    return enforce_rules("The fact", findings) if strict else findings


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Report order items with unmatched order, customer, product, seller or date references."""
    mart = Mart(spark, folder)
    return links.find_unmatched_references(
        links.check_item_references(mart.staged), mart.calendar
    )


def dq_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Check primary key, unique, foreign key and length constraints on the stored star schema."""
    return links.warehouse_findings(Mart(spark, folder).star())
