"""Referential integrity checks for order items, before loading and in the persisted star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.orders import DELIVERED, PURCHASED
from martforge.operators.combine import union_all
from martforge.operators.rules import Rule, evaluate_rules, never
from martforge.sources.raw import Tables
from martforge.warehouse.dates import Calendar
from martforge.warehouse.fact import FITS_FACT
from martforge.warehouse.links import linked_items, linked_orders
from martforge.warehouse.schema import AMOUNT_TYPE, FACT, FOREIGN_KEYS, STAR

_IN_FACT = f"has_order AND {FITS_FACT}"


def check_item_references(staging: Tables) -> DataFrame:
    """Return each clean item with its order's date keys and ``has_<reference>`` flags (true if matched, else null).

    Surrogate keys are not assigned, since their values do not affect whether a reference resolves.
    """
    orders = staging("orders").withColumns(
        {"purchase_text": F.col(PURCHASED), "delivery_text": F.col(DELIVERED)}
    )
    return linked_items(
        staging,
        lambda: linked_orders(orders, staging).withColumn("has_order", F.lit(True)),
        "left",
    )


def fact_findings(item_references: DataFrame, calendar: Calendar) -> DataFrame:
    """Count, per rule, the items that the fact load would drop or load with invalid values."""
    return evaluate_rules(item_references, _fact_rules(calendar)).drop("column_name")


def find_unmatched_references(
    item_references: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per item and unmatched reference, with the offending ID or timestamp string."""
    # Reference name -> (failure condition, column holding the offending value).
    checks = {
        "order": ("has_order IS NULL", "order_id"),
        "product": ("has_product IS NULL", "product_id"),
        "seller": ("has_seller IS NULL", "seller_id"),
        "customer": ("has_order AND has_customer IS NULL", "customer_id"),
        "purchase_date": (
            f"has_order AND (purchase_date_key {calendar.covers}) IS NOT TRUE",
            "purchase_text",
        ),
        "delivery_date": (f"delivery_date_key NOT {calendar.covers}", "delivery_text"),
    }
    stack_args = ", ".join(
        f"'{reference}', {condition}, {column}"
        for reference, (condition, column) in checks.items()
    )
    unpivoted_df = item_references.selectExpr(
        *ITEM_KEY,
        f"stack({len(checks)}, {stack_args}) AS (reference, is_broken, bad_value)",
    )
    return unpivoted_df.where("is_broken").drop("is_broken")


def warehouse_findings(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of database-style constraints in the persisted star schema.

    Checks unique keys, NOT NULL columns, string lengths and ``orphan`` rows, whose non-null foreign key
    has no dimension match. The fact table is aggregated to one row per key before each dimension join.
    """
    findings = [
        evaluate_rules(star_tables[table.name], table.constraints).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in STAR
    ]
    for column, dimension in FOREIGN_KEYS.items():
        key_counts = (
            star_tables[FACT.name]
            .where(f"{column} IS NOT NULL")
            .groupBy(column)
            .count()
        )
        dimension_keys = (
            star_tables[dimension.name]
            .selectExpr(f"{dimension.key} AS {column}", "true AS is_member")
            .distinct()
        )
        findings.append(
            key_counts.join(dimension_keys, column, "left").selectExpr(
                f"'{FACT.name}' AS table_name",
                f"'{column}' AS column_name",
                "'orphan' AS rule",
                "zeroifnull(sum(count)) AS rows_checked",
                "zeroifnull(sum(count) FILTER (WHERE is_member IS NULL)) AS violations",
            )
        )
    return union_all(findings).select(
        "table_name", "column_name", "rule", "rows_checked", "violations"
    )


def _fact_rules(calendar: Calendar) -> list[Rule]:
    return [
        never("order_id", "unknown_order", "has_order IS NULL"),
        never("total_item_value", "value_too_large", f"NOT {FITS_FACT}"),
        never("customer_key", "null_customer_key", "has_customer IS NULL", _IN_FACT),
        never("product_key", "null_product_key", "has_product IS NULL", _IN_FACT),
        never("seller_key", "null_seller_key", "has_seller IS NULL", _IN_FACT),
        never(
            "purchase_date_key",
            "null_purchase_date_key",
            "purchase_date_key IS NULL",
            _IN_FACT,
        ),
        never(
            "purchase_date_key",
            "purchase_date_orphan",
            f"purchase_date_key NOT {calendar.covers}",
            _IN_FACT,
        ),
        never(
            "delivery_date_key",
            "delivery_date_orphan",
            f"delivery_date_key NOT {calendar.covers}",
            _IN_FACT,
        ),
        never(
            "price",
            "price_not_positive",
            f"try_cast(price AS {AMOUNT_TYPE}) <= 0",
            _IN_FACT,
        ),
        never(
            "total_item_value", "total_not_positive", "total_item_value <= 0", _IN_FACT
        ),
    ]
