"""Tests for each cleaning job, using inputs small enough to verify by hand."""

import math
from datetime import datetime

import pytest
from pyspark.sql import Observation

from martforge.cleaning.jobs import JOBS, audit_removed_rows, run_cleaning
from martforge.cleaning.order_items import clean_order_items
from martforge.cleaning.orders import DURATIONS, TIMELINE_FLAGS, clean_orders
from martforge.cleaning.parties import clean_customers
from martforge.cleaning.payments import clean_payments
from martforge.cleaning.products import ENGLISH_CATEGORY, clean_products
from martforge.cleaning.reviews import clean_reviews
from martforge.mart import Mart
from martforge.operators.rules import DataQualityError
from martforge.quality.queries import dq_clean_layer, dq_fact
from martforge.runtime import map_concurrently
from martforge.sources.schemas import ORDER_TIMES
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import staged, staged_from_tuples


def order(order_id: str | None, *days: float | None) -> dict:
    """Build an order row whose five timestamps are given as fractional days of January 2022."""
    timestamps = [
        day and f"2022-01-{int(day):02d} {round(day % 1 * 24):02d}:00:00"
        for day in days
    ]
    return {"order_id": order_id, **dict(zip(ORDER_TIMES, timestamps))}


def test_clean_orders_adds_durations_and_flags_and_keeps_first_row_per_order(spark):
    orders = clean_orders(
        staged(
            spark,
            "orders",
            order("punctual", 1, 1.25, 3, 10, 10),
            order("open", 1, None, None, None, 10),
            order("open", 1, 2, 3, 4, 10),
            order("backwards", 5, 4, 3, 2, 1),
            order(None, 1, 2, 3, 4, 5),
        )
    )
    assert_same_rows(
        orders.select(
            "order_id", *DURATIONS, "delivered_on_time", "has_timeline_issue"
        ),
        [
            ("punctual", 0.2, 2.0, 9.0, 7.0, True, False),
            ("open", None, None, None, None, False, False),
            ("backwards", -1.0, -2.0, -3.0, -1.0, False, True),
        ],
    )
    assert_same_rows(
        orders.select(*TIMELINE_FLAGS).distinct(), [(True,) * 5, (False,) * 5]
    )


def test_locations_are_standardised_and_nulls_propagate_to_label(spark):
    rows = [
        ("a", "u", 1, "\xa0t'vel SÃO-kirim ", "vo\n"),
        ("b", "u", 1, " ", None),
        ("b", "u", 1, "complete", "KE"),
    ]
    assert_same_rows(
        clean_customers(staged_from_tuples(spark, "customers", *rows)),
        [
            ("a", "u", 1, "T'Vel São-Kirim", "VO", "T'Vel São-Kirim, VO"),
            ("b", "u", 1, "", None, None),
        ],
    )


def test_invalid_items_are_dropped_before_deduplication(spark):
    amounts = [
        (1, math.nan, 1.0),
        (1, 10.0, 0.125),
        (1, 20.0, 0.0),
        (2, 0.0, 1.0),
        (3, 5.0, -0.01),
        (None, 5.0, 1.0),
    ]
    rows = [
        ("o", item_id, None, None, "soon", price, freight)
        for item_id, price, freight in amounts
    ]
    items = clean_order_items(staged_from_tuples(spark, "order_items", *rows))
    assert_same_rows(items, [("o", 1, None, None, None, 10.0, 0.125, 10.12)])


def test_payments_are_deduplicated_on_parsed_sequence_number(spark):
    rows = [
        ("o", "1", "voucher", "1", "0"),
        ("o", "1.0", " Credit_Card\t", "3", "1e2"),
        ("o", "+1", "voucher", "1", "5"),
        ("o", "2", None, "0", "5"),
        ("o", "3", " ", "1", "5"),
        ("o", "4", "voucher", "1", "12,50"),
    ]
    assert_same_rows(
        clean_payments(staged_from_tuples(spark, "payments", *rows)),
        [
            ("o", 1.0, "credit_card", 3.0, 100.0, True, 33.33),
            ("o", 2.0, "unknown", 0.0, 5.0, False, None),
            ("o", 3.0, "", 1.0, 5.0, False, 5.0),
        ],
    )


def test_product_sizes_are_imputed_from_category_median_with_global_fallback(spark):
    rows = zip(
        "abcde",
        ["Lampa ", "lampa", "lampa", None, "tuch"],
        [10.0, 20.0, 0.0, 90.0, math.nan],
    )
    products = staged_from_tuples(
        spark, "products", *((*row, 1.0, 1.0, 1.0) for row in rows), ("a", "lampa", 1e6)
    )
    categories = staged_from_tuples(
        spark, "categories", (" LAMPA", "lamps"), ("lampa", "lights")
    )
    invalid_counts = Observation()
    cleaned = clean_products(products, categories, invalid_counts)
    assert_same_rows(
        cleaned.select(
            "product_id",
            ENGLISH_CATEGORY,
            "product_weight_g",
            "had_missing_physical_dimension",
        ),
        [
            ("a", "lamps", 10.0, False),
            ("b", "lamps", 20.0, False),
            ("c", "lamps", 15.0, False),
            ("d", "unknown", 90.0, False),
            ("e", "unknown", 20.0, True),
        ],
    )
    assert invalid_counts.get["product_weight_g"] == 1


def test_reviews_are_duplicates_only_if_equal_after_cleaning(spark):
    created_at = "2022-01-02 00:00:00"
    answered_at = "2022-01-01 12:00:00"
    rows = [
        ("r", "o1", 9, " ", "N/A", created_at, answered_at),
        ("r", "o1", 9, None, "N/A\n", created_at, answered_at),
        ("r", "o2", None, None, None, "never", None),
    ]
    assert_same_rows(
        clean_reviews(staged_from_tuples(spark, "reviews", *rows)),
        [
            (
                "r",
                "o1",
                9,
                None,
                "N/A",
                datetime(2022, 1, 2),
                datetime(2022, 1, 1, 12),
                False,
                True,
                True,
                -0.5,
            ),
            ("r", "o2", None, None, None, None, None, False, False, False, None),
        ],
    )


def test_job_reports_match_audit_and_violate_no_guaranteed_rules(spark, awkward, store):
    read_staged = Mart(spark, awkward).staged
    reports = map_concurrently(
        spark, lambda table: run_cleaning(table, read_staged, store), JOBS
    )
    removed = [
        (f"raw_{report.table}", step, count)
        for report in reports
        for step, count in report.removed.items()
    ]
    assert_same_rows(
        audit_removed_rows(read_staged).select("table_name", "step", "rows_removed"),
        removed,
    )
    for report in reports:
        assert (report.rows_read, report.rows_kept) == (
            read_staged(report.table).count(),
            store.read(report.table).count(),
        )
        assert report.violations.keys() <= {
            rule.label for rule in JOBS[report.table].rules.expected
        }


def test_strict_cleaning_failure_leaves_table_unchanged(spark, store):
    valid_orders = staged(spark, "orders", order("good", 1, 2, 3, 4, 5))
    invalid_orders = staged(spark, "orders", order("bad", 5, 6, 7, 1, 9))
    run_cleaning("orders", {"orders": valid_orders}.get, store, strict=True)
    with pytest.raises(DataQualityError, match="days_to_deliver:range"):
        run_cleaning("orders", {"orders": invalid_orders}.get, store, strict=True)
    assert to_sorted_rows(store.read("orders").select("order_id")) == [("good",)]


@pytest.mark.parametrize(
    ("checks", "broken_rule"),
    [(dq_clean_layer, "raw_reviews:review_score:range"), (dq_fact, "unknown_order")],
)
def test_strict_checks_report_violated_rules(
    spark, awkward, empty, checks, broken_rule
):
    with pytest.raises(DataQualityError) as exc_info:
        checks(spark, awkward, strict=True)
    assert exc_info.value.violations[broken_rule] > 0
    assert checks(spark, empty, strict=True).count() > 0
