"""Tests for data quality and business reports, using a marketplace dataset small enough to verify by hand."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from martforge.analysis import queries as analysis
from martforge.dashboard import queries as dashboard
from martforge.forecasting.queries import forecast_metrics
from martforge.quality import queries as quality
from martforge.sources.schemas import SCHEMAS, business_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import write_raw_tables

MONDAY = "2022-01-31 12:00:00"
TUESDAY = "2022-02-01 12:00:00"
SATURDAY = "2022-04-02 12:00:00"
TABLES = {
    # Order ID, customer ID, status, and timestamps: purchase, approval, carrier handover, delivery, estimated delivery.
    "orders": [
        ("punctual", "c1", "delivered", MONDAY, MONDAY, TUESDAY, SATURDAY, SATURDAY),
        (
            "late",
            "c1",
            "delivered",
            MONDAY,
            "2022-01-31 11:59:30",
            TUESDAY,
            "2022-04-02 12:00:01",
            SATURDAY,
        ),
        ("open", "c2", " Shipped", SATURDAY, "soon", None, None, MONDAY),
        ("open", "c1", "canceled", MONDAY, "", None, None, None),
        (
            "stray",
            "nobody",
            None,
            "2015-12-31 23:59:59",
            "soon",
            None,
            "2027-01-01 00:00:00",
            None,
        ),
    ],
    # Order ID, line number, product ID, seller ID, shipping deadline, price and freight.
    "order_items": [
        ("punctual", 1, "p", "s", TUESDAY, 0.0, 1.0),
        ("punctual", 1, "p", "s", TUESDAY, 10.0, 0.0),
        ("punctual", 2, "p", "s", MONDAY, 20.0, 10.0),
        ("late", 1, "p", "s", "2022-02-01 00:00:00", 30.0, 10.0),
        ("open", 1, "p", "s", MONDAY, 15.0, 5.0),
        ("stray", 1, None, "ghost", None, 1e8, 0.0),
        ("unknown", 1, "p", "s", None, 5.0, 0.0),
        ("unknown", 2, "p", "s", None, math.nan, -1.0),
    ],
    "customers": [
        ("c1", "first", 1, "x" * 100, "VO"),
        ("c2", "second", 1, "x" * 101, " ke "),
    ],
    "sellers": [("s",), ("s",), ("s",), (None,), (None,)],
    "products": [("p", " LAMPA")],
    "categories": [("lampa", "lamps"), ("Lampa ", "lights")],
    # Order ID, sequence number, payment method, installments and value.
    "payments": [
        ("punctual", "1", "Card ", "2", "30"),
        ("punctual", "1.0", "card", "9", "99"),
        ("punctual", "2", "card", "2.0", "10"),
        ("late", "1", "card", "0", "40.01"),
        ("open", "1", None, "1", "19.99"),
        ("prepaid", "1", "card", "n/a", "7"),
        ("prepaid", "2", "card", "1", "7"),
    ],
    # Review ID, order ID, score, title, message, and the creation and answer timestamps.
    "reviews": [
        ("r1", "punctual", 5, None, "good", MONDAY, TUESDAY),
        ("r1", "punctual", 5, None, " good ", MONDAY, TUESDAY),
        ("r2", "punctual", 5, None, " ", MONDAY, "2022-01-31 06:00:00"),
        ("r3", "punctual", 1, None, None, MONDAY, None),
        ("r4", "late", 6, None, None, MONDAY, MONDAY),
        ("r5", "unknown", 0, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    column_names = {table: business_columns(SCHEMAS[table].names) for table in TABLES}
    records_by_table = {
        table: [dict(zip(column_names[table], row)) for row in rows]
        for table, rows in TABLES.items()
    }
    return write_raw_tables(tmp_path_factory.mktemp("shop"), records_by_table)


def test_duplicate_keys_ignore_null_keys_and_compare_raw_sequence_numbers(spark, shop):
    assert_same_rows(
        quality.duplicate_keys(spark, shop),
        [
            ("raw_orders", "open", "", 2, 2, 3),
            ("raw_order_items", "punctual", "1", 2, 2, 1),
            ("raw_sellers", "s", "", 3, 1, 1),
        ],
    )


def test_parse_failures_include_empty_strings(spark, shop):
    assert_same_rows(
        quality.parse_failures(spark, shop)
        .where("failed_count > 0")
        .drop("table_name"),
        [
            ("order_approved_at", 0, 2, 3, "soon", 2),
            ("payment_installments", 0, 6, 1, "n/a", 1),
        ],
    )


def test_timeline_checks_allow_equal_timestamps_and_ignore_dst(spark, shop):
    assert_same_rows(
        quality.dq_timeline_counts(spark, shop),
        [
            ("approved_before_purchase", 2, 1, 30),
            ("carrier_before_purchase", 2, 0, None),
            ("customer_delivery_before_purchase", 3, 0, None),
            ("customer_delivery_before_carrier", 2, 0, None),
            ("estimated_delivery_before_purchase", 3, 1, 61 * 86_400),
            ("answer_before_review_creation", 4, 1, 6 * 3_600),
        ],
    )


def test_value_ranges_allow_zero_freight_but_not_zero_price(spark, shop):
    assert_same_rows(
        quality.dq_value_ranges(spark, shop)
        .where("min_value IS NOT NULL")
        .drop("table_name"),
        [
            ("price", 1, 1, 0, 0.0, 1e8),
            ("freight_value", 0, 1, 0, -1.0, 10.0),
            ("review_score", 0, 1, 1, 0.0, 6.0),
        ],
    )


def test_length_limit_is_inclusive_and_amount_limit_is_exclusive(spark, shop):
    assert_same_rows(
        quality.dq_constraints(spark, shop).where("violations > 0").drop("table_name"),
        [
            ("customer_city", 100, 101.0, 1),
            ("price", 10**8, 1e8, 1),
            ("total_item_value", 10**8, 1e8, 1),
        ],
    )


def test_fk_orphans_list_each_unmatched_foreign_key_with_its_value(spark, shop):
    orphan_keys = {"product": None, "seller": "ghost", "customer": "nobody"}
    orphan_keys |= {
        "purchase_date": "2015-12-31 23:59:59",
        "delivery_date": "2027-01-01 00:00:00",
    }
    expected = [
        ("unknown", 1, "order", "unknown"),
        *(("stray", 1, *orphan) for orphan in orphan_keys.items()),
    ]
    assert_same_rows(quality.fk_orphans(spark, shop), expected)


def test_fanout_counts_every_match_and_treats_null_join_keys_as_unmatched(spark, shop):
    assert_same_rows(
        quality.fact_fanout_check(spark, shop),
        [
            ("items_orders", 8, 2, 1, 9, 2, False),
            ("orders_customers", 5, 1, 0, 5, 1, True),
            ("items_products", 8, 1, 0, 8, 1, True),
            ("items_sellers", 8, 1, 7, 22, 3, False),
            ("products_categories", 1, 0, 1, 2, 2, False),
        ],
    )


def test_monthly_delivery_groups_by_purchase_month_and_counts_one_second_delay_as_late(
    spark, shop
):
    assert_same_rows(
        dashboard.monthly_delivery(spark, shop), [(2022, 1, "Jan 2022", 3, 200 / 3)]
    )


def test_weekday_revenue(spark, shop):
    assert_same_rows(
        dashboard.weekday_revenue(spark, shop),
        [
            (2022, 1, "Q1 2022", 1, "Monday", False, 1, 80.0, 2, 3),
            (2022, 2, "Q2 2022", 6, "Saturday", True, 1, 20.0, 1, 1),
        ],
    )


def test_monthly_freight_sums_to_grand_total(spark, shop):
    assert_same_rows(
        analysis.freight_summary(spark, shop),
        [
            ("2022-01", 3, 1, 60.0, 20.0, 80.0, 25.0),
            ("2022-04", 1, 0, 15.0, 5.0, 20.0, 25.0),
            ("all", 4, 1, 75.0, 25.0, 100.0, 25.0),
        ],
    )


def test_status_summary_uses_raw_status_from_first_row_per_order(spark, shop):
    assert_same_rows(
        analysis.status_summary(spark, shop),
        [
            ("delivered", "on_time", 1, 2, 40.0),
            ("delivered", "late", 1, 1, 40.0),
            (" Shipped", "undelivered", 1, 1, 20.0),
        ],
    )


def test_carrier_handover_at_deadline_is_not_late(spark, shop):
    expected = [("s", 4, 3, 2, 200 / 3, (1 + 0.5) / 2), ("ghost", 1, 0, 0, None, None)]
    assert_same_rows(analysis.shipping_deadlines(spark, shop), expected)


def test_reviews_are_deduplicated_and_response_days_round_half_even(spark, shop):
    expected = [
        ("on_time", 5, 2, 200 / 3, 50.0, (1.0 - 0.2) / 2),
        ("on_time", 1, 1, 100 / 3, 0.0, None),
    ]
    assert_same_rows(analysis.review_satisfaction(spark, shop), expected)


def test_installments_group_by_numeric_value_including_zero(spark, shop):
    assert_same_rows(
        analysis.installment_behaviour(spark, shop),
        [
            ("card", 2.0, 2, 50.0, 40.0, 20.0, 10.0),
            ("card", 0.0, 1, 25.0, 40.01, 40.01, None),
            ("card", 1.0, 1, 25.0, 7.0, 7.0, 7.0),
            ("unknown", 1.0, 1, 100.0, 19.99, 19.99, 19.99),
        ],
    )


def test_reconciliation_is_exact_to_the_cent(spark, shop):
    assert_same_rows(
        analysis.payment_reconciliation(spark, shop),
        [
            ("punctual", 2, 2, 40.0, 40.0, 0.0, "matched"),
            ("late", 1, 1, 40.0, 40.01, 0.01, "overpaid"),
            ("open", 1, 1, 20.0, 19.99, -0.01, "underpaid"),
            ("stray", 1, 0, 1e8, 0.0, -1e8, "no_payment"),
            ("unknown", 1, 0, 5.0, 0.0, -5.0, "no_payment"),
            ("prepaid", 0, 1, 0.0, 7.0, 7.0, "no_items"),
        ],
    )


def test_rfm_segment_summary_matches_pandas_aggregation(spark, awkward):
    segments = analysis.rfm_segments(spark, awkward).toPandas().groupby("segment")
    sizes = segments.size()
    revenue = segments["monetary"].sum()
    columns = [sizes, 100 * sizes / sizes.sum(), revenue, 100 * revenue / revenue.sum()]
    columns += [
        segments[name].mean() for name in ("recency_days", "frequency", "monetary")
    ]
    assert_same_rows(
        analysis.rfm_segment_summary(spark, awkward), zip(sizes.index, *columns)
    )


def test_backtest_errors_match_numpy_linear_trend_with_weekday_effects(spark, tmp_path):
    days = np.arange(111)
    revenue = (50.0 + days + days**2 % 23) * (days % 10 != 5)
    sales = [
        {"order_id": str(day), "day": date(2022, 1, 1) + timedelta(int(day))}
        for day in days
    ]
    item = {
        "order_item_id": 1,
        "product_id": "p",
        "seller_id": "s",
        "freight_value": 0.0,
    }
    tables = {
        "orders": [
            row
            | {"customer_id": "c", "order_purchase_timestamp": f"{row['day']} 00:00:00"}
            for row in sales
        ],
        "order_items": [
            row | item | {"price": price} for row, price in zip(sales, revenue)
        ],
        "customers": [{"customer_id": "c", "customer_state": " vo"}],
        "products": [item],
        "sellers": [item],
    }
    trend = np.polyval(np.polyfit(days[:21], revenue[:21], 1), days)
    weekday_effects = (revenue - trend)[:21].reshape(3, 7).mean(axis=0)
    errors = np.abs(revenue - trend - weekday_effects[days % 7])[21:]
    actual = revenue[21:]
    metrics = (
        float(errors.mean()),
        float(np.mean(100 * errors[actual > 0] / actual[actual > 0])),
        81,
    )
    expected = [("total", "", *metrics), ("state", "VO", *metrics)]
    assert_same_rows(
        forecast_metrics(spark, write_raw_tables(tmp_path, tables)), expected
    )
