"""Tests for dashboard filters, KPIs, rankings and approximate order counts."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from martforge.cleaning.payments import clean_payments
from martforge.dashboard import refresh, reports
from martforge.dashboard.queries import (
    dashboard_payments_forecast,
    order_counts_approx,
    payment_summary,
)
from martforge.dashboard.refresh import SECTIONS, refresh_dashboard
from martforge.dashboard.selection import FILTER_ATTRIBUTES, UNFILTERED, Selection
from martforge.forecasting.queries import forecast_holdout, forecast_revenue
from martforge.mart import Mart
from martforge.operators import sizing
from martforge.sql_definitions import sql_for_name
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.settings import (
    largest_partition_share,
    get_physical_plan,
    sql_settings,
)
from tests.support.tables import staged_from_tuples, write_raw_tables


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (
            "o1",
            date(2022, 1, 31),
            "lamps",
            "VO",
            "KE",
            Decimal("1000.10"),
            Decimal("2.5"),
            True,
            20220202,
        ),
        (
            "o1",
            date(2022, 1, 31),
            "rugs",
            "VO",
            "ZU",
            Decimal("1000.10"),
            Decimal("2.5"),
            True,
            20220202,
        ),
        (
            "o2",
            date(2022, 2, 1),
            "mugs",
            None,
            "KE",
            Decimal("0.05"),
            Decimal("30.0"),
            False,
            20220303,
        ),
        (
            "o3",
            date(2023, 5, 5),
            "mugs",
            "KE",
            "KE",
            Decimal("7.00"),
            None,
            False,
            None,
        ),
    ]
    schema = """
        order_id string, full_date date, product_category_name_english string, customer_state string,
        seller_state string, total_item_value decimal(10,2), days_to_deliver decimal(10,1),
        delivered_on_time boolean, delivery_date_key int
    """
    date_part_exprs = ["year(full_date) AS year", "month(full_date) AS month_num"]
    return spark.createDataFrame(rows, schema).selectExpr("*", *date_part_exprs)


@pytest.fixture
def many_orders(spark, tmp_path, monkeypatch):
    """Write 4,000 orders with one item and one payment each, and yield the data directory.

    The data is large enough to need many tasks, but the session is set to a single shuffle partition.
    """
    order = {"customer_id": "c", "order_purchase_timestamp": "2022-11-25 10:00:00"}
    item = {
        "order_item_id": 1,
        "product_id": "p",
        "seller_id": "s",
        "price": 2.0,
        "freight_value": 0.0,
    }
    payment = {
        "payment_sequential": "1",
        "payment_type": "voucher",
        "payment_installments": "1",
        "payment_value": "2",
    }
    tables = {
        table: [row | {"order_id": f"o{n}"} for n in range(4_000)]
        for table, row in {
            "orders": order,
            "order_items": item,
            "payments": payment,
        }.items()
    }
    tables |= {
        "customers": [{"customer_id": "c"}],
        "products": [{"product_id": "p"}],
        "sellers": [{"seller_id": "s"}],
    }
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 2**13)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with sql_settings(spark, shuffle_conf):
        yield write_raw_tables(tmp_path, tables)


def track_max_task_size(df, observation: Observation):
    """Attach ``observation`` to ``df``. After an action, its ``most`` metric is the maximum row count per task."""
    numbered = df.withColumn(
        "place_in_task", F.monotonically_increasing_id() % 2**33 + 1
    )
    return numbered.observe(observation, F.max("place_in_task").alias("most")).drop(
        "place_in_task"
    )


@pytest.mark.parametrize(
    ("selection", "orders"),
    [
        (UNFILTERED, ["o1", "o1", "o2", "o3"]),
        (Selection(), ["o1", "o1", "o3"]),
        (
            replace(UNFILTERED, start=date(2022, 1, 31), end=date(2022, 2, 1)),
            ["o1", "o1", "o2"],
        ),
        (replace(UNFILTERED, start=date(2023, 1, 1)), ["o1", "o1", "o2", "o3"]),
        (Selection(years=[2022], seller_states=["KE", "nowhere"]), ["o1"]),
    ],
)
def test_selection_filters_sales(sales, selection, orders):
    assert_same_rows(selection.apply(sales).select("order_id"), zip(orders))


def test_options_are_narrowed_only_by_earlier_filters(sales):
    assert to_sorted_rows(
        Selection(years=[2022], categories=["lamps"], seller_states=["ZU"]).options(
            sales
        )
    ) == [
        ("category", "lamps", 1),
        ("category", "mugs", 2),
        ("category", "rugs", 3),
        ("customer_state", "VO", 1),
        ("max_date", "2023-05-05", 1),
        ("min_date", "2022-01-31", 1),
        ("seller_state", "KE", 1),
        ("year", "2022", 1),
        ("year", "2023", 2),
    ]


def test_kpi_cards_show_formatted_values(sales):
    assert dict(reports.format_kpi_cards(sales).collect()) == {
        "Total Revenue": "2,007.25",
        "Total Orders": "3",
        "Items Sold": "4",
        "Avg Order Value": "669.08",
        "On-Time Delivery": "66.67%",
        "Avg Days to Deliver": "11.67",
        "Delivered Items": "3",
        "Undelivered Items": "1",
    }


def test_ties_share_rank_but_not_row_number(sales):
    ranks = reports.rank_categories(sales).select(
        "product_category_name_english", "revenue_rank", "order_rank"
    )
    assert_same_rows(ranks, [("lamps", 1, 2), ("rugs", 1, 2), ("mugs", 3, 1)])
    assert_same_rows(
        reports.top_categories(sales, 2), [(1, "lamps", 1000.1), (2, "rugs", 1000.1)]
    )
    assert_same_rows(
        reports.summarize_delivery_by_category(sales, min_items=1),
        [
            ("mugs", 1, 30.0, 0.0, 1),
            ("lamps", 1, 2.5, 100.0, 2),
            ("rugs", 1, 2.5, 100.0, 3),
        ],
    )


def test_reports_are_sorted_in_display_order(sales):
    def collect_first_column(df) -> list:
        return [row[0] for row in df.collect()]

    assert collect_first_column(
        reports.monthly_revenue(sales).select("month_label")
    ) == ["Jan 2022", "Feb 2022", "May 2023"]
    assert collect_first_column(reports.rank_categories(sales)) == [
        "lamps",
        "rugs",
        "mugs",
    ]
    assert collect_first_column(
        reports.summarize_by_state(sales, "customer_state")
    ) == ["VO", "KE"]


def test_refresh_without_matches_warns_and_overwrites_previous_output(
    spark, sales, store, caplog
):
    payments = clean_payments(
        staged_from_tuples(spark, "payments", ("o1", "1", "voucher", "1", "5"))
    )
    refresh_dashboard(sales, payments, Selection(), store)
    assert "No sale matches" not in caplog.text
    refresh_dashboard(sales, payments, Selection(years=[1999]), store)
    assert "No sale matches" in caplog.text
    assert_same_rows(
        store.read(SECTIONS),
        [
            ("total", "all", 0.0, 0, 0, 0, None, None),
            ("payment_type", "voucher", 5.0, 1, 1, None, None, None),
        ],
    )


def test_approximate_order_counts_are_within_five_percent(spark, any_folder):
    estimated = order_counts_approx(spark, any_folder).toArrow()
    exact = run_sql(any_folder, sql_for_name("exact_order_counts"))
    assert_same_table(
        estimated.drop_columns("approx_orders"), exact.drop_columns("order_count")
    )
    for estimated_row, exact_row in zip(
        to_sorted_rows(estimated), to_sorted_rows(exact)
    ):
        assert estimated_row[-1] == pytest.approx(exact_row[-1], rel=0.05, abs=2)


def test_payment_and_forecast_tabs_match_source_reports(spark, any_folder):
    def unpivot(section, table, is_estimate):
        for label, *values in to_sorted_rows(table):
            for measure, value in zip(table.column_names[1:], values):
                value = None if value is None else float(value)
                yield section, str(label), measure, *(
                    (None, value) if is_estimate else (value, None)
                )

    accuracy = (
        forecast_holdout(spark, any_folder)
        .selectExpr("'holdout'", "mae", "mape")
        .distinct()
    )
    expected = [
        *unpivot(
            "payment", run_sql(any_folder, sql_for_name("payment_summary")), False
        ),
        *unpivot(
            "history",
            run_sql(any_folder, sql_for_name("daily_revenue")).select(
                ["full_date", "revenue"]
            ),
            False,
        ),
        *unpivot(
            "forecast",
            forecast_revenue(spark, any_folder).drop("horizon").toArrow(),
            True,
        ),
        *unpivot("accuracy", accuracy.toArrow(), True),
    ]
    assert_same_rows(dashboard_payments_forecast(spark, any_folder), expected)


def test_section_partition_count_scales_with_sales(spark, sales, monkeypatch):
    payments = clean_payments(staged_from_tuples(spark, "payments"))
    single_partition_rows = to_sorted_rows(
        refresh.build_dashboard_sections(sales, payments, UNFILTERED)
    )
    monkeypatch.setattr(refresh, "SALES_PER_TASK", 1)
    sections = refresh.build_dashboard_sections(sales, payments, UNFILTERED)
    assert f", {sales.count() + 1}), REPARTITION_BY_NUM" in get_physical_plan(sections)
    assert_same_rows(sections, single_partition_rows)


def test_skewed_order_is_spread_across_partitions_and_counted_once(
    spark, sales, store, monkeypatch
):
    monkeypatch.setattr(refresh, "SALES_PER_TASK", 500)
    orders = spark.range(4_000).selectExpr("string(if(id % 2 = 0, 0, id)) AS order_id")
    skewed_sales = orders.crossJoin(sales.drop("order_id").limit(1))
    assert largest_partition_share(refresh._repartition_sales(skewed_sales)) < 0.2
    sections = refresh_dashboard(
        skewed_sales,
        clean_payments(staged_from_tuples(spark, "payments")),
        UNFILTERED,
        store,
    )
    assert_same_rows(
        sections.where("section = 'total'").select("order_count", "row_count"),
        [(2_001, 4_000)],
    )


def test_refresh_bounds_task_size_for_sales_join_and_payment_aggregation(
    spark, many_orders, store
):
    mart = Mart(spark, many_orders)
    sales_metrics = Observation()
    payment_metrics = Observation()
    sales = track_max_task_size(mart.sales(*FILTER_ATTRIBUTES), sales_metrics)
    sections = refresh_dashboard(
        sales,
        track_max_task_size(mart.clean("payments"), payment_metrics),
        UNFILTERED,
        store,
    )
    assert sales_metrics.get["most"] < 1_000
    assert payment_metrics.get["most"] < 1_000
    assert_same_rows(
        sections.where("section IN ('total', 'payment_type')").select(
            "label", "amount", "order_count"
        ),
        [("all", 8_000.0, 4_000), ("voucher", 8_000.0, 4_000)],
    )


def test_payment_summary_bounds_task_size(spark, many_orders, monkeypatch):
    original_payment_summary = reports.payment_summary
    partition_shares = []

    def payment_summary_spy(payments):
        partition_shares.append(largest_partition_share(payments))
        return original_payment_summary(payments)

    monkeypatch.setattr(reports, "payment_summary", payment_summary_spy)
    assert_same_rows(
        payment_summary(spark, many_orders).select("payment_type", "order_count"),
        [("voucher", 4_000)],
    )
    assert max(partition_shares) < 0.25


def test_bounded_tasks_keeps_stricter_limits_and_restores_config_on_error(
    spark, many_orders
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with sql_settings(spark, {max_bytes_key: "4k", advisory_key: "1g"}):
        with pytest.raises(ZeroDivisionError), sizing.bounded_tasks(
            Mart(spark, many_orders).staged("orders")
        ):
            assert (spark.conf.get(max_bytes_key), spark.conf.get(advisory_key)) == (
                "4k",
                str(sizing.BYTES_PER_TASK),
            )
            raise ZeroDivisionError
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get(advisory_key),
        ) == ("1", "1g")
