"""Dashboard queries over the tables stored under a folder.

Sales queries accept a ``Selection`` and default to all sales, except for the four that
demonstrate filtering, which default to an example selection.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.products import ENGLISH_CATEGORY
from martforge.dashboard import reports
from martforge.dashboard.order_sketches import roll_up_orders, summarize_orders
from martforge.dashboard.refresh import FORECAST_TAB, PAYMENT_TAB, refresh_dashboard
from martforge.dashboard.selection import FILTER_ATTRIBUTES, UNFILTERED, Selection
from martforge.mart import Mart
from martforge.operators.sizing import bounded_tasks
from martforge.runtime import materialize
from martforge.sources.store import scratch_store
from martforge.warehouse.dates import build_calendar

YEAR_SELECTION = Selection(
    years=(2023,), categories=(), customer_states=(), seller_states=()
)
PERIOD_SELECTION = Selection(date(2022, 1, 1), date(2023, 6, 30))
NARROW_SELECTION = Selection(
    start=date(2022, 3, 1),
    end=date(2023, 9, 30),
    years=(),
    categories=(
        "garden_lamps",
        "kitchen_textiles",
        "studio_gadgets",
        "camping_storage",
        "unknown",
    ),
    customer_states=("VO", "KE", "ZU", "LI", "TA"),
    seller_states=("VO", "KE", "ZU", "QR"),
)


def _load_filtered_sales(
    spark: SparkSession, folder: str, selection: Selection, *attributes: str
) -> DataFrame:
    return selection.apply(
        Mart(spark, folder).sales(*dict.fromkeys((*attributes, *selection.attributes)))
    )


def kpi_overview(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return KPIs for revenue, orders, items, order value and delivery performance."""
    return reports.compute_kpis(_load_filtered_sales(spark, folder, selection))


def kpi_cards(
    spark: SparkSession, folder: str, selection: Selection = YEAR_SELECTION
) -> DataFrame:
    """Return the KPIs as eight formatted cards."""
    return reports.format_kpi_cards(_load_filtered_sales(spark, folder, selection))


def monthly_revenue(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return revenue, order count and mean item value by purchase month."""
    if (
        not selection.attributes
        and (daily_totals := Mart(spark, folder).stored_days()) is not None
    ):
        return reports.roll_up_monthly_revenue(selection.apply(daily_totals))
    return reports.monthly_revenue(_load_filtered_sales(spark, folder, selection))


def weekday_revenue(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return revenue, order count and item count by the date dimension's quarter and weekday."""
    calendar = build_calendar(spark, Mart(spark, folder).calendar)
    return reports.summarize_revenue_by_weekday(
        _load_filtered_sales(spark, folder, selection), calendar
    )


def top_categories(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return the top ten categories by revenue."""
    return reports.top_categories(
        _load_filtered_sales(spark, folder, selection, ENGLISH_CATEGORY)
    )


def category_ranking(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Rank all categories by revenue, order count, item count and mean item value."""
    return reports.rank_categories(
        _load_filtered_sales(spark, folder, selection, ENGLISH_CATEGORY)
    )


def customer_state_summary(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return revenue and order count by customer state."""
    return reports.summarize_by_state(
        _load_filtered_sales(spark, folder, selection, "customer_state"),
        "customer_state",
    )


def seller_state_summary(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return revenue and order count by seller state."""
    return reports.summarize_by_state(
        _load_filtered_sales(spark, folder, selection, "seller_state"), "seller_state"
    )


def slowest_categories(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return delivery time and on-time rate for categories with at least 100 delivered items."""
    return reports.summarize_delivery_by_category(
        _load_filtered_sales(spark, folder, selection, ENGLISH_CATEGORY)
    )


def monthly_delivery(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return delivered item count and on-time rate by purchase month."""
    return reports.summarize_delivery_by_month(
        _load_filtered_sales(spark, folder, selection)
    )


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment value and installment usage by payment method."""
    payments = Mart(spark, folder).clean("payments")
    with bounded_tasks(payments):
        return materialize(reports.payment_summary(payments))


def filter_options(
    spark: SparkSession, folder: str, selection: Selection = NARROW_SELECTION
) -> DataFrame:
    """Return the options for each dashboard filter, restricted by the preceding filters."""
    return selection.options(Mart(spark, folder).sales(*FILTER_ATTRIBUTES))


def bi_filtered(
    spark: SparkSession, folder: str, selection: Selection = NARROW_SELECTION
) -> DataFrame:
    """Return sales filtered by the selected dates, years, categories and states."""
    return _load_filtered_sales(spark, folder, selection, *FILTER_ATTRIBUTES).select(
        *ITEM_KEY,
        "full_date",
        *FILTER_ATTRIBUTES,
        "total_item_value",
        "days_to_deliver",
        "delivered_on_time",
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, selection: Selection = PERIOD_SELECTION
) -> DataFrame:
    """Refresh all dashboard sections for a selection and return the serving table."""
    mart = Mart(spark, folder)
    store = scratch_store(spark, "dashboard")
    return refresh_dashboard(
        mart.sales(*FILTER_ATTRIBUTES), mart.clean("payments"), selection, store
    )


def dashboard_payments_forecast(
    spark: SparkSession, folder: str, selection: Selection = PERIOD_SELECTION
) -> DataFrame:
    """Run a full dashboard refresh and return the stored payment and forecast tabs, which ignore all filters."""
    mart = Mart(spark, folder)
    store = scratch_store(spark, "dashboard")
    refresh_dashboard(
        mart.sales(*FILTER_ATTRIBUTES),
        mart.clean("payments"),
        selection,
        store,
        mart.sales(),
    )
    return store.read(PAYMENT_TAB).unionByName(store.read(FORECAST_TAB))


def order_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders from stored HLL sketches for every combination of year, category and seller state."""
    summary = summarize_orders(
        Mart(spark, folder).sales(ENGLISH_CATEGORY, "seller_state")
    )
    return roll_up_orders(
        scratch_store(spark, "dashboard").replace("order_sketches", summary)
    )
