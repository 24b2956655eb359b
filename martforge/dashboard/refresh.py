"""Compute all dashboard sections for a selection and store them for serving."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.products import ENGLISH_CATEGORY
from martforge.dashboard import measures, reports
from martforge.dashboard.selection import Selection
from martforge.forecasting.seasonal import backtest_seasonal, forecast_seasonal
from martforge.forecasting.series import build_daily_series
from martforge.functions.times import month_label
from martforge.operators.combine import literal_table, union_all
from martforge.operators.dedup import last_per_key
from martforge.operators.sizing import bounded_tasks
from martforge.operators.skew import HotKeys
from martforge.runtime import map_concurrently, spill
from martforge.sources.store import TableLayout, Store

log = logging.getLogger(__name__)

SECTIONS = "sections"
PAYMENT_TAB = "payment_tab"
FORECAST_TAB = "forecast_tab"
# Limit rows per task, since the distinct order count holds one entry in memory per section, label and order.
SALES_PER_TASK = 2**16


def build_dashboard_sections(
    sales: DataFrame, payments: DataFrame, selection: Selection
) -> DataFrame:
    """Aggregate the filtered sales to one row per section and label in a single pass.

    The selection does not apply to payments, which are recorded per order and have no item attributes.
    """
    labels = {
        "total": F.lit("all"),
        "month": month_label("year", "month_num"),
        "category": F.col(ENGLISH_CATEGORY),
        "customer_state": F.col("customer_state"),
        "seller_state": F.col("seller_state"),
    }
    input_cols = (
        "order_id",
        "total_item_value",
        "delivery_date_key",
        "days_to_deliver",
        "delivered_on_time",
    )
    filtered = selection.apply(sales).select(
        *input_cols, *(label.alias(section) for section, label in labels.items())
    )
    # Unlike grouping sets, a generator preserves the partitioning by order ID.
    stack_args = (arg for section in labels for arg in (F.lit(section), F.col(section)))
    sales_metrics = (
        _repartition_sales(filtered)
        .select("*", F.stack(F.lit(len(labels)), *stack_args).alias("section", "label"))
        .groupBy("section", "label")
        .agg(
            measures.revenue().alias("amount"),
            measures.order_count().alias("order_count"),
            F.count("*").alias("row_count"),
            measures.delivered_items().alias("delivered_items"),
            measures.avg_days_to_deliver().alias("avg_days_to_deliver"),
            measures.on_time_rate().alias("on_time_rate"),
        )
    )
    # Always emit a total row, even when no sales match.
    fallback = literal_table(
        sales.sparkSession, {"section": "string", "label": "string"}, [("total", "all")]
    )
    sales_sections = last_per_key(
        union_all([sales_metrics, fallback], allow_missing=True),
        fallback.columns,
        "row_count",
    )
    sales_sections = sales_sections.fillna(
        0, ["amount", "order_count", "row_count", "delivered_items"]
    )
    payment_section = reports.payment_summary(payments).selectExpr(
        "'payment_type' AS section",
        "payment_type AS label",
        "total_payment_value AS amount",
        "order_count",
        "payment_records AS row_count",
    )
    return union_all([sales_sections, payment_section], allow_missing=True)


def payment_tab(payments: DataFrame) -> DataFrame:
    """Return value and installment metrics, one row per payment method and metric."""
    return _unpivot_metrics(
        "payment", reports.payment_summary(payments), is_estimate=False
    )


def forecast_tab(sales: DataFrame) -> DataFrame:
    """Return daily revenue history, the forecast with its prediction interval, and holdout error metrics."""
    series = build_daily_series(sales)
    accuracy = (
        backtest_seasonal(series).select(F.lit("holdout"), "mae", "mape").limit(1)
    )
    return union_all(
        [
            _unpivot_metrics("history", series.rows, is_estimate=False),
            _unpivot_metrics(
                "forecast", forecast_seasonal(series).drop("horizon"), is_estimate=True
            ),
            _unpivot_metrics("accuracy", accuracy, is_estimate=True),
        ]
    )


def refresh_dashboard(
    sales: DataFrame,
    payments: DataFrame,
    selection: Selection,
    store: Store,
    history: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the sections table, partitioned by section, and return it. Log a warning if no sales match.

    Pass unfiltered sales as ``history`` to also overwrite the payment and forecast tabs in the same
    load. These tabs are independent of the selection, so they can be skipped when only the selection changes.
    """
    inputs, builders = [sales, payments], {
        SECTIONS: lambda: build_dashboard_sections(sales, payments, selection)
    }
    if history is not None:
        inputs.append(history)
        builders |= {
            PAYMENT_TAB: lambda: payment_tab(payments),
            FORECAST_TAB: lambda: forecast_tab(history),
        }
    with bounded_tasks(*inputs), store.load() as load:
        map_concurrently(
            store.spark,
            lambda table: load.replace(
                table, builders[table](), TableLayout("section")
            ),
            builders,
        )
    sections = store.read(SECTIONS)
    if sections.where("section = 'total' AND row_count > 0").isEmpty():
        log.warning("No sale matches %s", selection)
    return sections


def _repartition_sales(sales: DataFrame) -> DataFrame:
    """Repartition by order ID, or round-robin if that key is skewed, scaling the partition count to the row count."""
    spilled = spill(sales)
    num_partitions = spilled.count() // SALES_PER_TASK + 1
    is_skewed = num_partitions > 1 and HotKeys(spilled).sizes(["order_id"])
    return (
        spilled.repartition(num_partitions)
        if is_skewed
        else spilled.repartition(num_partitions, "order_id")
    )


def _unpivot_metrics(section: str, table: DataFrame, is_estimate: bool) -> DataFrame:
    """Unpivot metric columns into ``value`` or ``estimate`` rows, using the first column as the label."""
    metric_cols = table.columns[1:]
    stack_args = ", ".join(f"'{name}', double({name})" for name in metric_cols)
    return (
        table.toDF("label", *metric_cols)
        .selectExpr(
            "string(label) AS label",
            f"stack({len(metric_cols)}, {stack_args}) AS (measure, figure)",
        )
        .selectExpr(
            f"'{section}' AS section",
            "label",
            "measure",
            f"if({is_estimate}, NULL, figure) AS value",
            f"if({is_estimate}, figure, NULL) AS estimate",
        )
    )
