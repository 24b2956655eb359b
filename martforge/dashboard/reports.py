"""Build dashboard tables from sales (optionally filtered) or clean payments, one function per table.

Results are returned in display order. Sorting and ranking run after aggregation, so they only
process one row per month, category, state or payment method.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.cleaning.products import ENGLISH_CATEGORY
from martforge.dashboard import measures
from martforge.functions.numbers import mean, mean_sort_key, percent, safe_divide, total
from martforge.functions.times import date_key, month_label

TOP_CATEGORIES = 10
MIN_DELIVERED_ITEMS = 100

# Maps card title to (KPI column, number format). ``format_number`` uses half-even rounding in every locale.
KPI_CARDS = {
    "Total Revenue": ("total_revenue", "#,##0.00"),
    "Total Orders": ("total_orders", "#,##0"),
    "Items Sold": ("total_items", "#,##0"),
    "Avg Order Value": ("avg_order_value", "#,##0.00"),
    "On-Time Delivery": ("on_time_rate", "0.00'%'"),
    "Avg Days to Deliver": ("avg_days_to_deliver", "0.00"),
    "Delivered Items": ("delivered_items", "#,##0"),
    "Undelivered Items": ("undelivered_items", "#,##0"),
}


def compute_kpis(sales: DataFrame) -> DataFrame:
    """Compute a single row of KPIs: revenue, orders, items, order value and delivery performance."""
    return sales.agg(
        measures.revenue().alias("total_revenue"),
        measures.order_count().alias("total_orders"),
        F.count("*").alias("total_items"),
        F.zeroifnull(safe_divide(measures.revenue(), measures.order_count())).alias(
            "avg_order_value"
        ),
        measures.delivered_items().alias("delivered_items"),
        (F.count("*") - measures.delivered_items()).alias("undelivered_items"),
        measures.avg_days_to_deliver().alias("avg_days_to_deliver"),
        F.zeroifnull(measures.on_time_rate()).alias("on_time_rate"),
    )


def format_kpi_cards(sales: DataFrame) -> DataFrame:
    """Format the KPIs as eight cards, each with a title and a display string."""
    formatted_cols = [
        F.coalesce(
            F.call_function("format_number", F.col(metric), F.lit(pattern)),
            F.lit("nan"),
        ).alias(title)
        for title, (metric, pattern) in KPI_CARDS.items()
    ]
    return (
        compute_kpis(sales)
        .select(*formatted_cols)
        .unpivot([], list(KPI_CARDS), "card", "display")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue, order count and mean item value for each purchase month with sales."""
    return _aggregate_by_month(
        sales, F.sum("total_item_value"), measures.order_count(), F.count("*")
    )


def roll_up_monthly_revenue(days: DataFrame) -> DataFrame:
    """Compute ``monthly_revenue`` from daily ``revenue``, ``orders`` and ``items`` totals."""
    return _aggregate_by_month(days, F.sum("revenue"), F.sum("orders"), F.sum("items"))


def summarize_daily_activity(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return items purchased, their revenue and items delivered for every calendar date."""
    events = sales.withColumn("bought", date_key("full_date")).selectExpr(
        "stack(2, bought, true, total_item_value, delivery_date_key, false, NULL) AS (date_key, is_purchase, value)"
    )
    daily_totals = events.groupBy("date_key").agg(
        F.count_if("is_purchase").alias("item_count"),
        total("value").alias("revenue"),
        F.count_if(~F.col("is_purchase")).alias("delivered_items"),
    )
    return calendar.join(daily_totals, "date_key", "left").fillna(
        0, daily_totals.columns[1:]
    )


def summarize_revenue_by_weekday(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum revenue, orders and items by quarter and weekday. Each order has one date, so daily counts are additive."""
    daily_totals = sales.groupBy("full_date").agg(
        F.sum("total_item_value").alias("revenue"),
        measures.order_count().alias("orders"),
        F.count("*").alias("items"),
    )
    return (
        daily_totals.join(calendar, "full_date")
        .groupBy(
            "year", "quarter", "quarter_name", "day_of_week", "day_name", "is_weekend"
        )
        .agg(
            F.count("*").alias("selling_days"),
            total("revenue").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            F.sum("items").alias("item_count"),
        )
        .orderBy("year", "quarter", "day_of_week")
    )


def top_categories(sales: DataFrame, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by revenue, breaking ties by name."""
    order = (F.desc("revenue"), ENGLISH_CATEGORY)
    top = (
        sales.groupBy(ENGLISH_CATEGORY)
        .agg(F.sum("total_item_value").alias("revenue"))
        .orderBy(*order)
        .limit(count)
    )
    total_revenue = F.col("revenue").cast("double").alias("total_revenue")
    return top.select(_position(*order), ENGLISH_CATEGORY, total_revenue).orderBy(
        "position"
    )


def rank_categories(sales: DataFrame) -> DataFrame:
    """Return revenue, order count, item count and mean item value per category, with a rank for each metric."""
    revenue = F.col("revenue")
    item_count = F.col("item_count")
    rank_measures = {
        "revenue_rank": revenue,
        "order_rank": F.col("order_count"),
        "item_rank": item_count,
        "avg_value_rank": mean_sort_key(revenue, item_count),
    }
    category_totals = sales.groupBy(ENGLISH_CATEGORY).agg(
        F.sum("total_item_value").alias("revenue"),
        measures.order_count().alias("order_count"),
        F.count("*").alias("item_count"),
    )
    return category_totals.select(
        ENGLISH_CATEGORY,
        revenue.cast("double").alias("total_revenue"),
        "order_count",
        item_count,
        safe_divide(revenue, item_count).alias("avg_item_value"),
        *(
            F.rank().over(Window.orderBy(measure.desc())).alias(name)
            for name, measure in rank_measures.items()
        ),
    ).orderBy("revenue_rank", ENGLISH_CATEGORY)


def summarize_by_state(sales: DataFrame, state_col: str) -> DataFrame:
    """Return revenue and order count by ``customer_state`` or ``seller_state``, ranked by revenue."""
    totals = (
        sales.where(F.col(state_col).isNotNull())
        .groupBy(state_col)
        .agg(
            F.sum("total_item_value").alias("revenue"),
            measures.order_count().alias("order_count"),
        )
    )
    total_revenue = F.col("revenue").cast("double").alias("total_revenue")
    return totals.select(
        state_col, total_revenue, "order_count", _position(F.desc("revenue"), state_col)
    ).orderBy("position")


def summarize_delivery_by_category(
    sales: DataFrame, min_items: int = MIN_DELIVERED_ITEMS
) -> DataFrame:
    """Return delivery time and on-time rate by category, slowest first, excluding noisy low-volume categories."""
    return (
        sales.where(measures.IS_DELIVERED)
        .groupBy(ENGLISH_CATEGORY)
        .agg(
            F.count("*").alias("item_count"),
            measures.avg_days_to_deliver().alias("avg_days_to_deliver"),
            measures.on_time_rate().alias("on_time_delivery_rate"),
            mean_sort_key(F.sum("days_to_deliver"), F.count("*")).alias("slowness"),
        )
        .where(F.col("item_count") >= min_items)
        .select("*", _position(F.desc("slowness"), ENGLISH_CATEGORY))
        .drop("slowness")
        .orderBy("position")
    )


def summarize_delivery_by_month(sales: DataFrame) -> DataFrame:
    """Return delivered item count and on-time rate by purchase month."""
    return (
        sales.where(measures.IS_DELIVERED)
        .groupBy("year", "month_num")
        .agg(
            month_label("year", "month_num").alias("month_label"),
            F.count("*").alias("delivered_items"),
            measures.on_time_rate().alias("on_time_delivery_rate"),
        )
        .orderBy("year", "month_num")
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Summarize value and installment usage by payment method. An order counts under every method it uses."""
    summary = payments.groupBy("payment_type").agg(
        F.count("*").alias("payment_records"),
        measures.order_count().alias("order_count"),
        total("payment_value").alias("total_payment_value"),
        mean("payment_value").alias("avg_payment_value"),
        mean("payment_installments").alias("avg_installments"),
        percent(F.count_if("is_installment_payment"), F.count("*")).alias(
            "installment_payment_rate"
        ),
    )
    return summary.orderBy(F.desc("total_payment_value"), "payment_type")


def _aggregate_by_month(
    rows: DataFrame, revenue: Column, orders: Column, items: Column
) -> DataFrame:
    monthly_totals = rows.groupBy("year", "month_num").agg(
        F.date_format(F.make_date("year", "month_num", F.lit(1)), "MMMM").alias(
            "month_name"
        ),
        month_label("year", "month_num").alias("month_label"),
        revenue.cast("double").alias("monthly_revenue"),
        orders.alias("order_count"),
        safe_divide(revenue, items).alias("avg_item_value"),
    )
    # With only one row per month, sort in a single partition to avoid a global sort's sampling and shuffle.
    return monthly_totals.coalesce(1).sortWithinPartitions("year", "month_num")


def _position(*order: Column | str) -> Column:
    return F.row_number().over(Window.orderBy(*order)).alias("position")
