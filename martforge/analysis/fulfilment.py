"""Fulfilment analyses: freight, order status, late shipments and reviews by delivery outcome."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.cleaning.order_items import ITEM_KEY
from martforge.cleaning.orders import HANDED_OVER, delivery_status
from martforge.cleaning.reviews import REVIEW_COLUMNS, VALID_SCORE
from martforge.dashboard import measures
from martforge.functions.numbers import mean, percent, total
from martforge.functions.times import SECONDS_PER_DAY, seconds_between
from martforge.operators.combine import union_all
from martforge.operators.lookup import lookup
from martforge.operators.skew import HotKeys


def summarize_freight_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate freight charges and their share of revenue by purchase month, plus an ``all`` total row."""
    monthly = sales.groupBy("year", "month_num").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("freight_value") == 0).alias("free_items"),
        *(
            F.sum(name).alias(name)
            for name in ("price", "freight_value", "total_item_value")
        ),
    )
    periods = monthly.withColumn(
        "period",
        F.expr("explode(array(format_string('%d-%02d', year, month_num), 'all'))"),
    )
    default_total_row = sales.sparkSession.sql(
        "SELECT 'all' AS period, 0L AS items, 0L AS free_items"
    )
    return (
        union_all([periods, default_total_row], allow_missing=True)
        .groupBy("period")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("free_items").alias("free_freight_items"),
            total("price").alias("total_price"),
            total("freight_value").alias("total_freight"),
            measures.revenue().alias("total_revenue"),
            percent(total("freight_value"), measures.revenue()).alias("freight_pct"),
        )
    )


def summarize_sales_by_status(sales: DataFrame) -> DataFrame:
    """Aggregate orders, items and revenue by reported ``order_status`` and timestamp-derived delivery status."""
    return (
        sales.where("order_status IS NOT NULL")
        .groupBy(
            "order_status",
            delivery_status(F.expr(measures.IS_DELIVERED)).alias("delivery_status"),
        )
        .agg(
            measures.order_count().alias("order_count"),
            F.count("*").alias("item_count"),
            measures.revenue().alias("total_revenue"),
        )
    )


def summarize_late_shipments(
    items: DataFrame, orders: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each seller's rate and average delay of items reaching the carrier after the shipping deadline."""
    handovers = orders.select("order_id", HANDED_OVER)
    seller_items = items.where("seller_id IS NOT NULL")
    seller_items = lookup(
        seller_items, handovers, "order_id", "inner", spread_by=ITEM_KEY, hot=hot
    )
    delay_seconds = seconds_between(F.col("shipping_limit_date"), F.col(HANDED_OVER))
    seconds_late = F.when(F.col("delay") > 0, F.col("delay").cast("double"))
    return (
        seller_items.withColumn("delay", delay_seconds)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count("delay").alias("measured_items"),
            F.count(seconds_late).alias("late_items"),
            percent(F.count(seconds_late), F.count("delay")).alias("late_pct"),
            (mean(seconds_late) / SECONDS_PER_DAY).alias("avg_days_late"),
        )
    )


def summarize_reviews_by_delivery(
    reviews: DataFrame, orders: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the score distribution, comment rates and response times for each delivery outcome."""
    outcomes = orders.select(
        "order_id",
        delivery_status(F.col("is_delivered_to_customer")).alias("delivery_status"),
    )
    valid_reviews = reviews.where(f"review_score {VALID_SCORE}")
    count = F.count("*")
    return (
        lookup(
            valid_reviews,
            outcomes,
            "order_id",
            "inner",
            spread_by=REVIEW_COLUMNS,
            hot=hot,
        )
        .groupBy("delivery_status", "review_score")
        .agg(
            count.alias("review_count"),
            percent(
                count, F.sum(count).over(Window.partitionBy("delivery_status"))
            ).alias("share_pct"),
            percent(F.count_if("has_review_message"), count).alias("message_pct"),
            mean("response_time_days").alias("avg_response_days"),
        )
    )
