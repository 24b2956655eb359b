"""Entry points that run each analysis on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from martforge.analysis import experiments, fulfilment, payments, rfm
from martforge.dashboard import measures
from martforge.mart import Mart
from martforge.operators.dedup import first_per_key
from martforge.runtime import map_concurrently


def freight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight charges and their share of revenue, by month and overall."""
    return fulfilment.summarize_freight_by_month(Mart(spark, folder).sales())


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts, item counts and revenue by order status and delivery status."""
    return fulfilment.summarize_sales_by_status(
        Mart(spark, folder).sales("order_status")
    )


def shipping_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's rate of items handed to the carrier after the shipping deadline."""
    mart = Mart(spark, folder)
    return fulfilment.summarize_late_shipments(
        mart.clean("order_items"), mart.clean("orders"), mart.hot_keys("order_items")
    )


def review_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return review scores, comment rates and response times by the order's delivery outcome."""
    mart = Mart(spark, folder)
    return fulfilment.summarize_reviews_by_delivery(
        mart.clean("reviews"), mart.clean("orders"), mart.hot_keys("reviews")
    )


def installment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of installment counts for each payment method."""
    return payments.summarize_installments_by_method(
        Mart(spark, folder).clean("payments")
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's item total with its payment total."""
    return payments.reconcile_payments(
        *map_concurrently(spark, Mart(spark, folder).clean, ["order_items", "payments"])
    )


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary scores and marketing segment."""
    return rfm.segment_customers(Mart(spark, folder).sales(rfm.CUSTOMER_KEY))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, revenue and average RFM measures for each segment."""
    return rfm.summarize_segments(rfm_segments(spark, folder))


def ab_customer_value_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether mean revenue per customer differs between two hash-assigned arms."""
    sales = (
        Mart(spark, folder)
        .sales(rfm.CUSTOMER_KEY)
        .where(f"{rfm.CUSTOMER_KEY} IS NOT NULL")
    )
    customers = sales.groupBy(rfm.CUSTOMER_KEY).agg(measures.revenue().alias("revenue"))
    return experiments.compare_means(
        experiments.assign_experiment_arms(customers, rfm.CUSTOMER_KEY), "revenue"
    )


def ab_on_time_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the on-time rate of delivered orders differs between two hash-assigned arms."""
    orders = Mart(spark, folder).clean("orders")
    delivered = orders.where("is_delivered_to_customer").withColumnRenamed(
        "delivered_on_time", "on_time"
    )
    return experiments.compare_rates(
        experiments.assign_experiment_arms(delivered, "order_id"), "on_time"
    )


def ab_payment_type_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the distribution of orders' first payment methods differs between two hash-assigned arms."""
    first_payments = first_per_key(
        Mart(spark, folder).clean("payments"), ["order_id"], "payment_sequential"
    )
    return experiments.compare_distributions(
        experiments.assign_experiment_arms(first_payments, "order_id"),
        "payment_type",
        "orders",
    )
