"""Entry points that run the cleaning jobs on the tables in a folder and write to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from martforge.cleaning.jobs import audit_removed_rows, run_cleaning
from martforge.mart import Mart
from martforge.sources.store import scratch_store


def _materialize_clean_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    store = scratch_store(spark, "clean")
    run_cleaning(table, Mart(spark, folder).staged, store)
    return store.read(table)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with parsed timestamps, durations, and progress, timeline and on-time flags."""
    return _materialize_clean_table(spark, folder, "orders")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer id with a standardized city, state and location label."""
    return _materialize_clean_table(spark, folder, "customers")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order item with valid amounts, including its total value."""
    return _materialize_clean_table(spark, folder, "order_items")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product with a translated category, imputed sizes and metadata flags."""
    return _materialize_clean_table(spark, folder, "products")


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per seller with a standardized city, state and location label."""
    return _materialize_clean_table(spark, folder, "sellers")


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct reviews with trimmed comments, parsed timestamps and response times."""
    return _materialize_clean_table(spark, folder, "reviews")


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid payment with a standardized payment method and installment features."""
    return _materialize_clean_table(spark, folder, "payments")


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of rows removed by cleaning, per table and step."""
    return audit_removed_rows(Mart(spark, folder).staged)
