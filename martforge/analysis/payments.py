"""Payment analyses: installment usage and reconciliation against order totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.numbers import to_cents, mean, percent, safe_divide, total
from martforge.operators.combine import union_all


def summarize_installments_by_method(payments: DataFrame) -> DataFrame:
    """Compute the distribution of installment counts for each payment method."""
    count = F.count("*")
    mean_value = mean("payment_value")
    return payments.groupBy("payment_type", "payment_installments").agg(
        count.alias("payment_records"),
        percent(count, F.sum(count).over(Window.partitionBy("payment_type"))).alias(
            "share_pct"
        ),
        total("payment_value").alias("total_payment_value"),
        mean_value.alias("avg_payment_value"),
        safe_divide(mean_value, F.col("payment_installments")).alias(
            "avg_value_per_installment"
        ),
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's item total with its payment total, comparing in whole cents.

    Items and payments are unioned and summed in a single aggregation. A join would fan out to every
    item-payment pair within an order and require a shuffle of each side.
    """
    amounts = union_all(
        [
            items.select(
                "order_id",
                to_cents(F.col("price") + F.col("freight_value")).alias("owed"),
            ),
            payments.select("order_id", to_cents(F.col("payment_value")).alias("paid")),
        ],
        allow_missing=True,
    )
    difference = total("paid") - total("owed")
    outcome = (
        F.when(F.count("owed") == 0, "no_items")
        .when(F.count("paid") == 0, "no_payment")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return amounts.groupBy("order_id").agg(
        F.count("owed").alias("item_count"),
        F.count("paid").alias("payment_count"),
        (total("owed") / 100).alias("items_total"),
        (total("paid") / 100).alias("paid_total"),
        (difference / 100).alias("difference"),
        outcome.alias("outcome"),
    )
