"""Maintain metrics per payment method from a stream of payments.

The state store holds each payment's first record by ``source_row`` and the arrival hours of all its
duplicates. Payments and their subtotals are stored by the first record's arrival hour. When a duplicate
with a lower ``source_row`` supersedes a record already counted, only the affected hours are recomputed
from the stored payments; subtracting the old record would accumulate floating-point error. Hours are
only partition labels and do not decide precedence, so clock jumps do not affect results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.cleaning.payments import PAYMENT_KEY, SCREEN, enrich_payments
from martforge.functions.numbers import percent, safe_divide
from martforge.operators.combine import collect_distinct_elements
from martforge.runtime import workspace
from martforge.sources.schemas import SOURCE_ROW
from martforge.sources.store import TableLayout, Load, Store
from martforge.streaming.sink import start_store_sink

PAYMENTS = "payments"
SUMS = "payment_sums"
SUMMARY = "payment_summary"


def start_payment_summary(
    staged: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the cleaned payments and their per-method metrics in the store."""
    return start_store_sink(
        _deduplicate_payments(staged), store, SUMMARY, _write_batch, every
    )


def current_payment_summary(store: Store) -> DataFrame:
    """Return the payment count, total value, average installments and installment rate per payment method."""
    return store.read(SUMMARY)


def current_hour() -> Column:
    """Return the micro-batch timestamp in hours since the epoch. The value is stable across replays."""
    return F.expr("unix_seconds(current_timestamp()) div 3600")


def _deduplicate_payments(staged: DataFrame) -> DataFrame:
    """Clean and deduplicate payments, adding the kept record's ``arrival`` and the ``hours`` of all its versions."""
    record = F.struct(
        SOURCE_ROW, "arrival", "payment_type", "payment_installments", "payment_value"
    )
    deduplicated_df = (
        SCREEN.usable(staged)
        .withColumn("arrival", current_hour())
        .groupBy(*PAYMENT_KEY)
        .agg(F.min(record).alias("first"), F.collect_set("arrival").alias("hours"))
    )
    return enrich_payments(
        deduplicated_df.select(*PAYMENT_KEY, "first.*", "hours").drop(SOURCE_ROW)
    )


def _write_batch(batch: DataFrame, load: Load) -> None:
    with workspace(batch.sparkSession, "batch") as materialize:
        updated_df = materialize(batch)
        hours = collect_distinct_elements(updated_df, "hours")
        sums_df = _sums_by_arrival(
            load.upsert(
                PAYMENTS,
                updated_df.drop("hours"),
                PAYMENT_KEY,
                hours,
                TableLayout("arrival"),
            )
        )
    if SUMS in load.store:
        sums_df = sums_df.unionByName(
            load.store.read(SUMS).where(~F.col("arrival").isin(hours))
        )
    load.replace(
        SUMMARY, _summarize_payments(load.replace(SUMS, sums_df.repartition(1)))
    )


def _sums_by_arrival(payments: DataFrame) -> DataFrame:
    return payments.groupBy("arrival", "payment_type").agg(
        F.count("*").alias("records"),
        F.sum("payment_value").alias("value"),
        F.sum("payment_installments").alias("installments"),
        F.count_if("is_installment_payment").alias("installment_payments"),
    )


def _summarize_payments(sums_df: DataFrame) -> DataFrame:
    record_count = F.sum("records")
    return sums_df.groupBy("payment_type").agg(
        record_count.alias("payment_records"),
        F.sum("value").alias("total_payment_value"),
        safe_divide(F.sum("installments"), record_count).alias("avg_installments"),
        percent(F.sum("installment_payments"), record_count).alias(
            "installment_payment_rate"
        ),
    )
