"""Customer segmentation by recency, frequency and monetary value (RFM).

Customers are identified by ``customer_unique_id`` because the marketplace issues a new
``customer_id`` for each order. Scores are based on four exact quintile boundaries so that tied
values get the same score, which ``ntile`` does not guarantee.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.dashboard import measures
from martforge.functions.numbers import mean, percent, total
from martforge.operators.ordering import get_values_at_positions
from martforge.runtime import materialize

CUSTOMER_KEY = "customer_unique_id"
MAX_SCORE = 5
# Minimum combined R + F + M score for each segment.
SEGMENT_THRESHOLDS = {
    "Champions": 13,
    "Loyal Customers": 10,
    "Potential Customers": 7,
    "At Risk Customers": 5,
    "Lost Customers": 3,
}


def segment_customers(sales: DataFrame) -> DataFrame:
    """Return one row per customer with RFM measures, scores from 1 to 5 and a segment.

    Recency is measured in days as of the day after the latest sale, so results are reproducible.
    """
    rfm_measures = materialize(
        sales.groupBy(CUSTOMER_KEY).agg(
            # Compute recency relative to the Unix epoch; the reference date does not affect the ranking.
            (-F.unix_date(F.max("full_date"))).alias("recency"),
            measures.order_count().alias("frequency"),
            measures.revenue().alias("monetary"),
        )
    )
    customers = rfm_measures.where(F.col(CUSTOMER_KEY).isNotNull())
    cutoffs, min_recency = _compute_scoring_stats(rfm_measures)

    def count_cutoffs_below(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > cutoff).cast("int")
                for cutoff in cutoffs.get(measure, ())
            ),
            F.lit(0),
        )

    scored = customers.select(
        CUSTOMER_KEY,
        (F.col("recency") - min_recency + 1).alias("recency_days"),
        "frequency",
        "monetary",
        (MAX_SCORE - count_cutoffs_below("recency")).alias("r_score"),
        (1 + count_cutoffs_below("frequency")).alias("f_score"),
        (1 + count_cutoffs_below("monetary")).alias("m_score"),
    )
    score_sum = F.expr("r_score + f_score + m_score")
    segment = F.coalesce(
        *(
            F.when(score_sum >= min_score, name)
            for name, min_score in SEGMENT_THRESHOLDS.items()
        )
    )
    return scored.withColumn("segment", segment)


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue and average RFM measures by segment."""
    count = F.count("*")
    revenue = total("monetary")
    global_window = Window.partitionBy()
    return customers.groupBy("segment").agg(
        count.alias("customer_count"),
        percent(count, F.sum(count).over(global_window)).alias("customer_pct"),
        revenue.alias("total_revenue"),
        percent(revenue, F.sum(revenue).over(global_window)).alias("revenue_pct"),
        mean("recency_days").alias("avg_recency_days"),
        mean("frequency").alias("avg_frequency"),
        mean("monetary").alias("avg_monetary"),
    )


def _compute_scoring_stats(
    rfm_measures: DataFrame,
) -> tuple[dict[str, list[float]], int]:
    """Return the four quintile boundaries of each measure and the minimum recency.

    Rows with a null customer key are excluded from the boundaries but included in the minimum.
    """
    keys = ["is_named", "measure"]
    flagged = rfm_measures.withColumn("is_named", F.isnotnull(CUSTOMER_KEY))
    unpivoted = flagged.unpivot(
        "is_named", ["recency", "frequency", "monetary"], "measure", "value"
    )
    value_counts = unpivoted.groupBy(*keys, "value").agg(F.count("*").alias("rows"))
    positions = {
        f"cut_{i}": F.expr(f"{i} * (group_rows - 1) DIV {MAX_SCORE}")
        for i in range(MAX_SCORE)
    }
    quantiles = (
        get_values_at_positions(value_counts, keys, positions)
        .select(*keys, F.array(*positions))
        .collect()
    )
    cutoffs = {
        measure: boundaries
        for has_customer_key, measure, (_, *boundaries) in quantiles
        if has_customer_key
    }
    return cutoffs, int(
        min(
            (
                minimum
                for _, measure, (minimum, *_) in quantiles
                if measure == "recency"
            ),
            default=0,
        )
    )
