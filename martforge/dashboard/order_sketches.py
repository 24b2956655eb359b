"""Approximate distinct order counts for any grouping, from a summary much smaller than the fact table.

Order counts are non-additive because an order can span categories and seller states. HyperLogLog
sketches are mergeable, so sketches stored at the finest grain can be rolled up to any coarser grain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.products import ENGLISH_CATEGORY
from martforge.functions.numbers import total

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
LOG2_REGISTERS = 14
# Maps each grouping column to its placeholder in rows that are not grouped by it.
GROUPING_COLUMNS = {"year": 0, "category": "", "seller_state": ""}


def summarize_orders(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, item count and an HLL sketch of orders by year, category and non-null seller state."""
    return (
        sales.where("seller_state IS NOT NULL")
        .withColumnRenamed(ENGLISH_CATEGORY, "category")
        .groupBy(*GROUPING_COLUMNS)
        .agg(
            F.sum("total_item_value").alias("revenue"),
            F.count("*").alias("item_count"),
            # Hash the ID first: the sketch ignores empty strings, which are valid IDs.
            F.hll_sketch_agg(F.xxhash64("order_id"), LOG2_REGISTERS).alias("orders"),
        )
    )


def roll_up_orders(summary: DataFrame) -> DataFrame:
    """Return exact revenue and item counts and approximate order counts for every subset of the grouping columns."""
    cube_df = summary.cube(*GROUPING_COLUMNS).agg(
        total("revenue").alias("revenue"),
        F.sum("item_count").alias("item_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.col(name).isNotNull(), name) for name in GROUPING_COLUMNS)
    )
    return cube_df.select(grouped_by.alias("grouped_by"), "*").fillna(GROUPING_COLUMNS)
