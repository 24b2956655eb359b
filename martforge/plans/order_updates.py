"""Nightly job that merges order updates into the stored layers between full exports."""

from pyspark.sql import SparkSession

from martforge.mart import Layers
from martforge.runtime import spill
from martforge.sources.csv_exports import stage_export
from martforge.sources.raw import declared_columns
from martforge.warehouse.merges import merge_deliveries, merge_orders
from martforge.warehouse.schema import FACT


def apply_order_updates(
    spark: SparkSession, export_path: str, output_folder: str, strict: bool = False
) -> int:
    """Merge a CSV export of order updates into the clean orders and fact table. Return the number of changed items.

    The fact table is updated from the merged orders rather than the export, so exports can arrive out of order,
    and rerunning one completes a run that was interrupted between the two table writes.
    """
    layers = Layers.under(spark, output_folder)
    stage_export("order_updates", export_path, layers.staging, strict)
    updates_df = declared_columns(layers.staging.read)("order_updates")
    merge_orders(layers.clean, "orders", updates_df)

    merged_df = layers.clean.read("orders").join(
        updates_df.select("order_id").distinct(), "order_id", "left_semi"
    )
    return merge_deliveries(layers.warehouse, FACT.name, spill(merged_df)).count()
