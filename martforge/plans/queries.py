"""Run cross-layer pipelines on the tables in a folder, writing output to the shared scratch folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.mart import Layers, Mart
from martforge.operators.combine import union_all
from martforge.operators.rules import DataQualityError
from martforge.plans.audit import compute_layer_stats
from martforge.plans.publishing import publish_all, with_order_updates
from martforge.runtime import materialize, scratch_folder

log = logging.getLogger(__name__)


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Return table stats as seen by external readers after each of three loads: initial, with order updates, and strict."""
    staged = Mart(spark, folder).staged
    layers = Layers.under(spark, scratch_folder(spark, "layers"))
    loads = [(staged, False), (with_order_updates(staged), False), (staged, True)]
    load_stats = []
    for load_no, (staging, strict) in enumerate(loads, start=1):
        try:
            publish_all(staging, layers, strict)
            outcome = "published"
        except DataQualityError as error:
            log.warning("Refused: %s", error)
            outcome = "refused"
        stats_df = materialize(compute_layer_stats(layers, ["clean", "warehouse"]))
        load_stats.append(
            stats_df.withColumns({"load_no": F.lit(load_no), "outcome": F.lit(outcome)})
        )
    return union_all(load_stats).select(
        "load_no", "layer", "table_name", "outcome", "row_count", "null_cells"
    )
