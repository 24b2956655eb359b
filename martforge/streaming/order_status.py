"""Track each order's current status from exports that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.cleaning.orders import DELIVERED, SCREEN, VERSION_COLUMNS, enrich_orders
from martforge.functions.times import date_key
from martforge.operators.combine import collect_distinct_elements
from martforge.runtime import workspace
from martforge.sources.schemas import SOURCE_ROW
from martforge.sources.store import TableLayout, Load, Store
from martforge.streaming.sink import start_store_sink

ORDER_STATUS = "order_status"
EXPORT_DAY = "export_day"


def start_order_status(
    updates: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per order with its latest status, delivery outcome and running row count.

    The latest version is a running maximum in the state store, so a late-arriving older version only
    changes the count. Orders are partitioned by the latest version's export day, and a batch rewrites
    only the partitions for days on which its orders have been exported.
    """
    version = F.struct(
        *VERSION_COLUMNS,
        "order_status",
        F.col(DELIVERED).alias("delivered_at"),
        "delivered_on_time"
    )
    export_day = F.zeroifnull(date_key("exported_at"))
    latest_df = (
        enrich_orders(SCREEN.usable(updates))
        .groupBy(*SCREEN.key)
        .agg(
            F.max(version).alias("newest"),
            F.count("*").alias("rows_seen"),
            F.collect_set(export_day).alias("days"),
        )
        .select(
            *SCREEN.key,
            "newest.*",
            "rows_seen",
            "days",
            F.array_max("days").alias(EXPORT_DAY)
        )
        .drop(SOURCE_ROW)
    )

    def write_batch(batch: DataFrame, load: Load) -> None:
        with workspace(batch.sparkSession, "batch") as materialize:
            updated_df = materialize(batch)
            affected_days = collect_distinct_elements(updated_df, "days")
            load.upsert(
                ORDER_STATUS,
                updated_df.drop("days"),
                SCREEN.key,
                affected_days,
                TableLayout(EXPORT_DAY),
            )

    return start_store_sink(latest_df, store, ORDER_STATUS, write_batch, every)


def current_order_status(store: Store) -> DataFrame:
    """Return the latest version of every order seen so far."""
    return store.read(ORDER_STATUS).drop(EXPORT_DAY)
