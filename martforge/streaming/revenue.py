"""Maintain daily revenue incrementally from a stream of order items.

An order's items may span batches, and a late duplicate may supersede an item already counted, so
batches are not additive. Instead, every valid item is stored in a ledger by purchase date. For each
order in a batch, its previous sales are retracted from the daily totals and its updated sales are
added. Decimal amounts make this exact, and the ledger is read only for the batch's purchase dates.

Items with no matching order stay in the ledger with a null date. When staging is reloaded, the
entire ledger is joined to it again.
"""

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.cleaning.order_items import ITEM_KEY, CLEANING_SPEC, enrich_items
from martforge.operators.combine import union_all
from martforge.operators.dedup import first_per_key
from martforge.operators.lookup import lookup, prefilter_lookup
from martforge.operators.skew import HotKeys, estimated_bytes, fits_broadcast
from martforge.runtime import map_concurrently
from martforge.sources.raw import Tables
from martforge.sources.schemas import SOURCE_ROW
from martforge.sources.store import TableLayout, Load, Store
from martforge.streaming.sink import start_store_sink
from martforge.warehouse.dates import Calendar
from martforge.warehouse.fact import FITS_FACT
from martforge.warehouse.links import dimension_members
from martforge.warehouse.sales import eligible_orders
from martforge.warehouse.schema import DIM_PRODUCT, DIM_SELLER, FACT

log = logging.getLogger(__name__)

LEDGER = "item_ledger"
DAILY_TOTALS = "daily_totals"
ORDERS, PRODUCTS, SELLERS = STATIC = "order_dates", "product_ids", "seller_ids"
# Items with a null date go to partition month=0.
_LEDGER_LAYOUT = TableLayout("month", ("full_date", SOURCE_ROW))


def start_daily_revenue(
    items: DataFrame,
    staging: Tables,
    calendar: Calendar,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains revenue, order count and item count per purchase date in the store.

    The required order, customer, product and seller data is snapshotted from ``staging`` into the store,
    so an item's retraction matches its original contribution. The snapshot is refreshed at startup and
    before each batch if the staging files have changed.
    """

    def refresh_snapshots() -> None:
        tables = map(staging, ("orders", "customers", "products", "sellers"))
        listing = [
            calendar,
            *((sorted(df.inputFiles()), estimated_bytes(df)) for df in tables),
        ]
        state = store.state(ORDERS)
        fingerprint = hashlib.sha256(repr(listing).encode()).hexdigest()
        if state is None or state.note["source"] != fingerprint:
            _rebuild_ledger(staging, calendar, store, fingerprint)

    refresh_snapshots()
    valid_df = enrich_items(CLEANING_SPEC.usable(items))
    stream_df = valid_df.select(
        SOURCE_ROW, *ITEM_KEY, "product_id", "seller_id", "total_item_value"
    )
    return start_store_sink(
        stream_df,
        store,
        DAILY_TOTALS,
        _write_batch,
        every,
        before_batch=refresh_snapshots,
    )


def current_daily_revenue(store: Store) -> DataFrame:
    """Return revenue, distinct order count and item count for each purchase date with sales."""
    return store.read(DAILY_TOTALS).withColumn(
        "revenue", F.col("revenue").cast("double")
    )


def unmatched_items(store: Store) -> DataFrame:
    """Return items excluded from the totals due to an unknown order or customer, or a date outside the calendar."""
    return store.read(LEDGER, partitions=[0]).drop("full_date", "month")


def _rebuild_ledger(
    staging: Tables, calendar: Calendar, store: Store, fingerprint: str
) -> None:
    """Snapshot the static tables and recompute the ledger dates and daily totals from them in a single load."""
    snapshots = {
        ORDERS: eligible_orders(staging, calendar).select("order_id", "full_date"),
        PRODUCTS: dimension_members(staging, DIM_PRODUCT),
        SELLERS: dimension_members(staging, DIM_SELLER),
    }
    totals_state = store.state(DAILY_TOTALS)
    with store.load(
        **(totals_state.note if totals_state else {}) | {"source": fingerprint}
    ) as load:
        lookups = dict(
            zip(
                STATIC,
                map_concurrently(
                    store.spark,
                    lambda table: load.replace(table, snapshots[table]),
                    STATIC,
                ),
            )
        )
        if totals_state:
            ledger_df = load.replace(
                LEDGER,
                _build_ledger_rows(store.read(LEDGER).drop("full_date"), lookups),
                _LEDGER_LAYOUT,
            )
            snapshots = ledger_df.where("month > 0").withColumn("sign", F.lit(1))
            load.replace(
                DAILY_TOTALS,
                _merge_totals([_daily_deltas(snapshots, lookups, ledger_df)]),
            )
            log.info(
                "After a new load of staging, %d items still wait",
                ledger_df.where("month = 0").count(),
            )


def _write_batch(batch: DataFrame, load: Load) -> None:
    store = load.store
    lookups = store.read_together(STATIC)
    new_df = load.append(LEDGER, _build_ledger_rows(batch, lookups), _LEDGER_LAYOUT)
    # Safe to collect: the number of purchase dates is bounded by the calendar.
    counts_by_date = dict(new_df.groupBy("full_date").count().collect())
    if unmatched_count := counts_by_date.pop(None, 0):
        log.warning(
            "%d items of this batch match no order that counts, and wait for a new load of staging",
            unmatched_count,
        )

    new_df = new_df.where("month > 0")
    signed_df = new_df.withColumn("sign", F.lit(1))
    candidates_df = new_df
    totals = []
    if LEDGER in store:
        months = {day.year * 100 + day.month for day in counts_by_date}
        ledger_df = store.read(LEDGER, months).where(
            F.col("full_date").isin(*counts_by_date)
        )
        affected_orders_df = new_df.select("order_id").distinct()
        existing_df = lookup(
            ledger_df,
            affected_orders_df,
            "order_id",
            "left_semi",
            spread_by=[SOURCE_ROW],
        )
        signed_df = signed_df.unionByName(
            existing_df.withColumn("sign", F.explode(F.lit([-1, 1])))
        )
        candidates_df = new_df.unionByName(ledger_df)
        totals = [store.read(DAILY_TOTALS)]
    load.replace(
        DAILY_TOTALS,
        _merge_totals([*totals, _daily_deltas(signed_df, lookups, candidates_df)]),
    )


def _join_static(
    items: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    source_df: DataFrame,
) -> DataFrame:
    """Join the items to a static lookup table. ``source_df`` is a plain scan that includes the items."""
    if not fits_broadcast(lookup_df):
        lookup_df = prefilter_lookup(lookup_df, source_df, [join_key])
    return lookup(
        items, lookup_df, join_key, how, spread_by=[SOURCE_ROW], hot=HotKeys(source_df)
    )


def _build_ledger_rows(items: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Build ledger rows, range-partitioned by date so later batches can skip files using their statistics."""
    dated_df = _join_static(items, lookups[ORDERS], "order_id", "left", items)
    ledger_df = dated_df.withColumn(
        "month", F.expr("zeroifnull(year(full_date) * 100 + month(full_date))")
    )
    return ledger_df.repartitionByRange(*_LEDGER_LAYOUT.sort_by)


def _daily_deltas(
    signed_df: DataFrame, lookups: Mapping[str, DataFrame], source_df: DataFrame
) -> DataFrame:
    """Aggregate the sales in the ledger rows into daily additions and retractions, according to ``sign``."""
    sales_df = first_per_key(signed_df, [*ITEM_KEY, "sign"], SOURCE_ROW).where(
        FITS_FACT
    )
    for table, join_key in ((PRODUCTS, "product_id"), (SELLERS, "seller_id")):
        sales_df = _join_static(sales_df, lookups[table], join_key, "inner", source_df)
    return (
        FACT.typed(sales_df)
        .groupBy("full_date", "sign")
        .agg(
            F.expr("sign * sum(total_item_value) AS revenue"),
            F.expr("sign * count(DISTINCT order_id) AS order_count"),
            F.expr("sign * count(*) AS item_count"),
        )
        .drop("sign")
    )


def _merge_totals(totals: list[DataFrame]) -> DataFrame:
    return (
        union_all(totals)
        .groupBy("full_date")
        .agg(
            F.expr("cast(sum(revenue) AS decimal(28,2)) AS revenue"),
            F.expr("sum(order_count) AS order_count"),
            F.expr("sum(item_count) AS item_count"),
        )
        .where("item_count > 0")
    )
