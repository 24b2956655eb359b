"""Read the tables under a folder from the most downstream layer available."""

from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martforge.cleaning.jobs import JOBS, build_clean_tables
from martforge.operators.skew import HotKeys
from martforge.runtime import map_concurrently, materialize, run_concurrently
from martforge.sources.raw import Tables, declared_columns, read_raw
from martforge.sources.store import Store, scratch_store
from martforge.warehouse.dates import Calendar
from martforge.warehouse.load import (
    CLEAN_INPUTS,
    create_warehouse,
    is_loaded,
    read_star,
    refresh_warehouse,
    stored_calendar,
)
from martforge.warehouse.sales import sales_from_staging, sales_from_star
from martforge.warehouse.summaries import DAILY_SALES, selling_days


class Layers(NamedTuple):
    """The staging, clean and warehouse stores of a full pipeline run."""

    staging: Store
    clean: Store
    warehouse: Store

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "Layers":
        """Return the layer stores, each backed by a subfolder of ``folder``."""
        return cls(*(Store(spark, f"{folder}/{layer}") for layer in cls._fields))


class Mart:
    """Data access for reports. The folder contains either full pipeline output or ``raw_<table>.parquet`` exports.

    A layer that is not persisted is computed from its upstream layer as part of the report's query plan.
    The results are identical, so every report also works on a raw export that was never loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.layers = Layers.under(spark, folder)
        self.staged = cache(self.open_staged)
        self.hot_keys = cache(lambda table: HotKeys(self.staged(table)))

    @cached_property
    def calendar(self) -> Calendar:
        """The calendar of valid sales dates, taken from the stored date dimension if one exists."""
        return stored_calendar(self.layers.warehouse)

    def clean(self, table: str) -> DataFrame:
        """Read a clean-layer table, or compute it from staging if it is not persisted."""
        if table in self.layers.clean:
            return self.layers.clean.read(table)
        if JOBS[table].is_order_detail:
            return JOBS[table].clean(self.staged(table), self.hot_keys(table))
        return build_clean_tables(self.staged)(table)

    def sales(self, *attributes: str) -> DataFrame:
        """Return one row per item sold, with the requested order, customer, product and seller attributes."""
        if is_loaded(self.layers.warehouse):
            return sales_from_star(
                read_star(self.layers.warehouse), self.clean, *attributes
            )
        return sales_from_staging(self.staged, self.calendar, *attributes)

    def stored_days(self) -> DataFrame | None:
        """Return pre-aggregated revenue, orders and items for each day with sales, or ``None`` if unavailable."""
        store = self.layers.warehouse
        return (
            selling_days(store.read(DAILY_SALES), self.calendar)
            if DAILY_SALES in store
            else None
        )

    def star(self) -> dict[str, DataFrame]:
        """Return the five star schema tables, building them in the scratch folder if no warehouse is loaded."""
        store = self.layers.warehouse
        if not is_loaded(store):
            store = scratch_store(self.spark, "warehouse")
            clean, _ = run_concurrently(
                self.spark,
                self.warehouse_inputs,
                lambda: create_warehouse(store, self.calendar),
            )
            refresh_warehouse(clean, store)
        return read_star(store)

    def warehouse_input(self, table: str) -> DataFrame:
        """Select the clean columns a warehouse load needs, materialized for repeated reads if not yet persisted."""
        df = self.clean(table).select(*CLEAN_INPUTS[table])
        return df if table in self.layers.clean else materialize(df)

    def warehouse_inputs(self) -> Tables:
        """Run ``warehouse_input`` concurrently for all five warehouse source tables."""
        return dict(
            zip(
                CLEAN_INPUTS,
                map_concurrently(self.spark, self.warehouse_input, CLEAN_INPUTS),
            )
        ).get

    def register_views(self) -> list[str]:
        """Register each stored table as a temp view named ``<layer>_<table>`` and return the view names."""
        views = {
            f"{layer}_{table}": df
            for layer, store in self.layers._asdict().items()
            for table, df in store.read_together(store.tables()).items()
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def open_staged(self, table: str) -> DataFrame:
        """Read a staged table's declared columns without caching; ``staged`` reuses the first DataFrame it read."""
        return declared_columns(self.exported)(table)

    def exported(self, table: str) -> DataFrame:
        """Read a staged table with all of its source columns, falling back to the raw export."""
        staging = self.layers.staging
        return (
            staging.read(table)
            if table in staging
            else read_raw(self.spark, self.folder, table)
        )
