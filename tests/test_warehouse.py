"""Tests for the star schema: date dimension, fact table, safe refreshes and merges."""

import re
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martforge.cleaning.orders import clean_orders, get_latest_versions
from martforge.cleaning.parties import clean_sellers
from martforge.mart import Mart
from martforge.operators.rules import DataQualityError
from martforge.quality.links import warehouse_findings
from martforge.sources.store import NotLoadedError, Store
from martforge.sql_definitions import sql_for_name
from martforge.warehouse import dimensions, merges
from martforge.warehouse.dates import Calendar, build_calendar
from martforge.warehouse.fact import purchased_between
from martforge.warehouse.load import (
    create_warehouse,
    is_loaded,
    read_star,
    refresh_warehouse,
)
from martforge.warehouse.queries import fact_order_items
from martforge.warehouse.sales import VIEW_ATTRIBUTES, sales_from_star
from martforge.warehouse.schema import DIM_DATE, DIM_SELLER, FACT, STAR
from martforge.warehouse.summaries import DAILY_SALES
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.settings import losing_shuffle_files, get_physical_plan
from tests.support.tables import staged, staged_from_tuples


@pytest.fixture(scope="module")
def clean(spark, awkward):
    return Mart(spark, awkward).warehouse_inputs()


@pytest.fixture(scope="module")
def warehouse(spark, clean, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    create_warehouse(store)
    refresh_warehouse(clean, store)
    return store


def snapshot_warehouse(store: Store) -> dict[str, list[tuple]]:
    return {
        name: to_sorted_rows(store.read(name))
        for name in (*(table.name for table in STAR), DAILY_SALES)
    }


def test_calendar_matches_python_datetime(spark):
    def build_row(day: date) -> tuple:
        quarter, (_, week, weekday) = (day.month + 2) // 3, day.isocalendar()
        date_parts = (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            quarter,
            f"Q{quarter} {day.year}",
            day.month,
            f"{day:%B}",
        )
        return *date_parts, week, weekday, f"{day:%A}", weekday > 5, False

    assert_same_rows(
        build_calendar(spark),
        [build_row(date(2016, 1, 1) + timedelta(days)) for days in range(4_018)],
    )


def test_fact_matches_sql_definition_with_sequential_keys_from_one(spark, any_folder):
    fact = fact_order_items(spark, any_folder).toArrow()
    assert sorted(fact[FACT.key].to_pylist()) == list(range(1, len(fact) + 1))
    assert_same_table(
        fact.drop_columns(FACT.key), run_sql(any_folder, sql_for_name("fact_rows"))
    )


def test_tables_match_declared_schema_before_and_after_load(store, warehouse):
    create_warehouse(store)
    assert not is_loaded(store) and is_loaded(warehouse)
    for star in (read_star(store), read_star(warehouse)):
        for table in STAR:
            assert star[table.name].dtypes[: len(table.columns)] == list(
                table.columns.items()
            )


def test_refresh_raises_on_missing_or_empty_calendar(spark, store, clean):
    with pytest.raises(NotLoadedError, match="dim_date"):
        refresh_warehouse(clean, store)
    store.replace(DIM_DATE.name, DIM_DATE.empty(spark))
    with pytest.raises(NotLoadedError, match="dim_date"):
        refresh_warehouse(clean, store)


def test_stored_calendar_keeps_date_range_unless_overridden(store):
    for calendar, days in [
        (Calendar(date(2020, 1, 1), date(2020, 1, 31)), 31),
        (None, 31),
        (Calendar(), 4_018),
    ]:
        create_warehouse(store, calendar)
        assert store.read(DIM_DATE.name).count() == days


def test_star_join_with_month_filter_prunes_other_partitions(
    as_if_large, spark, warehouse, clean, tmp_path
):
    def read_november_sales(store: Store):
        return sales_from_star(read_star(store), clean, *VIEW_ATTRIBUTES).where(
            "year = 2022 AND month_num = 11"
        )

    corrupted_store = Store(spark, shutil.copytree(warehouse.folder, tmp_path / "copy"))
    for file in Path(corrupted_store.path(FACT.name)).glob("*/*.parquet"):
        if file.parent.name != "purchase_month=202211":
            file.write_bytes(b"made-up damage, which fails any read")
    assert (
        to_sorted_rows(read_november_sales(corrupted_store))
        == to_sorted_rows(read_november_sales(warehouse))
        != []
    )


def test_refresh_is_idempotent_and_does_not_rewrite_calendar(
    as_if_large, warehouse, clean
):
    before = snapshot_warehouse(warehouse)
    calendar_state = warehouse.state(DIM_DATE.name)
    create_warehouse(warehouse)
    findings = refresh_warehouse(clean, warehouse)
    assert snapshot_warehouse(warehouse) == before
    assert warehouse.state(DIM_DATE.name) == calendar_state
    assert {"total_item_value:too_large", "seller_key:null"} <= findings[
        FACT.name
    ].violations.keys()


def test_refresh_is_deterministic_after_shuffle_file_loss(
    as_if_large, spark, warehouse, clean
):
    before = snapshot_warehouse(warehouse)
    with losing_shuffle_files(spark):
        refresh_warehouse(clean, warehouse)
    assert snapshot_warehouse(warehouse) == before


def test_refresh_leaves_warehouse_unchanged_on_read_or_validation_failure(
    warehouse, clean
):
    def read_with_failing_items(table: str):
        df = clean(table).limit(3)
        return (
            df.where(F.raise_error("made-up failure").isNull())
            if table == "order_items"
            else df
        )

    before = snapshot_warehouse(warehouse)
    with pytest.raises(Exception, match="made-up failure"):
        refresh_warehouse(read_with_failing_items, warehouse)
    with pytest.raises(DataQualityError):
        refresh_warehouse(
            lambda table: clean(table).sample(0.9, seed=0), warehouse, strict=True
        )
    assert snapshot_warehouse(warehouse) == before


@pytest.mark.parametrize(
    ("first", "last"), [(20221110, 20221205), (10101, 20151231), (20261231, 99991231)]
)
def test_date_range_read_prunes_partitions_and_matches_full_scan(
    warehouse, first, last
):
    fact_df = warehouse.read(FACT.name)
    pruned_df = purchased_between(fact_df, first, last)
    assert re.search(
        r"PartitionFilters: \[[^]]*purchase_month#\d+ >= \d{6}",
        get_physical_plan(pruned_df),
    )
    assert not pruned_df.isEmpty()
    assert_same_rows(
        pruned_df, fact_df.where(F.col("purchase_date_key").between(first, last))
    )


def test_constraint_check_detects_missing_and_duplicate_dimension_rows(warehouse):
    star = read_star(warehouse)
    sellers_df = star[DIM_SELLER.name]
    star[DIM_SELLER.name] = sellers_df.where("seller_id <> 's1'").union(
        sellers_df.where("seller_id = 's2'")
    )
    findings_df = warehouse_findings(star).where(
        "violations > 0 AND column_name LIKE 'seller%' AND rule <> 'length'"
    )
    orphan_count = (
        star[FACT.name].join(sellers_df.where("seller_id = 's1'"), "seller_key").count()
    )
    assert_same_rows(
        findings_df.select("column_name", "rule", "violations"),
        [
            ("seller_key", "numbered", 1),
            ("seller_id", "unique", 1),
            ("seller_key", "orphan", orphan_count),
        ],
    )


def test_constraint_check_counts_surrogate_key_and_calendar_violations(warehouse):
    star = read_star(warehouse)
    star[FACT.name] = star[FACT.name].withColumn(FACT.key, F.col(FACT.key) + 7)
    invalid_columns = {
        "month_name": F.expr("nullif(month_name, 'May')"),
        "quarter_name": F.repeat("quarter_name", 2),
    }
    star[DIM_DATE.name] = star[DIM_DATE.name].withColumns(invalid_columns)
    findings_df = warehouse_findings(star).where(
        "violations > 0 AND (table_name = 'dim_date' OR rule = 'numbered')"
    )
    assert_same_rows(
        findings_df.select("column_name", "rule", "violations"),
        [
            (FACT.key, "numbered", 7),
            ("month_name", "null", 11 * 31),
            ("quarter_name", "length", 4_018),
        ],
    )


def test_merge_orders_is_idempotent_and_independent_of_arrival_order(spark, store):
    def make_export(day: int | None, **statuses: str | None):
        timestamp = day and datetime(2024, 1, day)
        rows = (
            {"exported_at": timestamp, "order_id": key, "order_status": status}
            for key, status in statuses.items()
        )
        return staged(spark, "order_updates", *rows)

    base_df = clean_orders(
        staged_from_tuples(
            spark, "orders", ("kept", "c", "created"), ("changed", "c", "created")
        )
    )
    exports = [
        make_export(None, changed="undated"),
        make_export(1, changed="shipped", new="created"),
        make_export(2, changed=None, new="paid"),
    ]
    for name, batches in (
        ("forwards", exports),
        ("backwards", [*exports[::-1], exports[2]]),
    ):
        store.replace(name, base_df)
        for updates_df in batches:
            merges.merge_orders(store, name, updates_df)
        assert_same_rows(
            store.read(name).select("order_id", "order_status", "origin"),
            [
                ("kept", "created", "base"),
                ("changed", None, "updated"),
                ("new", "paid", "inserted"),
            ],
        )


def test_merge_deliveries_is_update_only_and_idempotent(
    spark, awkward, warehouse, store
):
    before_df = warehouse.read(FACT.name)
    store.replace("fact", before_df, warehouse.state(FACT.name).layout)
    orders_df = get_latest_versions(Mart(spark, awkward).staged("order_updates"))
    updated_count = merges.merge_deliveries(store, "fact", orders_df).count()
    assert 0 < updated_count == store.read("fact").exceptAll(before_df).count()
    assert_same_rows(store.read("fact").select(FACT.key), before_df.select(FACT.key))
    assert merges.merge_deliveries(store, "fact", orders_df).isEmpty()


def test_merge_dimension_preserves_surrogate_keys_and_assigns_new_ones_sequentially(
    spark, store
):
    first_df = clean_sellers(
        staged_from_tuples(
            spark, "sellers", ("m", 1, "old", "VO"), ("t", 2, "old", "VO")
        )
    )
    second_df = clean_sellers(
        staged_from_tuples(
            spark, "sellers", ("z", 3, "new"), ("t", 4, None), ("a", 5, "new")
        )
    )
    for batch_df in (first_df, second_df, second_df):
        merges.merge_dimension(store, DIM_SELLER, batch_df, strict=True)
    assert_same_rows(
        store.read(DIM_SELLER.name).select(
            "seller_key", "seller_id", "seller_city", "origin"
        ),
        [
            (1, "m", "Old", "first"),
            (2, "t", None, "updated"),
            (3, "a", "New", "inserted"),
            (4, "z", "New", "inserted"),
        ],
    )


def test_merge_dimension_rewrites_only_affected_key_blocks(spark, store, monkeypatch):
    def merge(*ids: str) -> set[Path]:
        batch_df = clean_sellers(staged_from_tuples(spark, "sellers", *zip(ids)))
        merges.merge_dimension(store, DIM_SELLER, batch_df, strict=True)
        return set(Path(store.path(DIM_SELLER.name)).glob("*/*.parquet"))

    monkeypatch.setattr(dimensions, "KEYS_PER_BLOCK", 2)
    create_warehouse(store)
    assert {file.parent.name for file in merge(*"abcd") ^ merge("a", "e")} == {
        "key_block=0",
        "key_block=2",
    }
    assert_same_rows(
        store.read(DIM_SELLER.name).select("seller_key", "seller_id"),
        enumerate("abcde", start=1),
    )
