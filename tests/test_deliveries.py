"""Tests that incremental merges match a full load and that full loads are published only after validation."""

from datetime import date, datetime
from pathlib import Path

import pytest

from martforge.cleaning.jobs import JOBS
from martforge.dashboard import queries as dashboard
from martforge.mart import Layers, Mart
from martforge.operators.rules import DataQualityError
from martforge.plans.deliveries import merge_delivery
from martforge.plans.publishing import publish_all
from martforge.plans.queries import publish_layers
from martforge.quality.queries import dq_warehouse
from martforge.sql_definitions import sql_for_name
from martforge.warehouse import incremental
from martforge.warehouse.dates import Calendar
from martforge.warehouse.load import set_calendar
from martforge.warehouse.schema import DIM_PRODUCT, DIM_SELLER, DIMENSIONS, FACT
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support.tables import (
    read_raw_tables,
    staged,
    apply_order_updates,
    write_raw_tables,
)

CUSTOMER_ATTRIBUTES = {
    "customer_unique_id": "u",
    "customer_city": "a",
    "customer_state": "VO",
}
PRODUCT_ATTRIBUTES = {
    "product_category_name": "lampa",
    "product_length_cm": 1.0,
    "product_height_cm": 1.0,
    "product_width_cm": 1.0,
}


def order(
    order_id: str, purchase_date: str, customer_id: str = "c1", **extra_fields
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_purchase_timestamp": f"{purchase_date} 10:00:00",
        **extra_fields,
    }


def item(order_id: str, price: float, position: int = 1, seller_id: str = "s5") -> dict:
    ids = {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": "p1",
        "seller_id": seller_id,
    }
    return ids | {"price": price, "freight_value": 0.0}


VALID_TABLES = {
    "orders": [
        order("january", "2022-01-05"),
        order("moved", "2022-02-05"),
        order("march", "2022-03-05"),
    ],
    "order_items": [item("january", 1.0), item("moved", 2.0)],
    "customers": [{"customer_id": "c1", **CUSTOMER_ATTRIBUTES}],
    "products": [
        {"product_id": "p1", **PRODUCT_ATTRIBUTES},
        {"product_id": "p2", "product_weight_g": 10.0, **PRODUCT_ATTRIBUTES},
    ],
    "sellers": [{"seller_id": "s5", "seller_city": "a", "seller_state": "VO"}],
}
TABLES_WITH_ORPHANS = VALID_TABLES | {
    "order_items": [
        *VALID_TABLES["order_items"],
        item("march", 4.0, seller_id="s1"),
        item("early", 8.0),
    ]
}


@pytest.fixture
def mart(spark, tmp_path_factory) -> Mart:
    source = Mart(
        spark, write_raw_tables(tmp_path_factory.mktemp("raw"), TABLES_WITH_ORPHANS)
    )
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    layers = Layers.under(spark, mart_dir)
    for table in ("products", "categories"):
        layers.staging.replace(table, source.staged(table))
    publish_all(source.staged, layers)
    return Mart(spark, mart_dir)


def test_merge_is_atomic_and_idempotent_and_respects_calendar(spark, mart, monkeypatch):
    rows_by_table = {
        "orders": [order("early", "2027-04-05"), order("january", "2022-09-09")],
        "order_updates": [
            order("moved", "2022-05-05", "c0", exported_at=datetime(2024, 1, 1))
        ],
        "order_items": [
            item("january", 99.0),
            item("moved", 16.0, position=2),
            item("unknown", 32.0),
        ],
        "customers": [{"customer_id": "c0"}],
        "products": [
            {"product_id": "p0", "product_weight_g": 30.0, **PRODUCT_ATTRIBUTES}
        ],
        "sellers": [
            {"seller_id": "s9"},
            {"seller_id": "s1"},
            {"seller_id": "s5", "seller_city": "elsewhere"},
        ],
    }
    delivery = {
        table: staged(spark, table, *rows_by_table[table]) for table in rows_by_table
    }
    store = mart.layers.warehouse
    original_rows = to_sorted_rows(store.read(FACT.name))
    january_partition = Path(store.path(FACT.name), "purchase_month=202201")
    january_files = set(january_partition.iterdir())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "update_daily_sales", lambda *_: 1 / 0)
        merge_delivery(mart.layers, delivery)
    assert (
        to_sorted_rows(store.read(FACT.name)) == original_rows
        and store.read(DIM_SELLER.name).count() == 1
    )

    assert merge_delivery(mart.layers, delivery) == (4, 1)
    assert merge_delivery(mart.layers, {"order_items": delivery["order_items"]}) == (
        0,
        1,
    )
    assert set(january_partition.iterdir()) == january_files
    assert_same_rows(
        store.read(FACT.name).selectExpr(
            FACT.key, "int(price)", "customer_key", "seller_key", "purchase_date_key"
        ),
        [(1, 1, 1, 1, 20220105), (2, 2, 2, 1, 20220505), (3, 4, 1, 2, 20220305)]
        + [(4, 16, 2, 1, 20220505), (5, 8, 1, 1, 20270405)],
    )
    sellers_df = store.read(DIM_SELLER.name).select(
        "seller_key", "seller_id", "seller_city"
    )
    assert_same_rows(sellers_df, [(1, "s5", "A"), (2, "s1", None), (3, "s9", None)])
    # The new product shifts the median used to impute p1's missing weight.
    weights_df = store.read(DIM_PRODUCT.name).selectExpr(
        "product_key", "product_id", "int(product_weight_g)"
    )
    assert_same_rows(weights_df, [(1, "p1", 20), (2, "p2", 10), (3, "p0", 30)])

    def get_monthly_revenue_and_orphan_count() -> tuple[list, int]:
        monthly_df = dashboard.monthly_revenue(spark, mart.folder).select(
            "month_label", "monthly_revenue", "order_count"
        )
        orphan_check_df = dq_warehouse(spark, mart.folder).where(
            "column_name = 'purchase_date_key' AND rule = 'orphan'"
        )
        return (
            list(map(tuple, monthly_df.collect())),
            orphan_check_df.first().violations,
        )

    expected_2022 = [("Jan 2022", 1, 1), ("Mar 2022", 4, 1), ("May 2022", 18, 1)]
    assert get_monthly_revenue_and_orphan_count() == (expected_2022, 1)
    set_calendar(store, Calendar(last=date(2027, 4, 5)))
    assert get_monthly_revenue_and_orphan_count() == (
        [*expected_2022, ("Apr 2027", 8, 1)],
        0,
    )


def test_strict_load_publishes_valid_data_and_rejects_invalid_data_atomically(
    spark, mart, tmp_path_factory
):
    def publish(tables: dict) -> None:
        publish_all(
            Mart(
                spark, write_raw_tables(tmp_path_factory.mktemp("raw"), tables)
            ).staged,
            mart.layers,
            strict=True,
        )

    publish(VALID_TABLES)
    with pytest.raises(DataQualityError) as exc_info:
        publish(TABLES_WITH_ORPHANS)
    assert exc_info.value.violations == {"unknown_order": 1, "null_seller_key": 1}
    for path in ("clean/order_items", f"warehouse/{FACT.name}"):
        assert spark.read.parquet(f"{mart.folder}/{path}").count() == 2


@pytest.mark.parametrize(
    ("name", "last_outcome"), [("awkward", "refused"), ("empty", "published")]
)
def test_published_tables_reflect_last_accepted_load(
    request, spark, tmp_path, name, last_outcome
):
    def compute_table_stats(data_dir: str) -> list[tuple]:
        definitions = [("clean", table, f"clean_{table}") for table in JOBS] + [
            ("warehouse", FACT.name, "fact_rows")
        ]
        definitions += [("warehouse", table.name, table.name) for table in DIMENSIONS]
        tables = [
            (layer, table, run_sql(data_dir, sql_for_name(definition)))
            for layer, table, definition in definitions
        ]
        stats = [
            (*names, len(rows), sum(column.null_count for column in rows.columns))
            for *names, rows in tables
        ]
        return [*stats, ("warehouse", "dim_date", 4_018, 0)]

    data_dir = request.getfixturevalue(name)
    initial_stats = compute_table_stats(data_dir)
    updated_stats = compute_table_stats(
        write_raw_tables(tmp_path, apply_order_updates(read_raw_tables(data_dir)))
    )
    loads = [
        (1, "published", initial_stats),
        (2, "published", updated_stats),
        (3, last_outcome, updated_stats),
    ]
    expected = [
        (load_number, *row[:2], outcome, *row[2:])
        for load_number, outcome, rows in loads
        for row in rows
    ]
    assert_same_rows(publish_layers(spark, data_dir), expected)


def test_rejected_load_writes_no_tables(spark, tmp_path):
    source = Mart(spark, write_raw_tables(tmp_path / "raw", TABLES_WITH_ORPHANS))
    with pytest.raises(DataQualityError):
        publish_all(
            source.staged, Layers.under(spark, str(tmp_path / "mart")), strict=True
        )
    assert not list((tmp_path / "mart" / "clean").rglob("*.parquet"))


def test_merge_spills_only_columns_required_by_fact_table(spark, mart, monkeypatch):
    spilled_columns = set()
    original_spill = incremental.spill

    def spy_spill(df):
        spilled_columns.update(df.columns)
        return original_spill(df)

    monkeypatch.setattr(incremental, "spill", spy_spill)
    assert merge_delivery(mart.layers, {}).changed_items == 0
    assert "price" in spilled_columns and not spilled_columns & {
        "order_status",
        "shipping_limit_date",
    }
