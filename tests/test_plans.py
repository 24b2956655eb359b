"""Test the physical plan properties that jobs need to scale to much larger tables."""

import re

import pytest

from martforge.analysis import queries as analysis
from martforge.dashboard import queries as dashboard
from martforge.mart import Mart
from martforge.profiling import queries as profiling
from martforge.quality import queries as quality
from martforge.sql_definitions import sql_for_query
from martforge.warehouse import queries as warehouse
from martforge.warehouse.schema import FACT
from tests.support.compare import assert_same_table, run_sql
from tests.support.settings import largest_partition_share, get_physical_plan
from tests.support.tables import write_raw_tables


@pytest.fixture(scope="module")
def one_huge_order(tmp_path_factory) -> str:
    """Write skewed tables where half the items share one order and all share one customer, product, seller and day."""
    item = {"product_id": "p", "seller_id": "s", "price": 1.0, "freight_value": 0.0}
    order = {"customer_id": "c", "order_purchase_timestamp": "2022-11-25 10:00:00"}
    return write_raw_tables(
        tmp_path_factory.mktemp("skewed"),
        {
            "order_items": [
                item | {"order_id": f"o{n * (n % 2)}", "order_item_id": n}
                for n in range(20_000)
            ],
            "orders": [order | {"order_id": f"o{n}"} for n in range(20_000)],
            "customers": [{"customer_id": "c"}],
            "products": [{"product_id": "p"}],
            "sellers": [{"seller_id": "s"}],
        },
    )


def test_monthly_revenue_prunes_columns_and_pushes_down_filters(spark, sample):
    plan = get_physical_plan(dashboard.monthly_revenue(spark, sample))
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    id_columns = {
        "source_row",
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
    }
    assert scanned_columns == id_columns | {
        "price",
        "freight_value",
        "order_purchase_timestamp",
    }
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(price,0.0\)", plan)


def test_order_id_shuffle_is_reused_for_deduplication_join_and_order_count(
    as_if_large, spark, sample
):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        get_physical_plan(dashboard.monthly_revenue(spark, sample)),
    )
    assert [
        re.sub(r"#\d+", "", keys) for keys in shuffle_keys if "order_id" in keys
    ] == ["order_id", "order_id"]


def test_small_translated_products_table_is_broadcast(spark, sample):
    plan = get_physical_plan(warehouse.bi_fact_view(spark, sample))
    assert re.findall(r"(\w+Join) \[product_id", plan) == ["BroadcastHashJoin"]


def test_products_above_broadcast_threshold_are_shuffled(as_if_large, spark, sample):
    assert "BroadcastHashJoin [product_id" not in get_physical_plan(
        warehouse.bi_fact_view(spark, sample)
    )


@pytest.mark.parametrize(
    "report",
    [
        warehouse.bi_fact_view,
        warehouse.star_sales,
        warehouse.fact_delivery_merge,
        quality.fk_orphans,
        quality.duplicate_keys,
        analysis.payment_reconciliation,
        analysis.review_satisfaction,
        analysis.shipping_deadlines,
        profiling.profile_correlation,
        profiling.profile_cramers_v,
    ],
    ids=lambda report: report.__name__,
)
def test_results_match_sql_with_broadcast_disabled(as_if_large, spark, awkward, report):
    result_df = report(spark, awkward)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
    )
    assert_same_table(result_df, run_sql(awkward, sql_for_query(report)))


def test_sales_and_fact_table_stay_balanced_with_skewed_order_id(
    as_if_large, spark, one_huge_order
):
    mart = Mart(spark, one_huge_order)
    sales_df = mart.sales("customer_state", "seller_state")
    assert sales_df.count() == 20_000
    assert largest_partition_share(sales_df) < 0.25

    rows_per_file_df = (
        mart.star()[FACT.name]
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) < 0.25 * 20_000
