"""End-to-end tests from CSV exports to reports, using the library entry point and the CLI."""

import shutil
from pathlib import Path

import pytest

from martforge import cli
from martforge.cleaning.jobs import JOBS
from martforge.mart import Layers, Mart
from martforge.plans.all_layers import run_all_layers
from martforge.plans.audit import compute_layer_stats
from martforge.runtime import map_concurrently
from martforge.sources.csv_exports import write_csv
from martforge.sources.raw import read_raw
from martforge.sources.schemas import EXPORTS
from martforge.sql_definitions import sql_for_name
from martforge.warehouse.schema import DIMENSIONS, FACT
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.settings import get_physical_plan
from tests.support.tables import (
    as_loaded_from_csv,
    generate_edge_case_tables,
    write_raw_tables,
)


@pytest.fixture(scope="module")
def exports(spark, awkward, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    tables = [*EXPORTS, "order_updates"]
    map_concurrently(
        spark,
        lambda table: write_csv(
            read_raw(spark, awkward, table), f"{export_dir}/{table}.csv"
        ),
        tables,
    )
    return str(export_dir)


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    """Return a function that runs a named SQL definition on the edge-case tables as loaded from CSV."""
    loaded_tables = {
        table: [
            {name: as_loaded_from_csv(value) for name, value in row.items()}
            for row in rows
        ]
        for table, rows in generate_edge_case_tables().items()
    }
    data_dir = write_raw_tables(tmp_path_factory.mktemp("loaded"), loaded_tables)
    return lambda name: run_sql(data_dir, sql_for_name(name))


@pytest.fixture(scope="module")
def output(spark, exports, tmp_path_factory) -> str:
    """Return the output directory of a run that stopped after the clean layer and was then resumed."""
    output_dir = str(tmp_path_factory.mktemp("output"))
    assert len(
        built(run_all_layers(spark, exports, output_dir, stop_after="clean"))
    ) == len(EXPORTS) + len(JOBS)
    assert Layers.under(spark, output_dir).warehouse.tables() == []
    assert built(run_all_layers(spark, exports, output_dir)) == [
        ("warehouse", FACT.name)
    ]
    return output_dir


@pytest.fixture
def own_output(output, tmp_path) -> str:
    return str(shutil.copytree(output, tmp_path / "output"))


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs the CLI on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: object, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def built(steps) -> list[tuple[str, str]]:
    return [(step.layer, step.table) for step in steps if step.was_built]


def test_stored_tables_match_sql_definitions(spark, output, expected):
    layers = Layers.under(spark, output)
    expected_tables = {("clean", table): expected(f"clean_{table}") for table in JOBS}
    expected_tables |= {
        ("warehouse", table.name): expected(table.name) for table in DIMENSIONS
    }
    expected_tables["warehouse", FACT.name] = expected("fact_rows")
    table_stats = {
        (layer, table): counts
        for layer, table, *counts in to_sorted_rows(compute_layer_stats(layers))
    }

    assert len(table_stats) == 21
    for (layer, table), expected_table in expected_tables.items():
        assert_same_table(
            getattr(layers, layer).read(table).select(expected_table.column_names),
            expected_table,
        )
        assert table_stats[layer, table] == [
            len(expected_table),
            sum(column.null_count for column in expected_table.columns),
        ]


@pytest.mark.parametrize(
    "name",
    [
        "monthly_revenue",
        "status_summary",
        "rfm_segments",
        "dashboard_refresh",
        "dq_warehouse",
    ],
)
def test_reports_from_stored_layers_match_sql_definitions(
    spark, output, expected, name
):
    report_df = cli.REPORTS[name](spark, output)
    assert not any("/staging/" in path for path in report_df.inputFiles())
    assert_same_table(report_df, expected(name))


def test_date_filter_on_sales_uses_dynamic_partition_pruning(spark, output):
    plan = get_physical_plan(Mart(spark, output).sales().where("year = 2023"))
    assert "dynamicpruningexpression(purchase_month" in plan


def test_new_export_rebuilds_only_downstream_tables(
    spark, exports, own_output, command
):
    assert "built" not in command("run", own_output, "--exports", exports)
    Path(exports, "translations.csv").write_text(
        "product_category_name,product_category_name_english\nlampa,lights\n"
    )
    stdout = command(
        "run",
        own_output,
        "--exports",
        exports,
        "--file",
        "categories",
        "translations.csv",
    )
    assert [line for line in stdout.splitlines() if line.endswith("built")] == [
        "staging categories: built",
        "clean products: built",
        "warehouse fact_order_items: built",
    ]
    assert "lights" in command("report", own_output, "top_categories")


def test_strict_run_fails_on_known_violations(exports, own_output, command, caplog):
    command("run", own_output, "--exports", exports, "--strict", status=1)
    assert "clean orders breaks days_to_deliver:range" in caplog.text


def test_order_updates_merge_into_fact_table_and_persist_after_rerun(
    spark, exports, own_output, expected, command
):
    expected_merged = expected("fact_delivery_merge").drop_columns("changed")

    def read_stored_deliveries():
        return (
            Mart(spark, own_output)
            .star()[FACT.name]
            .select(expected_merged.column_names)
        )

    assert (
        command("update", own_output, "--export", f"{exports}/order_updates.csv")
        != "0 order items changed\n"
    )
    assert_same_table(read_stored_deliveries(), expected_merged)
    assert (
        command("update", own_output, "--export", f"{exports}/order_updates.csv")
        == "0 order items changed\n"
    )

    # A refresh also loads the items of orders that appear only in the updates.
    assert built(run_all_layers(spark, exports, own_output)) == [
        ("warehouse", FACT.name)
    ]
    mart = Mart(spark, own_output)
    inserted_orders_df = (
        mart.clean("orders").where("origin = 'inserted'").select("order_id")
    )
    assert_same_table(
        read_stored_deliveries().join(inserted_orders_df, "order_id", "left_anti"),
        expected_merged,
    )
    assert read_stored_deliveries().count() > len(expected_merged)
    assert "/clean/_retired/" in command("unused", own_output)


def test_sql_command_queries_stored_star_schema(
    spark, output, expected, command, tmp_path
):
    query = """
        SELECT d.year, d.month_num, double(sum(f.total_item_value)) AS revenue, count(DISTINCT f.order_id) AS orders
        FROM warehouse_fact_order_items f JOIN warehouse_dim_date d ON f.purchase_date_key = d.date_key
        WHERE f.customer_key + f.product_key + f.seller_key IS NOT NULL
        GROUP BY ALL
    """
    command("sql", output, query, "--save", tmp_path / "months")
    expected_months = expected("monthly_revenue").select(
        ["year", "month_num", "monthly_revenue", "order_count"]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "months")), expected_months)


def test_report_and_refresh_commands_apply_filters(
    spark, own_output, expected, command, tmp_path
):
    one_state_from_any_seller = ["--customer-states", "KE", "--seller-states"]
    command(
        "report",
        own_output,
        "customer_state_summary",
        *one_state_from_any_seller,
        "--save",
        tmp_path / "one",
    )
    expected_rows = [
        row[:3]
        for row in to_sorted_rows(expected("customer_state_summary"))
        if row[0] == "KE"
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "one")).drop("position"), expected_rows
    )

    stdout = command(
        "refresh", own_output, "--start", "2022-10-01", "--end", "2022-10-31"
    )
    assert "Oct 2022" in stdout and "Nov 2022" not in stdout


def test_profile_command_writes_html_page_per_table(own_output, command):
    pages = [Path(line) for line in command("profile", own_output).splitlines()]
    assert sorted(page.name for page in pages) == sorted(
        f"raw_{table}.html" for table in EXPORTS
    )
    assert all(
        "<h2>Top values</h2>" in page.read_text(encoding="utf-8") for page in pages
    )


def test_stream_command_processes_available_data_and_prints_result(
    awkward, command, tmp_path
):
    assert "2023.csv" in command(
        "stream", tmp_path, "review_ingest", "--source", awkward
    )


def test_stage_merge_and_calendar_commands(own_output, command, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\nnew,007,a,VO\n"
    )
    stage_args = [
        "--export",
        tmp_path / "sellers.csv",
        "--type",
        "seller_zip_code_prefix",
        "string",
    ]
    assert command("stage", own_output, "partners", *stage_args) == "1 rows staged\n"
    assert "007" in command("sql", own_output, "SELECT * FROM staging_partners")
    assert command("merge", own_output, "--exports", tmp_path).startswith(
        "0 order items added or changed"
    )
    assert "new" in command(
        "sql",
        own_output,
        "SELECT max_by(seller_id, seller_key) FROM warehouse_dim_seller",
    )
    command("calendar", own_output, "2022-11-01", "2022-11-30")
    stdout = command("report", own_output, "monthly_revenue")
    assert "Nov 2022" in stdout and "Oct 2022" not in stdout


def test_invalid_usage_exits_with_error_message(command, tmp_path, caplog):
    command("run", tmp_path, "--exports", tmp_path / "nowhere", status=1)
    assert "No export for customers" in caplog.text
    command("report", tmp_path, "payment_summary", status=1)
    assert "payments is not staged" in caplog.text
    with pytest.raises(SystemExit):
        command("report", tmp_path, "rfm_segments", "--years", 2023)
