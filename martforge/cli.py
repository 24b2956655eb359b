"""Load marketplace exports into a warehouse on Spark, keep it current, and report from it."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martforge.analysis import queries as analysis
from martforge.cleaning.queries import cleaning_report
from martforge.dashboard import queries as dashboard
from martforge.dashboard.refresh import refresh_dashboard
from martforge.dashboard.selection import FILTER_ATTRIBUTES, Selection
from martforge.forecasting import queries as forecasting
from martforge.mart import Layers, Mart
from martforge.operators.rules import DataQualityError
from martforge.plans.all_layers import run_all_layers
from martforge.plans.deliveries import DELIVERED_TABLES, merge_delivery
from martforge.plans.order_updates import apply_order_updates
from martforge.plans.publishing import publish_all
from martforge.profiling import queries as profiling
from martforge.profiling.columns import ColumnSet
from martforge.profiling.pages import write_html_pages
from martforge.profiling.report import build_full_report, save_report
from martforge.quality import queries as quality
from martforge.session import build_session, size_shuffles
from martforge.sources.csv_exports import (
    ExportError,
    export_paths,
    stage_csv,
    stage_export,
)
from martforge.sources.files import Files
from martforge.sources.raw import raw_stream
from martforge.sources.review_files import stage_review_files
from martforge.sources.store import NotLoadedError, Store
from martforge.streaming.jobs import STREAMS
from martforge.warehouse.dates import Calendar
from martforge.warehouse.load import set_calendar

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (dashboard, analysis, forecasting, quality, profiling)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
} | {"cleaning_report": cleaning_report}


def run(spark: SparkSession, args: Namespace) -> None:
    """Bring staging, the clean layer and the warehouse up to date with the CSV exports."""
    paths = export_paths(args.exports, dict(args.file))
    for step in run_all_layers(
        spark, paths, args.folder, args.strict, args.stop_after, args.rebuild
    ):
        print(
            f"{step.layer} {step.table}: {'built' if step.was_built else 'up to date'}"
        )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Stage any CSV export with all its columns, learning the types that are not declared."""
    staging = Layers.under(spark, args.folder).staging
    print(
        f"{stage_csv(args.table, args.export, staging, dict(args.type), args.strict).rows} rows staged"
    )


def reviews(spark: SparkSession, args: Namespace) -> None:
    """Stage CSV files of reviews that may be damaged, setting aside what cannot be read."""
    stage_review_files(
        args.export, Layers.under(spark, args.folder).staging, args.strict
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the clean layer and the warehouse from staging, publishing nothing until all is checked."""
    mart = Mart(spark, args.folder)
    publish_all(mart.staged, mart.layers, args.strict)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of new sales, order updates and late dimension rows, keeping all surrogate keys."""
    paths = {table: f"{args.exports}/{table}.csv" for table in DELIVERED_TABLES}
    delivered = Store(spark, f"{args.folder}/delivery")
    if not (
        tables := [table for table, path in paths.items() if Files(spark).exists(path)]
    ):
        raise ExportError(
            f"{args.exports} holds none of {', '.join(f'{table}.csv' for table in paths)}"
        )
    for table in tables:
        stage_export(table, paths[table], delivered, args.strict)
    changed, waiting = merge_delivery(
        Layers.under(spark, args.folder), delivered.read_together(tables), args.strict
    )
    print(f"{changed} order items added or changed, {waiting} waiting for their order")


def calendar(spark: SparkSession, args: Namespace) -> None:
    """Set the span of the date dimension, which decides what dates count as sales."""
    set_calendar(
        Layers.under(spark, args.folder).warehouse, Calendar(args.first, args.last)
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Merge a later export of orders into the clean orders and the fact."""
    print(
        f"{apply_order_updates(spark, args.export, args.folder, args.strict)} order items changed"
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the staged tables; store the figures and write an HTML page per table."""
    store = Store(spark, f"{args.folder}/reports")
    figures = save_report(
        store,
        "profile",
        build_full_report(ColumnSet.staged(Mart(spark, args.folder).exported)),
    )
    print(
        *write_html_pages(
            figures, f"{store.folder}/pages/{store.state('profile').load}"
        ),
        sep="\n",
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Compute all dashboard sections for one selection, with payments and forecast, and store them for serving."""
    mart = Mart(spark, args.folder)
    store = Store(spark, f"{args.folder}/dashboard")
    selection = _build_selection(args) or Selection()
    sales = mart.sales(*FILTER_ATTRIBUTES)
    payments = mart.clean("payments")
    _output_result(
        refresh_dashboard(sales, payments, selection, store, history=mart.sales()), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Show or save one report. The dashboard's reports take filters."""
    selection = _build_selection(args)
    _output_result(
        REPORTS[args.name](
            spark, args.folder, **({"selection": selection} if selection else {})
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the stored tables, named like clean_orders or warehouse_dim_date."""
    Mart(spark, args.folder).register_views()
    _output_result(spark.sql(args.statement), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from Parquet files that keep arriving; resumes where it last stopped."""
    job = STREAMS[args.name]
    store = Store(spark, f"{args.folder}/streams/{args.name}")
    arriving = raw_stream(spark, args.source, job.table)
    job.start(arriving, Mart(spark, args.folder), store, args.every).awaitTermination()
    _output_result(job.result(store), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List what replaced, refused or abandoned loads have left anywhere in the folder. Nothing is deleted."""
    for name in (
        *Layers._fields,
        "delivery",
        "reports",
        "dashboard",
        *(f"streams/{name}" for name in STREAMS),
    ):
        for path in Store(spark, f"{args.folder}/{name}").unused_paths():
            print(path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A problem with the data gives a message and exit status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is report and _build_selection(args):
        if "selection" not in inspect.signature(REPORTS[args.name]).parameters:
            parser.error(f"{args.name} takes no filters")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martforge").setLevel(logging.INFO)
    spark = build_session()
    inputs = [
        path
        for name in ("folder", "exports", "export", "source")
        if (path := getattr(args, name, None))
    ]
    size_shuffles(spark, max(map(Files(spark).total_size, inputs)))
    try:
        args.command(spark, args)
    except (DataQualityError, ExportError, NotLoadedError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_selection(args: Namespace) -> Selection | None:
    picked = {field.name: getattr(args, field.name) for field in fields(Selection)}
    return (
        Selection(**picked)
        if any(value is not None for value in picked.values())
        else None
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    strictness = ArgumentParser(add_help=False)
    strictness.add_argument(
        "--strict",
        action="store_true",
        help="stop at a broken data rule, publishing nothing",
    )

    delivery = ArgumentParser(add_help=False)
    delivery.add_argument(
        "--rows", type=int, default=100, help="how many rows to show (default 100)"
    )
    delivery.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet folder instead"
    )

    filters = ArgumentParser(add_help=False)
    filters.add_argument(
        "--start", type=date.fromisoformat, help="first purchase date; needs --end"
    )
    filters.add_argument(
        "--end", type=date.fromisoformat, help="last purchase date; needs --start"
    )
    filters.add_argument("--years", type=int, nargs="*")
    for name in ("--categories", "--customer-states", "--seller-states"):
        filters.add_argument(name, nargs="*")

    parser = ArgumentParser(prog="martforge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *options: ArgumentParser) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__,
            parents=options,
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.add_argument("folder", help="the folder that holds the layers")
        sub.set_defaults(command=command)
        return sub

    full_run = add(run, strictness)
    full_run.add_argument(
        "--exports", required=True, help="the folder of the nine <table>.csv exports"
    )
    full_run.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="an export with another name",
    )
    full_run.add_argument("--stop-after", choices=Layers._fields, default="warehouse")
    full_run.add_argument(
        "--rebuild",
        action="store_true",
        help="build even the tables that are up to date",
    )

    any_csv = add(stage, strictness)
    any_csv.add_argument("table")
    any_csv.add_argument(
        "--export",
        required=True,
        help="the CSV file, or a folder of parts with the same header",
    )
    any_csv.add_argument(
        "--type",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "TYPE"),
        help="a column's SQL type",
    )
    add(reviews, strictness).add_argument(
        "--export", required=True, help="a CSV file of reviews, or a folder of them"
    )
    add(publish, strictness)
    add(merge, strictness).add_argument(
        "--exports", required=True, help="the folder of the delivered <table>.csv"
    )
    span = add(calendar)
    for name in ("first", "last"):
        span.add_argument(
            name, type=date.fromisoformat, help=f"the {name} day, as 2016-01-31"
        )

    add(update, strictness).add_argument(
        "--export", required=True, help="the CSV file or folder of order versions"
    )
    add(profile)
    add(refresh, filters, delivery)
    add(report, filters, delivery).add_argument(
        "name", choices=REPORTS, metavar="name", help="one of: %(choices)s"
    )
    add(sql, delivery).add_argument("statement")

    streaming = add(stream, delivery)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--source",
        required=True,
        help="the folder in which raw_<table>.parquet fills up",
    )
    streaming.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )

    add(unused)
    return parser
