"""Command-line interface for the jobs that load exports into a warehouse, one command per job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.profiling import table_shapes
from tallyhouse.plans.audience import jobs as audience
from tallyhouse.plans.audience.launches import launch_audiences
from tallyhouse.plans.restaurant import (
    audit,
    back_office,
    customers,
    ledger,
    refunds,
    upkeep,
)
from tallyhouse.plans.restaurant import jobs as restaurant
from tallyhouse.plans.restaurant import schema as dining
from tallyhouse.plans.retail import jobs as retail
from tallyhouse.plans.serving.catalog import Catalog
from tallyhouse.plans.viewing import jobs as viewing
from tallyhouse.plans.viewing import strict
from tallyhouse.plans.viewing.reports import filter_sessions_as_of
from tallyhouse.plans.viewing.schema import MOVIES, REVIEWS, USERS, WATCH_HISTORY
from tallyhouse.session import build_session
from tallyhouse.sources.export import export_tables
from tallyhouse.sources.files import (
    MULTI_LINE_SETTING,
    FormatError,
    read_export,
    read_exports,
)
from tallyhouse.sources.loads import IntegrityError
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Snapshot, Warehouse
from tallyhouse.streaming.hourly_demand import start_hourly_demand
from tallyhouse.streaming.ledger_upkeep import start_ledger_maintenance
from tallyhouse.streaming.payment_intake import start_payment_ingestion
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.watch_intake import start_watch_ingestion

Command = Callable[[Warehouse, Namespace], None]

_FLAG_OPTION = {"action": "store_true"}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the published tables",
    },
    "--input": {
        "required": True,
        "help": "the folder with a <table>.parquet or .csv per input",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the local time to work with, or now",
    },
    "--strict": {
        **_FLAG_OPTION,
        "help": "fail if a row breaks a rule, instead of setting it aside",
    },
    "--normalized": {
        **_FLAG_OPTION,
        "help": "branches, staff and the like are tables of their own",
    },
    "--star-schema": {
        **_FLAG_OPTION,
        "help": "products and customers are tables of their own",
    },
    "--category": {
        "default": retail.CATEGORY,
        "help": "the category of the quarterly trend",
    },
    "--first-day": {
        **_DATE_OPTION,
        "default": retail.FIRST_DAY,
        "help": "the start of the revenue range",
    },
    "--last-day": {
        **_DATE_OPTION,
        "default": retail.LAST_DAY,
        "help": "its end, included",
    },
    "--cut-off": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "archive before this",
    },
    "--as-of": {
        **_DATE_OPTION,
        "required": True,
        "help": "the day from which to look back and ahead",
    },
    "--reuse-model": {
        **_FLAG_OPTION,
        "help": "score with the stored model instead of training",
    },
    "--inbox": {
        "required": True,
        "help": "where Parquet files arrive, in a subfolder per table",
    },
    "--restart": {
        "required": True,
        "help": "a shared folder for the stream's progress",
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in at once"},
    "--interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "statement": {"nargs": "?", "help": "a query; without one, the tables are listed"},
    "--single-line": {
        **_FLAG_OPTION,
        "help": "no CSV value spans lines, so many tasks can share a file",
    },
    "--pending": {
        "default": "false",
        "help": "a SQL condition for refunds not yet paid out",
    },
    "--launched-from": {
        **_DATE_OPTION,
        "required": True,
        "help": "the first day that viewing is known",
    },
    "--held-out-from": {
        **_DATE_OPTION,
        "required": True,
        "help": "learn from launches before this day",
    },
    "--target": {"required": True, "help": "the folder to export to"},
    "tables": {"nargs": "*", "help": "the tables to export; by default, all reports"},
    "--keep-versions": {
        "type": int,
        "default": 10,
        "help": "how many versions stay readable",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
}
_STREAM_OPTIONS = ("--inbox", "--restart", "--files-per-batch", "--interval")

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a traceback."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        csv_options = ("--single-line",) if "--input" in options else ()
        for option in ("--warehouse", *options, *csv_options):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, run_time=datetime.now(), single_line=False)
    args = parser.parse_args(argv)
    spark = build_session(
        settings={MULTI_LINE_SETTING: "false"} if args.single_line else None
    )
    try:
        args.run(Warehouse(spark, args.warehouse), args)
    except (FormatError, IntegrityError, SparkRuntimeException) as error:
        parser.exit(1, f"tallyhouse: nothing was published: {error}\n")


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("statement", "--rows")
def show(warehouse: Warehouse, args: Namespace) -> None:
    """List the published tables, or run a SQL query over them and their views and lookups."""
    snapshot = _get_published_snapshot(warehouse)
    if args.statement:
        result = Catalog(warehouse.spark, [warehouse.root]).sql(args.statement)
    else:
        result = table_shapes({name: snapshot.read(name) for name in snapshot.tables})
    result.show(args.rows, truncate=False)


@_register_command("--target", "tables")
def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the current reports to plain Parquet folders and print their paths."""
    for folder in export_tables(
        _get_published_snapshot(warehouse), args.target, args.tables
    ).values():
        print(folder)


@_register_command("--keep-versions")
def superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders referenced only by old versions. Nothing is deleted."""
    for folder in warehouse.superseded_folders(args.keep_versions):
        print(folder)


@_register_command("--input")
def viewing_strict(warehouse: Warehouse, args: Namespace) -> None:
    """Cast the viewing exports to typed columns, keeping every row, and produce six reports."""
    viewing.run_strict(warehouse.spark, args.input, warehouse.root)


@_register_command("--input")
def viewing_imputed(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate and impute the viewing exports, and produce the data for five charts."""
    viewing.run_imputed(warehouse.spark, args.input, warehouse.root)


@_register_command(
    "--input", "--category", "--first-day", "--last-day", "--star-schema"
)
def retail_analysis(warehouse: Warehouse, args: Namespace) -> None:
    """Clean the retail order lines and produce six reports."""
    job_args = (args.category, args.first_day, args.last_day, args.star_schema)
    retail.run_analysis(warehouse.spark, args.input, warehouse.root, *job_args)


@_register_command("--input", "--as-of")
def retail_forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast each category's sales for four quarters."""
    retail.run_forecast(warehouse.spark, args.input, warehouse.root, args.as_of)


@_register_command("--input")
def database_check(warehouse: Warehouse, args: Namespace) -> None:
    """Report all rule violations in the restaurant's app and back-office exports."""
    restaurant.run_database_checks(warehouse.spark, args.input, warehouse.root)


@_register_command("--input")
def audit_trail(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile orders and payments against the audit log and report discrepancies."""
    specs = (back_office.AUDIT_EVENTS, dining.DINING_ORDERS, dining.PAYMENTS)
    tables = read_exports(warehouse.spark, args.input, specs).values()
    warehouse.replace({"audit_findings": audit.reconcile_audit_trail(*tables)})


@_register_command("--input", "--run-time", "--pending")
def issue_refunds(warehouse: Warehouse, args: Namespace) -> None:
    """Record every refunded payment that is missing from the refunds table."""
    tables = read_exports(
        warehouse.spark, args.input, (back_office.REFUNDS, dining.PAYMENTS)
    )
    refunds.issue_refunds(
        warehouse, *tables.values(), args.run_time, expr(args.pending)
    )


@_register_command("--input")
def merge_customers(warehouse: Warehouse, args: Namespace) -> None:
    """Merge customers who share an email or phone, and reassign their sessions."""
    tables = read_exports(
        warehouse.spark, args.input, (back_office.CUSTOMERS, dining.QR_SESSIONS)
    )
    customers.merge_customers(warehouse, *tables.values())


@_register_command("--input", "--normalized")
def restaurant_check(warehouse: Warehouse, args: Namespace) -> None:
    """Report all rule violations in the restaurant exports."""
    restaurant.run_checks(warehouse.spark, args.input, warehouse.root, args.normalized)


@_register_command("--input", "--run-time", "--strict", "--normalized")
def restaurant_setup(warehouse: Warehouse, args: Namespace) -> None:
    """Validate the restaurant exports, then compute prices, totals and settlements."""
    job_args = (args.run_time, args.strict, args.normalized)
    restaurant.run_setup(warehouse.spark, args.input, warehouse.root, *job_args)


@_register_command("--input", "--run-time", "--normalized")
def restaurant_reports(warehouse: Warehouse, args: Namespace) -> None:
    """Produce the five restaurant KPI views and eight reports."""
    job_args = (args.run_time, args.normalized)
    restaurant.run_reports(warehouse.spark, args.input, warehouse.root, *job_args)


@_register_command("--input", "--run-time")
def refresh_daily_sales(warehouse: Warehouse, args: Namespace) -> None:
    """Apply ledger_changes from the input and refresh the affected daily KPIs."""
    if upkeep.DAILY_SALES not in warehouse.latest():
        tables = read_exports(warehouse.spark, args.input, ledger.INITIAL_LOAD_TABLES)
        ledger.initialize_ledger(warehouse, tables, args.run_time)
        upkeep.build_daily_sales(warehouse, tables[dining.DINING_TABLES.name])
    specs = (dining.LEDGER_CHANGES, dining.DINING_TABLES)
    change_log, dining_tables = read_exports(
        warehouse.spark, args.input, specs
    ).values()
    upkeep.refresh_daily_sales(warehouse, change_log, dining_tables)


@_register_command("--input", "--cut-off")
def archive_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Partition orders, lines and payments by month, archiving old completed ones."""
    tables = read_exports(warehouse.spark, args.input, dining.ORDER_TABLES)
    upkeep.archive_orders(warehouse, tables, args.cut_off)


@_register_command("--input", "--run-time", *_STREAM_OPTIONS)
def ledger_upkeep(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update lines, payments and orders from a stream of ledger_changes."""
    changes_path = f"{args.inbox}/{dining.LEDGER_CHANGES.name}"
    paths = (args.input, changes_path, warehouse.root, args.restart)
    options = {"files_per_batch": args.files_per_batch, "interval": args.interval}
    start_ledger_maintenance(
        warehouse.spark, *paths, args.run_time, **options
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS)
def payment_intake(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a stream of payments, deduplicating by idempotency key."""
    payments = _read_inbox_stream(warehouse, args, dining.PAYMENTS)
    start_payment_ingestion(
        warehouse, payments, args.restart, args.interval
    ).awaitTermination()


@_register_command("--input", *_STREAM_OPTIONS)
def hourly_demand(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update hourly counts from streams of qr_sessions and dining_orders."""
    streams = [
        _read_inbox_stream(warehouse, args, s)
        for s in (dining.QR_SESSIONS, dining.DINING_ORDERS)
    ]
    dining_tables = read_export(warehouse.spark, args.input, dining.DINING_TABLES)
    start_hourly_demand(
        warehouse, *streams, dining_tables, args.restart, args.interval
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS)
def watch_intake(warehouse: Warehouse, args: Namespace) -> None:
    """Clean and deduplicate a stream of watch_history, and update daily watch time."""
    sessions = _read_inbox_stream(warehouse, args, WATCH_HISTORY)
    start_watch_ingestion(
        warehouse, sessions, args.restart, args.interval
    ).awaitTermination()


@_register_command("--input", "--as-of", "--reuse-model")
def churn(warehouse: Warehouse, args: Namespace) -> None:
    """Score each subscriber's probability of having churned."""
    users, sessions = _read_cleaned_exports(warehouse, args, USERS, WATCH_HISTORY)
    past_sessions = filter_sessions_as_of(sessions, args.as_of)
    audience.run_churn(
        warehouse, users, past_sessions, args.as_of, retrain=not args.reuse_model
    )


@_register_command("--input", "--reuse-model")
def sentiment(warehouse: Warehouse, args: Namespace) -> None:
    """Classify each review as positive, neutral or negative."""
    (reviews,) = _read_cleaned_exports(warehouse, args, REVIEWS)
    audience.run_sentiment(warehouse, reviews, retrain=not args.reuse_model)


@_register_command("--input", "--as-of", "--reuse-model")
def recommend(warehouse: Warehouse, args: Namespace) -> None:
    """Recommend ten unwatched titles to each viewer."""
    tables = _read_cleaned_exports(warehouse, args, WATCH_HISTORY, MOVIES)
    audience.run_recommendations(
        warehouse, *tables, args.as_of, retrain=not args.reuse_model
    )


@_register_command("--input", "--as-of")
def forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast four weeks of daily sessions per genre."""
    audience.run_forecast(
        warehouse,
        *_read_cleaned_exports(warehouse, args, WATCH_HISTORY, MOVIES),
        args.as_of,
    )


@_register_command("--input", "--as-of")
def segments(warehouse: Warehouse, args: Namespace) -> None:
    """Cluster the viewers into four segments."""
    (sessions,) = _read_cleaned_exports(warehouse, args, WATCH_HISTORY)
    audience.run_segments(
        warehouse, filter_sessions_as_of(sessions, args.as_of), args.as_of
    )


@_register_command(
    "--input", "--launched-from", "--held-out-from", "--as-of", "--reuse-model"
)
def launch_outlook(warehouse: Warehouse, args: Namespace) -> None:
    """Predict each new title's later audience from its first two weeks."""
    dates = (args.launched_from, args.as_of, args.held_out_from)
    titles = launch_audiences(
        *_read_cleaned_exports(warehouse, args, WATCH_HISTORY, MOVIES), *dates
    )
    audience.run_launch_outlook(warehouse, titles, retrain=not args.reuse_model)


def _get_published_snapshot(warehouse: Warehouse) -> Snapshot:
    snapshot = warehouse.latest()
    if not snapshot.tables:
        raise SystemExit(f"tallyhouse: nothing has been published in {warehouse.root}")
    return snapshot


def _read_inbox_stream(
    warehouse: Warehouse, args: Namespace, spec: TableSpec
) -> DataFrame:
    return read_stream(
        warehouse.spark, f"{args.inbox}/{spec.name}", spec, args.files_per_batch
    )


def _read_cleaned_exports(
    warehouse: Warehouse, args: Namespace, *specs: TableSpec
) -> list[DataFrame]:
    exports = read_exports(warehouse.spark, args.input, specs)
    return [strict.clean(name, raw_df) for name, raw_df in exports.items()]
