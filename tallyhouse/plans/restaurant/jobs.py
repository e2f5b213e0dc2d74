"""Restaurant batch jobs: validate exports, set up the database and generate reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.money import round_money, round_money_or_zero
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.integrity import violations
from tallyhouse.operators.quarantine import QuarantineResult, quarantine
from tallyhouse.plans.restaurant import (
    back_office,
    billing,
    derive,
    kpis,
    normalized,
    reports,
)
from tallyhouse.plans.restaurant.refunds import build_refund_records
from tallyhouse.plans.restaurant.schema import TABLES
from tallyhouse.plans.restaurant.upkeep import AUDIT_EVENTS
from tallyhouse.sources.files import read_exports
from tallyhouse.sources.loads import raise_on_violations, rejected_table_name
from tallyhouse.sources.scratch import cleans_up, materialize
from tallyhouse.sources.warehouse import Snapshot, Warehouse

REFUNDS = "refunds"

# Warehouse metadata key recording that the five KPI views are defined over its tables.
KPI_VIEWS = "restaurant views"

# Control total column used to reconcile each published table with its source.
TABLE_CONTROL_COLUMNS = {
    "order_items": "line_total",
    "dining_orders": "total_amount",
    "payments": "captured_amount",
    REFUNDS: "amount",
}

# Control total column for each view and report.
REPORT_CONTROL_COLUMNS = {
    "daily_branch_sales": "gross_order_value",
    "menu_item_performance": "gross_sales",
    "hourly_demand": "order_value",
    "table_turnover": "total_revenue",
    "payment_funnel": "net_collected_amount",
    "kpi_board": "gross_order_value",
    "peak_hours": "revenue",
    "reprice_shortlist": "gross_sales",
    "star_items": "gross_sales",
    "payment_reliability": "net_collected",
    "table_productivity": "total_revenue",
    "repeat_customers": "lifetime_value",
    "session_conversion": "sessions_with_order",
}


@cleans_up
def run_checks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    is_normalized: bool = False,
) -> Snapshot:
    """Write all constraint violations to the ``violations`` table without modifying the exports.

    Args:
        is_normalized: Read the twelve ``normalized`` tables instead of the six app exports.
    """
    specs = normalized.TABLES if is_normalized else TABLES
    violations_df = violations(read_exports(spark, input_folder, specs), specs)
    return Warehouse(spark, output_folder).replace({"violations": violations_df})


@cleans_up
def run_database_checks(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Snapshot:
    """Validate the six app exports and four ``back_office`` exports together, as in ``run_checks``."""
    violations_df = back_office.violations(
        read_exports(spark, input_folder, back_office.TABLES)
    )
    return Warehouse(spark, output_folder).replace({"violations": violations_df})


def publish_with_quarantine(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> QuarantineResult:
    """Publish the valid rows of the six tables, each with a quarantine table of rejected rows."""
    result = quarantine(tables, TABLES)
    warehouse.replace({**result.accepted, **_get_rejected_tables(result)})
    return result


@cleans_up
def run_setup(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    strict: bool = False,
    is_normalized: bool = False,
) -> Snapshot:
    """Build the restaurant database from the six app exports.

    Invalid rows and their child rows are quarantined. Valid rows are priced, totalled and settled,
    then used to derive refunds and audit events. All tables and the KPI view definition are
    published in one snapshot, replacing the previous versions.

    Args:
        strict: Raise an ``IntegrityError`` and publish nothing if any row is rejected.
        is_normalized: Read the ten ``normalized.INPUT_TABLES`` instead of the six app exports.
    """
    specs = normalized.INPUT_TABLES if is_normalized else TABLES
    result = quarantine(read_exports(spark, input_folder, specs), specs)
    if strict:
        raise_on_violations(result.verdicts)
    valid_tables = (
        normalized.flatten(result.accepted) if is_normalized else dict(result.accepted)
    )
    orders = valid_tables.pop("dining_orders")
    dining_tables = valid_tables["dining_tables"]
    lines = billing.price_lines(
        valid_tables["order_items"], valid_tables["menu_items"], orders, dining_tables
    )

    # Each step reads back the previous step's output to avoid recomputation.
    load = Warehouse(spark, output_folder).begin()
    load.write_all(
        {**valid_tables, "order_items": lines, **_get_rejected_tables(result)}
    )
    payments = load.read("payments")
    orders = billing.total_orders(
        orders, load.read("order_items"), load.read("dining_tables")
    )
    orders = billing.settle_orders(orders, payments, run_time)
    refunds = build_refund_records(derive.derive_refunds(payments, run_time), run_time)
    load.write_all({"dining_orders": orders, REFUNDS: refunds})
    orders = load.read("dining_orders")
    events = [
        derive.build_order_audit_events(orders),
        derive.build_payment_audit_events(payments, orders),
    ]
    load.write(AUDIT_EVENTS, union_all(events))
    load.marks[KPI_VIEWS] = {"run_time": run_time.isoformat()}
    snapshot = load.publish()
    register_kpi_views(snapshot, run_time)
    return snapshot


def register_kpi_views(snapshot: Snapshot, run_time: datetime) -> None:
    """Register the five KPI views as temp views over the tables published by ``run_setup``."""
    tables = {spec.name: snapshot.read(spec.name) for spec in TABLES}
    kpis.register_views(kpis.build_views(tables, run_time))


def summarize_setup(snapshot: Snapshot) -> DataFrame:
    """Return stored and rejected row counts, control total and completed order count per table."""

    def summarize_table(name: str) -> DataFrame:
        control_column = TABLE_CONTROL_COLUMNS.get(name)
        control_total = (
            round_money_or_zero(F.sum(control_column)) if control_column else lit(None)
        )
        is_orders_table = name == "dining_orders"
        completed_count = (
            count_if(col("status") == "COMPLETED") if is_orders_table else lit(None)
        )
        rejected_count = lit(0)
        if rejected_table_name(name) in snapshot:
            rejected_count = (
                snapshot.read(rejected_table_name(name)).agg(count("*")).scalar()
            )
        table_stats = snapshot.read(name).agg(
            count("*").alias("stored_rows"),
            round_money(control_total).alias("control_total"),
            completed_count.cast("bigint").alias("completed_orders"),
        )
        return table_stats.select(
            lit(name).alias("table_name"),
            "stored_rows",
            rejected_count.cast("bigint").alias("rejected_rows"),
            "control_total",
            "completed_orders",
        )

    return union_all(
        map(summarize_table, [*(spec.name for spec in TABLES), REFUNDS, AUDIT_EVENTS])
    )


@cleans_up
def run_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    is_normalized: bool = False,
) -> Snapshot:
    """Generate all reports from the six app exports without validating them.

    Args:
        is_normalized: Read the ten ``normalized.INPUT_TABLES`` instead and include customer names.
    """
    if is_normalized:
        tables = normalized.flatten(
            read_exports(spark, input_folder, normalized.INPUT_TABLES)
        )
    else:
        tables = read_exports(spark, input_folder, TABLES)
    orders = tables["dining_orders"]
    lines = tables["order_items"]
    orders = billing.order_totals(
        orders, lines, tables["menu_items"], tables["dining_tables"]
    )
    report_columns = (
        "order_id",
        "session_id",
        "table_id",
        "status",
        "placed_at",
        *billing.ORDER_AMOUNTS,
    )
    tables["dining_orders"] = materialize(
        orders.select(*report_columns), "order-totals"
    )
    return publish_reports(Warehouse(spark, output_folder), tables, run_time)


def publish_reports(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], run_time: datetime
) -> Snapshot:
    """Publish the five views and eight reports in one snapshot, and register the temp views.

    Args:
        tables: Restaurant tables with order amounts computed, such as the output of ``run_setup``.
    """
    sessions = tables["qr_sessions"]
    orders = tables["dining_orders"]
    session_orders = materialize(
        kpis.aggregate_session_orders(sessions, orders), "visits"
    )
    views = kpis.build_views(tables, run_time, session_orders)
    conversion = reports.session_conversion(sessions, orders, tables["dining_tables"])

    load = warehouse.begin()
    repeat_customers = reports.repeat_customers(
        session_orders, customers=tables.get("customers")
    )
    load.write_reports(
        {
            **views,
            "repeat_customers": repeat_customers,
            "session_conversion": conversion,
        }
    )
    views = {name: load.read(name) for name in views}
    run_date = run_time.date()
    load.write_reports(
        {
            "kpi_board": reports.kpi_board(views["daily_branch_sales"], run_date),
            "peak_hours": reports.peak_hours(views["hourly_demand"]),
            "reprice_shortlist": reports.reprice_shortlist(
                views["menu_item_performance"]
            ),
            "star_items": reports.star_items(views["menu_item_performance"]),
            "payment_reliability": reports.payment_reliability(
                views["payment_funnel"], run_date
            ),
            "table_productivity": reports.table_productivity(views["table_turnover"]),
        }
    )
    snapshot = load.publish()
    kpis.register_views(views)
    return snapshot


def summarize_reports(snapshot: Snapshot) -> DataFrame:
    """Return the row count and control total for each published view and report."""
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("name"),
            count("*").alias("row_count"),
            round_money_or_zero(F.sum(control_column)).alias("control_total"),
        )
        for name, control_column in REPORT_CONTROL_COLUMNS.items()
    )


def _get_rejected_tables(result: QuarantineResult) -> dict[str, DataFrame]:
    return {rejected_table_name(name): df for name, df in result.rejected.items()}
