"""Predefined restaurant queries over a folder of Parquet tables.

The queries use a fixed run time for reproducible results, and any output tables go to a scratch
warehouse. Call the underlying functions directly to set the run time and output location.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, zeroifnull

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators import integrity, numbering, referential
from tallyhouse.operators.combining import union_all, filter_to_key_range
from tallyhouse.plans.restaurant import (
    audit,
    back_office,
    billing,
    customers,
    derive,
    floor,
    jobs,
    kpis,
    ledger,
    refunds,
    reports,
    upkeep,
)
from tallyhouse.plans.restaurant.reconciliation import (
    reconcile_branches,
    reconcile_orders,
)
from tallyhouse.plans.restaurant.replay import LINE_VALUE_COLUMNS, PAYMENT_VALUE_COLUMNS
from tallyhouse.plans.restaurant.schema import (
    LEDGER_CHANGES,
    ORDER_TABLES,
    QR_SESSIONS,
    TABLES,
)
from tallyhouse.sources.files import ParquetTables
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import Snapshot, Warehouse

RUN_TIME = datetime(2024, 1, 31)
ARCHIVE_CUTOFF = datetime(2024, 1, 1)
INACTIVE_CUSTOMER_CUTOFF = datetime(2023, 12, 1)

LINE_COLUMNS = ("order_item_id", *LINE_VALUE_COLUMNS, *billing.LINE_AMOUNTS)
TOTALS_COLUMNS = ("order_id", *billing.ORDER_AMOUNTS)
SETTLEMENT_COLUMNS = (
    "order_id",
    "status",
    "completed_at",
    "total_amount",
    "paid_amount",
)


def read_restaurant_tables(spark: SparkSession, folder: str) -> ParquetTables:
    """Read the six restaurant tables and the ledger change log."""
    return ParquetTables(spark, folder, (*TABLES, LEDGER_CHANGES))


def restaurant_setup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, price, total, settle and publish the data; return one row per published table."""
    output = create_scratch_folder(spark, "restaurant")
    return jobs.summarize_setup(jobs.run_setup(spark, folder, output, RUN_TIME))


def restaurant_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five views and eight reports; return one row for each with its control total."""
    output = create_scratch_folder(spark, "restaurant-reports")
    return jobs.summarize_reports(jobs.run_reports(spark, folder, output, RUN_TIME))


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with its price, tax rate and amounts."""
    tables = read_restaurant_tables(spark, folder)
    lines = tables["order_items"]
    orders = tables["dining_orders"]
    priced = billing.price_lines(
        lines, tables["menu_items"], orders, tables["dining_tables"]
    )
    return priced.select(*LINE_COLUMNS)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's subtotal, tax, service charge and total."""
    return _compute_order_totals(read_restaurant_tables(spark, folder)).select(
        *TOTALS_COLUMNS
    )


def settle_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its paid amount, marking fully paid orders as completed."""
    tables = read_restaurant_tables(spark, folder)
    return billing.settle_orders(
        _compute_order_totals(tables), tables["payments"], RUN_TIME
    ).select(*SETTLEMENT_COLUMNS)


def reprice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all line changes and return the stored lines."""
    snapshot = _build_replayed_ledger(spark, folder, [ledger.LINES])
    return snapshot.read(ledger.LINES).select(*LINE_COLUMNS)


def apply_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all line changes and return the stored order totals and version numbers."""
    snapshot = _build_replayed_ledger(spark, folder, [ledger.LINES, ledger.ORDERS])
    return snapshot.read(ledger.ORDERS).select(*TOTALS_COLUMNS, "version_no")


def apply_payment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all payment changes, checking settlement after each, and return the stored orders."""
    snapshot = _build_replayed_ledger(spark, folder, [ledger.PAYMENTS, ledger.ORDERS])
    return snapshot.read(ledger.ORDERS).select(*SETTLEMENT_COLUMNS)


def apply_ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all line and payment changes in sequence as one batch and return the stored orders."""
    snapshot = _build_replayed_ledger(spark, folder, ledger.LEDGER_TABLES)
    return snapshot.read(ledger.ORDERS).select(*SETTLEMENT_COLUMNS, "version_no")


def upsert_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all payment changes and return the payments. No-op updates preserve ``updated_at``."""
    payments = _build_replayed_ledger(spark, folder, [ledger.PAYMENTS]).read(
        ledger.PAYMENTS
    )
    return payments.select(
        "payment_id", *PAYMENT_VALUE_COLUMNS, "created_at", "updated_at"
    )


def refresh_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored daily branch KPIs from the change log and return them."""
    tables = read_restaurant_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ledger.initialize_ledger(warehouse, tables, RUN_TIME)
    upkeep.build_daily_sales(warehouse, tables["dining_tables"])
    refreshed = upkeep.refresh_daily_sales(
        warehouse, tables["ledger_changes"], tables["dining_tables"]
    )
    return refreshed.read(upkeep.DAILY_SALES)


def archive_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Archive last year's finished orders and return row counts per table, tier and month."""
    tables = read_restaurant_tables(spark, folder)
    archive = upkeep.archive_orders(Warehouse.scratch(spark), tables, ARCHIVE_CUTOFF)
    return upkeep.count_archive_rows(archive)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that violate not-null, maximum length or numeric storage range constraints."""
    return integrity.check_columns(read_restaurant_tables(spark, folder), TABLES)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that duplicate a unique key of an earlier row."""
    return integrity.check_unique(read_restaurant_tables(spark, folder), TABLES)


def check_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that violate check constraints on ranges, signs or timestamp ordering."""
    return integrity.check_predicates(read_restaurant_tables(spark, folder), TABLES)


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find statuses and payment methods outside the allowed values."""
    return integrity.check_domains(read_restaurant_tables(spark, folder), TABLES)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned rows whose foreign key references a missing parent."""
    return integrity.check_foreign_keys(read_restaurant_tables(spark, folder), TABLES)


def check_normalized_database(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all constraint violations in the app and back-office tables."""
    output = create_scratch_folder(spark, "checks")
    return jobs.run_database_checks(spark, folder, output).read("violations")


def reconcile_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return findings for orders and payments that don't match the audit log."""
    tables = ParquetTables(spark, folder, back_office.TABLES)
    findings = audit.reconcile_audit_trail(
        tables["audit_events"], tables["dining_orders"], tables["payments"]
    )
    return (
        Warehouse.scratch(spark)
        .replace({"audit_findings": findings})
        .read("audit_findings")
    )


def issue_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Append the missing refunds and return the refunds table.

    New refunds are marked as pending if their ``payment_id`` is a multiple of five.
    """
    tables = ParquetTables(spark, folder, back_office.TABLES)
    warehouse = Warehouse.scratch(spark)
    is_pending = col("payment_id") % 5 == 0
    snapshot = refunds.issue_refunds(
        warehouse, tables["refunds"], tables["payments"], RUN_TIME, is_pending
    )
    (max_existing_id,) = tables["refunds"].agg(zeroifnull(F.max("refund_id"))).first()
    return snapshot.read("refunds").withColumn(
        "is_new", col("refund_id") > max_existing_id
    )


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accounts that share an email or phone; return each account with its merged totals."""
    tables = ParquetTables(spark, folder, back_office.TABLES)
    merged = customers.merge_customers(
        Warehouse.scratch(spark), tables["customers"], tables["qr_sessions"]
    )
    return customers.summarize_merge(merged)


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid rows and quarantine the rest; return the reason for each rejected row."""
    result = jobs.publish_with_quarantine(
        Warehouse.scratch(spark), read_restaurant_tables(spark, folder)
    )
    return result.verdicts.drop("broken_rules")


def delete_with_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Purge cancelled orders, expired sessions and inactive customers; return each row's action."""
    specs = (QR_SESSIONS, *ORDER_TABLES)
    tables = dict(ParquetTables(spark, folder, specs))
    orders = tables["dining_orders"]
    sessions = tables["qr_sessions"]
    last_visits = sessions.groupBy("customer_id").agg(
        F.max("started_at").alias("last_visit")
    )
    inactive = last_visits.filter(
        col("last_visit") < timestamp_ntz_literal(INACTIVE_CUSTOMER_CUTOFF)
    )
    keys_to_delete = {
        "dining_orders": orders.filter(col("status") == "CANCELLED").select("order_id"),
        "qr_sessions": sessions.filter(col("status") == "EXPIRED").select("session_id"),
        "customers": inactive.select("customer_id"),
    }
    action_logs = []
    for table, keys in keys_to_delete.items():
        tables, action_log = referential.delete_with_actions(tables, specs, table, keys)
        action_logs.append(action_log.filter(col("table_name").isin(*tables)))
    action_log = union_all(action_logs)
    blocked = action_log.filter(col("action") == "blocked")
    Warehouse.scratch(spark).replace({**tables, "blocked_keys": blocked})
    return action_log


def expand_series(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each session into one row per guest."""
    return floor.explode_guests(read_restaurant_tables(spark, folder)["qr_sessions"])


def roll_out_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the master menu for every branch and return the stored menu items."""
    tables = read_restaurant_tables(spark, folder)
    menu = floor.build_master_menu(tables["menu_items"])
    branches = floor.branches(tables["dining_tables"])
    categories, items = floor.roll_out_catalog(menu, branches)
    snapshot = Warehouse.scratch(spark).replace(
        {"menu_categories": categories, "menu_items": items}
    )
    return snapshot.read("menu_items")


def assign_sequence_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each order a consecutive sequence number, ordered by branch and then time."""
    orders = read_restaurant_tables(spark, folder)["dining_orders"]
    orders = orders.select("order_id", "branch_id", "placed_at")
    return numbering.assign_sequence_ids(
        orders, ["branch_id", "placed_at", "order_id"], "seq_no"
    )


def round_robin_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each session a server from its branch's staff in round-robin order."""
    tables = read_restaurant_tables(spark, folder)
    staff = floor.get_branch_staff(tables["dining_orders"])
    return floor.assign_servers(tables["qr_sessions"], tables["dining_tables"], staff)


def business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the human-readable references, QR URL and idempotency key for each payment."""
    tables = read_restaurant_tables(spark, folder)
    return derive.derive_business_keys(
        tables["payments"], tables["dining_orders"], tables["dining_tables"]
    )


def propagate_status(spark: SparkSession, folder: str) -> DataFrame:
    """Derive order status, milestones and line status from each session's state."""
    tables = read_restaurant_tables(spark, folder)
    return derive.propagate_status(
        tables["qr_sessions"], tables["dining_orders"], tables["order_items"]
    )


def derive_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the bill for each served or completed order using its latest payment attempt."""
    tables = read_restaurant_tables(spark, folder)
    return derive.derive_payments(_compute_order_totals(tables), tables["payments"])


def derive_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a refund record for each fully or partially refunded payment."""
    return derive.derive_refunds(
        read_restaurant_tables(spark, folder)["payments"], RUN_TIME
    )


def order_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Record an audit event for each order and return the audit log."""
    events = derive.build_order_audit_events(
        _compute_order_totals(read_restaurant_tables(spark, folder))
    )
    return upkeep.record_audit_events(Warehouse.scratch(spark), events).read(
        upkeep.AUDIT_EVENTS
    )


def payment_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Record an audit event for each payment and return the audit log."""
    tables = read_restaurant_tables(spark, folder)
    events = derive.build_payment_audit_events(
        tables["payments"], tables["dining_orders"]
    )
    return upkeep.record_audit_events(Warehouse.scratch(spark), events).read(
        upkeep.AUDIT_EVENTS
    )


def daily_branch_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, sales, cash, tips and payment issues per branch and day."""
    tables = read_restaurant_tables(spark, folder)
    return kpis.daily_branch_sales(
        _compute_order_totals(tables), tables["payments"], tables["dining_tables"]
    )


def menu_item_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units, sales, margin, revenue share and rank for each item in each branch."""
    tables = read_restaurant_tables(spark, folder)
    lines = tables["order_items"]
    orders = tables["dining_orders"]
    return kpis.menu_item_performance(
        lines, orders, tables["menu_items"], tables["dining_tables"]
    )


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate QR scans, orders and order value per branch, date and hour."""
    tables = read_restaurant_tables(spark, folder)
    return kpis.hourly_demand(
        _aggregate_session_orders(tables), tables["dining_tables"]
    )


def table_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session count, session duration and revenue per dining table."""
    tables = read_restaurant_tables(spark, folder)
    return kpis.table_turnover(
        _aggregate_session_orders(tables), tables["dining_tables"], RUN_TIME
    )


def payment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment attempts, outcomes and collected amounts per day, method and provider."""
    return kpis.payment_funnel(read_restaurant_tables(spark, folder)["payments"])


def kpi_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's daily KPIs per branch, computing totals for only those orders."""
    tables = read_restaurant_tables(spark, folder)
    today = RUN_TIME.date()
    is_recent = reports.is_within_lookback(
        to_date("placed_at"), today, reports.KPI_BOARD_LOOKBACK_DAYS
    )
    orders = tables["dining_orders"].filter(is_recent)
    dining_tables = tables["dining_tables"]
    lines, payments = filter_to_key_range(
        [tables["order_items"], tables["payments"]], orders, "order_id"
    )
    orders_with_totals = billing.order_totals(
        orders, lines, tables["menu_items"], dining_tables
    )
    daily_sales = kpis.daily_branch_sales(orders_with_totals, payments, dining_tables)
    return reports.kpi_board(daily_sales, today)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand and revenue per branch and hour of day."""
    return reports.peak_hours(hourly_demand(spark, folder))


def reprice_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return items with a high revenue share but a low margin."""
    return reports.reprice_shortlist(menu_item_performance(spark, folder))


def star_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items with a high sales volume and a high margin."""
    return reports.star_items(menu_item_performance(spark, folder))


def payment_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 days' failure rate and collected amount per method and provider."""
    return reports.payment_reliability(payment_funnel(spark, folder), RUN_TIME.date())


def table_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each branch's dining tables by revenue per session, highest first."""
    return reports.table_productivity(table_turnover(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 most valuable repeat customers."""
    return reports.repeat_customers(
        _aggregate_session_orders(read_restaurant_tables(spark, folder))
    )


def session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the session-to-order conversion rate per branch."""
    tables = read_restaurant_tables(spark, folder)
    return reports.session_conversion(
        tables["qr_sessions"], tables["dining_orders"], tables["dining_tables"]
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize balanced, unpaid, underpaid and overpaid orders per branch, net of refunds."""
    tables = read_restaurant_tables(spark, folder)
    return reconcile_branches(
        reconcile_orders(_compute_order_totals(tables), tables["payments"]),
        tables["dining_tables"],
    )


def _compute_order_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    orders = tables["dining_orders"]
    lines = tables["order_items"]
    return billing.order_totals(
        orders, lines, tables["menu_items"], tables["dining_tables"]
    )


def _aggregate_session_orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    return kpis.aggregate_session_orders(
        tables["qr_sessions"], _compute_order_totals(tables)
    )


def _build_replayed_ledger(
    spark: SparkSession, folder: str, tracked_tables: Collection[str]
) -> Snapshot:
    tables = read_restaurant_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ledger.initialize_ledger(warehouse, tables, RUN_TIME, tracked_tables)
    return ledger.apply_changes(warehouse, tables["ledger_changes"])
