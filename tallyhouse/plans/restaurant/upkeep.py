"""Recurring maintenance of stored tables: the daily KPIs, the audit log and the archive.

Each function publishes a single load, so it is safe to interrupt at any point and rerun.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.dates import timestamp_ntz_literal, month_start
from tallyhouse.operators.combining import (
    lookup_join,
    semi_join,
    union_all,
    filter_to_key_range,
)
from tallyhouse.plans.restaurant import kpis, ledger
from tallyhouse.plans.restaurant.schema import ORDER_TABLES
from tallyhouse.sources.layouts import by_id_range, by_month
from tallyhouse.sources.scratch import cleans_up, materialize
from tallyhouse.sources.warehouse import Load, Snapshot, Warehouse

DAILY_SALES = "daily_branch_sales"
AUDIT_EVENTS = "audit_events"

# Order statuses after which no further updates are expected.
TERMINAL_STATUSES = ("COMPLETED", "CANCELLED")


def build_daily_sales(warehouse: Warehouse, dining_tables: DataFrame) -> Snapshot:
    """Compute daily branch KPIs from the ledger's orders and payments and store them alongside."""
    load = warehouse.begin()
    orders = load.read(ledger.ORDERS)
    payments = load.read(ledger.PAYMENTS)
    daily_sales = kpis.daily_branch_sales(orders, payments, dining_tables)
    load.write(DAILY_SALES, daily_sales, by_month("business_date"))
    return load.publish()


@cleans_up
def refresh_daily_sales(
    warehouse: Warehouse, log: DataFrame, dining_tables: DataFrame
) -> Snapshot:
    """Apply a change log to the ledger and recompute only the affected branch days.

    Late-arriving changes are attributed to the day their order was placed. The ledger and the KPIs
    are published together, so they stay consistent.
    """
    load = warehouse.begin()
    affected_orders = ledger.post_changes(load, log)
    if affected_orders is not None:
        _recompute_daily_sales(load, affected_orders, dining_tables)
    load.compact()
    return load.publish()


def _recompute_daily_sales(
    load: Load, affected_orders: DataFrame, dining_tables: DataFrame
) -> None:
    matched_orders = load.matching(ledger.ORDERS, affected_orders, ["order_id"])
    affected_days = (
        kpis.with_branch_day(matched_orders, dining_tables)
        .select(*kpis.BRANCH_DAY_KEYS)
        .distinct()
    )
    affected_days = materialize(affected_days, "affected-days")

    dated_orders = kpis.with_branch_day(load.read(ledger.ORDERS), dining_tables)
    (dated_orders,) = filter_to_key_range(
        [dated_orders], affected_days, "business_date"
    )
    orders = semi_join(
        dated_orders, affected_days, kpis.BRANCH_DAY_KEYS, unique=True
    ).drop(*kpis.BRANCH_DAY_KEYS)
    (payments,) = filter_to_key_range(
        [load.read(ledger.PAYMENTS)], dated_orders, "order_id"
    )
    payments = semi_join(payments, orders, "order_id", unique=True)
    updated_sales = kpis.daily_branch_sales(orders, payments, dining_tables)
    load.upsert(
        DAILY_SALES, updated_sales, kpis.BRANCH_DAY_KEYS, replacing=affected_days
    )


def record_audit_events(warehouse: Warehouse, events: DataFrame) -> Snapshot:
    """Append events to the audit log, skipping orders and payments that already have one."""
    load = warehouse.begin()
    load.append_new(
        AUDIT_EVENTS, events, ["entity_type", "entity_id"], by_id_range("entity_id")
    )
    return load.publish()


def archive_orders(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], cut_off: datetime
) -> Snapshot:
    """Write orders, order items and payments partitioned by ``tier`` and ``placed_month``.

    Orders in a terminal status placed before the cut-off go to the 'archive' tier; all others stay
    'live'. Items and payments inherit their order's partition. Orphaned rows stay 'live' with a
    null month.
    """
    is_archivable = col("status").isin(*TERMINAL_STATUSES) & (
        col("placed_at") < timestamp_ntz_literal(cut_off)
    )
    orders = tables["dining_orders"].withColumns(
        {
            "tier": when(is_archivable, "archive").otherwise("live"),
            "placed_month": month_start(col("placed_at")),
        }
    )
    order_partitions = orders.select("order_id", "tier", "placed_month")
    tiered_tables = {"dining_orders": orders}
    for name in ("order_items", "payments"):
        tiered_tables[name] = lookup_join(
            tables[name], order_partitions, "order_id"
        ).fillna({"tier": "live"})

    load = warehouse.begin()
    load.write_all(
        tiered_tables,
        dict.fromkeys(tiered_tables, "concat_ws('-', tier, placed_month)"),
    )
    return load.publish()


def read_tier(archive: Snapshot, table: str, tier: str) -> DataFrame:
    """Read the 'live' or 'archive' tier of a table, pruning the other tier's partitions."""
    partitions = [
        partition
        for partition in archive.tables[table].folders
        if partition.startswith(tier)
    ]
    return archive.read(table, partitions)


def count_archive_rows(archive: Snapshot) -> DataFrame:
    """Count the stored rows per table, tier and month."""
    partition_values = union_all(
        archive.read(spec.name).select(
            lit(spec.name).alias("table_name"), "tier", "placed_month"
        )
        for spec in ORDER_TABLES
    )
    return partition_values.groupBy(*partition_values.columns).agg(
        count("*").alias("row_count")
    )
