"""Maintain hourly QR scan and order counts from separate session and order streams.

An order is attributed to the hour its session started, and either may arrive first, with unbounded
delay. Both are therefore stored as state, and an order is counted in the batch that completes the
pair.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.restaurant.kpis import BRANCH_HOUR_KEYS, with_branch_hour
from tallyhouse.sources.layouts import by_id_range, by_month
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.streaming.runner import start_incremental_load

HOURLY_DEMAND = "hourly_demand"

_SESSIONS = "sessions_seen"
_ORDERS = "orders_seen"


def start_hourly_demand(
    warehouse: Warehouse,
    sessions: DataFrame,
    orders: DataFrame,
    dining_tables: DataFrame,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``HOURLY_DEMAND`` table from the two streams and the static dining tables."""
    scans = sessions.select("session_id", "table_id", "status", "started_at")
    events = scans.unionByName(
        orders.select("session_id", "order_id"), allowMissingColumns=True
    )

    def apply_batch(load: Load, batch: DataFrame) -> None:
        is_order = col("order_id").isNotNull()
        update_hourly_demand(
            load, batch.filter(~is_order), batch.filter(is_order), dining_tables
        )

    return start_incremental_load(
        warehouse, events, apply_batch, checkpoint_path, interval
    )


def update_hourly_demand(
    load: Load, sessions: DataFrame, orders: DataFrame, dining_tables: DataFrame
) -> None:
    """Add a batch of sessions and orders to the hourly counts, skipping any already processed."""
    is_active = (col("status") == "ACTIVE").cast("bigint").alias("active")
    session_hours = with_branch_hour(sessions, dining_tables).select(
        "session_id", *BRANCH_HOUR_KEYS, is_active
    )
    order_keys = orders.select("session_id", "order_id")
    partition_by = by_id_range("session_id")
    load.create(_SESSIONS, session_hours, partition_by)
    previous_snapshot = load.snapshot()
    new_sessions, new_orders = run_concurrently(
        load.spark,
        [
            partial(
                load.append_new,
                _SESSIONS,
                session_hours.distinct(),
                ["session_id"],
                partition_by,
            ),
            partial(
                load.append_new,
                _ORDERS,
                order_keys.distinct(),
                ["order_id"],
                partition_by,
            ),
        ],
    )

    order_counts = _count_orders_per_session(
        load.matching(_ORDERS, new_sessions, ["session_id"])
    )
    session_deltas = new_sessions.join(order_counts, "session_id", "left").select(
        *BRANCH_HOUR_KEYS,
        lit(1).cast("bigint").alias("qr_scans"),
        col("active").alias("currently_active_sessions"),
        "orders_created",
    )
    existing_sessions = previous_snapshot.matching(
        _SESSIONS, new_orders, ["session_id"]
    )
    order_deltas = existing_sessions.join(
        _count_orders_per_session(new_orders), "session_id"
    )
    order_deltas = order_deltas.select(*BRANCH_HOUR_KEYS, "orders_created")
    increments = session_deltas.unionByName(
        order_deltas, allowMissingColumns=True
    ).fillna(0)
    load.add_to_sums(
        HOURLY_DEMAND, increments, BRANCH_HOUR_KEYS, by_month("business_date")
    )


def _count_orders_per_session(orders: DataFrame) -> DataFrame:
    return orders.groupBy("session_id").agg(count("*").alias("orders_created"))
