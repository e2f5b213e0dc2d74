"""Derive business keys, statuses, payments, refunds and audit events from source records."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    length,
    lit,
    max_by,
    repeat,
    sha2,
    struct,
    to_date,
    to_json,
    when,
)

from tallyhouse.functions.dates import timestamp_ntz_literal, add_minutes
from tallyhouse.functions.money import round_money
from tallyhouse.operators.combining import anti_join, lookup_join

# Base URL for table QR codes, and the provider recorded for cash payments.
SCAN_BASE_URL = "https://qr.example/scan/"
CASH_PROVIDER = "InternalCashDesk"

# Default lifecycle offsets in minutes: from QR scan to order, from order to each later milestone,
# and from payment to refund.
MINUTES_TO_ORDER = 5
MINUTES_TO_ACCEPT = 3
MINUTES_TO_SERVE = 28
MINUTES_TO_PAY = 45
MINUTES_TO_COMPLETE = 55
MINUTES_TO_REFUND = 5


def derive_business_keys(
    payments: DataFrame,
    orders: DataFrame,
    dining_tables: DataFrame,
    base_url: str = SCAN_BASE_URL,
) -> DataFrame:
    """Derive the human-readable references, idempotency key and QR URL for each payment."""
    order_details = orders.select("order_id", "session_id", "table_id", "placed_at")
    qr_url = concat(lit(base_url), "branch_code", lit("/"), "table_number").alias(
        "qr_url"
    )
    order_date = date_format(to_date("placed_at"), "yyyyMMdd")
    return (
        lookup_join(
            payments.select("payment_id", "order_id"),
            order_details,
            "order_id",
            "inner",
        )
        .join(dining_tables.select("table_id", qr_url), "table_id", "left")
        .select(
            "payment_id",
            concat(
                lit("ORD-"), order_date, _format_reference("-", "session_id", 6)
            ).alias("order_number"),
            _format_reference("PAY-", "order_id", 8).alias("payment_reference"),
            _transaction_id().alias("transaction_id"),
            _refund_reference().alias("refund_reference"),
            sha2(_format_reference("idem-", "order_id", 1), 256).alias(
                "idempotency_key"
            ),
            "qr_url",
        )
    )


def derive_orders_from_sessions(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Derive each order's status and milestone timestamps from its session.

    Cancelled orders keep their status. Orders without a matching session are dropped.
    """
    session_states = sessions.select(
        "session_id", col("status").alias("session_status"), "started_at"
    )
    status = (
        when(col("status") == "CANCELLED", "CANCELLED")
        .when(col("session_status") == "ACTIVE", "IN_PREP")
        .when(col("session_status") == "CHECKOUT_PENDING", "SERVED")
        .otherwise("COMPLETED")
    )
    placed_at = add_minutes(col("started_at"), MINUTES_TO_ORDER)

    def derive_milestone_time(minutes: int, *statuses: str) -> Column:
        return when(status.isin(*statuses), add_minutes(placed_at, minutes))

    return lookup_join(orders, session_states, "session_id", "inner").select(
        "order_id",
        status.alias("order_status"),
        placed_at.alias("placed_at"),
        derive_milestone_time(
            MINUTES_TO_ACCEPT, "IN_PREP", "SERVED", "COMPLETED"
        ).alias("accepted_at"),
        derive_milestone_time(MINUTES_TO_SERVE, "SERVED", "COMPLETED").alias(
            "served_at"
        ),
        derive_milestone_time(MINUTES_TO_COMPLETE, "COMPLETED").alias("completed_at"),
    )


def propagate_status(
    sessions: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Propagate ``derive_orders_from_sessions`` to line items. An empty order yields one row."""
    # An outer join from orders would send all line items of a skewed order to a single task. Add a
    # placeholder for each empty order and use an inner join, whose skewed partitions Spark can split.
    line_keys = lines.select("order_id", "order_item_id")
    empty_orders = anti_join(orders.select("order_id"), line_keys, "order_id")
    padded_lines = line_keys.unionByName(empty_orders, allowMissingColumns=True)
    item_status = (
        when(col("order_item_id").isNull(), None)
        .when(col("order_status") == "CANCELLED", "VOIDED")
        .when(col("order_status") == "IN_PREP", "PREPARING")
        .otherwise("SERVED")
    )
    return lookup_join(
        padded_lines, derive_orders_from_sessions(orders, sessions), "order_id", "inner"
    ).select(
        "order_id",
        "order_item_id",
        "order_status",
        item_status.alias("item_status"),
        "placed_at",
        "accepted_at",
        "served_at",
        "completed_at",
    )


def derive_payments(
    orders_with_totals: DataFrame,
    attempts: DataFrame,
    tip_rate: Decimal = Decimal("0.10"),
    partial_refund_retention_rate: Decimal = Decimal("0.75"),
) -> DataFrame:
    """Derive a payment for each served or completed order from its latest payment attempt."""
    latest_outcome = max_by(struct("method", "provider", "status"), "payment_id").alias(
        "outcome"
    )
    latest_attempts = (
        attempts.groupBy("order_id").agg(latest_outcome).select("order_id", "outcome.*")
    )
    total = col("total_amount")
    billable_orders = orders_with_totals.filter(
        col("status").isin("SERVED", "COMPLETED") & (total > 0)
    )

    is_cash = col("method") == "CASH"
    has_failed = col("status") == "FAILED"
    captured_amount = (
        when(has_failed, 0)
        .when(
            col("status") == "PARTIALLY_REFUNDED", total * partial_refund_retention_rate
        )
        .otherwise(total)
    )
    default_paid_at = add_minutes(col("placed_at"), MINUTES_TO_PAY)
    paid_at = coalesce("completed_at", "served_at", default_paid_at)
    return latest_attempts.join(billable_orders.drop("status"), "order_id").select(
        "order_id",
        "method",
        when(is_cash, CASH_PROVIDER).otherwise(col("provider")).alias("provider"),
        when(~is_cash & ~has_failed, _transaction_id()).alias(
            "provider_transaction_id"
        ),
        "status",
        total.alias("amount"),
        round_money(total * tip_rate).alias("tip_amount"),
        round_money(captured_amount).alias("captured_amount"),
        when(~has_failed, paid_at).alias("paid_at"),
    )


def derive_refunds(payments: DataFrame, run_time: datetime) -> DataFrame:
    """Derive a refund for each fully or partially refunded payment. Tips are not refunded."""
    is_full_refund = col("status") == "REFUNDED"
    amount = col("amount") - when(is_full_refund, 0).otherwise(col("captured_amount"))
    paid_at = coalesce("paid_at", timestamp_ntz_literal(run_time))
    refunded_payments = payments.filter(
        col("status").isin("REFUNDED", "PARTIALLY_REFUNDED") & (amount > 0)
    )
    return refunded_payments.select(
        "payment_id",
        _refund_reference().alias("refund_reference"),
        when(is_full_refund, "FULL").otherwise("PARTIAL").alias("kind"),
        round_money(amount).alias("amount"),
        add_minutes(paid_at, MINUTES_TO_REFUND).alias("processed_at"),
    )


def build_order_audit_events(orders_with_totals: DataFrame) -> DataFrame:
    """Build one ``ORDER_PLACED`` audit event per order."""
    return _build_audit_events(
        orders_with_totals,
        entity_type="ORDER",
        key="order_id",
        event_type=lit("ORDER_PLACED"),
        payload=("order_number", "table_id", "status", "total_amount"),
        time=col("placed_at"),
    )


def build_payment_audit_events(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one audit event per payment with a matching order, attributed to its assigned staff."""
    return _build_audit_events(
        lookup_join(
            payments,
            orders.select("order_id", "assigned_staff_id"),
            "order_id",
            "inner",
        ),
        entity_type="PAYMENT",
        key="payment_id",
        event_type=concat(lit("PAYMENT_"), "status"),
        payload=("order_id", "method", "status", "amount", "captured_amount"),
        time=coalesce("paid_at", "created_at"),
    )


def _build_audit_events(
    df: DataFrame,
    entity_type: str,
    key: str,
    event_type: Column,
    payload: tuple[str, ...],
    time: Column,
) -> DataFrame:
    return df.select(
        lit(entity_type).alias("entity_type"),
        col(key).alias("entity_id"),
        event_type.alias("event_type"),
        col("assigned_staff_id").alias("actor_staff_id"),
        to_json(struct(*payload), {"ignoreNullFields": "false"}).alias("event_payload"),
        time.alias("created_at"),
    )


def _transaction_id() -> Column:
    return _format_reference("TXN-", "order_id", 10)


def _refund_reference() -> Column:
    return _format_reference("RF-", "payment_id", 8)


def _format_reference(prefix: str, id_column: str, width: int) -> Column:
    """Return the prefix plus the zero-padded ID. Long IDs are not truncated, to avoid collisions."""
    digits = col(id_column).cast("string")
    padding = repeat(lit("0"), width - length(digits))
    return concat(lit(prefix), padding, digits)
