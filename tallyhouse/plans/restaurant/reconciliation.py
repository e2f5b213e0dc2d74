"""Reconcile order totals against the payment amounts actually retained.

Settlement counts tips and refunded payments as paid, and the KPI views never subtract refunds. An
order can therefore be completed, and a day appear fully paid, despite a shortfall. This module
reports those discrepancies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tallyhouse.functions.money import round_money
from tallyhouse.plans.restaurant.billing import is_not_cancelled

# Payment statuses for which the restaurant retains the captured amount.
RETAINED_PAYMENT_STATUSES = ("CAPTURED", "PARTIALLY_REFUNDED")


def reconcile_orders(orders_with_totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's amount ``due`` with the amount retained (``kept``), excluding tips.

    ``outcome`` is 'balanced', 'unpaid', 'short' or 'overpaid'. Nothing is due for cancelled orders.
    """
    captured = payments.filter(col("status").isin(*RETAINED_PAYMENT_STATUSES)).groupBy(
        "order_id"
    )
    captured = captured.agg(F.sum("captured_amount").alias("captured"))
    due = when(is_not_cancelled(), col("total_amount")).otherwise(0)
    retained = zeroifnull("captured")
    outcome = (
        when(retained == due, "balanced")
        .when(retained > due, "overpaid")
        .when(retained == 0, "unpaid")
        .otherwise("short")
    )
    return orders_with_totals.join(captured, "order_id", "left").select(
        "order_id",
        "table_id",
        due.alias("due"),
        retained.alias("kept"),
        outcome.alias("outcome"),
    )


def reconcile_branches(
    reconciled_orders: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Aggregate by branch and outcome. Orders with no matching dining table get a null branch."""
    return (
        reconciled_orders.join(
            dining_tables.select("table_id", "branch_code"), "table_id", "left"
        )
        .groupBy("branch_code", "outcome")
        .agg(
            count("*").alias("orders"),
            round_money(F.sum("due")).alias("amount_due"),
            round_money(F.sum("kept")).alias("amount_kept"),
            round_money(F.sum("kept") - F.sum("due")).alias("difference"),
        )
    )
