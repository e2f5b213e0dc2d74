"""Replay a change log of order lines and payments against the ledger using set-based operations.

Each change produces a row version. The delta from the previous version is a posting: a signed
amount applied to an order at a given sequence number. Summing an order's postings gives its
amounts, and their running sum gives its state at any point in the log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import round_money
from tallyhouse.operators.changelog import (
    INITIAL_SEQ,
    VERSION_COLUMNS,
    build_row_versions,
    clear_unchanged_updated_at,
    with_previous_version,
)
from tallyhouse.operators.combining import lookup_join
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.restaurant import billing
from tallyhouse.plans.restaurant.schema import MONEY_TYPE, RATE_TYPE

LINE_ENTITY_TYPE = "ORDER_ITEM"
PAYMENT = "PAYMENT"

# Columns set by a change record.
LINE_VALUE_COLUMNS = (
    "order_id",
    "menu_item_id",
    "quantity",
    "item_status",
    "unit_price",
    "tax_rate",
)
PAYMENT_VALUE_COLUMNS = (
    "order_id",
    "method",
    "provider",
    "status",
    "amount",
    "tip_amount",
    "captured_amount",
)

# Maps each order amount column to the posting column that holds its delta.
ORDER_TO_POSTING_COLUMNS = {
    "subtotal_amount": "subtotal",
    "tax_amount": "tax",
    "paid_amount": "paid",
}


def line_changes(log: DataFrame) -> DataFrame:
    """Select the order line changes from the ledger change log."""
    renamed = log.withColumnRenamed("status", "item_status")
    return _select_changes(
        renamed, LINE_ENTITY_TYPE, "order_item_id", LINE_VALUE_COLUMNS
    )


def payment_changes(log: DataFrame) -> DataFrame:
    """Select the payment changes from the ledger change log."""
    return _select_changes(log, PAYMENT, "payment_id", PAYMENT_VALUE_COLUMNS)


def line_versions(
    opening: DataFrame, changes: DataFrame, timeline: Timeline
) -> DataFrame:
    """Build the version history of the priced order lines.

    Args:
        changes: Output of ``line_changes``, enriched with ``list_price`` and ``order_tax_rate``.

    Those two columns are defaults for inserts only. An update that omits the price or tax rate
    keeps the previous value, which the guest agreed to, even if the menu item changes.
    """
    billed_quantity = when(col("present") & billing.is_billable(), col("quantity"))
    versions = build_row_versions(opening, changes).withColumn(
        "billed_quantity", billed_quantity
    )
    versions = with_previous_version(
        versions, timeline, ["order_id", "billed_quantity"]
    )
    versions = _resolve_price_and_rate(versions, timeline)

    def build_contribution(
        order_col: str, price_col: str, quantity_col: str, rate_col: str
    ) -> Column:
        subtotal, tax = billing.compute_subtotal_and_tax(
            col(price_col), col(quantity_col), col(rate_col)
        )
        return _order_contribution(order_col, subtotal=subtotal, tax=tax)

    current = build_contribution(
        "order_id", "unit_price", "billed_quantity", "tax_rate"
    )
    previous = build_contribution(
        "previous.order_id", "agreed_price", "previous.billed_quantity", "agreed_rate"
    )
    return billing.with_line_amounts(versions).select(
        *opening.columns,
        *VERSION_COLUMNS,
        current.alias("share"),
        previous.alias("share_before"),
    )


def payment_versions(
    opening: DataFrame, changes: DataFrame, timeline: Timeline
) -> DataFrame:
    """Build the version history of the payments. No-op updates don't advance ``updated_at``."""
    paid = when(col("present"), billing.collected_amount()).otherwise(0)
    versions = build_row_versions(opening, changes).withColumn("paid", paid)
    versions = with_previous_version(
        versions, timeline, [*PAYMENT_VALUE_COLUMNS, "paid"]
    )
    return clear_unchanged_updated_at(versions, PAYMENT_VALUE_COLUMNS).select(
        *opening.columns,
        *VERSION_COLUMNS,
        _order_contribution("order_id", paid=col("paid")).alias("share"),
        _order_contribution("previous.order_id", paid=col("previous.paid")).alias(
            "share_before"
        ),
    )


def postings(versions: DataFrame, entity_type: str, key: str) -> DataFrame:
    """Compute the postings (order amount deltas) for each change.

    Every change, even a no-op, produces a posting to the order it references, flagged ``is_named``.
    Moving a row between orders also produces a reversal posting for the previous order.
    """
    current = col("share")
    previous = col("share_before")
    is_same_order = current["order_id"] == previous["order_id"]

    def build_posting(
        order_id: Column, is_named: bool, amounts: Mapping[str, Column]
    ) -> Column:
        rounded = (round_money(amount).alias(name) for name, amount in amounts.items())
        return struct(
            order_id.alias("order_id"), lit(is_named).alias("is_named"), *rounded
        )

    deltas = {
        c: current[c] - when(is_same_order, previous[c]).otherwise(0)
        for c in ORDER_TO_POSTING_COLUMNS.values()
    }
    reversals = {c: -previous[c] for c in ORDER_TO_POSTING_COLUMNS.values()}
    entries = array(
        build_posting(current["order_id"], True, deltas),
        when(~is_same_order, build_posting(previous["order_id"], False, reversals)),
    )
    entity_columns = [
        lit(entity_type).alias("entity_type"),
        col(key).alias("entity_id"),
    ]
    return (
        versions.filter(col("seq") != INITIAL_SEQ)
        .select(*entity_columns, "seq", "changed_at", inline(entries))
        .filter(col("order_id").isNotNull())
    )


def apply_postings(opening: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Apply all postings to the opening orders, incrementing ``version_no`` per line change."""
    column_map = {
        total: delta
        for total, delta in ORDER_TO_POSTING_COLUMNS.items()
        if total in opening.columns
    }
    net_deltas = postings_df.groupBy("order_id").agg(
        *(F.sum(delta).alias(delta) for delta in column_map.values()),
        count_if(col("is_named") & (col("entity_type") == LINE_ENTITY_TYPE)).alias(
            "line_writes"
        ),
    )
    orders = _add_posted_amounts(
        opening.join(net_deltas, "order_id", "left"), column_map
    )
    version = col("version_no") + zeroifnull("line_writes")
    return orders.withColumn("version_no", version).select(*opening.columns)


def apply_postings_and_settle(
    opening: DataFrame, postings_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Run ``apply_postings`` and complete orders that were fully paid after a payment change.

    An order is checked after each payment change that references it, against its total at that
    point. Completion is final, regardless of later deletes or new lines. Line changes never
    complete an order.
    """
    running_totals = timeline.running_sum(
        postings_df, {delta: col(delta) for delta in ORDER_TO_POSTING_COLUMNS.values()}
    )
    totals_at_payment = running_totals.filter(
        col("is_named") & (col("entity_type") == PAYMENT)
    )
    opening_amounts = opening.select(
        "order_id", "service_charge_rate", "discount_amount", *ORDER_TO_POSTING_COLUMNS
    )
    fully_paid = (
        _add_posted_amounts(
            lookup_join(totals_at_payment, opening_amounts, "order_id", "inner"),
            ORDER_TO_POSTING_COLUMNS,
        )
        .filter(billing.is_fully_paid())
        .groupBy("order_id")
        .agg(min_by("changed_at", "seq").alias("covered_at"))
    )
    orders = apply_postings(opening, postings_df).join(fully_paid, "order_id", "left")
    return billing.complete_orders(orders, col("covered_at")).select(*opening.columns)


def _select_changes(
    log: DataFrame, entity_type: str, key: str, value_columns: tuple[str, ...]
) -> DataFrame:
    present = (col("op") != "DELETE").alias("present")
    changes = log.filter(col("entity_type") == entity_type)
    return changes.select(
        col("entity_id").alias(key), "seq", "changed_at", present, *value_columns
    )


def _resolve_price_and_rate(versions: DataFrame, timeline: Timeline) -> DataFrame:
    """Resolve each version's price and tax rate. ``agreed_*`` columns hold the previous values."""
    is_new = col("is_new")

    def get_forward_fill_value(value_col: str, default_col: str) -> Column:
        # Use zero for a new line with no value or default, so forward fill never crosses a delete.
        return coalesce(value_col, when(is_new, zeroifnull(default_col)))

    def resolve_value(value_col: str, default_col: str, previous_col: str) -> Column:
        return coalesce(
            value_col, when(is_new, col(default_col)).otherwise(col(previous_col))
        )

    fill_values = {
        "agreed_price": get_forward_fill_value("unit_price", "list_price"),
        "agreed_rate": get_forward_fill_value("tax_rate", "order_tax_rate"),
    }
    return timeline.last_before(versions, fill_values).withColumns(
        {
            "unit_price": resolve_value(
                "unit_price", "list_price", "agreed_price"
            ).cast(MONEY_TYPE),
            "tax_rate": resolve_value("tax_rate", "order_tax_rate", "agreed_rate").cast(
                RATE_TYPE
            ),
        }
    )


def _order_contribution(order_col: str, **amounts: Column) -> Column:
    """Build a struct of the amounts that a row version contributes to its order."""
    rounded = (
        round_money(amounts.get(name, lit(0))).alias(name)
        for name in ORDER_TO_POSTING_COLUMNS.values()
    )
    return struct(col(order_col).alias("order_id"), *rounded)


def _add_posted_amounts(orders: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    sums = {
        total: round_money(col(total) + zeroifnull(delta))
        for total, delta in column_map.items()
    }
    return billing.with_order_total(orders.withColumns(sums))
