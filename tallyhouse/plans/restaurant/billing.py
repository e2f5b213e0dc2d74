"""Line item pricing, order totals and settlement.

Tax is rounded per line item and the service charge per order. Inputs are not validated: negative
quantities are used as is, and a missing price or rate is treated as zero.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.money import round_money, round_money_or_zero
from tallyhouse.operators.combining import lookup_join

# Payment statuses that count as collected, including payments that were later refunded.
COLLECTED_STATUSES = ("CAPTURED", "PARTIALLY_REFUNDED", "REFUNDED")

LINE_AMOUNTS = ("line_subtotal", "line_tax", "line_total")
ORDER_AMOUNTS = (
    "subtotal_amount",
    "tax_amount",
    "service_charge_amount",
    "total_amount",
)


def is_billable() -> Column:
    """Return whether a line item is billable (not voided)."""
    return ~col("item_status").eqNullSafe("VOIDED")


def is_not_cancelled() -> Column:
    """Return whether an order counts toward sales (not cancelled)."""
    return col("status") != "CANCELLED"


def is_collected() -> Column:
    """Return whether a payment's status is in ``COLLECTED_STATUSES``."""
    return col("status").isin(*COLLECTED_STATUSES)


def collected_amount() -> Column:
    """Return the captured amount plus tip, or zero if the payment was not collected."""
    amount_with_tip = zeroifnull("captured_amount") + zeroifnull("tip_amount")
    return round_money_or_zero(when(is_collected(), amount_with_tip))


def menu_prices(menu_items: DataFrame) -> DataFrame:
    """Return the ``list_price`` for each ``menu_item_id``."""
    return menu_items.select(
        col("item_id").alias("menu_item_id"), col("base_price").alias("list_price")
    )


def order_tax_rates(orders: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Return each order's branch tax rate as ``order_tax_rate``, or null if its table is unknown."""
    orders_with_rates = orders.join(
        _select_table_tax_rates(dining_tables), "table_id", "left"
    )
    return orders_with_rates.select("order_id", "order_tax_rate")


def price_lines(
    lines: DataFrame, menu_items: DataFrame, orders: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Fill null prices from the menu and null tax rates from the order, then add line amounts.

    A non-null price or rate on the line item takes precedence, even if it is zero.
    """
    lines_with_rates = lookup_join(
        lines, orders.select("order_id", "table_id"), "order_id"
    ).join(_select_table_tax_rates(dining_tables), "table_id", "left")
    priced_lines = _with_unit_price(lines_with_rates, menu_items).withColumn(
        "tax_rate", _resolve_tax_rate()
    )
    return with_line_amounts(priced_lines.select(*lines.columns))


def compute_subtotal_and_tax(
    price: Column, quantity: Column, tax_rate: Column
) -> tuple[Column, Column]:
    """Return a line item's pre-tax subtotal and tax amount."""
    subtotal = round_money_or_zero(price * quantity)
    return subtotal, round_money_or_zero(subtotal * tax_rate)


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add the ``LINE_AMOUNTS`` columns, computed from the price, quantity and tax rate."""
    subtotal, tax = compute_subtotal_and_tax(
        col("unit_price"), col("quantity"), col("tax_rate")
    )
    return lines.withColumns(
        dict(zip(LINE_AMOUNTS, (subtotal, tax, round_money(subtotal + tax))))
    )


def order_totals(
    orders: DataFrame, lines: DataFrame, menu_items: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Compute ``total_orders`` from unpriced line items, shuffling lines and orders once each.

    Line items need their order's tax rate, so they are joined to orders first and aggregated on
    the join key. A placeholder line per order preserves empty orders in the inner join. An outer
    join would send all line items of a skewed order to a single task.
    """
    placeholder_lines = orders.select("order_id")
    line_subtotals = _with_unit_price(lines, menu_items).select(
        "order_id",
        round_money_or_zero(
            when(is_billable(), col("unit_price") * col("quantity"))
        ).alias("billed"),
        "tax_rate",
    )
    rates = _select_table_tax_rates(dining_tables, "service_charge_rate")
    passthrough_columns = [
        name for name in (*orders.columns, "service_charge_rate") if name != "order_id"
    ]
    aggregated_orders = (
        line_subtotals.unionByName(placeholder_lines, allowMissingColumns=True)
        .join(orders.join(rates, "table_id", "left"), "order_id")
        .groupBy("order_id")
        .agg(
            *(first(name).alias(name) for name in passthrough_columns),
            (count("billed") + 1).alias("version_no"),
            round_money_or_zero(F.sum("billed")).alias("subtotal_amount"),
            round_money_or_zero(
                F.sum(round_money(col("billed") * _resolve_tax_rate()))
            ).alias("tax_amount"),
        )
    )
    return with_order_total(aggregated_orders)


def total_orders(
    orders: DataFrame, priced_lines: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Add ``ORDER_AMOUNTS``, ``service_charge_rate`` and ``version_no`` to each order.

    The version starts at 1 and increments for each line item, including voided ones.
    """
    line_totals = priced_lines.groupBy("order_id").agg(
        F.sum(when(is_billable(), col("line_subtotal"))).alias("subtotal"),
        F.sum(when(is_billable(), col("line_tax"))).alias("tax"),
        count("*").alias("lines_written"),
    )
    orders_with_rates = orders.join(
        dining_tables.select("table_id", "service_charge_rate"), "table_id", "left"
    )
    aggregated_orders = orders_with_rates.join(line_totals, "order_id", "left").select(
        *orders.columns,
        "service_charge_rate",
        (zeroifnull("lines_written") + 1).alias("version_no"),
        round_money_or_zero(col("subtotal")).alias("subtotal_amount"),
        round_money_or_zero(col("tax")).alias("tax_amount"),
    )
    return with_order_total(aggregated_orders)


def with_order_total(orders: DataFrame) -> DataFrame:
    """Add the service charge and order total. The total after discount is floored at zero."""
    service_charge = round_money_or_zero(
        col("subtotal_amount") * col("service_charge_rate")
    )
    amount_due = (
        col("subtotal_amount")
        + col("tax_amount")
        + service_charge
        - zeroifnull("discount_amount")
    )
    total = round_money(greatest(amount_due, lit(0)))
    return orders.withColumns(
        {"service_charge_amount": service_charge, "total_amount": total}
    )


def settle_orders(
    orders_with_totals: DataFrame, payments: DataFrame, run_time: datetime
) -> DataFrame:
    """Add ``paid_amount`` to each order and mark fully paid orders as completed."""
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(collected_amount()).alias("collected")
    )
    orders = orders_with_totals.join(payment_totals, "order_id", "left")
    orders = orders.withColumn(
        "paid_amount", round_money_or_zero(col("collected"))
    ).drop("collected")
    return complete_orders(
        orders, when(is_fully_paid(), timestamp_ntz_literal(run_time))
    )


def is_fully_paid() -> Column:
    """Return whether an order is paid in full. Always false for orders with a zero total."""
    return (col("total_amount") > 0) & (col("paid_amount") >= col("total_amount"))


def complete_orders(orders: DataFrame, fully_paid_at: Column) -> DataFrame:
    """Mark orders with a non-null ``fully_paid_at`` as completed. Orders are never reopened.

    Cancelled orders keep their status, and an existing ``completed_at`` is preserved.
    """
    status = when(
        fully_paid_at.isNotNull() & is_not_cancelled(), "COMPLETED"
    ).otherwise(col("status"))
    completed_at = coalesce("completed_at", fully_paid_at)
    return orders.withColumns({"status": status, "completed_at": completed_at})


def _select_table_tax_rates(dining_tables: DataFrame, *extra_columns: str) -> DataFrame:
    return dining_tables.select(
        "table_id", col("tax_rate").alias("order_tax_rate"), *extra_columns
    )


def _with_unit_price(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    lines_with_list_price = lines.join(menu_prices(menu_items), "menu_item_id", "left")
    return lines_with_list_price.withColumn(
        "unit_price", coalesce("unit_price", "list_price")
    )


def _resolve_tax_rate() -> Column:
    return coalesce("tax_rate", "order_tax_rate")
