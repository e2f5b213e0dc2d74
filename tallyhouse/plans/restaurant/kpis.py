"""The five KPI views that the business reports are built on.

Children are summed per parent before they are joined, so an order with three payments or a session
with three orders still counts once. Dates and hours are those stored, without any zone shift.
``orders`` are orders with their amounts, as ``billing.order_totals`` returns them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    hour,
    to_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import timestamp_ntz_literal, whole_minutes
from tallyhouse.functions.money import (
    mean,
    round_money,
    round_money_or_zero,
    percent,
    ratio,
)
from tallyhouse.operators.combining import lookup_join
from tallyhouse.plans.restaurant.billing import (
    collected_amount,
    is_billable,
    is_collected,
    is_not_cancelled,
)

BRANCH_DAY_KEYS = ("branch_code", "business_date")
BRANCH_HOUR_KEYS = (*BRANCH_DAY_KEYS, "hour_of_day")


def with_branch_day(orders: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Add the ``BRANCH_DAY`` on which each order was placed. Orders of unknown tables go."""
    return _join_branch_code(orders, dining_tables).withColumn(
        "business_date", to_date("placed_at")
    )


def with_branch_hour(sessions: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Add the ``BRANCH_HOUR`` in which each session started. Sessions of unknown tables go."""
    start = {"business_date": to_date("started_at"), "hour_of_day": hour("started_at")}
    return _join_branch_code(sessions, dining_tables).withColumns(start)


def daily_branch_sales(
    orders: DataFrame, payments: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Orders, sales, cash, tips and payment issues per branch and day of ordering.

    Sales leave out cancelled orders. Cash and tips don't, since that money was taken all the same.
    """
    takings = payments.groupBy("order_id").agg(
        F.sum(when(is_collected(), col("captured_amount"))).alias("cash"),
        F.sum(when(is_collected(), col("tip_amount"))).alias("tips"),
        bool_or(col("status") == "FAILED").alias("had_failure"),
    )
    surcharges = col("tax_amount") + col("service_charge_amount")
    return (
        with_branch_day(orders.join(takings, "order_id", "left"), dining_tables)
        .groupBy(*BRANCH_DAY_KEYS)
        .agg(
            count("*").alias("total_orders"),
            count_if(~is_not_cancelled()).alias("cancelled_orders"),
            _sum_non_cancelled(col("subtotal_amount")).alias("net_subtotal"),
            _sum_non_cancelled(surcharges).alias("taxes_and_service"),
            _sum_non_cancelled(col("total_amount")).alias("gross_order_value"),
            mean(when(is_not_cancelled(), col("total_amount"))).alias(
                "avg_ticket_size"
            ),
            round_money_or_zero(F.sum("cash")).alias("cash_collected"),
            round_money_or_zero(F.sum("tips")).alias("tips_collected"),
            percent(count_if("had_failure"), count("*")).alias(
                "payment_issue_rate_pct"
            ),
        )
    )


def menu_item_performance(
    lines: DataFrame, orders: DataFrame, menu_items: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Units, sales, margin, revenue share and rank of each item sold in each branch.

    The margin is against today's food cost, and the average price is per line, not per unit. The
    lines need not be priced, nor the orders totalled.
    """
    live_orders = orders.filter(is_not_cancelled()).select("order_id", "table_id")
    served = lookup_join(lines.filter(is_billable()), live_orders, "order_id", "inner")
    own_price = col("unit_price")
    quantity = col("quantity")
    # Lines at the list price are only counted, so that the menu joins the sums and not the lines.
    sold = (
        _join_branch_code(served, dining_tables)
        .groupBy("branch_code", col("menu_item_id").alias("item_id"))
        .agg(
            count("*").alias("lines"),
            F.sum(quantity).alias("units_sold"),
            count_if(own_price.isNull()).alias("listed_lines"),
            F.sum(when(own_price.isNull(), quantity).otherwise(0)).alias(
                "listed_units"
            ),
            round_money_or_zero(F.sum(own_price)).alias("own_prices"),
            round_money_or_zero(F.sum(own_price * quantity)).alias("own_sales"),
        )
    )
    sales = round_money(col("own_sales") + col("base_price") * col("listed_units"))
    prices = col("own_prices") + col("base_price") * col("listed_lines")
    items = sold.join(menu_items, "item_id").select(
        "branch_code",
        "item_id",
        "category_name",
        "sku",
        col("name").alias("item_name"),
        "units_sold",
        sales.alias("gross_sales"),
        round_money(sales - col("food_cost") * col("units_sold")).alias("gross_margin"),
        ratio(prices, col("lines")).alias("avg_selling_price"),
    )
    # A branch's window holds one row per dish, however many lines it sold.
    branch = Window.partitionBy("branch_code")
    return items.withColumns(
        {
            "revenue_mix_pct": percent(
                col("gross_sales"), F.sum("gross_sales").over(branch)
            ),
            "sales_rank_in_branch": dense_rank().over(
                branch.orderBy(desc("gross_sales"))
            ),
        }
    )


def aggregate_session_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The sessions, each with its ``orders_created``, ``live_orders`` and their ``order_value``."""
    sums = orders.groupBy("session_id").agg(
        count("*").alias("orders_created"),
        count_if(is_not_cancelled()).alias("live_orders"),
        _sum_non_cancelled(col("total_amount")).alias("order_value"),
    )
    filled = (zeroifnull(name).alias(name) for name in sums.columns[1:])
    kept = (
        "session_id",
        "table_id",
        "customer_id",
        "status",
        "started_at",
        "closed_at",
    )
    return sessions.join(sums, "session_id", "left").select(*kept, *filled)


def hourly_demand(visits: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Scans, orders and order value per branch and hour in which the ``session_orders`` began."""
    return (
        with_branch_hour(visits, dining_tables)
        .groupBy(*BRANCH_HOUR_KEYS)
        .agg(
            count("*").alias("qr_scans"),
            count_if(col("status") == "ACTIVE").alias("currently_active_sessions"),
            F.sum("orders_created").alias("orders_created"),
            round_money(F.sum("order_value")).alias("order_value"),
        )
    )


def table_turnover(
    visits: DataFrame, dining_tables: DataFrame, run_time: datetime
) -> DataFrame:
    """Visits, length of stay and revenue of every table, from the ``session_orders``.

    A session that is still open lasts until the run time.
    """
    minutes = whole_minutes(
        col("started_at"), coalesce("closed_at", timestamp_ntz_literal(run_time))
    )
    use = visits.groupBy("table_id").agg(
        count("*").alias("visits"),
        mean(minutes, scale=1).alias("avg_session_minutes"),
        F.max(minutes).alias("max_session_minutes"),
        F.sum("order_value").alias("revenue"),
    )
    return dining_tables.join(use, "table_id", "left").select(
        "table_id",
        "branch_code",
        "table_number",
        "zone",
        zeroifnull("visits").alias("sessions_count"),
        "avg_session_minutes",
        "max_session_minutes",
        round_money_or_zero(col("revenue")).alias("total_revenue"),
        ratio(col("revenue"), col("visits")).alias("revenue_per_session"),
    )


def payment_funnel(payments: DataFrame) -> DataFrame:
    """Attempts, outcomes and money collected per day, method and provider. Retries count."""

    def with_status(status: str) -> Column:
        return count_if(col("status") == status)

    day = to_date("created_at").alias("business_date")
    return payments.groupBy(day, "method", "provider").agg(
        count("*").alias("payment_attempts"),
        with_status("CAPTURED").alias("captured_count"),
        with_status("PARTIALLY_REFUNDED").alias("partially_refunded_count"),
        with_status("REFUNDED").alias("refunded_count"),
        with_status("FAILED").alias("failed_count"),
        round_money(F.sum(collected_amount())).alias("net_collected_amount"),
        percent(with_status("FAILED"), count("*")).alias("failure_rate_pct"),
    )


def build_views(
    tables: Mapping[str, DataFrame], run_time: datetime, visits: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The five views by name, over restaurant tables whose orders have their amounts.

    Args:
        visits: The tables' ``session_orders``, if the caller already has them.
    """
    orders = tables["dining_orders"]
    payments = tables["payments"]
    seating = tables["dining_tables"]
    lines = tables["order_items"]
    menu = tables["menu_items"]
    if visits is None:
        visits = aggregate_session_orders(tables["qr_sessions"], orders)
    return {
        "daily_branch_sales": daily_branch_sales(orders, payments, seating),
        "menu_item_performance": menu_item_performance(lines, orders, menu, seating),
        "hourly_demand": hourly_demand(visits, seating),
        "table_turnover": table_turnover(visits, seating, run_time),
        "payment_funnel": payment_funnel(payments),
    }


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Make each view queryable by its name from SQL, for the rest of the session."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def _join_branch_code(rows: DataFrame, dining_tables: DataFrame) -> DataFrame:
    return rows.join(dining_tables.select("table_id", "branch_code"), "table_id")


def _sum_non_cancelled(amount: Column) -> Column:
    return round_money_or_zero(F.sum(when(is_not_cancelled(), amount)))
