"""The eight business reports, each sorted for presentation."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit, row_number

from tallyhouse.functions.money import round_money, percent, safe_divide, ratio

KPI_BOARD_LOOKBACK_DAYS = 7
RELIABILITY_LOOKBACK_DAYS = 30


def is_within_lookback(date_col: Column, run_date: date, days: int) -> Column:
    """Check whether a date is on or after ``run_date`` minus ``days``, with no upper bound."""
    return date_col >= lit(run_date - timedelta(days))


def kpi_board(
    daily_sales: DataFrame, run_date: date, days: int = KPI_BOARD_LOOKBACK_DAYS
) -> DataFrame:
    """For executives: the recent days of ``daily_branch_sales``, newest first."""
    return (
        daily_sales.filter(is_within_lookback(col("business_date"), run_date, days))
        .select(
            "business_date",
            "branch_code",
            "total_orders",
            "cancelled_orders",
            "gross_order_value",
            "cash_collected",
            "tips_collected",
            "avg_ticket_size",
            "payment_issue_rate_pct",
        )
        .orderBy(desc("business_date"), "branch_code")
    )


def peak_hours(hourly_demand: DataFrame) -> DataFrame:
    """Aggregate each branch's demand by hour of day for staffing, highest revenue first."""
    return (
        hourly_demand.groupBy("branch_code", "hour_of_day")
        .agg(
            F.sum("qr_scans").alias("scans"),
            F.sum("orders_created").alias("orders"),
            round_money(F.sum("order_value")).alias("revenue"),
        )
        .orderBy("branch_code", desc("revenue"), "hour_of_day")
    )


def reprice_shortlist(
    item_performance: DataFrame,
    min_mix_pct: Decimal = Decimal("3.0"),
    margin_threshold: Decimal = Decimal("0.58"),
) -> DataFrame:
    """Return menu items with a high share of branch revenue and a low gross margin."""
    return (
        item_performance.filter(col("revenue_mix_pct") >= min_mix_pct)
        .filter(_gross_margin_ratio() < margin_threshold)
        .drop("sku", "avg_selling_price")
        .orderBy("branch_code", desc("gross_sales"), "item_id")
    )


def star_items(
    item_performance: DataFrame,
    min_units: int = 30,
    min_margin: Decimal = Decimal("0.62"),
) -> DataFrame:
    """Return menu items with high sales volume and a high gross margin."""
    return (
        item_performance.filter(
            (col("units_sold") >= min_units) & (_gross_margin_ratio() >= min_margin)
        )
        .select(
            "branch_code",
            "item_id",
            "item_name",
            "units_sold",
            "gross_sales",
            "gross_margin",
        )
        .withColumn("margin_pct", percent(col("gross_margin"), col("gross_sales")))
        .orderBy("branch_code", desc("gross_margin"), "item_id")
    )


def payment_reliability(
    funnel: DataFrame, run_date: date, days: int = RELIABILITY_LOOKBACK_DAYS
) -> DataFrame:
    """Sum recent failures and collections by method and provider, highest failure rate first."""
    attempts = F.sum("payment_attempts")
    failures = F.sum("failed_count")
    return (
        funnel.filter(is_within_lookback(col("business_date"), run_date, days))
        .groupBy("method", "provider")
        .agg(
            attempts.alias("attempts"),
            failures.alias("failures"),
            percent(failures, attempts).alias("fail_rate_pct"),
            round_money(F.sum("net_collected_amount")).alias("net_collected"),
        )
        .orderBy(desc("fail_rate_pct"), desc("attempts"), "method", "provider")
    )


def table_productivity(turnover: DataFrame) -> DataFrame:
    """Rank dining tables within each branch by revenue per session, highest first."""
    rank_window = Window.partitionBy("branch_code").orderBy(
        desc_nulls_last("revenue_per_session"), desc("sessions_count"), "table_id"
    )
    return turnover.select(
        "table_id",
        "branch_code",
        row_number().over(rank_window).alias("position"),
        "table_number",
        "zone",
        "sessions_count",
        "avg_session_minutes",
        "total_revenue",
        "revenue_per_session",
    ).orderBy("branch_code", "position")


def repeat_customers(
    session_orders: DataFrame,
    min_visits: int = 3,
    top_n: int = 25,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return the top repeat customers by lifetime value, for the loyalty programme.

    Expects the output of ``aggregate_session_orders``. Each non-cancelled order counts as a visit,
    even when a session has several. If ``customers`` is provided, ``full_name`` is joined from it.
    """
    order_count = F.sum("live_orders")
    total_value = F.sum("order_value")
    customer_metrics = (
        session_orders.filter(col("customer_id").isNotNull() & (col("live_orders") > 0))
        .groupBy("customer_id")
        .agg(
            order_count.alias("visit_count"),
            ratio(total_value, order_count).alias("avg_order_value"),
            round_money(total_value).alias("lifetime_value"),
        )
        .filter(col("visit_count") >= min_visits)
    )
    if customers is not None:
        customer_names = customers.select("customer_id", "full_name")
        customer_metrics = customer_metrics.join(customer_names, "customer_id", "left")
    return customer_metrics.orderBy(desc("lifetime_value"), "customer_id").limit(top_n)


def session_conversion(
    sessions: DataFrame, orders: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Return session-to-order conversion by branch, highest first. Includes cancelled orders."""
    converted_sessions = orders.select(
        "session_id", lit(True).alias("has_order")
    ).distinct()
    session_count = count("*")
    converted_count = count("has_order")
    return (
        sessions.join(converted_sessions, "session_id", "left")
        .join(dining_tables.select("table_id", "branch_code"), "table_id")
        .groupBy("branch_code")
        .agg(
            session_count.alias("sessions"),
            converted_count.alias("sessions_with_order"),
            percent(converted_count, session_count).alias("conversion_rate_pct"),
        )
        .orderBy(desc("conversion_rate_pct"), "branch_code")
    )


def _gross_margin_ratio() -> Column:
    return safe_divide(col("gross_margin"), col("gross_sales"))
