"""Retail reports over order lines with parsed dates.

Lines are not deduplicated. Categories are grouped by exact spelling, with null as its own group,
but lookups by category name are case- and accent-insensitive.

Lines are aggregated before window functions are applied, so each window partition holds one row
per category.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    quarter,
    trunc,
    when,
    year,
)

from tallyhouse.functions.bands import discount_band
from tallyhouse.functions.money import round_money, percent, ratio
from tallyhouse.functions.text import fold, fold_sql, is_one_of
from tallyhouse.operators.numbering import cross_join_template
from tallyhouse.sources.scratch import materialize


def quarter_label(day: Column) -> Column:
    """Format a date as its calendar quarter, e.g. 'Q4-2017'."""
    return concat(lit("Q"), quarter(day), lit("-"), year(day))


def quarterly_sales(lines: DataFrame, category: str) -> DataFrame:
    """Return one category's sales per quarter (e.g. 'Q4-2017'), with null dates sorted first."""
    quarter_start = col("quarter_start")
    return (
        lines.filter(is_one_of(col("category"), [category]))
        .groupBy(trunc("order_date", "quarter").alias("quarter_start"))
        .agg(round_money(F.sum("sales")).alias("total_sales"))
        .orderBy(quarter_start)
        .select(quarter_label(quarter_start).alias("quarter"), "total_sales")
    )


def discount_impact(lines: DataFrame) -> DataFrame:
    """Return the distinct order count and profit per category and discount level."""
    return (
        lines.groupBy(
            "category", discount_band(col("discount")).alias("discount_level")
        )
        .agg(
            count_distinct("order_id").alias("num_order"),
            round_money(F.sum("profit")).alias("total_profit"),
        )
        .orderBy("category", "discount_level")
    )


def segment_top_categories(lines: DataFrame, top_n: int = 2) -> DataFrame:
    """Return each segment's most profitable categories, including ties, with their sales rank."""

    def rank_by(measure: str) -> Column:
        window = Window.partitionBy("segment").orderBy(desc_nulls_last(measure))
        return dense_rank().over(window).alias(f"{measure}_rank")

    totals = _sum_sales_and_profit(lines, "segment", "category")
    ranked = totals.select("segment", "category", rank_by("sales"), rank_by("profit"))
    return ranked.filter(col("profit_rank") <= top_n)


def employee_profit_share(lines: DataFrame) -> DataFrame:
    """Return each category's share of each employee's profit. Losses can push it outside 0-100%."""
    profit = round_money(col("profit"))
    share = percent(profit, F.sum(profit).over(Window.partitionBy("id_employee")))
    return (
        _sum_sales_and_profit(lines, "id_employee", "category")
        .select(
            "id_employee",
            "category",
            profit.alias("rounded_total_profit"),
            share.alias("profit_percentage"),
        )
        .orderBy("id_employee", desc("profit_percentage"), "category")
    )


def employee_profitability(lines: DataFrame) -> DataFrame:
    """Return sales, profit and profit ratio for each employee and category with order lines.

    The ratio combines all spellings of a category, as in ``compute_profit_ratios``.
    """
    category_window = Window.partitionBy("id_employee", fold(col("category")))
    profit_ratio = _profitability(
        F.sum("sales").over(category_window), F.sum("profit").over(category_window)
    )
    has_keys = col("id_employee").isNotNull() & col("category").isNotNull()
    return (
        _sum_sales_and_profit(lines, "id_employee", "category")
        .select(
            "id_employee",
            "category",
            round_money(col("sales")).alias("total_sales"),
            round_money(col("profit")).alias("total_profit"),
            when(has_keys, profit_ratio).alias("profitability_ratio"),
        )
        .orderBy("id_employee", desc("profitability_ratio"), "category")
    )


def compute_profit_ratios(lines: DataFrame) -> DataFrame:
    """Compute the profit-to-sales ratio per employee and normalized category (``category_key``)."""
    totals = _sum_sales_and_profit(lines, "id_employee", "category")
    totals_by_key = _sum_sales_and_profit(
        totals, "id_employee", fold(col("category")).alias("category_key")
    )
    profit_ratio = _profitability(col("sales"), col("profit")).alias(
        "profitability_ratio"
    )
    return totals_by_key.select("id_employee", "category_key", profit_ratio)


def build_profit_ratio_grid(lines: DataFrame) -> DataFrame:
    """Return the profit ratio of each non-null employee-category pair; null if it has no lines."""
    totals = materialize(
        _sum_sales_and_profit(lines, "id_employee", "category"), "employee-sums"
    )
    employees = totals.select("id_employee").dropna().distinct()
    categories = totals.select("category", fold(col("category")).alias("category_key"))
    grid = cross_join_template(categories.dropna().distinct(), employees)
    grid_with_ratios = grid.join(
        compute_profit_ratios(totals), ["id_employee", "category_key"], "left"
    )
    return grid_with_ratios.select("id_employee", "category", "profitability_ratio")


def employee_revenue(lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Sum sales and profit per non-null employee in a date range; null if no lines are in range."""

    def sum_in_range(measure: str) -> Column:
        amount = when(col("order_date").between(first_day, last_day), col(measure))
        return round_money(F.sum(amount)).alias(f"total_{measure}")

    by_employee = lines.filter(col("id_employee").isNotNull()).groupBy("id_employee")
    return by_employee.agg(sum_in_range("sales"), sum_in_range("profit"))


def register_profit_ratio(lines: DataFrame) -> None:
    """Register ``profit_ratio`` as a SQL function in this session.

    Example: ``SELECT profit_ratio(7, 'Furnishings')``.
    """
    compute_profit_ratios(lines).createOrReplaceTempView("retail_profit_ratios")
    lines.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION profit_ratio(employee BIGINT, category STRING)
        RETURNS DECIMAL(18,2)
        RETURN SELECT max(profitability_ratio)
               FROM retail_profit_ratios
               WHERE id_employee = employee AND category_key = {fold_sql("category")}
    """)


def register_employee_revenue(lines: DataFrame) -> None:
    """Register ``employee_revenue`` as a SQL table function in this session.

    Example: ``SELECT * FROM employee_revenue(7, DATE'2016-12-01', DATE'2016-12-31')``.
    """
    lines.createOrReplaceTempView("retail_lines")
    lines.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION employee_revenue(
            employee BIGINT, since DATE, until DATE)
        RETURNS TABLE (total_sales DECIMAL(18,2), total_profit DECIMAL(18,2))
        RETURN SELECT sum(sales), sum(profit)
               FROM retail_lines
               WHERE id_employee = employee AND order_date >= since AND order_date <= until
    """)


def _sum_sales_and_profit(lines: DataFrame, *keys: str | Column) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )


def _profitability(sales: Column, profit: Column) -> Column:
    return when(sales == 0, round_money(lit(0))).otherwise(ratio(profit, sales))
