"""Predefined retail queries over a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.retail import jobs, lines, reports
from tallyhouse.plans.retail.schema import ORDER_LINES
from tallyhouse.sources.files import read_table
from tallyhouse.sources.scratch import create_scratch_folder


def retail_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full retail analysis in a scratch folder and return all of its metrics."""
    return jobs.summarize_analysis(
        jobs.run_analysis(spark, folder, create_scratch_folder(spark, "retail"))
    )


def retail_clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines with parsed order and ship dates."""
    return lines.clean_dates(read_table(spark, folder, ORDER_LINES))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct products under each spelling of a category."""
    return lines.category_distribution(read_table(spark, folder, ORDER_LINES))


def quarterly_sales(
    spark: SparkSession, folder: str, category: str = jobs.CATEGORY
) -> DataFrame:
    """Return the quarterly sales trend for one category."""
    return reports.quarterly_sales(retail_clean_dates(spark, folder), category)


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and profit per category and discount level."""
    return reports.discount_impact(read_table(spark, folder, ORDER_LINES))


def segment_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two most profitable categories in each customer segment."""
    return reports.segment_top_categories(read_table(spark, folder, ORDER_LINES))


def employee_profit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's share of each employee's profit."""
    return reports.employee_profit_share(read_table(spark, folder, ORDER_LINES))


def profit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit-to-sales ratio per employee and category, and register its SQL lookup."""
    raw_lines = read_table(spark, folder, ORDER_LINES)
    reports.register_profit_ratio(raw_lines)
    return reports.build_profit_ratio_grid(raw_lines)


def employee_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit and the profit-to-sales ratio per employee and category."""
    return reports.employee_profitability(read_table(spark, folder, ORDER_LINES))


def employee_revenue(
    spark: SparkSession,
    folder: str,
    first_day: date = jobs.FIRST_DAY,
    last_day: date = jobs.LAST_DAY,
) -> DataFrame:
    """Return each employee's sales and profit in a date range, and register the SQL lookup."""
    cleaned_lines = retail_clean_dates(spark, folder)
    reports.register_employee_revenue(cleaned_lines)
    return reports.employee_revenue(cleaned_lines, first_day, last_day)


def retail_sales_forecast(
    spark: SparkSession, folder: str, first_quarter: date = date(2017, 1, 1)
) -> DataFrame:
    """Forecast four quarters of sales per category, using only earlier data."""
    output_folder = create_scratch_folder(spark, "retail-forecast")
    return jobs.run_forecast(spark, folder, output_folder, first_quarter).read(
        "sales_forecast"
    )
