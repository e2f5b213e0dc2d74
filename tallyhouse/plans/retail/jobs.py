"""Retail analysis jobs that read raw exports and publish the results to a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.combining import union_all
from tallyhouse.operators.reshaping import unpivot_report
from tallyhouse.plans.retail import forecast, lines, reports
from tallyhouse.plans.retail.schema import (
    FACT_ORDER_LINES,
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
)
from tallyhouse.sources.files import read_export, read_exports
from tallyhouse.sources.scratch import cleans_up
from tallyhouse.sources.warehouse import Snapshot, Warehouse

CATEGORY = "Furnishings"
FIRST_DAY = date(2016, 12, 1)
LAST_DAY = date(2016, 12, 31)

# Metadata key in ``marks`` recording that the SQL lookups are defined over a warehouse.
LOOKUPS = "retail lookups"

# Number of leading key columns in each stored report.
REPORT_KEY_COUNTS = {
    "raw_checks": 0,
    "category_distribution": 1,
    "quarterly_sales": 1,
    "discount_impact": 2,
    "segment_top_categories": 2,
    "employee_profit_share": 2,
    "employee_profitability": 2,
    "employee_revenue": 1,
}


@cleans_up
def run_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    category: str = CATEGORY,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    star_schema: bool = False,
) -> Snapshot:
    """Profile, clean and store the raw order lines, then build reports from the stored table.

    The lines and the reports in ``REPORT_KEY_COUNTS`` are published together with the SQL lookup
    definition. Every run starts from the raw input because date cleaning is not idempotent.

    Args:
        category: The category whose quarterly trend is reported.
        first_day: The start of the date range for employee revenue.
        last_day: The end of that range, inclusive.
        star_schema: Whether categories and segments come from separate dimension tables.
    """
    if star_schema:
        tables = read_exports(
            spark, input_folder, (FACT_ORDER_LINES, PRODUCTS, CUSTOMERS)
        )
        raw_lines = lines.with_dimensions(*tables.values())
    else:
        raw_lines = read_export(spark, input_folder, ORDER_LINES)

    load = Warehouse(spark, output_folder).begin()
    load.write_all(
        {
            "raw_checks": lines.raw_checks(raw_lines),
            "category_distribution": lines.category_distribution(raw_lines),
            ORDER_LINES.name: lines.clean_dates(raw_lines),
        }
    )
    cleaned_lines = load.read(ORDER_LINES.name)
    load.write_reports(
        {
            "quarterly_sales": reports.quarterly_sales(cleaned_lines, category),
            "discount_impact": reports.discount_impact(cleaned_lines),
            "segment_top_categories": reports.segment_top_categories(cleaned_lines),
            "employee_profit_share": reports.employee_profit_share(cleaned_lines),
            "employee_profitability": reports.employee_profitability(cleaned_lines),
            "employee_revenue": reports.employee_revenue(
                cleaned_lines, first_day, last_day
            ),
        }
    )
    load.marks[LOOKUPS] = {"lines": ORDER_LINES.name}
    snapshot = load.publish()
    register_lookups(cleaned_lines)
    return snapshot


def register_lookups(cleaned_lines: DataFrame) -> None:
    """Register ``profit_ratio`` and ``employee_revenue`` as SQL functions in this session."""
    reports.register_profit_ratio(cleaned_lines)
    reports.register_employee_revenue(cleaned_lines)


@cleans_up
def run_forecast(
    spark: SparkSession, input_folder: str, output_folder: str, first_quarter: date
) -> Snapshot:
    """Publish the four-quarter ``sales_forecast`` and the ``sales_forecast_quality`` table."""
    cleaned_lines = lines.clean_dates(read_export(spark, input_folder, ORDER_LINES))
    load = Warehouse(spark, output_folder).begin()
    load.write_reports(
        {"sales_forecast": forecast.forecast_sales(cleaned_lines, first_quarter)}
    )
    load.write(
        "sales_forecast_quality", forecast.forecast_quality(load.read("sales_forecast"))
    )
    return load.publish()


def summarize_analysis(snapshot: Snapshot) -> DataFrame:
    """Unpivot all stored reports to one row per ``report``, ``key_1``, ``key_2``, ``measure``."""
    keys = ["key_1", "key_2"]

    def to_long_format(name: str, key_count: int) -> DataFrame:
        null_keys = dict.fromkeys(keys[key_count:], lit(None).cast("string"))
        return unpivot_report(name, snapshot.read(name), keys[:key_count]).withColumns(
            null_keys
        )

    summary = union_all(
        to_long_format(name, key_count) for name, key_count in REPORT_KEY_COUNTS.items()
    )
    return summary.select("report", *keys, "measure", "value")
