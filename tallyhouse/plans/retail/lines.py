"""Data quality checks and cleaning for the raw order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, trim

from tallyhouse.functions.dates import MONTH_DAY_YEAR, YEAR_DAY_MONTH, parse_date
from tallyhouse.operators.cleaning import apply_rules
from tallyhouse.operators.combining import lookup_join
from tallyhouse.plans.retail.schema import ORDER_LINES

# The two formats written by the point-of-sale systems. The second puts the day before the month.
DATE_FORMATS = (MONTH_DAY_YEAR, YEAR_DAY_MONTH)


def clean_dates(raw_lines: DataFrame) -> DataFrame:
    """Parse the order and ship dates; values that match none of ``DATE_FORMATS`` become null."""

    def trim_and_parse(text: Column) -> Column:
        return parse_date(trim(text), DATE_FORMATS)

    return apply_rules(
        raw_lines, {"order_date": trim_and_parse, "ship_date": trim_and_parse}
    )


def with_dimensions(
    fact_lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Denormalize a star schema. Unmatched lines are kept with a null category or segment."""
    categories = products.select(col("id").alias("product_id"), "category")
    segments = customers.select(col("id").alias("customer_id"), "segment")
    lines = lookup_join(
        lookup_join(fact_lines, categories, "product_id"), segments, "customer_id"
    )
    return lines.select(*ORDER_LINES.columns)


def raw_checks(raw_lines: DataFrame) -> DataFrame:
    """Count all order lines and those with a null order date."""
    null_date_count = count_if(col("order_date").isNull())
    return raw_lines.agg(
        count("*").alias("total_orders"), null_date_count.alias("null_order_dates")
    )


def category_distribution(lines: DataFrame) -> DataFrame:
    """Count the distinct products sold under each spelling of a category."""
    return lines.groupBy("category").agg(
        count_distinct("product_id").alias("num_products")
    )
