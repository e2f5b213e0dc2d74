"""Preconfigured profiling queries for the raw exports in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallyhouse.operators import profiling
from tallyhouse.operators.combining import union_all
from tallyhouse.plans.retail.schema import ORDER_LINES
from tallyhouse.plans.viewing.schema import TABLES, USERS, WATCH_HISTORY
from tallyhouse.sources.files import ParquetTables, read_table

# The categorical columns that analysts check first.
CATEGORY_COLUMNS = (
    (USERS, "subscription_plan"),
    (WATCH_HISTORY, "action"),
    (ORDER_LINES, "category"),
)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, null count and duplicate row count of each viewing table."""
    return profiling.table_profile(ParquetTables(spark, folder, TABLES))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, type and missing value counts of each viewing and retail column."""
    return profiling.null_profile(ParquetTables(spark, folder, (*TABLES, ORDER_LINES)))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each raw value in ``CATEGORY_COLUMNS``, most frequent first."""
    counts = union_all(
        profiling.value_counts(read_table(spark, folder, spec), column).select(
            lit(spec.name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for spec, column in CATEGORY_COLUMNS
    )
    return counts.orderBy("table_name", "column_name", desc("row_count"), "value")
