"""A predefined end-to-end run of the SQL catalog over a folder of Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import round_money_or_zero
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.numbering import cross_join_template
from tallyhouse.plans.restaurant.jobs import REPORT_CONTROL_COLUMNS, run_setup
from tallyhouse.plans.restaurant.queries import RUN_TIME
from tallyhouse.plans.retail.jobs import FIRST_DAY, LAST_DAY, run_analysis
from tallyhouse.plans.serving.catalog import Catalog
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import Warehouse

# Grouping column for each view's control totals.
VIEW_LABEL_COLUMNS = {
    "daily_branch_sales": "branch_code",
    "menu_item_performance": "branch_code",
    "hourly_demand": "branch_code",
    "table_turnover": "branch_code",
    "payment_funnel": "method",
}


def sql_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the restaurant and retail warehouses, then query them from a new session."""
    output_folders = [
        create_scratch_folder(spark, name) for name in ("restaurant", "retail")
    ]
    jobs = [
        partial(run_setup, spark, folder, output_folders[0], RUN_TIME),
        partial(run_analysis, spark, folder, output_folders[1]),
    ]
    run_concurrently(spark, jobs)
    totals = control_totals(Catalog(spark.newSession(), output_folders))
    return (
        Warehouse.scratch(spark)
        .replace({"control_totals": totals})
        .read("control_totals")
    )


def control_totals(catalog: Catalog) -> DataFrame:
    """Return row counts and control totals for each view by label and each lookup by employee."""
    employees, categories = (
        catalog.sql(f"SELECT DISTINCT {column} FROM retail_orders").dropna()
        for column in ("id_employee", "category")
    )
    employees.createOrReplaceTempView("employees")
    cross_join_template(categories, employees).createOrReplaceTempView("pairs")
    statements = {
        **{
            view: f"SELECT {label_column}, {REPORT_CONTROL_COLUMNS[view]} FROM {view}"
            for view, label_column in VIEW_LABEL_COLUMNS.items()
        },
        "profit_ratio": """
            SELECT string(id_employee), profit_ratio(id_employee, category) FROM pairs
        """,
        "employee_revenue": f"""
            SELECT string(id_employee), total_sales
            FROM employees,
                 LATERAL employee_revenue(id_employee, DATE'{FIRST_DAY}', DATE'{LAST_DAY}')
        """,
    }
    return union_all(
        catalog.sql(statement)
        .toDF("label", "amount")
        .groupBy(lit(name).alias("name"), "label")
        .agg(
            count("*").alias("row_count"),
            round_money_or_zero(F.sum("amount")).alias("control_total"),
        )
        for name, statement in statements.items()
    )
