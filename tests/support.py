"""Helpers for building test DataFrames and comparing results."""

import csv
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import build_session


def local_session():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    spark = build_session("tallyhouse-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_folder(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path, spec, rows):
    """Write rows to a single Parquet file using the table spec's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec.schema, rows), path)


def write_crlf_csv(path, spec, rows):
    """Write rows as CSV with a header and CRLF line endings, like a spreadsheet export."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([spec.columns, *rows])


def collect_tuples(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's row order."""
    table = df.select(*(columns or "*")).toArrow()
    return [tuple(record.values()) for record in table.to_pylist()]


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples, sorted ascending with nulls last."""
    return sorted(collect_tuples(df, *columns), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert rows match in any order. Floats use a 1e-9 tolerance, as sums depend on order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def run_sql(folder, query):
    """Run a DuckDB query over a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df, folder, query):
    columns, expected = run_sql(folder, query)
    assert actual_df.columns == columns
    assert_same_rows(collect_tuples(actual_df), expected)


def count_rows_written(before, after, table_name):
    """Count the rows in data files added to a table between two snapshots."""
    old, new = (
        (
            {
                folder
                for part in snapshot.tables[table_name].folders.values()
                for folder in part
            }
            if table_name in snapshot
            else set()
        )
        for snapshot in (before, after)
    )
    files = (
        file
        for folder in new - old
        for file in Path(after.root, folder).glob("*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_final_plan(df):
    """Execute a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row):
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]
