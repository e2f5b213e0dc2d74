"""Compare each query that has an exact result with its DuckDB reference SQL on the sample tables."""

import inspect
import re
from importlib import import_module
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    sample_folder,
    collect_tuples,
)

# Sort columns for each ordered report.
SORTED_BY = {
    "value_counts": ["table_name", "row_count"],
    "watch_time_by_plan": ["total_watch_time_minutes"],
    "avg_watch_time_by_genre": ["average_watch_time_minutes"],
    "users_by_country": ["user_count"],
    "avg_rating_by_device": ["average_rating"],
    "engagement_by_age": ["total_sessions"],
    "top_genres": ["total_watch_time_minutes"],
    "imputed_top_countries": ["user_count", "country"],
    "quarterly_sales": ["quarter"],
    "discount_impact": ["category"],
    "employee_profit_share": ["id_employee", "profit_percentage"],
    "employee_profitability": ["id_employee", "profitability_ratio"],
    "kpi_board": ["business_date", "branch_code"],
    "peak_hours": ["branch_code", "revenue"],
    "reprice_shortlist": ["branch_code", "gross_sales"],
    "star_items": ["branch_code", "gross_margin"],
    "payment_reliability": ["fail_rate_pct", "attempts"],
    "table_productivity": ["branch_code", "position"],
    "repeat_customers": ["lifetime_value"],
    "session_conversion": ["conversion_rate_pct"],
}

# The output schema of each query, which downstream consumers rely on.
PINNED_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("column_types.txt").read_text().splitlines()
)

# Fast queries that also run on the sample with extra nulls, duplicate rows and duplicate keys.
EDGE_CASE_QUERIES = """
    strict_users genre_preferences engagement_by_age rfm_scores employee_profitability
    daily_branch_sales menu_item_performance check_unique issue_refunds
""".split()

# Physical plan nodes that compare every pair of rows or serialize rows to Python.
SLOW_NODES = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD"
)


def discover_queries():
    for domain in ("inspection", "viewing", "retail", "restaurant", "serving"):
        queries_module = import_module(f"tallyhouse.plans.{domain}.queries")
        sql_module = import_module(f"tallyhouse.plans.{domain}.sql")
        for name, query in inspect.getmembers(queries_module, inspect.isfunction):
            if not name.startswith("_") and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries()))
def test_query_matches_reference_sql(spark, query, statement):
    result_df = query(spark, sample_folder())
    assert not SLOW_NODES.search(result_df._jdf.queryExecution().sparkPlan().toString())
    if query.__name__ in PINNED_TYPES:
        assert (
            ", ".join(map(" ".join, result_df.dtypes)) == PINNED_TYPES[query.__name__]
        )

    columns, expected = run_sql(sample_folder(), statement)
    actual = collect_tuples(result_df)
    assert result_df.columns == columns
    assert expected
    assert_same_rows(actual, expected)
    for index in map(columns.index, SORTED_BY.get(query.__name__, [])):
        assert [row[index] for row in actual] == [row[index] for row in expected]


@pytest.mark.skipif(
    not Path(sample_folder("odd")).exists(), reason="there is no odd sample"
)
@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in discover_queries() if case.id in EDGE_CASE_QUERIES],
)
def test_query_matches_reference_sql_on_edge_case_data(spark, query, statement):
    assert_matches_sql(
        query(spark, sample_folder("odd")), sample_folder("odd"), statement
    )
