"""Independent DuckDB SQL reference implementation of the catalog's control totals."""

from tallyhouse.plans.restaurant.sql import PUBLISHED_VIEW_TOTALS
from tallyhouse.plans.retail.sql import EMPLOYEE_REVENUE, PROFIT_RATIO
from tallyhouse.plans.sql_parts import round_to_cents, union_all


def _summarize_by_employee(name: str, subquery: str, column: str) -> str:
    total = round_to_cents(f"coalesce(sum({column}), 0)")
    return f"SELECT '{name}', id_employee::VARCHAR, count(*), {total} FROM ({subquery}) GROUP BY 2"


SQL_CATALOG_JOB = union_all(
    [
        PUBLISHED_VIEW_TOTALS,
        _summarize_by_employee("profit_ratio", PROFIT_RATIO, "profitability_ratio"),
        _summarize_by_employee("employee_revenue", EMPLOYEE_REVENUE, "total_sales"),
    ]
)
