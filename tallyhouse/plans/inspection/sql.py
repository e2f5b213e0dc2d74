"""Independent reference implementations of the profiling queries in DuckDB SQL."""

from tallyhouse.plans.sql_parts import NULL_MARKERS, union_all

_VIEWING_TABLES = (
    "viewing_users",
    "viewing_movies",
    "watch_history",
    "viewing_reviews",
)


def _unpivot_columns(table: str) -> str:
    return f"""(SELECT COLUMNS(*)::VARCHAR FROM {table})
               UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""


TABLE_PROFILE = union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count,
           (SELECT count(*) FROM {_unpivot_columns(table)} WHERE value IS NULL) AS null_values,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
    FROM {table}
    """ for table in _VIEWING_TABLES)

NULL_PROFILE = union_all(f"""
    SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INTEGER AS position,
           replace(lower(type), 'varchar', 'string') AS data_type,
           count(c.column_name) - count(value) AS null_count,
           count(*) FILTER (trim(value, ' ') = '') AS blank_count,
           count(*) FILTER (value <> '' AND value IN {NULL_MARKERS}) AS marker_count
    FROM pragma_table_info('{table}') LEFT JOIN (FROM {_unpivot_columns(table)}) c ON c.column_name = name
    GROUP BY name, cid, type
    """ for table in (*_VIEWING_TABLES, "retail_orders"))

VALUE_COUNTS = """
SELECT 'viewing_users' AS table_name, 'subscription_plan' AS column_name,
       subscription_plan AS value, count(*) AS row_count
FROM viewing_users GROUP BY 3
UNION ALL SELECT 'watch_history', 'action', action, count(*) FROM watch_history GROUP BY 3
UNION ALL SELECT 'retail_orders', 'category', category, count(*) FROM retail_orders GROUP BY 3
ORDER BY 1, 2, 4 DESC
"""
