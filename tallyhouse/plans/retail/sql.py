"""Independent DuckDB SQL reference implementations of the retail queries."""

from tallyhouse.plans.sql_parts import (
    round_to_cents,
    fold_case_and_accents,
    ratio,
    union_all,
)


def _parse_date(column: str) -> str:
    token = f"split_part(trim({column}, ' '), ' ', 1)"
    return f"""CASE WHEN regexp_full_match({token}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                    THEN try_strptime({token}, '%m/%d/%Y')
                    WHEN regexp_full_match({token}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
                    THEN try_strptime({token}, '%Y/%d/%m') END::DATE AS {column}"""


RETAIL_CLEAN_DATES = f"""
SELECT * REPLACE ({_parse_date("order_date")}, {_parse_date("ship_date")}) FROM retail_orders
"""

QUARTERLY_SALES = f"""
SELECT 'Q' || quarter(order_date) || '-' || year(order_date) AS quarter,
       {round_to_cents("sum(sales)")} AS total_sales
FROM ({RETAIL_CLEAN_DATES}) WHERE {fold_case_and_accents("category")} = 'furnishings'
GROUP BY 1 ORDER BY min(order_date) NULLS FIRST
"""

DISCOUNT_IMPACT = f"""
SELECT category,
       CASE WHEN discount = 0 THEN 'No Discount'
            WHEN discount > 0 AND discount <= 0.2 THEN 'Low Discount'
            WHEN discount > 0.2 AND discount <= 0.5 THEN 'Medium Discount'
            ELSE 'High Discount' END AS discount_level,
       count(DISTINCT order_id) AS num_order, {round_to_cents("sum(profit)")} AS total_profit
FROM retail_orders GROUP BY 1, 2 ORDER BY 1 NULLS FIRST
"""

SEGMENT_TOP_CATEGORIES = """
SELECT segment, category,
       (dense_rank() OVER (PARTITION BY segment ORDER BY sum(sales) DESC))::INTEGER AS sales_rank,
       (dense_rank() OVER (PARTITION BY segment ORDER BY sum(profit) DESC))::INTEGER AS profit_rank
FROM retail_orders GROUP BY 1, 2 QUALIFY profit_rank <= 2
"""

EMPLOYEE_PROFIT_SHARE = f"""
SELECT id_employee, category, own AS rounded_total_profit,
       {ratio("100 * own", "sum(own) OVER (PARTITION BY id_employee)")} AS profit_percentage
FROM (SELECT id_employee, category, {round_to_cents("sum(profit)")} AS own FROM retail_orders GROUP BY 1, 2)
ORDER BY 1 NULLS FIRST, 4 DESC
"""

PROFIT_RATIO = f"""
WITH pairs AS (
    SELECT DISTINCT id_employee, unnest(categories) AS category
    FROM (SELECT id_employee,
                 (SELECT list(DISTINCT category) FROM retail_orders) AS categories
          FROM retail_orders GROUP BY 1)
)
SELECT p.id_employee, p.category,
       if(sum(sales) = 0, 0, {ratio("sum(profit)", "sum(sales)")}) AS profitability_ratio
FROM pairs p LEFT JOIN retail_orders o
     ON o.id_employee = p.id_employee AND {fold_case_and_accents("o.category")} = {fold_case_and_accents("p.category")}
WHERE p.id_employee IS NOT NULL AND p.category IS NOT NULL
GROUP BY 1, 2
"""

EMPLOYEE_PROFITABILITY = f"""
SELECT * FROM (
    SELECT id_employee, category,
           {round_to_cents("sum(sales)")} AS total_sales, {round_to_cents("sum(profit)")} AS total_profit
    FROM retail_orders GROUP BY 1, 2
) LEFT JOIN ({PROFIT_RATIO}) USING (id_employee, category)
ORDER BY 1 NULLS FIRST, 5 DESC
"""

EMPLOYEE_REVENUE = f"""
SELECT id_employee, {round_to_cents("sum(sales) FILTER (in_range)")} AS total_sales,
       {round_to_cents("sum(profit) FILTER (in_range)")} AS total_profit
FROM (SELECT *, order_date BETWEEN DATE '2016-12-01' AND DATE '2016-12-31' AS in_range
      FROM ({RETAIL_CLEAN_DATES}))
WHERE id_employee IS NOT NULL GROUP BY 1
"""

RAW_CHECKS = """
SELECT count(*) AS total_orders, count(*) - count(order_date) AS null_order_dates FROM retail_orders
"""

CATEGORY_DISTRIBUTION = """
SELECT category, count(DISTINCT product_id) AS num_products FROM retail_orders GROUP BY 1
"""

RETAIL_ANALYSIS_JOB = union_all(
    f"""
    SELECT '{name}' AS report, {key_1}::VARCHAR AS key_1, {key_2}::VARCHAR AS key_2,
           '{measure}' AS measure, {measure}::DECIMAL(18,2) AS value
    FROM ({report_sql})
    """
    for name, report_sql, key_1, key_2, measures in [
        ("raw_checks", RAW_CHECKS, "NULL", "NULL", "total_orders null_order_dates"),
        (
            "category_distribution",
            CATEGORY_DISTRIBUTION,
            "category",
            "NULL",
            "num_products",
        ),
        ("quarterly_sales", QUARTERLY_SALES, "quarter", "NULL", "total_sales"),
        (
            "discount_impact",
            DISCOUNT_IMPACT,
            "category",
            "discount_level",
            "num_order total_profit",
        ),
        (
            "segment_top_categories",
            SEGMENT_TOP_CATEGORIES,
            "segment",
            "category",
            "sales_rank profit_rank",
        ),
        (
            "employee_profit_share",
            EMPLOYEE_PROFIT_SHARE,
            "id_employee",
            "category",
            "rounded_total_profit profit_percentage",
        ),
        (
            "employee_profitability",
            EMPLOYEE_PROFITABILITY,
            "id_employee",
            "category",
            "total_sales total_profit profitability_ratio",
        ),
        (
            "employee_revenue",
            EMPLOYEE_REVENUE,
            "id_employee",
            "NULL",
            "total_sales total_profit",
        ),
    ]
    for measure in measures.split()
)
