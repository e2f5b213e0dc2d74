"""Table-level cleaning: column names, column rules, duplicates, missing values and outliers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from tallyhouse.functions.text import MISSING_MARKERS, sql_string_list
from tallyhouse.operators.quantiles import exact_quantiles

Rule = Callable[[Column], Column]

# Floating-point tolerance for comparisons with computed bounds.
TOLERANCE = 1e-9


def standardize_columns(df: DataFrame) -> DataFrame:
    """Strip and lowercase the column names, and replace spaces with underscores."""
    return df.toDF(*(name.strip().lower().replace(" ", "_") for name in df.columns))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each rule to its column. Rules for missing columns are skipped."""
    target_cols = [name for name in df.columns if name in rules]
    return df.withColumns({name: rules[name](col(name)) for name in target_cols})


def markers_to_null(
    df: DataFrame, markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace exact matches of the missing-value markers with null in all string columns."""
    if not markers:
        return df
    markers_sql = sql_string_list(markers)
    cleaned = {
        n: expr(f"if(`{n}` IN ({markers_sql}), NULL, `{n}`)") for n in text_columns(df)
    }
    return df.withColumns(cleaned)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` and then by the other columns.

    Nulls sort last, and null keys form one group. This uses an aggregate rather than a window, so
    partial aggregation limits each task's shuffle output to one row per key, even for hot keys.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    if not sort_cols:
        return df.distinct()
    sort_fields = (
        field for n in sort_cols for field in (isnull(n).alias(f"_no_{n}"), col(n))
    )
    deduplicated_df = df.groupBy(*keys).agg(F.min(struct(*sort_fields)).alias("_first"))
    return deduplicated_df.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the nulls in each column with its exact median. An all-null column stays null.

    The medians are computed eagerly, in one pass over the data.
    """
    medians = exact_quantiles(df, columns, [0.5])
    return df.withColumns(
        {n: coalesce(n, lit(median)) for n, (median,) in medians.items()}
    )


def range_filter(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep the rows within the inclusive bounds of every listed column. Nulls are filtered out."""
    for name, (lower, upper) in bounds.items():
        df = df.filter(col(name).between(lower, upper))
    return df


def iqr_filter(df: DataFrame, column: str, multiplier: float = 1.5) -> DataFrame:
    """Drop outliers more than ``multiplier`` interquartile ranges beyond the exact quartiles.

    The bounds are added as ``lower_fence`` and ``upper_fence``. Nulls are filtered out.
    """
    q1, q3 = exact_quantiles(df, [column], [0.25, 0.75])[column]
    q1 = lit(q1).cast("double")
    q3 = lit(q3).cast("double")
    lower = q1 - (q3 - q1) * multiplier
    upper = q3 + (q3 - q1) * multiplier
    filtered_df = df.filter(col(column).between(lower - TOLERANCE, upper + TOLERANCE))
    return filtered_df.withColumns({"lower_fence": lower, "upper_fence": upper})
