"""Data profiling: table sizes, schemas, missing values, duplicates and distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import MISSING_MARKERS, sql_string_list
from tallyhouse.operators.cleaning import TOLERANCE
from tallyhouse.operators.combining import union_all
from tallyhouse.sources.scratch import materialize

Tables = Mapping[str, DataFrame]


def table_shapes(tables: Tables) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.agg(count("*").alias("row_count")).select(
            _table_name(name), "row_count", lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    )


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order, defaulting to input file order."""
    if order_by:
        return df.orderBy(*map(asc_nulls_last, order_by)).limit(num_rows)
    # A single task stops reading at the limit, whereas parallel tasks would each open a file.
    return df.coalesce(1).limit(num_rows)


def describe_schemas(tables: Tables) -> DataFrame:
    """Return the name, position, type and nullability of every column without reading any data."""
    spark = next(iter(tables.values())).sparkSession
    values_sql = ", ".join(
        f"({sql_string_list([name, field.name])}, {position}, "
        f"{sql_string_list([field.dataType.simpleString()])}, {field.nullable})"
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    )
    schema_df = spark.sql(f"VALUES {values_sql}").coalesce(1)
    return schema_df.toDF(
        "table_name", "column_name", "position", "data_type", "nullable"
    )


def table_profile(tables: Tables) -> DataFrame:
    """Count each table's rows, columns, nulls and duplicate rows (excluding first occurrences)."""

    def profile(name: str, df: DataFrame) -> DataFrame:
        frequency = col("_copies")
        nulls_per_row = F.expr(
            " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
        )
        distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
        return distinct_rows.agg(
            _table_name(name),
            zeroifnull(F.sum(frequency)).alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            zeroifnull(F.sum(frequency * nulls_per_row)).alias("null_values"),
            zeroifnull(F.sum(frequency - 1)).alias("duplicate_rows"),
        )

    return union_all(profile(name, df) for name, df in tables.items())


def null_profile(tables: Tables) -> DataFrame:
    """Return each column's position, type, and null, blank and missing-marker counts."""
    markers = sql_string_list(marker for marker in MISSING_MARKERS if marker)

    def build_metrics(position: int, name: str, data_type: str) -> dict[str, str]:
        is_string = data_type == "string"
        return {
            "position": str(position),
            "data_type": sql_string_list([data_type]),
            "null_count": f"count(*) - count(`{name}`)",
            "blank_count": f"count_if(trim(`{name}`) = '')" if is_string else "0L",
            "marker_count": f"count_if(`{name}` IN ({markers}))" if is_string else "0L",
        }

    return union_all(
        aggregate_per_column(
            name,
            df,
            {c: build_metrics(i, c, t) for i, (c, t) in enumerate(df.dtypes, 1)},
        )
        for name, df in tables.items()
    )


def aggregate_per_column(
    table_name: str, df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute the same named SQL aggregates for several columns in one pass; one row per column."""

    def struct_sql(column: str, aggregates: Mapping[str, str]) -> str:
        fields = {"column_name": sql_string_list([column]), **aggregates}
        return (
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
        )

    structs = ", ".join(
        struct_sql(column, aggregates) for column, aggregates in metrics.items()
    )
    summary = df.selectExpr(f"array({structs}) AS records")
    return summary.select(_table_name(table_name), inline("records"))


def value_counts(df: DataFrame, column: str, drop_null: bool = False) -> DataFrame:
    """Count the rows for each distinct ``value`` of the column."""
    if drop_null:
        df = df.filter(col(column).isNotNull())
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("row_count"))


def histogram(series: Tables, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram for each series, from its minimum to its maximum.

    Args:
        series: Maps each series name to a DataFrame of ``value`` and ``weight`` (its frequency).

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are
    returned. A constant series uses a range of 1 around its value, and an empty series has no bins.
    """
    values = union_all(
        df.select(lit(name).alias("series"), col("value").cast("double"), "weight")
        for name, df in series.items()
    )
    weights = values.groupBy("series", "value").agg(F.sum("weight").alias("weight"))
    weights = materialize(weights, "value-weights").dropna(subset="value")
    value_ranges = (
        weights.groupBy("series").agg(F.min("value"), F.max("value")).collect()
    )

    lower = upper = lit(None).cast("double")
    for name, min_value, max_value in value_ranges:
        margin = 0.5 if min_value == max_value else 0.0
        lower = when(col("series") == name, min_value - margin).otherwise(lower)
        upper = when(col("series") == name, max_value + margin).otherwise(upper)
    width = (upper - lower) / bins

    raw_bin = floor(try_divide(col("value") - lower + TOLERANCE, width)) + 1
    by_bin = weights.groupBy(
        "series", least(raw_bin, lit(bins)).cast("int").alias("bin")
    )
    counts = map_from_entries(collect_list(struct("bin", "weight"))).alias("counts")
    per_series = (
        by_bin.agg(F.sum("weight").alias("weight")).groupBy("series").agg(counts)
    )
    bin_number = col("bin")
    return per_series.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        "series",
        "bin",
        (lower + (bin_number - 1) * width).alias("lower_edge"),
        when(bin_number == bins, upper)
        .otherwise(lower + bin_number * width)
        .alias("upper_edge"),
        zeroifnull(try_element_at("counts", bin_number)).alias("row_count"),
    )


def _table_name(name: str) -> Column:
    return lit(name).alias("table_name")
