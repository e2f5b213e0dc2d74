"""Exact and approximate column quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tallyhouse.operators.numbering import with_running_total

# Maximum number of distinct values for computing quantiles in a single task.
MAX_TASK_VALUES = 200_000

Quantiles = dict[str, list[float | None]]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_task_values: int = MAX_TASK_VALUES,
) -> Quantiles:
    """Return linearly interpolated quantiles of each column's non-null values (None if empty).

    Spark's ``percentile`` buffers every distinct value in one task. The rows are therefore first
    aggregated to a frequency table, which is usually small for measured quantities. If it fits in
    ``max_task_values`` rows, one task handles it; otherwise it is ranked across the cluster.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    values = numeric_df.unpivot([], list(columns), "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(count("*").alias("copies"))
    summary = (
        counts.limit(max_task_values + 1)
        .groupBy("column_name")
        .agg(
            F.percentile("value", list(probabilities), col("copies")).alias(
                "quantiles"
            ),
            count("*").alias("distinct_values"),
        )
        .collect()
    )
    if sum(row.distinct_values for row in summary) <= max_task_values:
        quantiles = {row.column_name: row.quantiles for row in summary}
    else:
        quantiles = _quantiles_by_rank(
            counts.filter(col("value").isNotNull()), probabilities
        )
    return {
        name: quantiles.get(name) or [None] * len(probabilities) for name in columns
    }


def _quantiles_by_rank(counts: DataFrame, probabilities: Sequence[float]) -> Quantiles:
    """Rank the values of all columns and interpolate each quantile between its adjacent ranks."""
    ranked = with_running_total(
        counts, ["column_name", "value"], col("copies"), "last_rank"
    )
    ranked = ranked.withColumn("first_rank", col("last_rank") - col("copies") + 1)
    ranges = (
        ranked.groupBy("column_name")
        .agg(F.min("first_rank"), F.max("last_rank"))
        .collect()
    )

    bounds = {}
    for name, first, last in ranges:
        for p in probabilities:
            weight, offset = math.modf(p * (last - first))
            bounds[name, p] = (
                first + int(offset),
                min(first + int(offset) + 1, last),
                weight,
            )
    if not bounds:
        return {}
    ranks = sorted(
        {rank for lower, upper, _ in bounds.values() for rank in (lower, upper)}
    )
    conditions = (
        lit(rank).between(col("first_rank"), col("last_rank")) for rank in ranks
    )
    values = ranked.agg(
        *(F.max(when(cond, col("value"))) for cond in conditions)
    ).first()
    value_by_rank = dict(zip(ranks, values))

    def interpolate(lower: int, upper: int, weight: float) -> float:
        if value_by_rank[lower] == value_by_rank[upper]:
            return value_by_rank[lower]
        return (1 - weight) * value_by_rank[lower] + weight * value_by_rank[upper]

    return {
        name: [interpolate(*bounds[name, p]) for p in probabilities]
        for name, _, _ in ranges
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
    relative_error: float = 0.001,
) -> DataFrame:
    """Return one row per column and percentile, estimated in one pass with a mergeable sketch.

    Each ``estimate`` has a rank error of at most ``relative_error`` times its ``value_count``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    # Merging the sketches of many tasks can double their error.
    accuracy = math.ceil(2 / relative_error)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .withColumn("estimate", get("estimates", "index"))
        .select("column_name", "percent", "value_count", "estimate")
    )
