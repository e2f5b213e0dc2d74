"""Row numbering and assignment without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def assign_sequence_ids(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids in the given order. The ordering should have no ties."""
    sorted_df = _sort_into_partitions(df, order_by)
    sequence_id = _partition_offsets(sorted_df, lit(1)) + col("_place") + start
    return sorted_df.select(*df.columns, sequence_id.alias(output_col))


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], count: Column, output_col: str
) -> DataFrame:
    """Add a global running total of ``count``, including the current row."""
    sorted_df = _sort_into_partitions(df, order_by)
    window = (
        Window.partitionBy("_run")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _partition_offsets(sorted_df, count) + F.sum(count).over(window)
    return sorted_df.select(*df.columns, total.alias(output_col))


def _sort_into_partitions(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition id and index within it.

    Spark samples the data to choose range boundaries, so recomputation could change them.
    Materializing the result keeps the ids and indexes stable across task failures and retries.
    """
    index_cols = {
        "_run": spark_partition_id(),
        "_place": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumns(index_cols), "sorted-runs")


def _partition_offsets(sorted_df: DataFrame, count: Column) -> Column:
    """Sum ``count`` over preceding partitions, collecting only one row per shuffle partition."""
    sums = dict(sorted_df.groupBy("_run").agg(F.sum(count)).collect())
    offsets = accumulate(
        (sums.get(i, 0) for i in range(max(sums, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_run]")


def expand_series(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 1. A null count or one below 1 drops it."""
    return df.filter(count >= 1).withColumn(
        output_col, explode(sequence(lit(1), count))
    )


def round_robin_assign(
    df: DataFrame, pool_df: DataFrame, group_col: str, member_col: str, index: Column
) -> DataFrame:
    """Assign each row a member of its group's pool in round-robin order, and add ``pool_size``.

    A pool is a group's distinct non-null members in ascending order. ``index`` is zero-based and
    taken modulo the pool size. Rows whose group has no pool are kept with a null member.
    """
    members = pool_df.select(group_col, member_col).dropna().distinct()
    indexed_members = assign_sequence_ids(members, [group_col, member_col], "_seat")
    pool_stats = indexed_members.groupBy(group_col).agg(
        F.min("_seat").alias("_first_seat"), F.count("*").cast("int").alias("pool_size")
    )
    indexed_df = lookup_join(df, pool_stats, group_col).withColumn(
        "_seat", col("_first_seat") + pmod(index, col("pool_size"))
    )
    assigned_df = lookup_join(
        indexed_df, indexed_members.select("_seat", member_col), "_seat"
    )
    return assigned_df.select(
        *df.columns, zeroifnull("pool_size").alias("pool_size"), member_col
    )


def cross_join_template(
    template_df: DataFrame, target_df: DataFrame, num_buckets: int = 16
) -> DataFrame:
    """Cross join the target rows with the template rows.

    Use this when the result is inherently a Cartesian product, such as a menu for each branch.
    Both sides are hashed into buckets, and each bucket pair gets its own join key. Neither side is
    broadcast or held in full by one task, and the cost is proportional to the output size.
    """
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))

    def add_bucket_keys(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, pmod(F.hash(*df.columns), lit(num_buckets))
        )
        return bucketed_df.withColumn(other_bucket_col, all_buckets)

    join_keys = ["_target_slice", "_template_slice"]
    return (
        add_bucket_keys(target_df, *join_keys)
        .join(add_bucket_keys(template_df, *reversed(join_keys)), join_keys)
        .drop(*join_keys)
    )
