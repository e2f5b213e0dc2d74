"""Input size estimates for tuning decisions that affect performance but never results."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark derives from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Return the partition count for the target size, at least ``spark.sql.shuffle.partitions``.

    This triggers a row count, which is cheap for a materialized table.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, ceil(df.count() / rows_per_partition))
