"""Select a pivot for each cluster of near duplicates using only hash bucket membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, first, struct

from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.scratch import materialize


def choose_pivots(hashed: DataFrame, min_bucket_size: int = 2) -> DataFrame:
    """Assign a ``rank`` and a ``pivot`` to each row, given its ``id`` and ``buckets``.

    Buckets smaller than ``min_bucket_size`` are dropped, along with rows left with no buckets.
    ``rank`` is a struct of ``company`` (the total size of the row's buckets) and ``id``, and is
    highest for a cluster's original. ``pivot`` is the highest rank in any of the row's buckets.
    """
    memberships = hashed.select("id", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket").count().filter(col("count") >= min_bucket_size)
    )
    candidates = (
        lookup_join(memberships, shared_buckets, "bucket", "inner")
        .groupBy("id")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )
    memberships = materialize(candidates, "crowded").select(
        "id", struct("company", "id").alias("rank"), explode("buckets").alias("bucket")
    )
    bucket_pivots = memberships.groupBy("bucket").agg(F.max("rank").alias("pivot"))
    return (
        lookup_join(memberships, bucket_pivots, "bucket", "inner")
        .groupBy("id")
        .agg(
            collect_list("bucket").alias("buckets"),
            first("rank").alias("rank"),
            F.max("pivot").alias("pivot"),
        )
    )
