"""Viewer segmentation using k-means on viewing frequency, recency and behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    datediff,
    least,
    lit,
    ln,
    stddev_pop,
    struct,
    zeroifnull,
)

from tallyhouse.plans.viewing.reports import MINUTES_COLUMN, PROGRESS_COLUMN

FEATURES = (
    "log_sessions",
    "recency_days",
    "avg_minutes",
    "avg_progress",
    "download_share",
)


def build_viewer_features(sessions: DataFrame, as_of: date) -> DataFrame:
    """Compute ``FEATURES`` per viewer. A feature is null if all of its input values are null."""
    features = sessions.groupBy("user_id").agg(
        ln(count("*")).alias("log_sessions"),
        datediff(lit(as_of), F.max("watch_date")).alias("recency_days"),
        avg(col(MINUTES_COLUMN).cast("double")).alias("avg_minutes"),
        avg(col(PROGRESS_COLUMN).cast("double")).alias("avg_progress"),
        avg(col("is_download").cast("int")).alias("download_share"),
    )
    return features.dropna(subset="user_id")


def assign_segments(features: DataFrame, max_segments: int = 4) -> DataFrame:
    """Assign each viewer a ``segment`` by clustering the standardised features.

    ``features`` is scanned more than once, so pass a materialised DataFrame.
    """
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()

    def standardise(name: str, mean: float | None, stddev: float | None) -> Column:
        return zeroifnull((col(name) - mean) / stddev) if stddev else lit(0.0)

    z_scores = array(
        *(standardise(name, *moments) for name, moments in zip(FEATURES, stats))
    )
    # K-means can't produce more clusters than there are distinct feature vectors.
    (k,) = features.agg(
        least(approx_count_distinct(z_scores), lit(max_segments))
    ).first()
    if k < 2:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn("features", array_to_vector(z_scores))
    kmeans = KMeans(k=k, maxIter=100, tol=0.005, seed=0, predictionCol="segment")
    return kmeans.fit(vectors).transform(vectors).drop("features")


def segment_profiles(viewers: DataFrame) -> DataFrame:
    """Return the viewer count and feature means for each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return viewers.groupBy("segment").agg(count("*").alias("viewers"), *means)
