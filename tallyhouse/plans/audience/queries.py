"""Preconfigured queries that run the audience models on a folder of Parquet tables.

They use fixed dates and a scratch warehouse; use ``jobs`` to configure either.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audience import jobs, launches
from tallyhouse.plans.viewing.queries import read_strict
from tallyhouse.plans.viewing.schema import MOVIES, REVIEWS, USERS, WATCH_HISTORY
from tallyhouse.sources.warehouse import Warehouse

LAST_DAY = date(2025, 12, 31)
RECOMMEND_FROM = date(2025, 10, 1)
FORECAST_FROM = date(2025, 12, 4)

# Launch dates with a full 90 days of viewing history, and the start of the holdout period.
LAUNCH_DATE_RANGE = (date(2024, 1, 1), date(2025, 10, 3))
LAUNCHES_HELD_OUT_FROM = date(2025, 4, 1)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's churn probability."""
    users = read_strict(spark, folder, USERS)
    sessions = read_strict(spark, folder, WATCH_HISTORY)
    return jobs.run_churn(Warehouse.scratch(spark), users, sessions, LAST_DAY)


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sentiment of each review, whether or not its label is valid."""
    reviews = read_strict(
        spark, folder, REVIEWS, "review_id", "review_text", "sentiment"
    )
    return jobs.run_sentiment(Warehouse.scratch(spark), reviews)


def title_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen titles per viewer, as of the start of the last quarter."""
    sessions, movies = _read_plays_and_genres(spark, folder)
    return jobs.run_recommendations(
        Warehouse.scratch(spark), sessions, movies, RECOMMEND_FROM
    )


def genre_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecast of daily sessions per genre over the last four weeks."""
    sessions, movies = _read_plays_and_genres(spark, folder)
    return jobs.run_forecast(Warehouse.scratch(spark), sessions, movies, FORECAST_FROM)


def viewer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each viewer's features and assign the viewer to one of four segments."""
    sessions = read_strict(spark, folder, WATCH_HISTORY)
    return jobs.run_segments(Warehouse.scratch(spark), sessions, LAST_DAY)


def title_launch_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each new title's later audience from its first two weeks."""
    sessions = read_strict(
        spark, folder, WATCH_HISTORY, "user_id", "movie_id", "watch_date"
    )
    movies = read_strict(spark, folder, MOVIES, "movie_id", "added_to_platform")
    titles = launches.launch_audiences(
        sessions, movies, *LAUNCH_DATE_RANGE, LAUNCHES_HELD_OUT_FROM
    )
    return jobs.run_launch_outlook(Warehouse.scratch(spark), titles)


def _read_plays_and_genres(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_strict(spark, folder, WATCH_HISTORY, "user_id", "movie_id", "watch_date"),
        read_strict(spark, folder, MOVIES, "movie_id", "genre_primary"),
    )
