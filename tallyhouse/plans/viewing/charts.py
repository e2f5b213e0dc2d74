"""Chart datasets for the analysis of the imputed data. Values are not rounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, try_divide, zeroifnull

from tallyhouse.operators.combining import lookup_join
from tallyhouse.plans.viewing.reports import (
    MINUTES_COLUMN,
    count_duplicates,
    aggregate_watch_time,
)

# Grouping columns for the watch time charts and for audience segmentation, respectively.
SESSION_MIX_COLUMNS = ("subscription_plan", "genre_primary", MINUTES_COLUMN)
AUDIENCE_COLUMNS = ("age_group", "gender", "country")


def session_mix(
    sessions: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    group_columns: Sequence[str] = SESSION_MIX_COLUMNS,
) -> DataFrame:
    """Aggregate ``sessions`` and ``minutes`` by some or all of ``SESSION_MIX_COLUMNS``.

    Every watch time chart can be derived from this small table. The totals match those of
    ``enrich_sessions``, but duplicate ids become weights, so the enriched rows are never built.
    """
    plans = count_duplicates(users, "user_id", "subscription_plan").withColumnRenamed(
        "copies", "users"
    )
    genres = count_duplicates(movies, "movie_id", "genre_primary").withColumnRenamed(
        "copies", "titles"
    )
    weight = col("users") * col("titles")
    return (
        lookup_join(
            lookup_join(sessions, plans, "user_id", "inner"),
            genres,
            "movie_id",
            "inner",
        )
        .groupBy(*group_columns)
        .agg(
            F.sum(weight).alias("sessions"),
            F.sum(weight * col(MINUTES_COLUMN)).alias("minutes"),
        )
    )


def genre_preferences(
    sessions: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each audience's watch time share per genre and its ``lift`` over the overall share.

    An audience is a value of one of the ``AUDIENCE_COLUMNS``, including null. Sessions are
    pre-aggregated by user and genre, so only those totals are joined to each user's three audiences.
    """
    weight = col("copies")
    genres = count_duplicates(movies, "movie_id", "genre_primary")
    user_genre_totals = (
        lookup_join(sessions, genres, "movie_id", "inner")
        .groupBy("user_id", "genre_primary")
        .agg(
            F.sum(weight).alias("sessions"),
            F.sum(weight * col(MINUTES_COLUMN)).alias("minutes"),
        )
    )
    user_audiences = users.unpivot(
        "user_id", list(AUDIENCE_COLUMNS), "dimension", "audience"
    )
    audience_genre_totals = (
        user_genre_totals.join(
            count_duplicates(user_audiences, *user_audiences.columns), "user_id"
        )
        .groupBy("dimension", "audience", "genre_primary")
        .agg(
            F.sum(weight * col("sessions")).alias("sessions"),
            count("*").alias("viewers"),
            F.sum(weight * col("minutes")).alias("watch_minutes"),
        )
    )

    def sum_minutes_by(*columns: str) -> Column:
        return F.sum("watch_minutes").over(Window.partitionBy("dimension", *columns))

    share = try_divide("watch_minutes", sum_minutes_by("audience"))
    overall_share = try_divide(sum_minutes_by("genre_primary"), sum_minutes_by())
    return audience_genre_totals.withColumns(
        {"watch_share": share, "lift": try_divide(share, overall_share)}
    )


def watch_time_by_plan(session_totals: DataFrame) -> DataFrame:
    """Return total watch time per non-null plan, in descending order."""
    return (
        session_totals.dropna(subset="subscription_plan")
        .groupBy("subscription_plan")
        .agg(F.sum("minutes").alias("total_watch_time_minutes"))
        .orderBy(desc("total_watch_time_minutes"), "subscription_plan")
    )


def avg_watch_time_by_genre(session_totals: DataFrame) -> DataFrame:
    """Return the average session duration per genre, in descending order."""
    return (
        session_totals.groupBy("genre_primary")
        .agg((F.sum("minutes") / F.sum("sessions")).alias("average_watch_time_minutes"))
        .orderBy(desc("average_watch_time_minutes"), "genre_primary")
    )


def avg_rating_by_device(reviews: DataFrame) -> DataFrame:
    """Return the average rating per device type, in descending order."""
    device_ratings = reviews.groupBy("device_type").agg(
        avg("rating").alias("average_rating")
    )
    return device_ratings.orderBy(desc("average_rating"), "device_type")


def top_countries(users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top countries by user count, ignoring null countries and ids. Ties sort by name."""
    return (
        users.dropna(subset="country")
        .groupBy("country")
        .agg(count("user_id").alias("user_count"))
        .orderBy(desc("user_count"), "country")
        .limit(top_n)
    )


def watch_minutes_series(session_totals: DataFrame) -> DataFrame:
    """Return session durations, weighted by session count, as histogram input."""
    return session_totals.select(
        col(MINUTES_COLUMN).alias("value"), col("sessions").alias("weight")
    )


def age_series(users: DataFrame) -> DataFrame:
    """Return the ages of all users as histogram input."""
    return users.select(col("age").alias("value"), lit(1).alias("weight"))


def compare_cleaning_methods(
    strict_sessions: DataFrame,
    strict_users: DataFrame,
    imputed_session_totals: DataFrame,
) -> DataFrame:
    """Compare session counts and minutes per plan between the two cleaning methods."""
    strict = aggregate_watch_time(
        strict_sessions, strict_users, "user_id", "subscription_plan"
    ).select(
        "subscription_plan",
        col("timed_sessions").alias("strict_rows"),
        col("minutes").cast("double").alias("strict_minutes"),
    )
    imputed = imputed_session_totals.dropna(subset="subscription_plan").select(
        "subscription_plan",
        col("sessions").alias("imputed_rows"),
        col("minutes").alias("imputed_minutes"),
    )
    combined = strict.unionByName(imputed, allowMissingColumns=True)
    return (
        combined.groupBy("subscription_plan")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]))
        .withColumn("minutes_ratio", try_divide("imputed_minutes", "strict_minutes"))
    )
