"""Daily demand forecasts per genre, using weekly exponential smoothing and weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.operators.combining import lookup_join

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85

# Session count at which a genre's weekday profile has the same weight as the all-genre prior.
PROFILE_PRIOR_SESSIONS = 2_000

PROFILE_WEEKS = 52
BASELINE_DAYS = 28


def title_genres(movies: DataFrame) -> DataFrame:
    """Return one genre per title, taking the first in sort order if its rows conflict."""
    titles = movies.dropna(subset="movie_id").groupBy("movie_id")
    return titles.agg(F.min("genre_primary").alias("genre_primary"))


def daily_demand(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ``sessions`` per genre and day, omitting days with no sessions."""
    return (
        lookup_join(sessions, title_genres(movies), "movie_id", "inner")
        .groupBy("genre_primary", "watch_date")
        .agg(count("watch_date").alias("sessions"))
        .filter(col("sessions") > 0)
    )


def forecast_demand(demand: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for each genre with earlier ``daily_demand``.

    Each row has ``forecast_sessions``, ``actual_sessions`` (0 where ``demand`` has no row) and
    ``baseline_sessions``, the unweighted daily mean of the four weeks before ``start_date``.
    """
    days_back = datediff(lit(start_date), "watch_date") - 1
    history = demand.filter(days_back >= 0).withColumn(
        "weeks_back", floor(days_back / 7)
    )
    sessions = col("sessions")
    weeks_back = col("weeks_back")

    # Days without sessions have no row, so normalise by the weights of all weeks since the first.
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max(weeks_back) + 1)) / (1 - WEEKLY_DECAY)
    recent_sessions = F.sum(when(days_back < BASELINE_DAYS, sessions).otherwise(0))
    levels = history.groupBy("genre_primary").agg(
        (F.sum(sessions * F.pow(WEEKLY_DECAY, weeks_back)) / total_weight).alias(
            "weekly_level"
        ),
        (recent_sessions / BASELINE_DAYS).alias("baseline_sessions"),
    )
    weekday_profiles = _with_weekday_shares(
        levels, history.filter(weeks_back < PROFILE_WEEKS)
    )

    offset = explode(sequence(lit(0), lit(days - 1))).alias("offset")
    horizon = (
        weekday_profiles.select("*", offset)
        .withColumn("watch_date", date_add(lit(start_date), col("offset")))
        .filter(F.weekday("watch_date") == col("weekday"))
    )
    return horizon.join(demand, ["genre_primary", "watch_date"], "left").select(
        "genre_primary",
        "watch_date",
        zeroifnull(sessions).alias("actual_sessions"),
        "baseline_sessions",
        (col("weekly_level") * col("share")).alias("forecast_sessions"),
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Return the total absolute errors of the forecast and the baseline, and their ratio."""
    forecast_error = F.sum(F.abs(col("forecast_sessions") - col("actual_sessions")))
    baseline_error = F.sum(F.abs(col("baseline_sessions") - col("actual_sessions")))
    return forecast.agg(
        forecast_error.alias("forecast_error"),
        baseline_error.alias("baseline_error"),
        try_divide(forecast_error, baseline_error).alias("error_ratio"),
    )


def _with_weekday_shares(genres: DataFrame, history: DataFrame) -> DataFrame:
    """Expand each genre to one row per ``weekday``, with that day's ``share`` of weekly demand."""
    weekday = F.weekday("watch_date").alias("weekday")
    genre_totals = history.groupBy("genre_primary", weekday).agg(
        F.sum("sessions").alias("own")
    )
    pooled_totals = history.groupBy(weekday).agg(F.sum("sessions").alias("pooled"))
    window = Window.partitionBy("genre_primary")
    # Add-one smoothing gives a uniform profile when the history is empty.
    smoothed_count = zeroifnull("pooled") + 1
    prior = PROFILE_PRIOR_SESSIONS * smoothed_count / F.sum(smoothed_count).over(window)
    observed = zeroifnull("own")
    return (
        genres.withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .join(pooled_totals, "weekday", "left")
        .join(genre_totals, ["genre_primary", "weekday"], "left")
        .withColumn(
            "share",
            (observed + prior)
            / (F.sum(observed).over(window) + PROFILE_PRIOR_SESSIONS),
        )
    )
