"""Reports over the strictly cleaned tables.

These tables retain duplicates, so a session counts once per matching user or movie row. To avoid
join fan-out, users and movies are pre-aggregated to a ``copies`` count that is used to weight the
sessions. A heavily duplicated join key therefore costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    months_between,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tallyhouse.functions.bands import age_band_closed
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import mean, round_money, percent, ratio
from tallyhouse.operators.cleaning import TOLERANCE
from tallyhouse.operators.combining import lookup_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.scratch import materialize

MINUTES_COLUMN = "watch_duration_minutes"
PROGRESS_COLUMN = "progress_percentage"

# Each theta sketch retains 2 ** 14 hashes: exact up to that many IDs, with a 0.8% error beyond.
_SKETCH_BITS = 14


def count_duplicates(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by the given columns and return each group's row count as ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def aggregate_watch_time(
    sessions: DataFrame, dimension_df: DataFrame, join_key: str, group_column: str
) -> DataFrame:
    """Compute ``timed_sessions`` and total ``minutes``, grouped by a user or movie attribute."""
    totals = sessions.groupBy(join_key).agg(
        count(MINUTES_COLUMN).alias("timed"), F.sum(MINUTES_COLUMN).alias("sum")
    )
    return (
        count_duplicates(dimension_df, join_key, group_column)
        .join(totals.filter("timed > 0"), join_key)
        .groupBy(group_column)
        .agg(
            _weighted_sum("timed").alias("timed_sessions"),
            _weighted_sum("sum").alias("minutes"),
        )
    )


def watch_time_by_plan(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute total watch time per subscription plan, sorted descending."""
    return _rank_by_watch_time(sessions, users, "user_id", "subscription_plan")


def top_genres(sessions: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top genres by total watch time, breaking ties by ascending genre name."""
    return _rank_by_watch_time(sessions, movies, "movie_id", "genre_primary").limit(
        top_n
    )


def avg_watch_time_by_genre(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean session duration per genre, sorted descending."""
    avg_minutes = ratio(col("minutes"), col("timed_sessions")).alias(
        "average_watch_time_minutes"
    )
    genre_totals = aggregate_watch_time(sessions, movies, "movie_id", "genre_primary")
    return _sort_by_first_measure(genre_totals.select("genre_primary", avg_minutes))


def users_by_country(users: DataFrame) -> DataFrame:
    """Count user rows per country, including null, sorted descending."""
    return _sort_by_first_measure(
        users.groupBy("country").agg(count("*").alias("user_count"))
    )


def avg_rating_by_device(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating per device, sorted descending. Devices with no ratings are dropped."""
    device_ratings = reviews.groupBy("device_type").agg(
        mean(col("rating")).alias("average_rating")
    )
    return _sort_by_first_measure(device_ratings.dropna(subset="average_rating"))


def engagement_by_age(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute distinct sessions, mean duration and mean progress per age group, excluding null ages."""
    age_group = age_band_closed(col("age")).alias("age_group")
    user_weights = count_duplicates(users.dropna(subset="age"), "user_id", age_group)
    engagement = _preaggregate_engagement(
        lookup_join(sessions, user_weights, "user_id", "inner"), ["age_group"]
    ).agg(
        count("session_id").alias("total_sessions"),
        _weighted_mean(MINUTES_COLUMN).alias("average_watch_time_minutes"),
        _weighted_mean(PROGRESS_COLUMN).alias("average_progress_percentage"),
    )
    return _sort_by_first_measure(engagement)


def engagement_by_period(
    sessions: DataFrame, users: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate sessions, viewers, watch time and progress by month, plan and device in a date range."""
    period_sessions = sessions.filter(col("watch_date").between(start_date, end_date))
    user_weights = count_duplicates(users, "user_id", "subscription_plan")
    weighted_df = lookup_join(
        period_sessions.select("*", _watch_month()), user_weights, "user_id", "inner"
    )
    group_columns = ["watch_month", "subscription_plan", "device_type"]
    return _preaggregate_engagement(
        weighted_df, group_columns, also_by=["user_id"]
    ).agg(
        count("session_id").alias("sessions"),
        count("user_id").alias("viewers"),
        round_money(_weighted_sum(MINUTES_COLUMN)).alias("total_watch_time_minutes"),
        _weighted_mean(PROGRESS_COLUMN).alias("average_progress_percentage"),
    )


def cohort_retention(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the percentage of each subscriber cohort active in its start month and each later one."""
    user_cohorts = (
        users.groupBy("user_id")
        .agg(month_start(F.min("subscription_start_date")).alias("cohort_month"))
        .dropna()
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = sessions.select("user_id", _watch_month()).distinct()
    months_since = (
        months_between("watch_month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = (
        active_months.join(user_cohorts, "user_id")
        .groupBy("cohort_month", "watch_month")
        .agg(count_if(col("watch_month") >= col("cohort_month")).alias("active_users"))
        .filter(col("active_users") > 0)
    )
    retention = percent(col("active_users"), col("cohort_size")).alias("retention_pct")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", months_since, "cohort_size", "active_users", retention
    )


def filter_sessions_as_of(sessions: DataFrame, as_of: date) -> DataFrame:
    """Drop sessions dated after ``as_of`` to avoid look-ahead bias. Null dates are retained."""
    return sessions.filter(col("watch_date").isNull() | (col("watch_date") <= as_of))


def rfm_scores(sessions: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Score each user's recency, frequency and monthly spend from 1 to 5, by exact quintile.

    Five is best, and equal values get equal scores. Sessions after ``as_of`` are excluded. Users
    with no sessions have a frequency of 0 and null recency, and a null spend gets a null score.
    """
    user_activity = (
        filter_sessions_as_of(sessions, as_of)
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("watch_date")).alias("recency_days"),
            count("*").alias("sessions"),
        )
    )
    user_spend = users.groupBy("user_id").agg(
        F.max("monthly_spend").alias("monthly_spend")
    )
    rfm_metrics = user_spend.dropna(subset="user_id").join(
        user_activity, "user_id", "left"
    )
    rfm_metrics = rfm_metrics.fillna({"sessions": 0})
    raw_score_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("sessions"),
        "monetary_score": col("monthly_spend"),
    }
    raw_scores = materialize(rfm_metrics, "rfm-measures").withColumns(raw_score_exprs)
    quintiles = exact_quantiles(raw_scores, list(raw_score_exprs), [0.2, 0.4, 0.6, 0.8])

    def score_by_quintile(name: str) -> Column:
        above_bounds = (col(name) > lit(bound) + TOLERANCE for bound in quintiles[name])
        return sum((is_above.cast("int") for is_above in above_bounds), start=lit(1))

    return raw_scores.withColumns(
        {name: score_by_quintile(name) for name in raw_score_exprs}
    )


def title_reach(sessions: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct viewer and session counts per movie.

    Each task shuffles one bounded-size theta sketch per movie, regardless of key skew. The
    estimates are unaffected by row order or duplicates.
    """

    def estimate_distinct_count(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_BITS))

    return (
        sessions.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("user_id").alias("approx_viewers"),
            estimate_distinct_count("session_id").alias("approx_sessions"),
        )
    )


def _preaggregate_engagement(
    weighted_df: DataFrame, group_columns: Sequence[str], also_by: Sequence[str] = ()
) -> GroupedData:
    """Pre-aggregate each group into one row per ``session_id``, plus partial sums per ``copies``.

    Each grouping set has nulls in the other's columns, so a plain count gives distinct sessions,
    and weights are applied to a few partial sums instead of to every session.
    """
    weight_keys = [*also_by, "copies"]
    grouping_sets = [[*group_columns, "session_id"], [*group_columns, *weight_keys]]
    sums = (F.sum(name).alias(name) for name in (MINUTES_COLUMN, PROGRESS_COLUMN))
    counts = (
        count(name).alias(f"{name}_count") for name in (MINUTES_COLUMN, PROGRESS_COLUMN)
    )
    agg_df = weighted_df.groupingSets(
        grouping_sets, *group_columns, "session_id", *weight_keys
    ).agg(*sums, *counts)
    return agg_df.groupBy(*group_columns)


def _rank_by_watch_time(
    sessions: DataFrame, dimension_df: DataFrame, join_key: str, group_column: str
) -> DataFrame:
    total = round_money(col("minutes")).alias("total_watch_time_minutes")
    return _sort_by_first_measure(
        aggregate_watch_time(sessions, dimension_df, join_key, group_column).select(
            group_column, total
        )
    )


def _sort_by_first_measure(report: DataFrame) -> DataFrame:
    group_column, first_measure, *_ = report.columns
    return report.orderBy(desc(first_measure), group_column)


def _watch_month() -> Column:
    return month_start(col("watch_date")).alias("watch_month")


def _weighted_sum(column: str) -> Column:
    return F.sum(col(column) * col("copies"))


def _weighted_mean(column: str) -> Column:
    return ratio(_weighted_sum(column), _weighted_sum(f"{column}_count"))
