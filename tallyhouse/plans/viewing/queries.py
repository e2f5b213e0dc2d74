"""Predefined viewing queries over a folder of Parquet tables.

Queries that run a full job write to a scratch folder; use ``jobs`` to choose the output location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import parse_double
from tallyhouse.operators import cleaning, profiling
from tallyhouse.operators.combining import union_all
from tallyhouse.plans.viewing import charts, imputed, jobs, reports, strict
from tallyhouse.plans.viewing.reports import MINUTES_COLUMN, PROGRESS_COLUMN
from tallyhouse.plans.viewing.schema import (
    MOVIES,
    REVIEWS,
    TABLES,
    USERS,
    WATCH_HISTORY,
)
from tallyhouse.sources.files import ParquetTables, read_table
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.spec import TableSpec


def read_strict(
    spark: SparkSession, folder: str, spec: TableSpec, *columns: str
) -> DataFrame:
    """Read a raw table, or the given columns of it, and apply strict cleaning."""
    return strict.clean(
        spec.name, read_table(spark, folder, spec).select(*(columns or "*"))
    )


def viewing_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict job and return all metrics from its six reports."""
    return jobs.summarize_strict_reports(
        jobs.run_strict(spark, folder, create_scratch_folder(spark, "strict"))
    )


def viewing_imputed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the imputed job and return the data for its five charts."""
    return jobs.summarize_imputed_charts(
        jobs.run_imputed(spark, folder, create_scratch_folder(spark, "imputed"))
    )


def conversion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, converted and rejected raw values per typed column under strict cleaning."""
    return strict.conversion_losses(ParquetTables(spark, folder, TABLES))


def strict_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all user rows, validated and typed."""
    return read_strict(spark, folder, USERS)


def strict_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return all movie rows, validated and typed."""
    return read_strict(spark, folder, MOVIES)


def strict_watch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all session rows, validated and typed."""
    return read_strict(spark, folder, WATCH_HISTORY)


def strict_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all review rows, validated and typed."""
    return read_strict(spark, folder, REVIEWS)


def imputed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated, imputed users with a valid age, adding an age group."""
    return imputed.users(read_table(spark, folder, USERS))


def imputed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated movies with missing genres and content types filled."""
    return imputed.movies(read_table(spark, folder, MOVIES))


def imputed_watch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated, imputed sessions with a valid duration and progress."""
    return imputed.watch_history(read_table(spark, folder, WATCH_HISTORY))


def imputed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated reviews with a valid rating."""
    return imputed.reviews(read_table(spark, folder, REVIEWS))


def enrich_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Join imputed sessions with their user and movie attributes."""
    user_columns = ["user_id", "subscription_plan", "country"]
    return imputed.enrich_sessions(
        *_read_imputed_tables(spark, folder, None, user_columns)
    )


def stage_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and column counts per table at the raw, cleaned and joined stages."""
    raw_tables = ParquetTables(spark, folder, TABLES)
    sessions, users, movies = _read_imputed_tables(spark, folder, None, None)
    stages = {
        "raw": raw_tables,
        "cleaned": dict(
            zip(raw_tables, (users, movies, sessions, imputed_reviews(spark, folder)))
        ),
        "joined": {
            "enriched_sessions": imputed.enrich_sessions(sessions, users, movies)
        },
    }
    return union_all(
        profiling.table_shapes(tables).select(lit(stage).alias("stage"), "*")
        for stage, tables in stages.items()
    )


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw users by email, keeping the first row in ``user_id`` order."""
    return cleaning.keep_first_per_key(
        read_table(spark, folder, USERS), ["email"], order_by=["user_id"]
    )


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose monthly spend is not an outlier, along with the IQR bounds used."""
    user_spend = read_table(spark, folder, USERS).select(
        "user_id", "email", "monthly_spend"
    )
    user_spend = cleaning.apply_rules(user_spend, {"monthly_spend": parse_double})
    return cleaning.iqr_filter(user_spend, "monthly_spend")


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30-bin histograms of imputed watch time and strictly cleaned ages."""
    minutes_series = charts.watch_minutes_series(
        _build_session_mix(spark, folder, MINUTES_COLUMN)
    )
    age_series = charts.age_series(read_strict(spark, folder, USERS, "age"))
    return profiling.histogram({"watch_minutes": minutes_series, "age": age_series})


def watch_time_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total watch time per subscription plan."""
    sessions = read_strict(spark, folder, WATCH_HISTORY, "user_id", MINUTES_COLUMN)
    return reports.watch_time_by_plan(sessions, _read_user_plans(spark, folder))


def avg_watch_time_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean session duration per genre."""
    sessions = read_strict(spark, folder, WATCH_HISTORY, "movie_id", MINUTES_COLUMN)
    return reports.avg_watch_time_by_genre(sessions, _read_movie_genres(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten genres by total watch time."""
    sessions = read_strict(spark, folder, WATCH_HISTORY, "movie_id", MINUTES_COLUMN)
    return reports.top_genres(sessions, _read_movie_genres(spark, folder))


def users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count user rows per country after normalizing country aliases."""
    return reports.users_by_country(read_strict(spark, folder, USERS, "country"))


def avg_rating_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean review rating per device."""
    ratings = read_strict(spark, folder, REVIEWS, "device_type", "rating")
    return reports.avg_rating_by_device(ratings)


def engagement_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session count, mean duration and mean progress per age group."""
    sessions = read_strict(
        spark,
        folder,
        WATCH_HISTORY,
        "session_id",
        "user_id",
        MINUTES_COLUMN,
        PROGRESS_COLUMN,
    )
    return reports.engagement_by_age(
        sessions, read_strict(spark, folder, USERS, "user_id", "age")
    )


def engagement_by_period(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Compute engagement per month, plan and device within an inclusive date range."""
    sessions = read_strict(spark, folder, WATCH_HISTORY)
    return reports.engagement_by_period(
        sessions, _read_user_plans(spark, folder), start_date, end_date
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each monthly subscriber cohort that is active in each month."""
    sessions = read_strict(spark, folder, WATCH_HISTORY, "user_id", "watch_date")
    users = read_strict(spark, folder, USERS, "user_id", "subscription_start_date")
    return reports.cohort_retention(sessions, users)


def rfm_scores(
    spark: SparkSession, folder: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Score each user's recency, frequency and spend from 1 to 5."""
    sessions = read_strict(spark, folder, WATCH_HISTORY, "user_id", "watch_date")
    users = read_strict(spark, folder, USERS, "user_id", "monthly_spend")
    return reports.rfm_scores(sessions, users, as_of)


def compare_cleaning_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare session counts and watch time per plan between the strict and imputed tables."""
    sessions = read_strict(spark, folder, WATCH_HISTORY, "user_id", MINUTES_COLUMN)
    session_mix = _build_session_mix(spark, folder, "subscription_plan")
    return charts.compare_cleaning_methods(
        sessions, _read_user_plans(spark, folder), session_mix
    )


def imputed_watch_time_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total watch time per plan from the imputed tables."""
    return charts.watch_time_by_plan(
        _build_session_mix(spark, folder, "subscription_plan")
    )


def imputed_avg_watch_time_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean session duration per genre from the imputed tables."""
    return charts.avg_watch_time_by_genre(
        _build_session_mix(spark, folder, "genre_primary")
    )


def imputed_avg_rating_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per device from deduplicated reviews with a valid rating."""
    reviews = imputed.reviews(read_table(spark, folder, REVIEWS), keep=["device_type"])
    return charts.avg_rating_by_device(reviews)


def imputed_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries by user count in the imputed users table."""
    users = imputed.users(read_table(spark, folder, USERS), keep=["user_id", "country"])
    return charts.top_countries(users)


def genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's share of watch time by age group, gender and country."""
    columns = (["user_id", "movie_id"], ["user_id", "gender", "country"])
    return charts.genre_preferences(*_read_imputed_tables(spark, folder, *columns))


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the five columns to be imputed."""
    sessions = read_table(spark, folder, WATCH_HISTORY)
    users = read_table(spark, folder, USERS)
    return imputed.approximate_quartiles(sessions, users)


def approx_title_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct viewer and session counts per movie."""
    sessions = read_strict(
        spark, folder, WATCH_HISTORY, "movie_id", "user_id", "session_id"
    )
    return reports.title_reach(sessions)


def _read_user_plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_strict(spark, folder, USERS, "user_id", "subscription_plan")


def _read_movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return read_strict(spark, folder, MOVIES, "movie_id", "genre_primary")


def _build_session_mix(
    spark: SparkSession, folder: str, group_column: str
) -> DataFrame:
    columns = (["user_id", "movie_id"], ["user_id", "subscription_plan"])
    return charts.session_mix(
        *_read_imputed_tables(spark, folder, *columns), [group_column]
    )


def _read_imputed_tables(
    spark: SparkSession,
    folder: str,
    session_columns: Sequence[str] | None,
    user_columns: Sequence[str] | None,
) -> list[DataFrame]:
    """Return cleaned sessions, users and movies, computing session and user medians concurrently."""
    steps = [
        partial(
            imputed.watch_history,
            read_table(spark, folder, WATCH_HISTORY),
            session_columns,
        ),
        partial(imputed.users, read_table(spark, folder, USERS), user_columns),
        partial(imputed.movies, read_table(spark, folder, MOVIES)),
    ]
    return run_concurrently(spark, steps)
