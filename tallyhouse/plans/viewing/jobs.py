"""The strict and imputed viewing jobs. Each reads raw exports and publishes to a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators import profiling
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.reshaping import unpivot_report
from tallyhouse.plans.viewing import charts, imputed, reports, strict
from tallyhouse.plans.viewing.schema import (
    MOVIES,
    REVIEWS,
    TABLES,
    USERS,
    WATCH_HISTORY,
)
from tallyhouse.sources.files import read_exports
from tallyhouse.sources.scratch import cleans_up
from tallyhouse.sources.warehouse import Snapshot, Warehouse

STRICT_REPORTS = (
    "watch_time_by_plan",
    "avg_watch_time_by_genre",
    "users_by_country",
    "avg_rating_by_device",
    "engagement_by_age",
    "top_genres",
)

# The (label column, value column) of each bar chart.
CHART_AXES = {
    "watch_time_by_plan": ("subscription_plan", "total_watch_time_minutes"),
    "avg_watch_time_by_genre": ("genre_primary", "average_watch_time_minutes"),
    "avg_rating_by_device": ("device_type", "average_rating"),
    "top_countries": ("country", "user_count"),
    "watch_time_distribution": ("bin", "row_count"),
}


@cleans_up
def run_strict(spark: SparkSession, input_folder: str, output_folder: str) -> Snapshot:
    """Cast the four exports to typed tables without dropping rows, then build reports from them.

    Publishes one snapshot with the typed tables under their source names, the ``STRICT_REPORTS``,
    and the profiling tables ``raw_shapes``, ``typed_columns`` and a ``preview_<table>`` per export.
    """
    raw_tables = read_exports(spark, input_folder, TABLES)
    load = Warehouse(spark, output_folder).begin()
    load.write_all(
        {
            **{name: strict.clean(name, df) for name, df in raw_tables.items()},
            **{
                f"preview_{name}": profiling.preview(df, order_by=df.columns)
                for name, df in raw_tables.items()
            },
            "raw_shapes": profiling.table_shapes(raw_tables),
        }
    )
    typed_tables = {name: load.read(name) for name in raw_tables}
    users, movies, sessions, reviews = typed_tables.values()
    load.write_reports(
        {
            "watch_time_by_plan": reports.watch_time_by_plan(sessions, users),
            "avg_watch_time_by_genre": reports.avg_watch_time_by_genre(
                sessions, movies
            ),
            "users_by_country": reports.users_by_country(users),
            "avg_rating_by_device": reports.avg_rating_by_device(reviews),
            "engagement_by_age": reports.engagement_by_age(sessions, users),
            "top_genres": reports.top_genres(sessions, movies),
            "typed_columns": profiling.describe_schemas(typed_tables),
        }
    )
    return load.publish()


def summarize_strict_reports(snapshot: Snapshot) -> DataFrame:
    """Unpivot and union the stored strict reports, keyed by ``report``, ``label`` and ``measure``."""
    return union_all(
        unpivot_report(name, snapshot.read(name), ["label"]) for name in STRICT_REPORTS
    )


@cleans_up
def run_imputed(spark: SparkSession, input_folder: str, output_folder: str) -> Snapshot:
    """Deduplicate, impute and join the four exports, then compute the data for five charts.

    Publishes one snapshot with the cleaned tables under their source names, ``enriched_sessions``,
    the charts in ``CHART_AXES``, and the profiling tables ``raw_profile``, ``raw_columns`` and
    ``cleaned_shapes``.
    """
    raw_tables = read_exports(spark, input_folder, TABLES)
    load = Warehouse(spark, output_folder).begin()
    steps = {
        WATCH_HISTORY.name: partial(
            imputed.watch_history, raw_tables[WATCH_HISTORY.name]
        ),
        USERS.name: partial(imputed.users, raw_tables[USERS.name]),
        MOVIES.name: partial(imputed.movies, raw_tables[MOVIES.name]),
        REVIEWS.name: partial(imputed.reviews, raw_tables[REVIEWS.name]),
        "raw_profile": partial(profiling.table_profile, raw_tables),
        "raw_columns": partial(profiling.null_profile, raw_tables),
    }

    def write_table(name: str) -> None:
        load.write(name, steps[name]())

    run_concurrently(spark, (partial(write_table, name) for name in steps))

    cleaned_tables = {name: load.read(name) for name in raw_tables}
    users, movies, sessions, reviews = cleaned_tables.values()
    load.write_all(
        {
            "enriched_sessions": imputed.enrich_sessions(sessions, users, movies),
            "session_mix": charts.session_mix(sessions, users, movies),
        }
    )
    session_mix = load.read("session_mix")
    minutes_series = charts.watch_minutes_series(session_mix)
    cleaned_tables["enriched_sessions"] = load.read("enriched_sessions")
    load.write_reports(
        {
            "watch_time_by_plan": charts.watch_time_by_plan(session_mix),
            "avg_watch_time_by_genre": charts.avg_watch_time_by_genre(session_mix),
            "avg_rating_by_device": charts.avg_rating_by_device(reviews),
            "top_countries": charts.top_countries(users),
            "watch_time_distribution": profiling.histogram(
                {"watch_minutes": minutes_series}
            ),
            "cleaned_shapes": profiling.table_shapes(cleaned_tables),
        }
    )
    return load.publish()


def summarize_imputed_charts(snapshot: Snapshot) -> DataFrame:
    """Unpivot and union the stored chart data, keyed by ``report`` and ``label``."""
    return union_all(
        unpivot_report(
            name, snapshot.read(name).select(*axes), ["label"], "double"
        ).drop("measure")
        for name, axes in CHART_AXES.items()
    )
