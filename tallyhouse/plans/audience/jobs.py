"""Jobs that train the audience models on strictly cleaned tables and publish the results.

Each job returns its main output table. Its report and model, if any, are stored alongside it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.plans.audience import (
    churn,
    forecast,
    launches,
    recommendations,
    segments,
    sentiment,
)
from tallyhouse.sources.scratch import cleans_up, materialize
from tallyhouse.sources.warehouse import Warehouse


@cleans_up
def run_churn(
    warehouse: Warehouse,
    users: DataFrame,
    sessions: DataFrame,
    as_of: date,
    retrain: bool = True,
) -> DataFrame:
    """Publish ``churn_scores`` using a retrained model or the warehouse's current one."""
    subscribers = materialize(
        churn.build_subscriber_features(users, sessions, as_of), "subscribers"
    )
    model = (
        churn.train(warehouse, subscribers)
        if retrain
        else churn.load_current_model(warehouse)
    )
    return warehouse.replace({"churn_scores": churn.score(model, subscribers)}).read(
        "churn_scores"
    )


@cleans_up
def run_sentiment(
    warehouse: Warehouse, reviews: DataFrame, retrain: bool = True
) -> DataFrame:
    """Publish ``review_tones`` using a retrained model or the warehouse's current one."""
    texts = materialize(sentiment.labelled_texts(reviews), "review-texts")
    model = (
        sentiment.train(warehouse, texts)
        if retrain
        else sentiment.current_model(warehouse)
    )
    return warehouse.replace({"review_tones": sentiment.predict(model, texts)}).read(
        "review_tones"
    )


@cleans_up
def run_recommendations(
    warehouse: Warehouse,
    sessions: DataFrame,
    movies: DataFrame,
    as_of: date,
    retrain: bool = True,
) -> DataFrame:
    """Publish ``recommendations`` as of a date, using a retrained model or the current one.

    ``recommender_quality`` counts the model and baseline recommendations watched from that date on.
    """
    if retrain:
        recommendations.train(warehouse, sessions, movies, before=as_of)
    load = warehouse.begin()
    load.write("recommendations", recommendations.recommend(load))
    metrics = recommendations.count_hits(
        load, load.read("recommendations"), sessions, since=as_of
    )
    load.write("recommender_quality", metrics)
    return load.publish().read("recommendations")


@cleans_up
def run_forecast(
    warehouse: Warehouse, sessions: DataFrame, movies: DataFrame, as_of: date
) -> DataFrame:
    """Publish a four-week ``demand_forecast`` from ``as_of``, and its ``forecast_quality``."""
    load = warehouse.begin()
    load.write("daily_demand", forecast.daily_demand(sessions, movies))
    load.write(
        "demand_forecast", forecast.forecast_demand(load.read("daily_demand"), as_of)
    )
    load.write(
        "forecast_quality", forecast.forecast_quality(load.read("demand_forecast"))
    )
    return load.publish().read("demand_forecast")


@cleans_up
def run_launch_outlook(
    warehouse: Warehouse, titles: DataFrame, retrain: bool = True
) -> DataFrame:
    """Publish ``launch_outlook`` from ``launch_audiences``, optionally retraining the model."""
    titles = materialize(titles, "launches")
    model = (
        launches.train(warehouse, titles)
        if retrain
        else launches.current_model(warehouse)
    )
    predictions = launches.predict(model, titles)
    return warehouse.replace({"launch_outlook": predictions}).read("launch_outlook")


@cleans_up
def run_segments(warehouse: Warehouse, sessions: DataFrame, as_of: date) -> DataFrame:
    """Publish ``viewer_segments`` and their ``segment_profiles``."""
    features = materialize(segments.build_viewer_features(sessions, as_of), "habits")
    viewers = segments.assign_segments(features)
    tables = {
        "viewer_segments": viewers,
        "segment_profiles": segments.segment_profiles(viewers),
    }
    return warehouse.replace(tables).read("viewer_segments")
