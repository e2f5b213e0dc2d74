"""Predict a new title's audience size from its first two weeks of viewing."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    zeroifnull,
)

from tallyhouse.operators.combining import lookup_join
from tallyhouse.plans.audience.training import load_model, publish_model
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "launch"

# Inclusive ranges of days since launch over which distinct viewers are counted.
PERIODS = {
    "early_viewers": (0, 13),
    "second_week_viewers": (7, 13),
    "later_viewers": (14, 89),
}


def launch_audiences(
    sessions: DataFrame,
    movies: DataFrame,
    start_date: date,
    end_date: date,
    held_out_from: date,
) -> DataFrame:
    """Return ``PERIODS`` viewer counts and ``held_out`` for each title launched in a date range."""
    launches = (
        movies.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(F.min("added_to_platform").alias("launch_date"))
        .filter(col("launch_date").between(start_date, end_date))
    )
    day_offset = datediff("watch_date", "launch_date")
    viewer_counts = (
        lookup_join(sessions.dropna(subset="user_id"), launches, "movie_id", "inner")
        .filter(day_offset.between(0, PERIODS["later_viewers"][1]))
        .groupBy("movie_id", "user_id")
        .agg(
            *(
                bool_or(day_offset.between(*days)).alias(name)
                for name, days in PERIODS.items()
            )
        )
        .groupBy("movie_id")
        .agg(*(count_if(name).alias(name) for name in PERIODS))
    )
    titles = launches.join(viewer_counts, "movie_id", "left").fillna(0, list(PERIODS))
    return titles.withColumn("held_out", col("launch_date") >= held_out_from)


def train(warehouse: Warehouse, titles: DataFrame) -> LinearRegressionModel | None:
    """Train on non-holdout titles and publish the model; return None if there are no such titles.

    Variance grows with the count, so titles are weighted inversely to their early audience to stop
    one blockbuster from dominating the fit. Writes the holdout errors to ``launch_quality``.
    """
    train_df = _assemble_features(titles.filter(~col("held_out")))
    train_df = train_df.withColumn("weight", 1 / (1 + col("early_viewers")))
    regression = LinearRegression(
        labelCol="later_viewers", weightCol="weight", regParam=0.01
    )
    model = None if train_df.isEmpty() else regression.fit(train_df)
    errors = (
        F.sum(F.abs(col(f"{prefix}_viewers") - col("later_viewers"))).alias(
            f"{prefix}_error"
        )
        for prefix in ("predicted", "baseline")
    )
    publish_model(
        warehouse,
        MODEL_NAME,
        model,
        predict(model, titles).filter("held_out").agg(*errors),
    )
    return model


def current_model(warehouse: Warehouse) -> LinearRegressionModel | None:
    """Load the most recently published launch model."""
    return load_model(warehouse.latest(), MODEL_NAME, LinearRegressionModel)


def predict(model: LinearRegressionModel | None, titles: DataFrame) -> DataFrame:
    """Return each title's ``predicted_viewers``, with the training set mean as a baseline."""
    (mean,) = (
        titles.filter(~col("held_out")).agg(zeroifnull(avg("later_viewers"))).first()
    )
    predicted = lit(mean)
    if model:
        titles = model.transform(_assemble_features(titles))
        predicted = greatest("prediction", lit(0.0))
    return titles.select(
        "movie_id",
        "launch_date",
        "early_viewers",
        "later_viewers",
        "held_out",
        lit(mean).alias("baseline_viewers"),
        predicted.alias("predicted_viewers"),
    )


def _assemble_features(titles: DataFrame) -> DataFrame:
    feature_cols = ["early_viewers", "second_week_viewers"]
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        titles
    )
