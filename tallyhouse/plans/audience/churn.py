"""Subscriber churn prediction using logistic regression on account and viewing features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
)

from tallyhouse.plans.audience.training import (
    class_label,
    is_holdout,
    load_model,
    publish_model,
)
from tallyhouse.plans.viewing.reports import MINUTES_COLUMN, PROGRESS_COLUMN
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "churn"

_CATEGORICAL_FEATURES = ["subscription_plan", "primary_device"]
_NUMERIC_FEATURES = [
    "log_age",
    "log_spend",
    "log_household",
    "log_tenure_days",
    "never_watched",
    "log_sessions",
    "log_sessions_last_30_days",
    "log_sessions_last_90_days",
    "log_idle_days",
    "log_minutes",
    "log_progress",
    "download_share",
]


def build_subscriber_features(
    users: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per user with features, the ``churned`` label and the ``held_out`` flag.

    A user has churned if none of their rows is active and at least one is inactive. Numeric values
    are log-transformed to limit the influence of outliers; missing values are filled with 0.
    """

    def days_since(date_col: Column) -> Column:
        return datediff(lit(as_of), date_col)

    def log_transform(column: Column) -> Column:
        return log1p(greatest(column.cast("double"), lit(0.0)))

    account_features = users.groupBy("user_id").agg(
        (~bool_or("is_active")).alias("churned"),
        *(F.min(name).alias(name) for name in _CATEGORICAL_FEATURES),
        log_transform(F.max("age")).alias("log_age"),
        log_transform(F.max("monthly_spend")).alias("log_spend"),
        log_transform(F.max("household_size")).alias("log_household"),
        log_transform(days_since(F.min("subscription_start_date"))).alias(
            "log_tenure_days"
        ),
    )
    days_ago = days_since(col("watch_date"))
    viewing_features = sessions.groupBy("user_id").agg(
        log_transform(count("*")).alias("log_sessions"),
        log_transform(count_if(days_ago < 30)).alias("log_sessions_last_30_days"),
        log_transform(count_if(days_ago < 90)).alias("log_sessions_last_90_days"),
        log_transform(F.min(days_ago)).alias("log_idle_days"),
        log_transform(avg(MINUTES_COLUMN)).alias("log_minutes"),
        log_transform(avg(PROGRESS_COLUMN)).alias("log_progress"),
        avg(col("is_download").cast("int")).alias("download_share"),
        F.max("watch_date").alias("last_watched"),
    )
    flags = {
        "never_watched": col("last_watched").isNull().cast("double"),
        "held_out": is_holdout("user_id"),
    }
    subscribers = account_features.dropna(subset="user_id").join(
        viewing_features, "user_id", "left"
    )
    return (
        subscribers.withColumns(flags)
        .fillna(0.0, _NUMERIC_FEATURES)
        .drop("last_watched")
    )


def train(
    warehouse: Warehouse, subscribers: DataFrame
) -> LogisticRegressionModel | None:
    """Train on the labelled subscribers outside the holdout set and publish the model.

    Writes the holdout ROC AUC to ``churn_quality``. Returns None if the training set is empty.
    If it contains only one class, every subscriber is scored as that class.
    """
    labelled = _assemble_features(subscribers.dropna(subset="churned"))
    labelled = labelled.select("*", class_label(col("churned"), 2))
    # Trained only on active subscribers, the binomial family would score everyone as churned.
    regression = LogisticRegression(
        family="multinomial", regParam=0.02, maxIter=30, tol=1e-4
    )
    train_df = labelled.filter(~col("held_out")).select("features", "label")
    model = None if train_df.isEmpty() else regression.fit(train_df)

    holdout_df = labelled.filter("held_out")
    evaluator = BinaryClassificationEvaluator()
    auc = lit(evaluator.evaluate(model.transform(holdout_df)) if model else 0.5)
    metrics = holdout_df.agg(
        count("*").alias("held_out_users"), auc.alias("area_under_roc")
    )
    publish_model(warehouse, MODEL_NAME, model, metrics)
    return model


def load_current_model(warehouse: Warehouse) -> LogisticRegressionModel | None:
    """Load the most recently published churn model."""
    return load_model(warehouse.latest(), MODEL_NAME, LogisticRegressionModel)


def score(model: LogisticRegressionModel | None, subscribers: DataFrame) -> DataFrame:
    """Return each subscriber's churn probability as ``churn_score``, or 0.5 without a model."""
    probability = lit(0.5)
    if model:
        subscribers = model.transform(_assemble_features(subscribers))
        probability = vector_to_array("probability")[1]
    return subscribers.select(
        "user_id", "churned", "held_out", probability.alias("churn_score")
    )


def _assemble_features(subscribers: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=256
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(subscribers))
