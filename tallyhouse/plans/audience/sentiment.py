"""Review sentiment classification using logistic regression on unigrams and bigrams."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tallyhouse.operators.cleaning import keep_first_per_key
from tallyhouse.plans.audience.training import (
    class_label,
    is_holdout,
    load_model,
    publish_model,
)
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "sentiment"
SENTIMENT_LABELS = ["negative", "neutral", "positive"]

# Without standardisation, regularisation is strongest on rare terms, which are the least reliable.
_MODEL_PARAMS = {
    "family": "multinomial",
    "regParam": 0.01,
    "standardization": False,
    "maxIter": 25,
}


def labelled_texts(reviews: DataFrame) -> DataFrame:
    """Deduplicate complete reviews and add a ``label`` (null if invalid) and ``held_out`` flag."""
    complete_reviews = reviews.select("review_id", "review_text", "sentiment").dropna()
    sentiment = lower("sentiment")
    return keep_first_per_key(complete_reviews, ["review_id"]).select(
        "review_id",
        "review_text",
        when(sentiment.isin(SENTIMENT_LABELS), sentiment).alias("label"),
        is_holdout("review_id").alias("held_out"),
    )


def train(warehouse: Warehouse, texts: DataFrame) -> LogisticRegressionModel | None:
    """Train on the labelled texts outside the holdout set and publish the model.

    Writes the holdout accuracy to ``sentiment_quality``. Returns None if the training set
    is empty.
    """
    labelled = texts.dropna(subset="label")
    train_df = labelled.filter(~col("held_out")).select("review_text", "label")
    label_index = array_position(lit(SENTIMENT_LABELS), col("label")) - 1
    indexed_df = train_df.select(
        "review_text", class_label(label_index, len(SENTIMENT_LABELS))
    )
    regression = LogisticRegression(**_MODEL_PARAMS)
    model = None if train_df.isEmpty() else regression.fit(_vectorize_text(indexed_df))

    is_correct = (col("predicted") == col("label")).cast("int")
    predictions = predict(model, labelled.filter("held_out"))
    metrics = predictions.agg(
        count("*").alias("held_out_reviews"), avg(is_correct).alias("accuracy")
    )
    publish_model(warehouse, MODEL_NAME, model, metrics)
    return model


def current_model(warehouse: Warehouse) -> LogisticRegressionModel | None:
    """Load the most recently published sentiment model."""
    return load_model(warehouse.latest(), MODEL_NAME, LogisticRegressionModel)


def predict(model: LogisticRegressionModel | None, texts: DataFrame) -> DataFrame:
    """Predict each review's sentiment from its text, defaulting to neutral without a model."""
    sentiment = lit("neutral")
    if model:
        texts = model.transform(_vectorize_text(texts))
        sentiment = get(lit(SENTIMENT_LABELS), col("prediction").cast("int"))
    return texts.select("review_id", "label", "held_out", sentiment.alias("predicted"))


def _vectorize_text(texts: DataFrame) -> DataFrame:
    """Hash unigrams and bigrams to a fixed-size vector. Bigrams separate 'not bad' from 'bad'."""
    tokens = regexp_extract_all(lower("review_text"), lit(r"[\p{L}\p{N}']+"), 0)
    ngrams = NGram(inputCol="words", outputCol="pairs").transform(
        texts.withColumn("words", tokens)
    )
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=2**16)
    return hasher.transform(ngrams.withColumn("terms", concat("words", "pairs")))
