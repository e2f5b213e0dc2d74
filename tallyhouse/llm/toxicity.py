"""Score texts for toxicity with gradient-boosted trees and isotonic calibration."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, exp, lit, pmod, xxhash64

from tallyhouse.llm.batches import (
    apply_text_kernel,
    matrix_to_lists,
    iter_text_slices,
    temp_column_name,
    sanitize_text,
)
from tallyhouse.llm.toxicity_features import (
    EVIDENCE_TIERS,
    Lexicon,
    extract_dense_features,
    extract_terms,
)
from tallyhouse.operators.combining import union_all
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import materialize

# Assumed factor by which a toxic term multiplies the odds that a text is toxic.
_TERM_ODDS = 150

# One of this many folds is held out from training and used for calibration.
_CALIBRATION_FOLDS = 4

# Weight of the uncalibrated probability, which breaks ties where the calibration curve is flat.
_TIE_BREAK = 0.001

_MODEL_FILE = "toxicity.json"
_MIN_LEAF_EXAMPLES = 5
_EXAMPLES_PER_TASK = 25_000
_FEATURES = temp_column_name()
_MARGIN = temp_column_name()
_CALIBRATED = temp_column_name()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Without ``trees``, it predicts ``base_rate`` for every text."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the probability that each full text is toxic.

        Nulls are scored as empty strings. Rows are scored independently, so there is no shuffle
        and identical texts get the same score.
        """
        if self.trees is None:
            return docs.withColumn(output_col, lit(self.base_rate))
        scored = _with_margin(
            self.trees, _with_features(docs, text_col, self.lexicon, Lexicon.UNSEEN)
        )
        probability = 1 / (1 + exp(-2 * col(_MARGIN)))
        if self.calibration is not None:
            scored = self.calibration.transform(scored)
            probability = (1 - _TIE_BREAK) * col(_CALIBRATED) + _TIE_BREAK * probability
        return scored.withColumn(output_col, probability).drop(
            _FEATURES, _MARGIN, _CALIBRATED
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with the schema unchanged."""
        score_col = temp_column_name()
        return (
            self.score(docs, text_col, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, from which ``load`` can restore it."""
        for name, stage in {
            "trees": self.trees,
            "calibration": self.calibration,
        }.items():
            if stage is not None:
                stage.save(f"{path}/{name}")
        lexicon = self.lexicon and [self.lexicon.terms, self.lexicon.evidence.tolist()]
        Folder(spark, path).create_text(
            _MODEL_FILE, json.dumps([self.base_rate, lexicon])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        model_dir = Folder(spark, path)
        base_rate, lexicon = json.loads(model_dir.read_text(_MODEL_FILE))
        if lexicon is None:
            return cls(base_rate)
        trees = GBTClassificationModel.load(f"{path}/trees")
        calibration = None
        trees.setFeaturesCol(_FEATURES).setRawPredictionCol(_MARGIN)
        if model_dir.has("calibration"):
            calibration = IsotonicRegressionModel.load(f"{path}/calibration")
            calibration.setFeaturesCol(_MARGIN).setPredictionCol(_CALIBRATED)
        terms, evidence = lexicon
        return cls(base_rate, Lexicon(terms, np.array(evidence)), trees, calibration)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 40_000,
    max_terms: int = 50_000,
    trees: int = 20,
    max_depth: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a lexicon, gradient-boosted trees on dense features, and an isotonic calibrator.

    Args:
        labels: Rows with ``key_col`` and a ``label_col`` of 0 or 1. Other labels and null keys
            are ignored.
        max_labels: Maximum size of the training sample, which is selected by key hash. This also
            limits the size of the broadcast used to join the sample to its texts.
        max_terms: Maximum lexicon size; the terms with the strongest evidence are kept.

    Identical texts are deduplicated into one example, which is toxic if at least half of its labels
    are. With fewer than two classes, the model predicts the fraction of toxic examples (0 if there
    are none). If the training or calibration split lacks a class, the trees are trained on all
    examples and calibration is skipped.
    """
    examples = _sample_examples(docs, labels, max_labels, key_col, text_col, label_col)
    split_counts = {
        row[:2]: row[2]
        for row in examples.groupBy("label", "calibrates").count().collect()
    }
    num_clean, num_toxic = (
        sum(n for (label, _), n in split_counts.items() if label == target)
        for target in (0, 1)
    )
    base_rate = num_toxic / max(num_clean + num_toxic, 1)
    if not (num_clean and num_toxic):
        return ToxicityModel(base_rate)

    lexicon = _learn_lexicon(examples, base_rate, max_terms)
    features_df = union_all(
        _with_features(examples.filter(col("label") == label), "text", lexicon, label)
        for label in (0, 1)
    )
    # Boosting runs many small jobs and samples per partition, so a few deterministically sorted
    # partitions keep it fast and reproducible.
    num_partitions = math.ceil((num_clean + num_toxic) / _EXAMPLES_PER_TASK)
    features_df = materialize(features_df.drop("text"), "toxicity-features")
    features_df = (
        features_df.repartition(num_partitions, "digest")
        .coalesce(num_partitions)
        .sortWithinPartitions("digest")
    )

    classifier = GBTClassifier(
        featuresCol=_FEATURES,
        maxIter=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min(
            _MIN_LEAF_EXAMPLES, math.ceil(min(num_clean, num_toxic) / 4)
        ),
        stepSize=0.3,
        maxBins=64,
        seed=0,
    )
    can_calibrate = len(split_counts) == 4
    gbt_model = classifier.fit(
        features_df.filter(~col("calibrates")) if can_calibrate else features_df
    )
    gbt_model.setRawPredictionCol(_MARGIN).setProbabilityCol("").setPredictionCol("")
    if not can_calibrate:
        return ToxicityModel(base_rate, lexicon, gbt_model)
    calibrator = IsotonicRegression(featuresCol=_MARGIN, predictionCol=_CALIBRATED)
    calibration = calibrator.fit(
        _with_margin(gbt_model, features_df.filter("calibrates"))
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int,
    key_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return distinct sampled texts with ``digest``, ``label`` and holdout flag ``calibrates``."""
    valid_labels = labels.select(
        col(key_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    sample = valid_labels.orderBy(xxhash64("id"), "id", "label").limit(max_labels)
    texts = docs.select(col(key_col).alias("id"), col(text_col).alias("text"))
    examples = (
        texts.join(broadcast(sample), "id")
        .groupBy(sanitize_text("text").alias("text"))
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
        .withColumn("digest", xxhash64("text"))
        .withColumn("calibrates", pmod("digest", lit(_CALIBRATION_FOLDS)) == 0)
    )
    return materialize(examples, "toxicity-examples")


def _learn_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Weight each term by the log-likelihood ratio of its labels for a toxic vs. neutral term."""
    precision = _TERM_ODDS * base_rate / (_TERM_ODDS * base_rate + 1 - base_rate)
    toxic_weight = math.log(precision / base_rate)
    clean_weight = math.log((1 - precision) / (1 - base_rate))

    counts = examples.select("text", "label").mapInArrow(
        _count_terms, "term string, toxic long, texts long"
    )
    toxic_count = F.sum("toxic")
    text_count = F.sum("texts")
    top_terms = (
        counts.groupBy("term")
        .agg(
            (
                toxic_count * toxic_weight + (text_count - toxic_count) * clean_weight
            ).alias("evidence")
        )
        .filter(col("evidence") - clean_weight >= EVIDENCE_TIERS[0])
    )
    top_terms = (
        materialize(top_terms, "terms")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    leave_one_out_offsets = np.array([[clean_weight], [toxic_weight], [0]])
    return Lexicon(
        top_terms["term"].to_pylist(),
        top_terms["evidence"].to_numpy() - leave_one_out_offsets,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and total document frequency for each slice of examples."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            text_indices, terms = extract_terms(texts)
            term_labels = pa.table(
                {"term": terms.cast(pa.string()), "label": labels[text_indices]}
            )
            counts = term_labels.group_by("term", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from counts.rename_columns(["term", "toxic", "texts"]).to_batches()
            labels = labels[len(texts) :]


def _with_features(
    docs: DataFrame, text_col: str, lexicon: Lexicon, evidence_row: int
) -> DataFrame:
    def featurize(text_slices: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in text_slices:
            yield [
                matrix_to_lists(extract_dense_features(texts, lexicon, evidence_row))
            ]

    features_df = apply_text_kernel(
        docs, text_col, featurize, f"{_FEATURES} array<double>"
    )
    return features_df.withColumn(_FEATURES, array_to_vector(col(_FEATURES)))


def _with_margin(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        _MARGIN, vector_to_array(col(_MARGIN))[1]
    )
