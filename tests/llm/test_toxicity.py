"""Test toxicity classification on held-out rows. The abusive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.llm.toxicity_features import Lexicon, extract_dense_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, sample_folder, collect_sorted_tuples, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYNTHETIC_TOXIC_WORDS = ["zorgwart", "zorgling", "quaffle", "fizzgig"]


def text_of(number):
    insults = (
        random.Random(number).sample(SYNTHETIC_TOXIC_WORDS, 2)
        if number % 4 == 0
        else []
    )
    return " ".join([generate_text(number, 40), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, [*map(text_of, range(300)), None]), "id", "label", "toxic"
    )
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (300, 0),
    ]
    return fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels), trees=5)


def test_classifies_held_out_documents(spark):
    folder = sample_folder("sf0.1")
    scores = queries.toxicity_scores(spark, folder)
    labels = queries.read(spark, folder, "labels")
    results = scores.join(labels, "doc_id").where("held_out").toPandas()
    assert results[results.toxic == 1].predicted.mean() >= 0.9
    assert results[results.toxic == 0].predicted.mean() <= 0.01
    assert ((results.score - results.toxic) ** 2).mean() <= 0.015


def test_drops_only_unseen_texts_containing_learned_insults(spark, model):
    docs = with_conflicting_columns(
        documents(spark, map(text_of, range(1000, 1040))), "score", "features"
    )
    non_toxic = model.drop_toxic(docs)
    assert non_toxic.columns == docs.columns
    assert collect_sorted_tuples(non_toxic, "doc_id") == [
        (n,) for n in range(40) if n % 4
    ]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, map(text_of, range(8)))
    for index, fitted in enumerate([model, ToxicityModel(0.25)]):
        fitted.save(spark, folder := f"{tmp_path}/{index}")
        assert collect_tuples(
            ToxicityModel.load(spark, folder).score(docs)
        ) == collect_tuples(fitted.score(docs))


def test_scoring_handles_edge_case_texts_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "prediction", "probability"
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(model.score(docs), "doc_id", "score")
    ]
    assert all(0 <= score < 0.5 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert collect_tuples(model.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (9, 0)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["one", "two"])
    fitted = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_tuples(fitted.score(docs), "score") == [(score,)] * 2


def test_fits_with_only_two_examples(spark):
    docs = documents(spark, ["you idiot", "good morning"])
    fitted = fit_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)]), trees=2
    )
    assert collect_tuples(fitted.drop_toxic(docs), "doc_id") == [(1,)]


def test_features_capture_obfuscation_all_caps_and_targeting():
    texts = ["you 1d10t!", "I.D.I.O.T and not, so far from here, you", "idiot", "you"]
    features = extract_dense_features(
        pa.array(texts), Lexicon([], np.zeros((3, 0))), Lexicon.UNSEEN
    )
    blocklisted, (targeted, all_caps, obfuscated) = features[:, 0], features[:, -7:-4].T
    assert blocklisted.tolist() == [1 / 2, 1 / 8, 1, 0]
    assert targeted.tolist() == [1, 0, 0, 0]
    assert all_caps.tolist() == [0, 1 / 8, 0, 0]
    assert obfuscated.tolist() == [1 / 2, 1 / 8, 0, 0]
