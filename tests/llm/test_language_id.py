"""Test code lengths against a byte-level reference coder, and predictions on held-out documents."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    fit_language_model,
    load_language_model,
    save_language_model,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import make_df, sample_folder, collect_sorted_tuples, collect_tuples

LABELLED_SCHEMA = "text string, lang string"


def reference_code_length(training_texts, text, order):
    next_byte_counts = defaultdict(Counter)
    for sample in map(str.encode, training_texts):
        for position, byte in enumerate(sample):
            for start in range(max(position - order, 0), position + 1):
                next_byte_counts[sample[start:position]][byte] += 1

    def probability(context, byte, excluded):
        counts = next_byte_counts[context]
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if byte in counts:
            return counts[byte] / total
        backoff = (
            probability(context[1:], byte, set(counts))
            if context
            else 1 / (256 - len(counts))
        )
        return (len(counts) / total if counts else 1) * backoff

    raw = text.encode()
    return -sum(
        math.log2(probability(raw[max(n - order, 0) : n], raw[n], ()))
        for n in range(len(raw))
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    training_texts = [generate_text(1), generate_text(2), "abracadabra é", "a", ""]
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [(text, "xx") for text in training_texts]),
        order,
    )
    texts = [generate_text(3), "", generate_text(1, 20), "z", "abracadabrz 🎬é", "\0"]
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(expected)


def test_code_lengths_match_reference_when_one_language_has_most_ngrams(spark):
    # Synthetic noise in which nearly every n-gram is rare.
    noise = "".join(random.Random(4).choices(string.ascii_letters, k=30_000))
    rows = [(noise, "rich")] + [("abc", f"small{n}") for n in range(99)]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    texts = [noise[:200], generate_text(3)]
    expected = [reference_code_length([noise], text, 3) for text in texts]
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(expected)


def test_pruning_reallocates_unused_budget_and_preserves_retained_code_lengths(spark):
    training_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(generate_text(n), "rich") for n in range(9)] + [("ab", "small")],
    )
    unpruned, pruned = (
        fit_language_model(training_df, max_grams=limit).trees
        for limit in (100_000, 1000)
    )
    rich_tree = pruned["rich"]
    assert rich_tree.gram_bits == pytest.approx(
        unpruned["rich"].code_lengths(rich_tree.grams)
    )
    assert len(pruned["small"].grams) == 3
    assert 500 < len(rich_tree.grams) <= 997
    for context in rich_tree.contexts:
        bits = rich_tree.code_lengths(context * 512 + np.arange(1, 257))
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark):
    predictions = queries.language_predictions(spark, sample_folder())
    docs = queries.read(spark, sample_folder(), "documents")
    results = predictions.join(docs, "doc_id").toPandas()
    assert results.score.between(0, 1).all()
    assert (results.lang_pred == results.lang)[results.held_out].mean() >= 0.99


def test_reloaded_pruned_model_respects_ngram_limit_and_predicts_correctly(
    spark, tmp_path
):
    rows = [(generate_text(n), "low") for n in range(9)] + [
        (generate_text(n).upper(), "up") for n in range(9)
    ]
    save_language_model(
        spark,
        fit_language_model(make_df(spark, LABELLED_SCHEMA, rows), max_grams=200),
        str(tmp_path),
    )
    model = load_language_model(spark, str(tmp_path))
    assert all(0 < len(tree.grams) <= 100 for tree in model.trees.values())
    predictions = model.identify(
        documents(spark, [generate_text(99), generate_text(99).upper()])
    )
    assert collect_tuples(predictions, "lang_pred") == [("low",), ("up",)]


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    rows = [
        ("abc", "b"),
        ("abc", "a"),
        ("xyz", "x"),
        (None, "n"),
        ("", "e"),
        ("qqq", None),
    ]
    training_df = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows), "language", "count"
    )
    texts = [None, "", "12 🎬!", "abc" * 50, "abc " + "xyz" * 100_000]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    actual = collect_sorted_tuples(
        fit_language_model(training_df).identify(docs), "doc_id", "lang_pred", "score"
    )
    assert actual == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "a", 0.5),
        (4, "x", 1),
    ]

    empty_model = fit_language_model(training_df.limit(0))
    assert set(collect_tuples(empty_model.identify(docs), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert collect_tuples(empty_model.identify(docs.limit(0))) == []
