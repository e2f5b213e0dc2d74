"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.bag_minhash import ShingleBags
from tallyhouse.llm.text_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    generate_text,
    smallest_reachable,
    with_conflicting_columns,
    replace_words,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples


def count_shingles(text, size=5):
    words = text.lower().split()
    return Counter(
        tuple(words[n : n + size]) for n in range(max(len(words) - size, 0) + 1)
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 3, "a " * 4),
        ("a " * 1000 + "b", "a " * 700 + "b c"),
        ("a " * 5 + "b " * 9, "a " * 11 + "b " * 6 + "c"),
        (generate_text(1, 3000), generate_text(1, 2000) + " the" * 500),
    ],
    ids=["light", "heavy", "mixed", "long"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    bags = ShingleBags.of(pa.array([one, other]), shingle_words=1)
    num_hashes = 8192
    exact = weighted_jaccard(count_shingles(one, 1), count_shingles(other, 1))
    left_sig, right_sig = bags.signatures(num_hashes)
    assert bags.similarities(slice(0, 1), slice(1, 2)).item() == exact
    assert abs((left_sig == right_sig).mean() - exact) < 4 * np.sqrt(
        exact * (1 - exact) / num_hashes
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(n, 1 + 7 * n) + " again" * n for n in range(60)]
    unbatched = [
        ShingleBags.of(pa.array([text]), 5).signatures(144)[0] for text in texts
    ]
    assert np.array_equal(
        ShingleBags.of(pa.array(["", *texts]), 5).signatures(144)[1:], unbatched
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    texts = [generate_text(n) for n in range(30)] + [generate_text(0)] * 20
    for variant in range(70):
        positions = rng.sample(range(120), rng.randint(1, 5))
        texts.append(replace_words(texts[variant % 2], positions, f"c{variant % 9}"))
    texts += [
        replace_words(generate_text(2), range(5, end, 10)) for end in range(15, 120, 20)
    ]
    texts += [
        f"{generate_text(3, 80)} {generate_text(n, rng.randint(2, 40))}"
        for n in range(100, 130)
    ]
    texts += [f"{generate_text(4)} {'la ' * repeats}" for repeats in (100, 110, 400)]
    rng.shuffle(texts)

    bags = [count_shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if weighted_jaccard(bags[a], bags[b]) >= 0.8]
    roots = smallest_reachable(range(len(texts)), edges)
    actual = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(block_size=8)
    )
    assert collect_sorted_tuples(actual) == [
        (n, root, n == root) for n, root in roots.items()
    ]


def test_handles_edge_case_texts_keys_and_conflicting_columns(spark):
    long_text = generate_text(5, 50_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two WORDS"),
        (4, "two  words"),
        (5, "two"),
        (None, "two"),
    ]
    rows += [
        (6, long_text),
        (7, f"{long_text} end"),
        (8, "same"),
        (8, "same"),
        (9, "b"),
        (9, "a"),
        (10, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "id", "digest", "class_id", "root"
    )
    assignments = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 8),
        (8, 8),
        (9, 9),
    ]
    assignments += [(9, 9), (10, 9), (None, None)]
    expected = [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in assignments
    ]
    assert collect_sorted_tuples(cluster_near_duplicates(docs)) == expected

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_rows = [rows[n] for n in (0, 2, 4, 6, 8, 11, 5)]
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == expected_rows


def test_empty_input_returns_no_clusters(spark):
    assert collect_tuples(cluster_near_duplicates(documents(spark, []))) == []


def test_extra_columns_break_ties_for_same_key_and_text(spark):
    rows = [(1, "a b", lang) for lang in ("fr", "de", "es")]
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    assert collect_tuples(drop_near_duplicates(docs)) == [(1, "a b", "de")]
