"""Test embedding similarity links against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tallyhouse.llm.cross_polytope import hadamard_transform
from tallyhouse.llm.embedding_dedup import link_similar_embeddings
from tests.llm.corpus import smallest_reachable, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vector(rng, vector, cosine):
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= vector * (orthogonal @ vector)
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def table(spark, vectors):
    return make_df(
        spark, VECTORS_SCHEMA, [(n, list(vector)) for n, vector in enumerate(vectors)]
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)]
    )
    assert hadamard_transform(np.eye(8)) == pytest.approx(matrix / np.sqrt(8))


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(150, 48)))
    vectors += [rotate_vector(rng, vectors[0], rng.uniform(0.95, 1)) for _ in range(80)]
    vectors += [rotate_vector(rng, vectors[n % 2 * 150], 0.998) for n in range(120)] * 2
    vectors += [vectors[1]] * 30 + [
        3 * vectors[1],
        rotate_vector(rng, vectors[2], 0.949),
    ]
    for _ in range(25):
        vectors.append(rotate_vector(rng, vectors[-1], 0.96))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = smallest_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    actual = link_similar_embeddings(
        table(spark, vectors), recall=0.99999, block_size=16
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]
    assert collect_sorted_tuples(actual) == expected


def test_neighbouring_dense_clusters_keep_intra_cluster_links(spark):
    vectors = []
    for seed in range(40):
        rng = np.random.default_rng(seed)
        base_vector = rng.normal(size=48)
        for centre, size in (
            (base_vector, 50),
            (rotate_vector(rng, base_vector, 0.85), 24),
        ):
            vectors += [rotate_vector(rng, centre, 0.996) for _ in range(size)]
    vectors += vectors[::7]
    adjacency = np.array(vectors) @ np.array(vectors).T >= 0.95

    actual = link_similar_embeddings(table(spark, vectors), block_size=16)
    expected = [
        (n, row.sum() - 1, row.argmax(), n == row.argmax())
        for n, row in enumerate(adjacency)
    ]
    mismatches = [
        got
        for got, want in zip(collect_sorted_tuples(actual), expected, strict=True)
        if got != want
    ]
    assert len(mismatches) == 0


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(40_000, 32))
    actual = link_similar_embeddings(table(spark, cluster)).drop("vec_id", "kept")
    assert collect_tuples(actual.distinct()) == [(39_999, 0)]


def test_recalls_pairs_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1000, 64))
    near_duplicates = [rotate_vector(rng, vector, 0.9501) for vector in originals]
    actual = link_similar_embeddings(table(spark, [*originals, *near_duplicates]))
    assert actual.filter("NOT kept AND component_id = vec_id - 1000").count() >= 993


def test_handles_edge_case_vectors_keys_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = list(enumerate(invalid_vectors, start=100)) + [(None, [1.0, 1.0])]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-310, 1e-310]),
    ]
    rows += [(4, [1.0, 1.0, 0.0]), (5, [2.0]), (6, [3.0]), (7, [-3.0])]
    embeddings = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "id", "vector", "kept", "group"
    )
    assert collect_sorted_tuples(link_similar_embeddings(embeddings)) == [
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 0, 7, True),
        *((n, 0, n, True) for n in range(100, 112)),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_links(spark):
    assert collect_tuples(link_similar_embeddings(table(spark, []))) == []
