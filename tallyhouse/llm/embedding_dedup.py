"""Deduplicate embeddings by cosine similarity, keeping one per connected component."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import matrix_to_lists, lists_to_matrix
from tallyhouse.llm.components import local_connected_components, connected_components
from tallyhouse.llm.cross_polytope import CrossPolytopeLSH, visits
from tallyhouse.llm.pivots import choose_pivots
from tallyhouse.llm.tiles import Tile, compare_in_tiles
from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.scratch import materialize

_VECTORS_PER_MATRIX = 1024

# Safety margin, well above the rounding error of a cosine similarity.
_MARGIN = 1e-9


def link_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 4,
    block_size: int = 256,
    seed: int = 0,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``.

    Exact duplicates are first collapsed into one representative. Two distinct vectors are
    candidates if either probes the other's primary bucket in any cross-polytope table, and are
    linked if their double-precision cosine similarity meets the threshold. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs with higher probability.

    Buckets are compared exhaustively, in tiles of two blocks of ``block_size`` vectors. Each tile
    emits only counts and spanning stars. In a bucket larger than one block, vectors within half
    the threshold angle of a pivot form a cluster. By the triangle inequality they are all linked,
    so comparisons within a cluster are skipped and a large set of near-duplicates takes linear time.

    Returns:
        One row per input row, with the integer ``key_col``; ``n_links``, the number of other
        vectors directly linked; ``component_id``, the smallest key in the connected component; and
        ``kept``, whether that is the row's own key. Other input columns are ignored.

        Vectors that are null, empty or zero, or contain a null or non-finite value, are never
        linked. Vectors of different dimensions are never linked to each other. A row with a null
        key has no links or component and is kept. Rows with the same key count as one vector, the
        maximum of their valid vectors, and all receive its result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    df = embeddings.select(
        col(key_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    valid_vectors = materialize(_prepare_vectors(df), "vectors")
    num_vectors, dimension = valid_vectors.agg(count("*"), F.max("dimension")).first()
    hashing = CrossPolytopeLSH.sized_for(
        num_vectors, dimension or 0, threshold, recall, probes, seed
    )

    deduplicated = valid_vectors.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    hashed = materialize(
        deduplicated.withColumn("buckets", _lsh_buckets(hashing)), "hashed-vectors"
    )
    clusters = _assign_clusters(hashed, probes, threshold, block_size)
    vectors = lookup_join(
        hashed, clusters.select("id", "family", "kin"), "id"
    ).withColumns(
        {"family": coalesce("family", "id"), "kin": coalesce("kin", "copies")}
    )
    links = compare_in_tiles(
        _bucket_memberships(vectors, clusters, probes),
        vectors.drop("digest", "kin"),
        partial(_link_tile, hashing=hashing, threshold=threshold),
        ["id", "root", "n_links"],
        block_size,
    )
    links = materialize(links, "vector-links")

    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(
        links.select("id", "root").union(clusters.select("id", "family"))
    )
    results = vectors.join(degrees, "id", "left").join(roots, "id", "left")
    results = results.select(
        "digest",
        (zeroifnull("n_links") + col("kin") - 1).alias("n_links"),
        coalesce("root", "id").alias("root"),
    )
    results_by_id = lookup_join(valid_vectors.select("id", "digest"), results, "digest")
    component_id = coalesce("root", "id")
    return lookup_join(df.select("id"), results_by_id, "id").select(
        col("id").alias(key_col),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, nonzero vector per id, with its dimension and a 128-bit digest."""
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    valid_vectors = df.filter(col("id").isNotNull() & is_valid)
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumns({"dimension": size("vector"), "digest": digest})
    )


def _assign_clusters(
    vectors: DataFrame, probes: int, threshold: float, block_size: int
) -> DataFrame:
    """Return each cluster member's ``id``, ``buckets``, cluster id (``family``) and size (``kin``).

    The cluster id is the smallest member id, so it cannot collide with a non-member's. The pivot id
    could: a pivot is itself assigned a pivot, and so may belong to another cluster or to none.
    """

    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for indices in _batch_indices_by_length(left):
            a = _rescale_vectors(left.take(indices))
            b = _rescale_vectors(right.take(indices))
            similarities[indices] = np.vecdot(a, b) / np.sqrt(
                np.vecdot(a, a) * np.vecdot(b, b)
            )
        return pa.array(similarities)

    primary_buckets = F.filter("buckets", lambda _, probe: probe % probes == 0)
    assignments = choose_pivots(
        vectors.withColumn("buckets", primary_buckets), block_size
    )
    candidates = vectors.join(
        assignments.select("id", col("pivot.id").alias("pivot")), "id"
    )
    pivots = vectors.select(col("id").alias("pivot"), col("vector").alias("centre"))
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    is_close = (
        arrow_udf(cosine_similarity, "double")("vector", "centre")
        >= half_angle_cosine + _MARGIN
    )
    members = lookup_join(candidates, pivots, "pivot", "inner").filter(is_close)
    members = materialize(
        members.select("id", "buckets", "pivot", "copies"), "families"
    )
    cluster_stats = members.groupBy("pivot").agg(
        F.min("id").alias("family"), F.sum("copies").alias("kin")
    )
    return materialize(
        lookup_join(members, cluster_stats, "pivot", "inner").drop("pivot"),
        "sized-families",
    )


def _bucket_memberships(
    vectors: DataFrame, clusters: DataFrame, probes: int
) -> DataFrame:
    """Return one row per vector and probed bucket.

    In a bucket with cluster members, ``is_lead`` marks all vectors outside the largest cluster.
    Otherwise, it marks the vectors for which this is the primary bucket.
    """
    cluster_buckets = clusters.select(
        explode("buckets").alias("group"), "kin", "family"
    )
    largest_clusters = cluster_buckets.groupBy("group").agg(
        F.max(struct("kin", "family"))["family"].alias("host")
    )
    memberships = vectors.select(
        "id", "family", posexplode("buckets").alias("probe", "group")
    )
    is_lead = coalesce(col("family") != col("host"), col("probe") % probes == 0)
    joined = lookup_join(memberships, materialize(largest_clusters, "hosts"), "group")
    return joined.select("group", "id", is_lead.alias("is_lead"), lit(1).alias("load"))


def _lsh_buckets(hashing: CrossPolytopeLSH) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), hashing.tables, hashing.probes), np.int64)
        for indices in _batch_indices_by_length(vectors):
            keys[indices] = hashing.buckets(_rescale_vectors(vectors.take(indices)))
        return matrix_to_lists(keys.reshape(len(vectors), -1))

    return arrow_udf(hash_vectors, "array<long>")("vector")


def _batch_indices_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield row indices for size-limited batches of equal-length vectors."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield from np.array_split(
            indices, math.ceil(len(indices) / _VECTORS_PER_MATRIX)
        )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow or underflow in its norm."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _link_tile(
    tile: Tile, hashing: CrossPolytopeLSH, threshold: float
) -> list[np.ndarray]:
    """Find a tile's cross-cluster links and return the linked ids, their roots and link counts."""
    vectors = _rescale_vectors(tile.rows["vector"])
    cluster_ids = tile.rows["family"].to_numpy()
    squared_norms = np.vecdot(vectors, vectors)
    norm_products = np.sqrt(
        np.outer(squared_norms[tile.left], squared_norms[tile.right])
    )
    is_close = vectors[tile.left] @ vectors[tile.right].T / norm_products >= threshold
    left, right = tile.pairs(
        is_close & np.not_equal.outer(cluster_ids[tile.left], cluster_ids[tile.right])
    )
    if len(left):
        keys = lists_to_matrix(tile.rows["buckets"]).reshape(
            -1, hashing.tables, hashing.probes
        )
        left, right = _filter_pairs_owned_by_bucket(
            tile.rows["group"][0].as_py(), keys, left, right
        )
    if not len(left):
        return [left] * 3

    ids, copies = (tile.rows[name].to_numpy() for name in ("id", "copies"))
    nodes, roots = local_connected_components(ids[left], ids[right])
    link_counts = np.zeros(len(nodes), np.int64)
    for src, dst in ((left, right), (right, left)):
        np.add.at(link_counts, np.searchsorted(nodes, ids[src]), copies[dst])
    return [nodes, roots, link_counts]


def _filter_pairs_owned_by_bucket(
    bucket: int, keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs this bucket owns, so each pair is counted once without a shuffle.

    A pair collides when either vector probes the other's primary bucket. The owner is the bucket
    in the first table with a collision. If the pair collides in both primary buckets of that
    table, the owner is the one with the smaller key.
    """
    for table_keys in keys.transpose(1, 0, 2):
        if not len(left):
            break
        left_keys = table_keys[left]
        right_keys = table_keys[right]
        primary_buckets = np.stack([left_keys[:, 0], right_keys[:, 0]])
        collides = np.stack(
            [visits(right_keys, left_keys), visits(left_keys, right_keys)]
        )
        if bucket in table_keys[0]:
            is_owned = (
                primary_buckets.min(
                    axis=0, where=collides, initial=np.iinfo(np.int64).max
                )
                == bucket
            )
            return left[is_owned], right[is_owned]
        left = left[~collides.any(axis=0)]
        right = right[~collides.any(axis=0)]
    return left, right
