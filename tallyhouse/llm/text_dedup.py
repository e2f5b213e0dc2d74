"""Cluster near-duplicate texts by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    first,
    floor,
    octet_length,
    when,
)

from tallyhouse.llm.bag_minhash import ShingleBags, band_keys
from tallyhouse.llm.batches import (
    apply_text_kernel,
    matrix_to_lists,
    temp_column_name,
    tie_breaker,
    sanitize_text,
)
from tallyhouse.llm.components import local_connected_components, connected_components
from tallyhouse.llm.pivots import choose_pivots
from tallyhouse.llm.tiles import Tile, compare_in_tiles
from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.scratch import materialize

# When sizing blocks, a text costs one load unit, plus one per this many bytes.
_BYTES_PER_LOAD_UNIT = 16 << 10


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts with similarity ``s`` become candidates with probability
    ``1 - (1 - s ** band_slots) ** bands``: by default 0.9993 at 0.8, and 0.99999 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_slots: int = 6
    block_size: int = 128


def cluster_near_duplicates(
    docs: DataFrame,
    matching: NearDuplicateConfig = NearDuplicateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of the near-duplicate graph.

    Texts with identical shingle bags are merged first. The rest become candidates if they share a
    BagMinHash band, and are linked if their exact similarity meets the threshold. To avoid
    all-pairs comparison in large clusters, each text is first compared only with its pivot (its
    most central candidate). Candidate pairs that are still unconnected are then compared in tiles.
    The resulting clusters are the same as if every candidate pair had been verified.

    Returns:
        One row per input row: the integer ``key``, ``class_id`` (the smallest key in its cluster),
        and ``kept`` (whether the two are equal). Other input columns are ignored.

        Texts that are null or have no words form one cluster. A text shorter than a shingle matches
        only texts with the same words. Rows with a null key have no cluster and are kept. Rows that
        share a key are treated as one document with the edges of all their texts.
    """
    cluster_id = coalesce("root", "id")
    ids = docs.select(col(key).cast("long").alias("id"))
    return lookup_join(ids, _find_duplicates(docs, matching, key, text), "id").select(
        col("id").alias(key),
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    matching: NearDuplicateConfig = NearDuplicateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns.

    Rows that share a key are deduplicated to the one whose text sorts first, with ties broken by
    the other columns as strings. All rows with a null key are kept.
    """
    join_key = temp_column_name()
    row_number_col = temp_column_name()
    duplicates = _find_duplicates(docs, matching, key, text).select(
        col("id").alias(join_key)
    )
    keyed = docs.filter(col(key).isNotNull()).withColumn(
        join_key, col(key).cast("long")
    )
    dedup_window = Window.partitionBy(join_key).orderBy(
        text, tie_breaker(docs, key, text)
    )
    row_number = F.row_number().over(dedup_window)
    numbered = keyed.join(duplicates, join_key, "left_anti").withColumn(
        row_number_col, row_number
    )
    deduplicated = numbered.filter(col(row_number_col) == 1).drop(
        join_key, row_number_col
    )
    return deduplicated.unionByName(docs.filter(col(key).isNull()))


def _find_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig, key: str, text: str
) -> DataFrame:
    """Return ``id`` and ``root`` for each document that isn't the root of its cluster."""
    texts = docs.filter(col(key).isNotNull()).select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sketch_kernel = partial(_compute_sketches, matching=matching)
    sketches = apply_text_kernel(
        texts, "text", sketch_kernel, "digest binary, buckets array<long>"
    )
    sketches = materialize(sketches.drop("text"), "sketches")
    merged = sketches.groupBy("digest").agg(
        F.min("id").alias("root"), first("buckets").alias("buckets")
    )
    distinct = materialize(merged, "distinct-sketches")
    exact_matches = lookup_join(
        sketches.select("id", "digest"), distinct.drop("buckets"), "digest"
    )

    pivot_assignments = choose_pivots(
        distinct.select(col("root").alias("id"), "buckets")
    )
    load = floor(octet_length("text") / _BYTES_PER_LOAD_UNIT) + 1
    candidates = pivot_assignments.join(texts, "id").dropDuplicates(["id", "text"])
    candidates = materialize(candidates.withColumn("load", load), "suspects")

    def verify_pairs(members: DataFrame) -> DataFrame:
        compare = partial(_link_tile, matching=matching)
        payloads = candidates.select("id", "text")
        columns = ["id", "root", "near"]
        return compare_in_tiles(
            members, payloads, compare, columns, matching.block_size
        )

    pivot_edges = materialize(verify_pairs(_group_by_pivot(candidates)), "pivot-links")
    other_edges = materialize(
        verify_pairs(_group_unresolved_candidates(candidates, pivot_edges)),
        "other-links",
    )
    edges = pivot_edges.unionByName(other_edges).select("id", "root")
    return connected_components(edges.unionByName(exact_matches.select("id", "root")))


def _compute_sketches(
    slices: Iterator[pa.Array], matching: NearDuplicateConfig
) -> Iterator[Sequence]:
    for texts in slices:
        bags = ShingleBags.of(texts, matching.shingle_words)
        signatures = bags.signatures(matching.bands * matching.band_slots)
        yield bags.digests(), matrix_to_lists(band_keys(signatures, matching.bands))


def _group_by_pivot(candidates: DataFrame) -> DataFrame:
    """Group candidates by their assigned pivot, marking the pivot as the group's lead."""
    groups = explode(array_distinct(array("id", "pivot.id")))
    members = candidates.select("id", "load", groups.alias("group"))
    return members.withColumn("is_lead", col("id") == col("group"))


def _group_unresolved_candidates(
    candidates: DataFrame, pivot_edges: DataFrame
) -> DataFrame:
    """Build comparison groups covering every candidate pair not yet known to be connected.

    A ``family`` is a pivot with its verified matches, or a single unmatched text. A bucket with
    multiple families is assigned to the group of the highest-ranked family, whose members don't
    need to be compared with each other. This merges a cluster's buckets into one group, so each
    text is shuffled once rather than once per band.
    """
    pivot_matches = pivot_edges.filter("near = 1").select("id", "near").distinct()
    family = when(col("near") == 1, col("pivot")).otherwise(col("rank"))
    memberships = lookup_join(candidates, pivot_matches, "id").select(
        "id", "load", family.alias("family"), explode("buckets").alias("bucket")
    )
    buckets = memberships.groupBy("bucket").agg(
        F.max("family").alias("host"), F.min("family").alias("lowest")
    )
    unresolved = buckets.filter("host != lowest").select(
        "bucket", col("host.id").alias("group")
    )
    is_lead = (col("family.id") != col("group")).alias("is_lead")
    return (
        lookup_join(memberships, unresolved, "bucket", "inner")
        .select("group", "id", "load", is_lead)
        .distinct()
    )


def _link_tile(tile: Tile, matching: NearDuplicateConfig) -> list[np.ndarray]:
    """Return the tile's matched IDs, their component roots and their ``near`` flags.

    ``near`` marks nodes connected to the document whose ID is the group ID, excluding that
    document itself.
    """
    bags = ShingleBags.of(tile.rows["text"], matching.shingle_words)
    left, right = tile.pairs(
        bags.similarities(tile.left, tile.right) >= matching.threshold
    )
    ids = tile.rows["id"].to_numpy()
    group_id = tile.rows["group"][0].as_py()
    nodes, roots = local_connected_components(ids[left], ids[right])
    return [
        nodes,
        roots,
        np.isin(roots, roots[nodes == group_id]) & (nodes != group_id),
    ]
