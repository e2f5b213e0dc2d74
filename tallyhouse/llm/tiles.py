"""Run pairwise comparisons within arbitrarily large groups using bounded-size tiles.

Each *lead* is compared with every row in its group; non-leads don't need to be compared with each
other. Both are hash-partitioned into blocks, and a pair of blocks forms a *tile* with its own
shuffle key. This spreads a skewed group across the cluster, so no task holds the entire group and
pairs exist only as cells in a tile's comparison matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.combining import lookup_join

_TILE_KEYS = ["group", "low_block", "high_block"]
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class Tile:
    """A batch of rows whose ``left`` slice is compared with its ``right`` slice."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a left-by-right boolean matrix to unique pairs of row indices."""
        left_idx, right_idx = np.nonzero(matches)
        right_idx = right_idx + self.right.start
        return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[Tile], Sequence[np.ndarray]],
    columns: Sequence[str],
    block_load: int,
) -> DataFrame:
    """Compare each lead with every other row in its group exactly once.

    Args:
        members: ``group`` and ``id`` (both long), ``is_lead``, and a positive integer ``load``.
        payloads: ``id`` and the columns that ``compare`` needs. These are joined only for groups
            with at least one pair to compare.
        compare: Reduces a tile to integer arrays, one per output column in ``columns``.
        block_load: Upper bound on the average load per block.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(map(compare, _iter_tiles(batches)), _TILES_PER_BATCH):
            arrays = [np.concatenate(parts).astype(np.int64) for parts in zip(*results)]
            yield pa.record_batch(arrays, list(columns))

    # The first non-lead block has a null ID and is merged into each lead block's diagonal
    # (self-comparison) tile. A small group therefore fits in one tile and shuffles each row once.
    block = coalesce("block", "partner")
    tiled = (
        _assign_blocks(members, block_load)
        .join(payloads, "id")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            *payloads.columns,
            "group",
            least(block, "partner").alias("low_block"),
            greatest(block, "partner").alias("high_block"),
            coalesce(col("block") <= col("partner"), lit(False)).alias("is_left"),
        )
    )
    ordered = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("is_left")
    )
    return ordered.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in columns)
    )


def _assign_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Assign each member a block and a count of blocks to compare with. Lead blocks come first."""
    is_lead = col("is_lead")
    lead_blocks = col("lead_blocks")
    other_blocks = col("other_blocks")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)) / block_load)

    groups = members.groupBy("group").agg(
        count_blocks(is_lead).alias("lead_blocks"),
        count_blocks(~is_lead).alias("other_blocks"),
        count("*").alias("size"),
    )
    groups_with_pairs = groups.filter((lead_blocks > 0) & (col("size") > 1))
    id_hash = xxhash64("id")
    non_lead_block = (
        lead_blocks + nullifzero(pmod(id_hash, greatest(other_blocks, lit(1)))) - 1
    )
    total_blocks = lead_blocks + greatest(other_blocks - 1, lit(0))
    return lookup_join(members, groups_with_pairs, "group", "inner").select(
        "group",
        "id",
        when(is_lead, pmod(id_hash, lead_blocks))
        .otherwise(non_lead_block)
        .alias("block"),
        when(is_lead, total_blocks).otherwise(lead_blocks).alias("partners"),
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for rows in _runs(batches):
        left_count = rows["is_left"].true_count
        is_diagonal = rows["low_block"][0] == rows["high_block"][0]
        right_start = 1 if is_diagonal else left_count
        if left_count and right_start < len(rows):
            yield Tile(rows, slice(0, left_count), slice(right_start, len(rows)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile, buffering tiles that span input batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
        starts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
        yield from (rows[start:stop] for start, stop in pairwise(starts))
        pending = [rows[starts[-1] :]]
    yield from filter(len, pending)
