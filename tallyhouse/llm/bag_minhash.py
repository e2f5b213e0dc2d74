"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018. Weights are
discretised to integer counts. Each weight level of each shingle has a Poisson process of rate 1,
whose points are assigned to random slots, and each slot keeps its minimum point. The probability
that two bags match in a slot is then exactly their weighted Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.words import GOLDEN_GAMMA, mix64, split_words

_POINTS_PER_PASS = 1 << 15
_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class ShingleBags:
    """Sorted multisets of shingle hashes. Bag ``i`` is ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Lowercase, split on whitespace and shingle. Texts with too few words form one shingle."""
        words = split_words(pc.utf8_lower(texts))
        is_shingle = words.remaining() >= shingle_words
        is_shingle[words.bounds[:-1][words.counts() > 0]] = True
        shingles = words.gram_hashes(shingle_words)[0][is_shingle]
        bounds = np.searchsorted(np.flatnonzero(is_shingle), words.bounds)
        for start, stop in pairwise(bounds):
            shingles[start:stop].sort()
        return cls(shingles, bounds)

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per bag. Identical bags have the same digest."""
        return [
            xxhash.xxh3_128_digest(self.shingles[a:b]) for a, b in pairwise(self.bounds)
        ]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return each bag's signature: the minimum point per slot, or infinity for an empty bag.

        Points are only sampled up to a time horizon by which every slot is very likely filled.
        Bags with unfilled slots are resampled with a doubled horizon, so no point is missed.
        """
        sizes = self.sizes()
        starts, weights = self._runs()
        bag_ids = self._owners()[starts]
        shingles = self.shingles[starts]
        min_points = np.full((len(sizes), num_slots), np.inf)
        horizons = num_slots * (np.log(num_slots) + 2.5) / np.maximum(sizes, 1)
        while len(bag_ids):
            _draw_points(
                min_points,
                horizons,
                *_find_active_levels(bag_ids, shingles, weights, horizons),
            )
            needs_retry = np.isinf(min_points).any(axis=1)[bag_ids]
            bag_ids = bag_ids[needs_retry]
            shingles = shingles[needs_retry]
            weights = weights[needs_retry]
            horizons = 2 * horizons
        return min_points.astype(np.float32)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the exact pairwise weighted Jaccard similarities between left and right bags.

        Numbering each occurrence of a shingle converts bags to sets with the same intersection
        sizes. These are computed as a product of incidence matrices over only the shared elements.
        """
        sizes, bag_ids = self.sizes(), self._owners()
        starts, weights = self._runs()
        occurrence_idx = np.arange(len(bag_ids)) - np.repeat(starts, weights)
        elements = pa.array(
            self.shingles + occurrence_idx.astype(np.uint64) * GOLDEN_GAMMA
        ).dictionary_encode()
        codes = elements.indices.to_numpy()

        is_shared = np.bincount(codes) > 1
        for side in (left, right):
            side_codes = codes[self.bounds[side.start] : self.bounds[side.stop]]
            is_shared &= np.bincount(side_codes, minlength=len(is_shared)) > 0
        mask = is_shared[codes]
        bag_ids = bag_ids[mask]
        columns = (np.cumsum(is_shared) - 1)[codes[mask]]

        overlaps = np.zeros((len(sizes[left]), len(sizes[right])))
        num_shared = np.count_nonzero(is_shared)
        step = _CELLS_PER_PRODUCT // len(sizes) + 1
        for start in range(0, num_shared, step):
            incidence = np.zeros(
                (len(sizes), min(step, num_shared - start)), np.float32
            )
            mask = (columns >= start) & (columns < start + step)
            incidence[bag_ids[mask], columns[mask] - start] = 1
            overlaps += incidence[left] @ incidence[right].T
        return overlaps / np.maximum(
            np.add.outer(sizes[left], sizes[right]) - overlaps, 1
        )

    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and run length of each distinct shingle in each bag."""
        is_run_start = np.ones(len(self.shingles) + 1, bool)
        is_run_start[1:-1] = self.shingles[1:] != self.shingles[:-1]
        is_run_start[self.bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        return run_bounds[:-1], np.diff(run_bounds)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band. Equal keys indicate a matching band."""
    bands = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in bands.transpose(2, 0, 1):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def _find_active_levels(
    bag_ids: np.ndarray, shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag id, seed and first point of each level process starting before the horizon.

    Levels form binary trees over the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, and a node
    is the superposition of its levels' processes. On a split, one child, chosen uniformly at
    random, inherits the first point, and the other adds an exponential wait time to it. Subtrees
    above the weight or beyond the horizon are pruned, so each shingle costs O(log weight).
    """

    def compute_seeds(
        shingle_idx: np.ndarray, low: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        return mix64(
            shingles[shingle_idx] + (2 * low + width).astype(np.uint64) * GOLDEN_GAMMA
        )

    lows = [0, *(1 << power for power in range(int(weights.max() - 1).bit_length()))]
    indices_by_tree = [np.flatnonzero(weights > low) for low in lows]
    shingle_idx, low = np.concatenate(indices_by_tree), np.repeat(
        lows, [len(idx) for idx in indices_by_tree]
    )
    width = np.maximum(low, 1)
    seeds = compute_seeds(shingle_idx, low, width)
    first_points = _exponential_wait_times(seeds) / width

    leaves = []
    while len(shingle_idx):
        is_active = (low < weights[shingle_idx]) & (
            first_points < horizons[bag_ids[shingle_idx]]
        )
        is_leaf = is_active & (width == 1)
        leaves.append(
            (bag_ids[shingle_idx[is_leaf]], seeds[is_leaf], first_points[is_leaf])
        )

        parent = np.flatnonzero(is_active & (width > 1)).repeat(2)
        is_upper = np.arange(len(parent)) % 2 == 1
        inherits_point = (seeds[parent] & np.uint64(1)).astype(bool) == is_upper
        shingle_idx, width = shingle_idx[parent], width[parent] // 2
        low = low[parent] + width * is_upper
        seeds = compute_seeds(shingle_idx, low, width)
        first_points = first_points[parent] + np.where(
            inherits_point, 0, _exponential_wait_times(seeds) / width
        )
    return [np.concatenate(parts) for parts in zip(*leaves)]


def _draw_points(
    min_points: np.ndarray,
    horizons: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    next_points: np.ndarray,
) -> None:
    """Sample each level process up to its horizon, updating ``min_points`` in place.

    As processes finish, the remaining ones can draw larger batches.
    """
    num_slots = min_points.shape[1]
    while len(bag_ids):
        horizon = horizons[bag_ids]
        batch_size = (
            min(_POINTS_PER_PASS // len(bag_ids), int((horizon - next_points).max()))
            + 1
        )
        counters = (
            seeds
            + np.arange(1, batch_size + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        random_bits = mix64(counters)
        points = np.cumsum(
            np.vstack([next_points, _exponential_wait_times(random_bits)]), axis=0
        )
        slot = (
            (random_bits & np.uint64(0xFFFFFF)) * np.uint64(num_slots)
        ) >> np.uint64(24)
        within_horizon = points < horizon
        flat_idx = (bag_ids * num_slots + slot.view(np.int64))[within_horizon[:-1]]
        np.minimum.at(
            min_points.reshape(-1), flat_idx, points[:-1][within_horizon[:-1]]
        )
        active = np.flatnonzero(within_horizon[-1])
        bag_ids = bag_ids[active]
        seeds = counters[-1][active]
        next_points = points[-1][active]


def _exponential_wait_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits to exponential wait times. Lower bits select a slot or child."""
    return -np.log(((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
