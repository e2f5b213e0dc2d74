"""Cross-polytope LSH, which tends to hash vectors at a small angular distance to the same bucket.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015. A hash is the signed
axis nearest to a pseudo-randomly rotated vector. A bucket key combines several hashes, and each
table uses an independent set of rotations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.words import GOLDEN_GAMMA, mix64

_ROTATION_STEPS = 3
_BUCKETS_PER_VECTOR = 32
_TRIAL_PAIRS = 2000
_MAX_HASHES = 8


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` hash tables and ``probes`` buckets probed per table."""

    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeLSH:
        """Choose enough hashes to limit false positives, then enough tables to reach ``recall``.

        The per-table collision probability is estimated from random pairs with exactly the given
        cosine similarity, so a larger corpus gets more tables but the same recall.
        """
        dimension = max(dimension, 2)
        hashes = math.ceil(
            math.log(
                max(num_vectors, 1) * _BUCKETS_PER_VECTOR,
                2 * _padded_dimension(dimension),
            )
        )
        single_table = cls(1, min(hashes, _MAX_HASHES), probes, seed)

        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, dimension)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_keys = single_table.buckets(left)[:, 0]
        right_keys = single_table.buckets(right)[:, 0]
        collisions = np.count_nonzero(
            visits(left_keys, right_keys) | visits(right_keys, left_keys)
        )
        miss_rate = 1 - (collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the primary bucket.

        Hashing uses single precision, so the largest component of each vector should be near 1.
        """
        num_vectors, dimension = vectors.shape
        padded = np.zeros((_padded_dimension(dimension), num_vectors), np.float32)
        padded[:dimension] = vectors.T
        seeds = ([self.seed, table, dimension] for table in range(self.tables))
        keys = [self._probe(padded, np.random.default_rng(seed)) for seed in seeds]
        return np.stack(keys, axis=1).view(np.int64)

    def _probe(self, columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the bucket keys to probe, ranked by sum of squared gaps from the nearest axes."""
        dimension, num_vectors = columns.shape
        keys = np.full((num_vectors, 1), rng.integers(1 << 63), np.uint64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for rotation_signs in rng.choice(
            np.float32([-1, 1]), (self.hashes, _ROTATION_STEPS, dimension, 1)
        ):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            rotated = np.ascontiguousarray(rotated.T)
            axes = _pop_top_k_indices(np.abs(rotated), self.probes)
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (projections < 0) + 1).astype(np.uint64)
            squared_gaps = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2

            keys = (keys[:, :, None] + vertices[:, None, :] * GOLDEN_GAMMA).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                num_vectors, -1
            )
            best_indices = _pop_top_k_indices(-costs, self.probes)
            keys = mix64(np.take_along_axis(keys, best_indices, axis=1))
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return keys


def visits(query_keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    """Return whether each query probes its target's primary bucket, given keys for one table."""
    return (query_keys == target_keys[:, :1]).any(axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in log2(dimension) passes."""
    dimension, num_vectors = columns.shape
    current = columns.ravel() / math.sqrt(dimension)
    scratch = np.empty_like(current)
    for level in range(dimension.bit_length() - 1):
        src, dst = (
            values.reshape(-1, 2, num_vectors << level) for values in (current, scratch)
        )
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        current, scratch = scratch, current
    return current.reshape(dimension, num_vectors)


def _pop_top_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top-k indices, largest value first, setting the values to -inf in place."""
    rows = np.arange(len(matrix))
    top_indices = []
    for _ in range(min(k, matrix.shape[1])):
        top_indices.append(matrix.argmax(axis=1))
        matrix[rows, top_indices[-1]] = -np.inf
    return np.stack(top_indices, axis=1)


def _padded_dimension(dimension: int) -> int:
    """Round up to a power of two, at least 32: smaller sizes have too few distinct rotations."""
    return max(32, 1 << (dimension - 1).bit_length())
