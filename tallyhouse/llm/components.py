"""Connected components of duplicates, computed within each task and then across the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators import components

_BATCHES_PER_CONTRACTION = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``root``, the smallest id in its component.

    ``edges`` must have two long columns. Root nodes are omitted from the result.
    """
    return components.connected_components(edges, _contract_partition_edges)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the root of each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]


def _contract_partition_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition into star graphs to reduce global iterations."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            nodes, roots = local_connected_components(
                *(col.to_numpy() for col in pa.concat_batches(chunk).columns)
            )
            yield pa.record_batch([nodes, roots], ["id", "root"]).filter(nodes != roots)

    return edges.distinct().mapInArrow(contract, "id long, root long")
