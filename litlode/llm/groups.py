"""Shared helpers for near-duplicate detection: per-task reduction to star edges, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from litlode.operators.graph import symmetrize_edges, connected_components
from litlode.storage.scratch import materialize


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each distinct node with the smallest node in its component, preserving connectivity with far fewer edges."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    return nodes, nodes[roots]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the endpoints of edges (src, dst), ignoring self-loops. Component ids are arbitrary."""
    return connected_components(
        materialize(symmetrize_edges(edges.filter("src != dst")).distinct())
    )
