"""Compute exact set intersections within a task and reduce the matches to a spanning forest."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_COLUMN_BATCH_SIZE = 2048


def intersection_sizes(left_sets: pa.ListArray, right_sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between every left set and every right set.

    Computed as the product of two incidence matrices over the elements present on both sides.
    """
    shared_elements = np.intersect1d(
        left_sets.flatten().to_numpy(), right_sets.flatten().to_numpy()
    )
    counts = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(left_sets, shared_elements),
        _iter_incidence_matrices(right_sets, shared_elements),
        strict=True,
    ):
        counts += (left @ right.T).astype(np.int64)
    return counts


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a forest of (node, root) edges with the same connectivity as the input edges."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots[has_parent]]


def _iter_incidence_matrices(sets: pa.ListArray, elements: np.ndarray):
    values = sets.flatten().to_numpy()
    row_indices = sets.value_parent_indices().to_numpy()
    order = np.argsort(values)
    order = order[np.isin(values[order], elements)]
    column_indices = np.searchsorted(elements, values[order])
    row_indices = row_indices[order]
    for start, end in pairwise(
        [*range(0, len(elements), _COLUMN_BATCH_SIZE), len(elements)]
    ):
        batch_slice = slice(*np.searchsorted(column_indices, [start, end]))
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[row_indices[batch_slice], column_indices[batch_slice] - start] = 1
        yield matrix
