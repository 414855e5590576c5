"""Small NumPy idioms for work on ragged data inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a bijection on unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive groups of the given sizes: its group, and its place in the group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def group_sums(values: np.ndarray, bounds: np.ndarray, dtype: type) -> np.ndarray:
    """The sums of the values between consecutive bounds. An empty group sums to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def label_components(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the edges from ``first`` to ``second`` connect it with."""
    roots = np.arange(count)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(roots, jumped := roots[roots]):
            roots = jumped
        apart = roots[first] != roots[second]
        first = roots[first[apart]]
        second = roots[second[apart]]
    return roots


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """The matrix that ``rows_as_binary`` was given. There must be at least one value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)
