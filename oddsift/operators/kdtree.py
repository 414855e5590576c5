"""In-memory k-d tree routines that each nearest-neighbour search task runs on its own cell of points."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_BLOCK_POINTS = 256
_QUERY_BATCH_SIZE = 4_096
_MAX_EXTRA_PAIRS = 250_000

# A leaf index, or [axis, threshold, left subtree (<= threshold), right subtree (> threshold)].
Tree = int | list


def build_kd_tree(
    points: np.ndarray, leaf_size: float, min_points: int
) -> tuple[Tree, list[np.ndarray]]:
    """Partition space into leaves of about ``leaf_size`` points, never splitting off fewer than ``min_points``.

    Returns the k-d tree and the point indices of each leaf.
    """
    leaves: list[np.ndarray] = []
    return (
        _build_subtree(points, np.arange(len(points)), leaf_size, min_points, leaves),
        leaves,
    )


def _build_subtree(
    points: np.ndarray,
    indices: np.ndarray,
    leaf_size: float,
    min_points: int,
    leaves: list,
) -> Tree:
    """Build the subtree for the points at ``indices`` and append its leaves to ``leaves``.

    A recursive closure would create a reference cycle that retains the points of every cell a worker has
    processed, because array operations rarely trigger garbage collection.
    """
    num_leaves = round(len(indices) / leaf_size)
    plane = (
        _choose_split_plane(points[indices], (num_leaves // 2) / num_leaves, min_points)
        if num_leaves > 1
        else None
    )
    if plane is None:
        leaves.append(indices)
        return len(leaves) - 1
    axis, threshold = plane
    is_left = points[indices, axis] <= threshold
    return [
        axis,
        threshold,
        *(
            _build_subtree(points, indices[mask], leaf_size, min_points, leaves)
            for mask in (is_left, ~is_left)
        ),
    ]


def _choose_split_plane(
    points: np.ndarray, quantile: float, min_points: int
) -> tuple[int, float] | None:
    """Choose a split plane between two distinct values near ``quantile``, preferring one with few points close to it.

    Points near the plane must search both sides of it, so the margin is measured on the denser side.
    """
    num_points = len(points)
    best_score = 0.0
    best_plane = None
    for axis, values in enumerate(np.sort(points.T, axis=1)):
        splits = np.flatnonzero(values[1:] > values[:-1]) + 1
        splits = splits[(splits >= min_points) & (splits <= num_points - min_points)]
        if len(splits):
            split = splits[np.abs(splits - quantile * num_points).argmin()]
            side_size = min(split, num_points - split)
            threshold = min(
                (values[split - 1] + values[split]) / 2,
                np.nextafter(values[split], -np.inf),
            )
            margin = min(
                values[split + side_size // 4] - threshold,
                threshold - values[split - 1 - side_size // 4],
            )
            if side_size * margin > best_score:
                best_score = side_size * margin
                best_plane = (axis, float(threshold))
    return best_plane


def find_intersecting_leaves(
    tree: Tree, centres: np.ndarray, radius: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the query balls intersecting it or, without a radius, of the centres in it."""
    coords = np.ascontiguousarray(centres.T)
    unbounded = np.full(centres.shape[1], np.inf)
    if radius is None:
        slack = np.zeros(len(centres))
    else:
        slack = (radius * (1 + 1e-9) + 1e-12 * (1 + np.abs(centres).max(axis=1))) ** 2
    # slack is the squared radius, padded for rounding error, minus the squared distance to the node's bounding box.
    stack = [(tree, np.arange(len(centres)), slack, -unbounded, unbounded)]
    while stack:
        node, query_idx, slack, low, high = stack.pop()
        if isinstance(node, int):
            yield node, query_idx
            continue
        axis, threshold, left, right = node
        x = coords[axis][query_idx]
        axis_mask = np.arange(len(coords)) == axis
        far_slack = (
            slack + (x - x.clip(low[axis], high[axis])) ** 2 - (x - threshold) ** 2
        )
        for child, same_side, bounds in (
            (left, x <= threshold, (low, np.where(axis_mask, threshold, high))),
            (right, x > threshold, (np.where(axis_mask, threshold, low), high)),
        ):
            active = np.flatnonzero(same_side | (far_slack > 0))
            if len(active):
                stack.append(
                    (
                        child,
                        query_idx[active],
                        np.where(same_side, slack, far_slack)[active],
                        *bounds,
                    )
                )


class PointIndex:
    """A k-d tree index over a bounded set of points, using Euclidean distance with a per-axis ``scale``.

    A search only visits leaf blocks within ``reach`` times the query radius, so it is exact when ``reach`` is 1.
    """

    def __init__(self, points: np.ndarray, scale: np.ndarray, reach: float = 1.0):
        self.points = points
        self.scale = scale
        self.scaled = points * scale
        self.reach = reach
        self.tree, leaves = build_kd_tree(
            self.scaled, _BLOCK_POINTS, _BLOCK_POINTS // 4
        )
        self.blocks = [_LeafBlock(self.scaled, indices) for indices in leaves]

    def spatial_order(self) -> np.ndarray:
        """Return the point indices ordered by block, then along each block's longest axis."""
        sort_keys = [
            self.scaled[block.positions, (block.high - block.low).argmax()]
            for block in self.blocks
        ]
        return np.concatenate(
            [
                block.positions[x.argsort(kind="stable")]
                for block, x in zip(self.blocks, sort_keys)
            ]
        )

    def block_radius(self, k: int) -> np.ndarray:
        """Return an initial upper bound on each point's distance to its ``k``-th nearest point, counting itself."""
        sq_radius = np.full(len(self.points), np.inf)
        for block in self.blocks:
            if len(block.positions) >= k:
                approx_sq, error = block.rough_squares(self.scaled[block.positions])
                sq_radius[block.positions] = (
                    np.partition(approx_sq, k - 1, axis=1)[:, k - 1] + error
                )
        return np.sqrt(sq_radius)

    def candidates(
        self, queries: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query and point indices for a superset of each query's ``k`` nearest points within its radius.

        Ties are broken by lowest point index. The third array is each query's radius, tightened to those points.
        """
        return _search_in_batches(self._candidates, queries, radius, k)

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ``candidates`` with their distances, sorted by query, distance and point."""
        return _search_in_batches(self._nearest, queries, radius, k)

    def _candidates(
        self, queries: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        scaled = queries * self.scale
        sq_radius = radius**2
        top_k = np.full((len(queries), k), np.inf)
        pairs = []
        capacity = top_k.size + _MAX_EXTRA_PAIRS
        for leaf, active in find_intersecting_leaves(
            self.tree, scaled, self.reach * radius
        ):
            block = self.blocks[leaf]
            active = active[
                block.is_within(scaled[active], self.reach * np.sqrt(sq_radius[active]))
            ]
            approx_sq, error = block.rough_squares(scaled[active])
            in_range = np.flatnonzero(
                (approx_sq <= (sq_radius[active] + error)[:, None]).any(axis=1)
            )
            active = active[in_range]
            approx_sq = approx_sq[in_range]
            error = error[in_range, None]
            block_top_k = (
                np.partition(approx_sq, min(k, approx_sq.shape[1]) - 1, axis=1)[:, :k]
                + error
            )
            top_k[active] = np.sort(np.hstack([top_k[active], block_top_k]), axis=1)[
                :, :k
            ]
            sq_radius[active] = np.minimum(sq_radius[active], top_k[active, -1])
            row, column = np.divmod(
                np.flatnonzero(approx_sq <= sq_radius[active, None] + error),
                approx_sq.shape[1],
            )
            pairs.append(
                (
                    active[row],
                    block.positions[column],
                    approx_sq[row, column] - error[row, 0],
                )
            )
            capacity -= len(row)
            if capacity < 0:
                pairs = [
                    self._closest(queries, _prune_pairs_by_radius(pairs, sq_radius), k)
                ]
                capacity = _MAX_EXTRA_PAIRS
        query_idx, point_idx, _ = _prune_pairs_by_radius(pairs, sq_radius)
        return query_idx, point_idx, np.sqrt(sq_radius)

    def _closest(
        self, queries: np.ndarray, pairs: tuple[np.ndarray, ...], k: int
    ) -> tuple[np.ndarray, ...]:
        """Keep the top ``k`` pairs per query, ranked by exact distance and then point index.

        Radius pruning cannot separate points tied within rounding error, so a query could otherwise keep the whole cell.
        """
        query_idx, point_idx, _ = pairs
        order = np.lexsort(
            (
                point_idx,
                pair_distances(queries, query_idx, self.points, point_idx, self.scale),
                query_idx,
            )
        )
        top_k_idx = order[position_in_run(query_idx[order]) < k]
        return tuple(array[top_k_idx] for array in pairs)

    def _nearest(
        self, queries: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        query_idx, point_idx, _ = self._candidates(queries, radius, k)
        query_idx, point_idx = np.divmod(
            np.sort(query_idx * len(self.points) + point_idx), len(self.points)
        )
        distances = pair_distances(
            queries, query_idx, self.points, point_idx, self.scale
        )
        # Complex numbers sort by real part first, so one pass orders the nearly sorted pairs by (query, distance).
        order = np.argsort(query_idx + 1j * distances, kind="stable")
        return query_idx, point_idx[order], distances[order]


def pair_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Compute the distance for each index pair directly from coordinate differences, so equal distances tie exactly."""
    axes = zip(queries.T, points.T, scale)
    return np.sqrt(
        sum(
            ((q.take(query_idx) - p.take(point_idx)) * factor) ** 2
            for q, p, factor in axes
        )
    )


def _prune_pairs_by_radius(
    pairs: list[tuple[np.ndarray, ...]], sq_radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, point index and squared-distance lower bound of pairs that may be within the radius."""
    query_idx, point_idx, lower_bound = map(np.concatenate, zip(*pairs))
    in_range = lower_bound <= sq_radius[query_idx]
    return query_idx[in_range], point_idx[in_range], lower_bound[in_range]


def _search_in_batches(
    search_fn: Callable, queries: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Run the search in batches to bound memory use, since each query needs kilobytes of working memory."""
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, *outputs = search_fn(queries[batch], radius[batch], k)
        results.append((start + query_idx, *outputs))
    return tuple(map(np.concatenate, zip(*results)))


def position_in_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position in its run of equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


class _LeafBlock:
    """The points of one leaf, laid out so that distances to a batch of queries take a single matrix multiplication."""

    def __init__(self, points: np.ndarray, indices: np.ndarray):
        coords = points[indices]
        self.positions = indices
        self.origin = coords[0]
        self.low = coords.min(axis=0)
        self.high = coords.max(axis=0)
        sq_norms = _squared_norms(coords - self.origin)
        self.terms = np.column_stack(
            [-2 * (coords - self.origin), np.ones(len(coords)), sq_norms]
        ).T.copy()
        self.extent = sq_norms.max()
        self.magnitude = np.abs(coords).max()

    def is_within(self, queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return whether the block's bounding box is within each query's radius."""
        box_distance = np.sqrt(
            _squared_norms(
                queries - np.minimum(np.maximum(queries, self.low), self.high)
            )
        )
        return box_distance <= radius + 1e-13 * (box_distance + self.magnitude)

    def rough_squares(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate squared distances and a per-query bound on their rounding error."""
        sq_norms = _squared_norms(queries - self.origin)
        approx_sq = (
            np.column_stack([queries - self.origin, sq_norms, np.ones(len(queries))])
            @ self.terms
        )
        sq_norm_sum = sq_norms + self.extent
        return approx_sq, 1e-13 * (sq_norm_sum + np.sqrt(sq_norm_sum) * self.magnitude)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
