"""Brute-force reference implementations, written for clarity and only suitable for small inputs."""

import math

import numpy as np


def impute_medians(rows: list[dict], features) -> np.ndarray:
    values = np.array(
        [
            [np.nan if row[name] is None else float(row[name]) for name in features]
            for row in rows
        ]
    )
    medians = [
        0.0 if np.isnan(column).all() else np.nanmedian(column) for column in values.T
    ]
    return np.where(np.isnan(values), medians, values)


def nearest(points: np.ndarray, k: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and standardised distances of each point's k nearest neighbours, breaking ties by lowest index.

    Standard deviations are rounded to 12 significant digits, as in the library, so near-ties sort in the same order.
    """
    k, results = min(k, len(points) - 1), []
    scale = np.array(
        [1 / float(f"{std:.11e}") if std else 0.0 for std in points.std(axis=0)]
    )
    for i in range(len(points)):
        distances = np.sqrt((((points - points[i]) * scale) ** 2).sum(axis=1))
        distances[i] = np.inf
        candidates = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        neighbors = candidates[np.argsort(distances[candidates], kind="stable")[:k]]
        results.append((neighbors, distances[neighbors]))
    return tuple(map(np.array, zip(*results)))


def local_outlier_factor(points: np.ndarray, k: int = 20) -> np.ndarray:
    neighbors, distances = nearest(points, k)
    density = 1 / (np.maximum(distances, distances[neighbors, -1]).mean(axis=1) + 1e-10)
    return density[neighbors].mean(axis=1) / density


def isolation_score(
    train: np.ndarray, points: np.ndarray, num_trees: int = 200
) -> np.ndarray:
    rng = np.random.default_rng(1)
    sample_size = min(256, len(train))
    path_length_sums = np.zeros(len(points))

    def average_path_length(m: int) -> float:
        return (
            m - 1
            if m <= 2
            else 2 * (math.log(m - 1) + np.euler_gamma) - 2 * (m - 1) / m
        )

    def add_path_lengths(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            add_path_lengths(
                sample[op(sample[:, feature], threshold)],
                indices[op(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        add_path_lengths(
            rng.permutation(train)[:sample_size], np.arange(len(points)), 0
        )
    return 2 ** (-path_length_sums / num_trees / average_path_length(sample_size))


def auc(labels, scores) -> float:
    labels = np.asarray(labels) == 1
    scores = np.asarray(scores)
    negatives = np.sort(scores[~labels])
    rank_sums = np.searchsorted(negatives, scores[labels], "left") + np.searchsorted(
        negatives, scores[labels], "right"
    )
    return rank_sums.mean() / 2 / len(negatives)


def minmax_scale(values: np.ndarray) -> np.ndarray:
    return (
        (values - values.min()) / np.ptp(values)
        if np.ptp(values) >= 1e-12
        else np.zeros(len(values))
    )
