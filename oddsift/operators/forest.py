"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Spark samples the rows for each tree and fits the trees in parallel tasks. The fitted forest is small regardless of
the row count, so it is serialised with the scoring UDF and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from oddsift.functions.draws import oversampling_rate
from oddsift.operators.points import Points
from oddsift.session import repartition_small_table
from oddsift.sources.scratch import materialize

EULER_GAMMA = 0.5772156649
_TREE_SCHEMA = "tree int, axis array<int>, cut array<double>, path_length array<double>"


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 200
    sample_size: int = 256
    seed: int = 42


def average_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` rows."""
    return (
        float(max(n - 1, 0))
        if n <= 2
        else 2 * (math.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    )


def build_trees(
    points: Points, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the isolation trees and return one row per tree.

    Each row is assigned by a hash of its id to one of every ``stride`` trees, so each tree gets a uniform sample
    slightly larger than it needs. For a large table the stride far exceeds the tree count and most rows are dropped.
    """
    sample_size = min(settings.sample_size, points.count)
    seed = settings.seed
    num_features = len(points.features)
    stride = int(1 / oversampling_rate(sample_size, points.count))

    def fit_tree(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        sample = _to_matrix(
            group.sort_by("draw")["point"].combine_chunks()[:sample_size], num_features
        )
        axis, threshold, path_length = _build_tree(
            sample, np.random.default_rng([seed, tree_id])
        )
        return pa.table(
            {
                "tree": group["tree"][:1],
                "axis": [axis],
                "cut": [threshold],
                "path_length": [path_length],
            }
        )

    return (
        points.rows.select(
            col(points.id_col).alias("id"), array(*points.features).alias("point")
        )
        .selectExpr(
            "*", f"explode(sequence(0L, {settings.trees - 1}, {stride}L)) AS first"
        )
        .selectExpr(
            "*",
            f"first + pmod(xxhash64({seed}L, 'tree', id, first), {stride}L) AS tree",
        )
        .filter(f"tree < {settings.trees}")
        .selectExpr(
            "int(tree) AS tree", "point", f"xxhash64({seed}L, 'draw', id, tree) AS draw"
        )
        .repartitionById(
            min(
                settings.trees, points.rows.sparkSession.sparkContext.defaultParallelism
            ),
            "tree",
        )
        .groupBy("tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
    )


def _build_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a complete binary tree where node i has children 2i and 2i + 1, normalising path lengths by the average.

    Thresholds below an early leaf are infinite, so all its rows are routed to its leftmost descendant.
    """
    height = math.ceil(math.log2(len(sample)))
    axis = np.zeros(2**height, np.int32)
    threshold = np.full(2**height, np.inf)
    path_length = np.ones(2**height)
    stack = [(1, 0, sample)] if height else []
    while stack:
        node, depth, rows = stack.pop()
        splittable_axes = (
            np.flatnonzero((rows != rows[0]).any(axis=0))
            if depth < height and len(rows) > 1
            else ()
        )
        if not len(splittable_axes):
            length = depth + average_path_length(len(rows))
            path_length[(node << (height - depth)) - 2**height] = (
                length / average_path_length(len(sample))
            )
            continue
        axis[node] = splittable_axes[int(rng.random() * len(splittable_axes))]
        values = rows[:, axis[node]]
        fraction = rng.random()
        threshold[node] = (1 - fraction) * values.min() + fraction * values.max()
        right_mask = values > threshold[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    return axis, threshold, path_length


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest: each array has one row per tree."""

    axis: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray

    @classmethod
    def load(cls, trees_df: DataFrame) -> IsolationForest:
        rows = sorted(trees_df.select("tree", "axis", "cut", "path_length").collect())
        return cls(
            *(
                np.array([row[field] for row in rows])
                for field in ("axis", "cut", "path_length")
            )
        )

    def score(self, features: Sequence[str | Column]) -> Column:
        """Return a struct column of ``raw_score`` (higher for rows that are easier to isolate) and ``raw_error``.

        ``raw_error`` is the standard error due to the finite number of trees.
        """
        num_features = len(features)

        def score_batch(batch: pa.Array) -> pa.Array:
            mean, std_error = self._mean_path_length(_to_matrix(batch, num_features))
            scores = np.exp2(-mean)
            return pa.StructArray.from_arrays(
                [scores, scores * math.log(2) * std_error], ["raw_score", "raw_error"]
            )

        return arrow_udf(score_batch, "struct<raw_score: double, raw_error: double>")(
            array(*features)
        )

    def _mean_path_length(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = points.ravel()
        row_offsets = np.arange(0, points.size, points.shape[1])
        num_trees, num_leaves = self.path_length.shape
        total = np.zeros(len(points))
        sum_squares = np.zeros(len(points))
        for axis, threshold, path_length in zip(self.axis, self.cut, self.path_length):
            node = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node += node + (
                    values.take(row_offsets + axis.take(node)) > threshold.take(node)
                )
            length = path_length.take(node - num_leaves)
            total += length
            sum_squares += length * length
        mean = total / num_trees
        return mean, np.sqrt(
            np.maximum(sum_squares / num_trees - mean * mean, 0) / max(num_trees - 1, 1)
        )


def compute_isolation_scores(
    points: Points, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on the points and return a materialised DataFrame of their id, ``raw_score`` and ``raw_error``.

    Uniform splits are scale-invariant, so the features are not standardised.
    """
    return score_points(points, IsolationForest.load(build_trees(points, settings)))


def score_points(points: Points, forest: IsolationForest) -> DataFrame:
    score = forest.score(list(points.features)).alias("_score")
    scored_df = repartition_small_table(points.rows, points.count).select(
        points.id_col, score
    )
    return materialize(scored_df.select(points.id_col, "_score.*"), compact=True)


def _to_matrix(points: pa.Array, num_features: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, num_features)
