"""Local Outlier Factor (Breunig, Kriegel, Ng and Sander, SIGMOD 2000)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from oddsift.operators.neighbors import (
    EXACT,
    Neighborhoods,
    NeighborSearch,
    NeighborValues,
    find_nearest_neighbors,
)
from oddsift.operators.points import Points
from oddsift.sources.scratch import materialize_result

# Keeps the density finite where more than k points coincide.
DENSITY_EPSILON = 1e-10


def local_outlier_factors(points: Points, search: NeighborSearch = EXACT) -> DataFrame:
    """Return a materialised DataFrame of the id, ``lof`` and ``raw_error``. See ``compute_lof_from_neighborhoods``."""
    spark = points.rows.sparkSession
    lof_df = materialize_result(
        spark,
        lambda: compute_lof_from_neighborhoods(Neighborhoods(points, search)),
        compact=True,
    )
    return lof_df.withColumnRenamed("id", points.id_col)


def compute_lof_from_neighborhoods(
    neighborhoods: Neighborhoods, reference_df: DataFrame | None = None
) -> DataFrame:
    """Return ``lof`` (mean neighbour density divided by own density) and its standard error ``raw_error`` per ``id``.

    Points skipped by the search have no neighbours or only duplicates as neighbours, so their LOF is exactly 1. The
    other scores are read from ``reference_df``, the materialised output of ``build_reference_points``, if provided.
    """
    lof_df = (
        _compute_lof(neighborhoods) if reference_df is None else reference_df
    ).select("id", "lof", "raw_error")
    if neighborhoods.all_searched:
        return lof_df
    unsearched_df = neighborhoods.unsearched
    return lof_df.unionByName(unsearched_df, allowMissingColumns=True).fillna(
        {"lof": 1.0, "raw_error": 0.0}
    )


def build_reference_points(neighborhoods: Neighborhoods) -> DataFrame:
    """Return the candidate neighbours with their LOF, plus ``radius`` and ``density`` for ``compute_novelty_lof``."""
    return _compute_lof(neighborhoods, keep=neighborhoods.space.axes)


def compute_novelty_lof(
    points: Points, reference_df: DataFrame, k: int, search: NeighborSearch = EXACT
) -> DataFrame:
    """Return ``lof`` per id, scoring each new point independently against the output of ``build_reference_points``."""
    neighbors_df = find_nearest_neighbors(
        points, reference_df, k, search, values=["radius", "density"]
    )

    def mean_sql(value_sql: str) -> str:
        """Build SQL for the mean over neighbours, summing in sorted order so neighbour order cannot affect rounding."""
        sorted_terms = f"sort_array(transform(neighbors, other -> {value_sql}))"
        return (
            f"aggregate({sorted_terms}, 0d, (total, x) -> total + x) / size(neighbors)"
        )

    lof_sql = f"{mean_sql('other.density')} * ({mean_sql('greatest(other.distance, other.radius)')} + {DENSITY_EPSILON}d)"
    return neighbors_df.select(
        col("id").alias(points.id_col), expr(lof_sql).alias("lof")
    )


def _compute_lof(neighborhoods: Neighborhoods, keep: Sequence[str] = ()) -> DataFrame:
    schema = "radius double, density double, lof double, raw_error double"
    return neighborhoods.gather(
        _local_reachability_density, _lof_from_density, schema, keep
    )


def _local_reachability_density(radius: NeighborValues) -> np.ndarray:
    reachability_distances = np.maximum(radius.distances, radius.neighbors)
    return 1 / (reachability_distances.mean(axis=1) + DENSITY_EPSILON)


def _lof_from_density(density: NeighborValues) -> dict[str, np.ndarray]:
    ratios = density.neighbors / density.own[:, None]
    error = ratios.std(axis=1) / np.sqrt(max(ratios.shape[1] - 1, 1))
    return {
        "radius": density.distances[:, -1],
        "density": density.own,
        "lof": ratios.mean(axis=1),
        "raw_error": error,
    }
