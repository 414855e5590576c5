"""Rows as points in feature space: the common input of the model detectors."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode, var_pop

from oddsift.functions.numeric import finite, stable_mean
from oddsift.functions.text import literal, quoted
from oddsift.operators.cleaning import fill_numeric_nulls
from oddsift.operators.quantiles import exact_medians
from oddsift.session import run_concurrently


class FeatureStats(NamedTuple):
    """A feature's median, and its mean and population standard deviation (exactly 0 if constant) after imputation."""

    median: float
    mean: float
    std: float


@dataclass(frozen=True)
class Points:
    """A feature table and its statistics. ``rows`` has a unique id and one finite, unscaled double per feature."""

    rows: DataFrame
    id_col: str
    count: int
    features: Mapping[str, FeatureStats]

    @classmethod
    def prepare(cls, df: DataFrame, id_col: str, features: Sequence[str]) -> Points:
        """Impute missing values with the column's exact median, or 0 if it has none, and compute feature statistics.

        ``df`` is scanned several times, here and by the models, so it should be materialised or cheap to recompute.
        """
        features = list(dict.fromkeys(features))
        features_df = df.select(id_col, *features)
        moments_df = (
            features_df.select(
                posexplode(array(*map(finite, features))).alias("feature", "x")
            )
            .groupBy("feature")
            .agg(
                F.count("*"),
                F.count("x"),
                stable_mean("x"),
                var_pop("x"),
                F.min("x"),
                F.max("x"),
            )
        )
        moment_rows, medians = run_concurrently(
            df.sparkSession,
            moments_df.collect,
            lambda: exact_medians(features_df, features),
        )
        fill_values = {name: median or 0.0 for name, median in medians.items()}
        count = 0
        stats = dict.fromkeys(features, FeatureStats(0.0, 0.0, 0.0))
        for feature_idx, count, *moments in moment_rows:
            stats[features[feature_idx]] = _stats_after_imputation(
                count, fill_values[features[feature_idx]], moments
            )
        return cls(fill_numeric_nulls(features_df, fill_values), id_col, count, stats)

    def only(self, features: Sequence[str]) -> Points:
        """Return the same points with only the given features."""
        selected = {name: self.features[name] for name in features}
        return replace(
            self, rows=self.rows.select(self.id_col, *selected), features=selected
        )

    def standardized(self) -> DataFrame:
        """Scale each feature to mean 0 and population standard deviation 1; a constant feature becomes 0."""
        scaled = {
            name: expr(
                f"({quoted(name)} - {literal(mean)}) / {literal(std)}" if std else "0d"
            )
            for name, (_, mean, std) in self.features.items()
        }
        return self.rows.withColumns(scaled)


def _stats_after_imputation(
    count: int, fill: float, moments: Sequence[float]
) -> FeatureStats:
    valid_count, mean, variance, min_value, max_value = moments
    if min_value == max_value:
        return FeatureStats(fill, fill, 0.0)
    valid_frac = valid_count / count
    std = math.sqrt(
        valid_frac * variance
        + valid_frac * (1 - valid_frac) * (fill - mean) * (fill - mean)
    )
    # Round the standard deviation: its last digits depend on row order and could reorder equidistant neighbours.
    return FeatureStats(
        fill,
        mean + (1 - valid_frac) * (fill - mean),
        float(f"{std:.11e}") if math.isfinite(std) else 0.0,
    )
