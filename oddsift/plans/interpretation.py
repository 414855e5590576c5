"""Score interpretation: per-feature attribution for model flags and confidence intervals for ensemble scores."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    kurtosis,
    lit,
    row_number,
    skewness,
    try_divide,
)

from oddsift.functions.numeric import finite
from oddsift.functions.text import literal, quoted
from oddsift.operators.forest import IsolationForest, build_trees, score_points
from oddsift.operators.joins import lookup, union_with_tag
from oddsift.operators.lof import compute_lof_from_neighborhoods
from oddsift.operators.neighbors import Neighborhoods
from oddsift.operators.points import Points
from oddsift.operators.thresholds import score_cutoff, with_flag_and_score
from oddsift.plans import detection
from oddsift.plans.scenario import Scenario
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize


def feature_attribution(df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return one row per flagged record, detector and feature, ranked by the feature's contribution.

    ``typical_value`` is the baseline that ``feature_value`` is compared with. The ``contribution`` values
    sum to 1 for each record and detector.
    """
    points = Points.prepare(
        df, scenario.id_col, [*scenario.forest_features, *scenario.lof_features]
    )
    forest_df, lof_df = run_concurrently(
        df.sparkSession,
        lambda: _forest_attributions(points.only(scenario.forest_features), scenario),
        lambda: _lof_attributions(points.only(scenario.lof_features), scenario),
    )
    flag_window = Window.partitionBy(scenario.id_col, "detector")
    equal_share = 1 / count("*").over(flag_window)
    return union_with_tag(
        "detector", {"isolation_forest": forest_df, "lof": lof_df}
    ).select(
        scenario.id_col,
        "detector",
        "detector_score",
        row_number()
        .over(flag_window.orderBy(desc("effect"), "feature"))
        .alias("feature_rank"),
        "feature",
        "feature_value",
        "typical_value",
        coalesce(
            try_divide("effect", F.sum("effect").over(flag_window)), equal_share
        ).alias("contribution"),
    )


def _forest_attributions(points: Points, scenario: Scenario) -> DataFrame:
    """Compute the drop in Isolation Forest score when each feature is replaced by its global median."""
    forest = IsolationForest.load(build_trees(points, scenario.forest))
    flagged = with_flag_and_score(
        score_points(points, forest), "raw_score", "iso", scenario.contamination
    )
    feature_structs = ", ".join(
        f"struct({literal(name)} AS feature, {quoted(name)} AS feature_value, {literal(median)} AS typical_value)"
        for name, (median, *_) in points.features.items()
    )
    perturbed = [
        expr(f"if(feature = {literal(name)}, typical_value, {quoted(name)})")
        for name in points.features
    ]
    effect = greatest(col("raw_score") - forest.score(perturbed).raw_score, lit(0.0))
    return (
        flagged.filter("iso_flag")
        .join(points.rows, points.id_col)
        .selectExpr(
            "*", "iso_score AS detector_score", f"inline(array({feature_structs}))"
        )
        .select(
            points.id_col,
            "detector_score",
            "feature",
            "feature_value",
            "typical_value",
            effect.alias("effect"),
        )
    )


def _lof_attributions(points: Points, scenario: Scenario) -> DataFrame:
    """Compute each feature's contribution to the squared distance from a flagged row to its neighbours' centroid."""
    neighborhoods = Neighborhoods(points, scenario.search)
    lof_df = materialize(compute_lof_from_neighborhoods(neighborhoods))
    flagged = with_flag_and_score(lof_df, "lof", "lof", scenario.contamination).filter(
        "lof_flag"
    )
    feature_cols = neighborhoods.rows.columns[1:]
    feature_structs = ", ".join(
        f"struct({literal(name)} AS feature, {column} AS feature_value, centre_{column} AS typical_value,"
        f" nvl(pow(try_divide({column} - centre_{column}, {literal(feature.std)}), 2), 0d) AS effect)"
        for column, (name, feature) in zip(feature_cols, points.features.items())
    )
    return (
        flagged.selectExpr("id", "lof_score AS detector_score")
        .join(neighborhoods.graph(), "id")
        .join(neighborhoods.rows.withColumnRenamed("id", "neighbor_id"), "neighbor_id")
        .groupBy("id", "detector_score")
        .agg(*(expr(f"avg({column}) AS centre_{column}") for column in feature_cols))
        .join(neighborhoods.rows, "id")
        .selectExpr(
            f"id AS {quoted(points.id_col)}",
            "detector_score",
            f"inline(array({feature_structs}))",
        )
    )


def confidence_intervals(
    df: DataFrame, scenario: Scenario, level: float = 0.95
) -> DataFrame:
    """Return each row's ensemble score with a confidence interval and a ``verdict``.

    The verdict is ``firm`` if the whole interval is at or above the flag threshold, ``clear`` if it is entirely below,
    and ``borderline`` otherwise. Three sampling errors are combined, assuming independence: the estimated group mean
    and standard deviation (delta method), the finite number of trees, and the finite number of LOF neighbours. Rules
    contribute no error. The [0, 1] scaling and the threshold are treated as fixed.
    """
    group_col = scenario.group_col
    z_critical = NormalDist().inv_cdf((1 + level) / 2)
    amount = finite(scenario.amount_col)
    group_stats = df.groupBy(group_col).agg(
        count(amount).alias("_n"),
        skewness(amount).alias("_skew"),
        kurtosis(amount).alias("_kurtosis"),
    )
    z_variance = (
        "try_divide(1 + zscore * _skew + zscore * zscore * (_kurtosis + 2) / 4, _n)"
    )
    z_range = literal(2.0 * scenario.z_threshold)
    estimates = {
        "zscore": (
            f"abs(zscore) / {z_range}",
            f"sqrt(greatest({z_variance}, 0d)) / {z_range}",
        ),
        "isolation_forest": ("iso_score", "iso_error"),
        "lof": ("lof_score", "lof_error"),
    }

    def build_bound_sql(sign: str) -> str:
        squared_margins = [
            f"pow({literal(scenario.weights[name] / sum(scenario.weights.values()))}"
            f" * (least(greatest({value} {sign} {literal(z_critical)} * {error}, 0d), 1d) - least({value}, 1d)), 2)"
            for name, (value, error) in estimates.items()
            if name in scenario.weights
        ]
        return f"ensemble_score {sign} sqrt({' + '.join(['0d', *squared_margins])})"

    intervals = materialize(
        lookup(
            detection.score(df, scenario, with_errors=True), group_stats, [group_col]
        ).selectExpr(
            quoted(scenario.id_col),
            "ensemble_score",
            f"{build_bound_sql('-')} AS score_low",
            f"{build_bound_sql('+')} AS score_high",
        )
    )
    cutoff = literal(score_cutoff(intervals, "ensemble_score", scenario.contamination))
    return intervals.selectExpr(
        "*",
        f"{cutoff} AS flag_threshold",
        f"ensemble_score >= {cutoff} AS ensemble_flag",
        f"CASE WHEN score_low >= {cutoff} THEN 'firm' WHEN score_high < {cutoff} THEN 'clear' ELSE 'borderline' END"
        " AS verdict",
    )
