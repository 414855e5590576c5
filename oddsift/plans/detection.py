"""Detection pipeline shared by all domains: detectors, ensemble, shortlist and evaluation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from oddsift.functions.numeric import finite
from oddsift.functions.text import literal, quoted
from oddsift.operators import rules, zscore
from oddsift.operators.evaluation import compute_method_metrics
from oddsift.operators.forest import compute_isolation_scores
from oddsift.operators.lof import local_outlier_factors
from oddsift.operators.ordering import top_rows
from oddsift.operators.points import Points
from oddsift.operators.rules import Rule
from oddsift.operators.thresholds import score_cutoff, with_flag_and_score
from oddsift.plans.scenario import Scenario
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize

MODEL_FREE_DETECTORS = ("zscore", "rule_based")
_ERROR_COLUMNS = ("iso_error", "lof_error")

# Shortlist explanation templates for each detector that flags a row, and the fallback when none does.
DETECTOR_REASONS = {
    "zscore": "Z-score {zscore:.1f}σ vs {_group} average",
    "isolation_forest": "Isolation Forest anomaly (score {iso_score:.2f})",
    "lof": "LOF density anomaly (score {lof_score:.2f})",
}
FALLBACK_REASON = (
    "Elevated ensemble score without any single method crossing its flag threshold"
)


def forest_results(points: Points, scenario: Scenario) -> DataFrame:
    """Run Isolation Forest and return ``raw_score``, ``iso_flag``, ``iso_score`` and ``iso_error`` per ID."""
    raw_scores = compute_isolation_scores(
        points.only(scenario.forest_features), scenario.forest
    )
    return with_flag_and_score(raw_scores, "raw_score", "iso", scenario.contamination)


def lof_results(points: Points, scenario: Scenario) -> DataFrame:
    """Run Local Outlier Factor and return ``lof``, ``lof_flag``, ``lof_score`` and ``lof_error`` per ID."""
    raw_scores = local_outlier_factors(
        points.only(scenario.lof_features), scenario.search
    )
    return with_flag_and_score(raw_scores, "lof", "lof", scenario.contamination)


def score(
    df: DataFrame,
    scenario: Scenario,
    with_errors: bool = False,
    shortlisted: bool = False,
) -> DataFrame:
    """Add each detector's flag and score, and the weighted mean of the scores as ``ensemble_score``.

    ``df`` must have a unique ID. It is scanned several times, so it should be materialized or cheap to recompute.
    The models receive only the ID and their features, never the label. ``with_errors`` keeps their standard errors.
    ``shortlisted`` scores and ranks all rows but returns only the shortlisted ones, which avoids shuffling full rows.
    """
    base_df, model_dfs = _detector_results(df, scenario)
    if shortlisted:
        top_df = _top_scored_rows(
            _narrow_results(base_df, model_dfs, scenario), scenario
        )
        model_cols = [
            c
            for model_df in model_dfs
            for c in model_df.columns[1:]
            if with_errors or c not in _ERROR_COLUMNS
        ]
        joined_df = base_df.join(
            broadcast(materialize(top_df.select(scenario.id_col, *model_cols))),
            scenario.id_col,
        )
    else:
        joined_df = (
            base_df.join(
                merge_model_results(model_dfs, scenario.id_col), scenario.id_col, "left"
            )
            if model_dfs
            else base_df
        )
    scored_df = _with_rules(joined_df, scenario).withColumn(
        "ensemble_score", ensemble_score(scenario)
    )
    return scored_df if with_errors else scored_df.drop(*_ERROR_COLUMNS)


def score_and_flag(df: DataFrame, scenario: Scenario) -> tuple[DataFrame, DataFrame]:
    """Return the ``score`` output with ``ensemble_flag``, and a materialized table of ID, label, flags and scores.

    The cutoff is computed from that narrow table, so the full rows are joined once and need not be materialized.
    """
    base_df, model_dfs = _detector_results(df, scenario)
    narrow_df = _narrow_results(base_df, model_dfs, scenario, scenario.label_col).drop(
        *_ERROR_COLUMNS
    )
    results_df = with_ensemble_flag(materialize(narrow_df, compact=True), scenario)
    new_columns_df = results_df.drop(*_model_free_columns(scenario, scenario.label_col))
    return (
        _with_rules(base_df, scenario).join(new_columns_df, scenario.id_col, "left"),
        results_df,
    )


def _narrow_results(
    base_df: DataFrame,
    model_dfs: list[DataFrame],
    scenario: Scenario,
    label_col: str | None = None,
) -> DataFrame:
    """Return the optional ``label_col``, all detector results and ``ensemble_score`` per ID."""
    model_free_df = _with_rules(base_df, scenario).select(
        scenario.id_col, *_model_free_columns(scenario, label_col)
    )
    return merge_model_results([model_free_df, *model_dfs], scenario.id_col).withColumn(
        "ensemble_score", ensemble_score(scenario)
    )


def _model_free_columns(scenario: Scenario, label_col: str | None) -> list[str]:
    """Return ``label_col``, if set, and the flag and score column names of the enabled model-free detectors."""
    detectors = [
        detector
        for name, detector in scenario.detectors.items()
        if name in MODEL_FREE_DETECTORS
    ]
    return [
        *filter(None, [label_col]),
        *(name for detector in detectors for name in (detector.flag, detector.score)),
    ]


def _with_rules(df: DataFrame, scenario: Scenario) -> DataFrame:
    return (
        rules.with_rules(df, scenario.rules) if "rule_based" in scenario.weights else df
    )


def _detector_results(
    df: DataFrame, scenario: Scenario
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the input with z-score columns, if enabled, and one narrow result DataFrame per model."""

    def with_group_zscore() -> DataFrame:
        if "zscore" not in scenario.weights:
            return df
        zscore_df = zscore.with_zscore(df, scenario.amount_col, [scenario.group_col])
        return zscore.with_zscore_flag_and_score(zscore_df, scenario.z_threshold)

    return tuple(
        run_concurrently(
            df.sparkSession, with_group_zscore, lambda: _model_results(df, scenario)
        )
    )


def _model_results(df: DataFrame, scenario: Scenario) -> list[DataFrame]:
    def run_forest() -> DataFrame:
        return forest_results(points, scenario).drop("raw_score")

    def run_lof() -> DataFrame:
        return lof_results(points, scenario).drop("lof")

    models = {
        "isolation_forest": (run_forest, scenario.forest_features),
        "lof": (run_lof, scenario.lof_features),
    }
    enabled_models = [
        model for name, model in models.items() if name in scenario.weights
    ]
    if not enabled_models:
        return []
    points = Points.prepare(
        df,
        scenario.id_col,
        [name for _, features in enabled_models for name in features],
    )
    return run_concurrently(df.sparkSession, *(run for run, _ in enabled_models))


def merge_model_results(result_dfs: list[DataFrame], id_col: str) -> DataFrame:
    """Merge the narrow model results into one row per ID, reusing the shuffle that a large join needs anyway."""
    if len(result_dfs) == 1:
        return result_dfs[0]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    )
    return union_df.groupBy(id_col).agg(
        *(F.max(name).alias(name) for name in union_df.columns if name != id_col)
    )


def ensemble_score(scenario: Scenario) -> Column:
    """Return the weighted mean of the detector scores.

    Weights are normalized by their sum, so disabling a detector does not change the score range.
    """
    weights = {
        detector.score: float(scenario.weights[name])
        for name, detector in scenario.detectors.items()
    }
    weighted_sum = " + ".join(
        f"{literal(weight)} * {column}" for column, weight in weights.items()
    )
    return expr(f"({weighted_sum}) / ({' + '.join(map(literal, weights.values()))})")


def with_ensemble_flag(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Flag ensemble scores at or above the cutoff. Unlike the model flags, the comparison is inclusive."""
    cutoff = score_cutoff(scored_df, "ensemble_score", scenario.contamination)
    return scored_df.withColumn("ensemble_flag", col("ensemble_score") >= lit(cutoff))


def shortlist(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return the top rows by ensemble score, with ``rank`` and a readable ``explanation`` built only for those rows."""
    return with_explanation(_top_scored_rows(scored_df, scenario), scenario)


def with_explanation(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    explanation_rules = [
        Rule(name, detector.flag, reason=DETECTOR_REASONS[name])
        for name, detector in scenario.detectors.items()
        if name in DETECTOR_REASONS
    ]
    explanation_rules += scenario.rules if "rule_based" in scenario.weights else []
    return (
        scored_df.withColumn("_group", col(scenario.group_col))
        .withColumn(
            "explanation", rules.explanation(explanation_rules, FALLBACK_REASON)
        )
        .drop("_group")
    )


def shortlist_report(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return the shortlist with only the scenario's report columns."""
    report_cols = (
        "rank",
        scenario.id_col,
        *scenario.shortlist_cols,
        "ensemble_score",
        "explanation",
    )
    return shortlist(scored_df, scenario).select(*report_cols)


def common_shortlist(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return the shortlist in the schema shared by all labelled domains."""
    return shortlist(scored_df, scenario).select(
        "rank",
        col(scenario.id_col).alias("record_id"),
        col(scenario.group_col).alias("group_value"),
        *_amount_and_label(scenario),
        "ensemble_score",
        "explanation",
    )


def shortlist_summary(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return one row comparing the shortlist with the full table on mean amount and, if labelled, positive rate."""
    overall_df = scored_df.select(expr("false AS listed"), *_amount_and_label(scenario))
    top_df = _top_scored_rows(scored_df, scenario).select(
        expr("true AS listed"), *_amount_and_label(scenario)
    )
    summary = overall_df.unionByName(top_df).selectExpr(
        "count_if(listed) AS shortlist_size",
        "avg(amount) FILTER (WHERE NOT listed) AS overall_avg_amount",
        "avg(int(label <=> 1)) FILTER (WHERE NOT listed) AS overall_positive_rate",
        "avg(amount) FILTER (WHERE listed) AS shortlist_avg_amount",
        "avg(int(label <=> 1)) FILTER (WHERE listed) AS shortlist_positive_rate",
    )
    return (
        summary
        if scenario.label_col
        else summary.drop("overall_positive_rate", "shortlist_positive_rate")
    )


def compare_methods(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return one row of metrics per detector, plus one for the ensemble if ``scored_df`` has ``ensemble_flag``."""
    methods = {
        name: (detector.flag, detector.score)
        for name, detector in scenario.detectors.items()
    }
    if "ensemble_flag" in scored_df.columns:
        methods["ensemble"] = ("ensemble_flag", "ensemble_score")
    metrics = compute_method_metrics(scored_df, scenario.label_col, methods)
    tags = (
        f"{literal(scenario.name)} AS scenario",
        "method",
        f"{literal(scenario.label_type)} AS label_type",
    )
    return metrics.selectExpr(*tags, *metrics.columns[1:])


def scenario_summary(comparison: DataFrame) -> DataFrame:
    """Average each scenario's metrics across methods. Proxy and true labels are never averaged together."""
    avg_exprs = (
        expr(f"bround(avg({name}), 3) AS {name}")
        for name in ("precision", "recall", "f1", "roc_auc")
    )
    return comparison.groupBy("scenario", "label_type").agg(*avg_exprs)


def implied_thresholds(df: DataFrame, scenario: Scenario) -> DataFrame:
    return zscore.implied_thresholds(
        df, scenario.amount_col, scenario.group_col, scenario.z_threshold
    )


def rule_base_rates(df: DataFrame, scenario: Scenario) -> DataFrame:
    return rules.with_base_rates(rules.firing_counts(df, scenario.rules))


def _top_scored_rows(scored_df: DataFrame, scenario: Scenario) -> DataFrame:
    return top_rows(
        scored_df, scenario.shortlist_size, [desc("ensemble_score"), scenario.id_col]
    )


def _amount_and_label(scenario: Scenario) -> tuple[Column, Column]:
    label_expr = quoted(scenario.label_col) if scenario.label_col else "NULL"
    return finite(scenario.amount_col).alias("amount"), expr(
        f"int({label_expr}) AS label"
    )
