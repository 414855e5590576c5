"""Queries for detector evaluation, diagnostics and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsift.functions.temporal import timestamp_literal
from oddsift.jobs.importing import publish_unvalidated
from oddsift.jobs.scenarios import (
    LABELLED_SCENARIOS,
    compare_scenarios,
    cross_check_f1,
    run_domain,
)
from oddsift.jobs.scoring import score_claims
from oddsift.operators import evaluation
from oddsift.operators.joins import union_with_tag, union_all
from oddsift.plans import claim_scores, detection, monitoring, planted, transactions
from oddsift.plans.domains import CLAIMS, FUNDS, PAYMENTS, TRANSFERS
from oddsift.plans.scenario import Scenario
from oddsift.queries.inputs import (
    SETTLEMENT_HISTORY_END,
    create_scratch_output,
    load_model_input,
    run_per_scenario,
    load_rule_input,
    materialize_scored_claims,
)
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize_result
from oddsift.sources.tables import read_source


def scenario_comparison(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scenario job on the three labelled domains and compare metrics across detection methods."""
    output = create_scratch_output(spark)
    publish_unvalidated(sources, output, "insurance_claims")
    return compare_scenarios(sources, output)


def scenario_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Return each domain's label type and its detection metrics averaged across methods."""

    def compute_metrics(scenario: Scenario) -> DataFrame:
        return detection.compare_methods(
            _compute_flags_and_scores(
                load_model_input(spark, sources, scenario), scenario
            ),
            scenario,
        )

    return detection.scenario_summary(
        union_all(
            list(run_per_scenario(spark, LABELLED_SCENARIOS, compute_metrics).values())
        )
    )


def detector_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Evaluate the z-score and rule detectors on the three labelled domains without fitting a model."""

    def compute_metrics(scenario: Scenario) -> DataFrame:
        model_free = scenario.using(*detection.MODEL_FREE_DETECTORS)
        return detection.compare_methods(
            detection.score(load_rule_input(spark, sources, scenario), model_free),
            model_free,
        )

    return union_all(
        list(run_per_scenario(spark, LABELLED_SCENARIOS, compute_metrics).values())
    ).drop("label_type")


def rule_base_rates(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each rule's firing rate per domain and flag rules that fire too often to be informative."""

    def compute_base_rates(scenario: Scenario) -> DataFrame:
        return detection.rule_base_rates(
            load_rule_input(spark, sources, scenario), scenario
        )

    return union_with_tag(
        "scenario",
        run_per_scenario(spark, [*LABELLED_SCENARIOS, TRANSFERS], compute_base_rates),
    )


def threshold_sweep(spark: SparkSession, sources: str) -> DataFrame:
    """Compute alert volume, precision and recall per model-free payment score threshold, and mark the best F1."""
    scored = detection.score(
        load_rule_input(spark, sources, PAYMENTS),
        PAYMENTS.using(*detection.MODEL_FREE_DETECTORS),
    )
    return evaluation.threshold_sweep(scored, PAYMENTS.label_col, "ensemble_score")


def injected_pattern_recall(spark: SparkSession, sources: str) -> DataFrame:
    """Inject synthetic anomalies into payments, score them, and report recall by detector and pattern."""
    payments = read_source(spark, sources, "payments")
    features_df = materialize_result(
        spark,
        lambda: transactions.payment_features(planted.plant_in_payments(payments)),
    )
    return planted.pattern_recall(
        _compute_flags_and_scores(features_df, PAYMENTS, "pattern"),
        PAYMENTS,
        planted.PAYMENT_PATTERNS,
    )


def claims_method_comparison(spark: SparkSession, sources: str) -> DataFrame:
    """Evaluate the four claim detectors against the total-loss proxy label."""
    return claim_scores.method_comparison(materialize_scored_claims(spark, sources))


def roc_curves(spark: SparkSession, sources: str) -> DataFrame:
    """Compute the full ROC curve of each claim detector against the proxy label."""
    return claim_scores.roc_curves(materialize_scored_claims(spark, sources))


def detector_diagnostics(spark: SparkSession, sources: str) -> DataFrame:
    """Sanity-check a claims scoring run, warning if the z-score flags nothing or the label is uninformative."""
    scored = materialize_scored_claims(spark, sources)
    return claim_scores.diagnostics(scored, claim_scores.method_comparison(scored))


def score_agreement(spark: SparkSession, sources: str) -> DataFrame:
    """Compute pairwise correlations between the four detectors' claim scores."""
    return claim_scores.score_agreement(materialize_scored_claims(spark, sources))


def score_histograms(spark: SparkSession, sources: str) -> DataFrame:
    """Compute histograms of the detector and ensemble scores over all claims."""
    return claim_scores.score_histograms(materialize_scored_claims(spark, sources))


def reconcile_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Run the claims job and the scenario job, and check that their F1 scores match for every detector."""
    output = create_scratch_output(spark)
    publish_unvalidated(sources, output, "insurance_claims", "agents")
    _, scenario_result = run_concurrently(
        spark, lambda: score_claims(output), lambda: run_domain(sources, CLAIMS, output)
    )
    return cross_check_f1(scenario_result.metrics, output)


def ratio_rule_calibration(spark: SparkSession, sources: str) -> DataFrame:
    """Return the claim-to-premium threshold that flags 5% per insurance type, and the fixed threshold's firing rate."""
    ratio_rule, _ = CLAIMS.rules
    return monitoring.calibrated_limits(
        load_rule_input(spark, sources, CLAIMS),
        CLAIMS,
        ratio_rule,
        "claim_to_premium_ratio",
    )


def detector_overlap(spark: SparkSession, sources: str) -> DataFrame:
    """Count payments and true anomalies per combination of detector flags to show each detector's unique detections."""
    return monitoring.detector_overlap(
        detection.score(load_model_input(spark, sources, PAYMENTS), PAYMENTS), PAYMENTS
    )


def settlement_drift(spark: SparkSession, sources: str) -> DataFrame:
    """Measure settlement feature drift since the training period to show when models need retraining."""
    is_training = col("trade_date") < timestamp_literal(SETTLEMENT_HISTORY_END)
    return monitoring.feature_drift(
        load_model_input(spark, sources, FUNDS), FUNDS.lof_features, is_training
    )


def _compute_flags_and_scores(
    rows: DataFrame, scenario: Scenario, *keep: str
) -> DataFrame:
    """Compute flags and scores for all five methods, retaining only the label and ``keep`` columns from the input."""
    unused_cols = [
        name for name in rows.columns if name not in (scenario.label_col, *keep)
    ]
    scored = materialize_result(
        rows.sparkSession, lambda: detection.score(rows, scenario).drop(*unused_cols)
    )
    return detection.with_ensemble_flag(scored, scenario)
