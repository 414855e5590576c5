"""Queries for end-to-end ensemble scoring, anomaly shortlists and score interpretation."""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsift.functions.temporal import timestamp_literal
from oddsift.jobs.importing import publish_unvalidated
from oddsift.jobs.scenarios import LABELLED_SCENARIOS, run_custom, run_domain
from oddsift.jobs.scoring import score_claims
from oddsift.operators.joins import union_with_tag, union_all
from oddsift.plans import claim_scores, detection, interpretation, supervised
from oddsift.plans.domains import CLAIMS, FUNDS, PAYMENTS, TRANSFERS
from oddsift.plans.scenario import DETECTORS, Scenario
from oddsift.queries.inputs import (
    PAYMENT_HISTORY_END,
    SETTLEMENT_HISTORY_END,
    create_scratch_output,
    load_claims_with_measures,
    load_model_input,
    run_per_scenario,
    load_rule_input,
)
from oddsift.sources.scratch import materialize
from oddsift.sources.tables import read_source

QUICK_PAYMENTS = PAYMENTS.using(*detection.MODEL_FREE_DETECTORS)

_DETECTOR_COLUMNS = [
    column
    for detector in DETECTORS.values()
    for column in (detector.flag, detector.score)
]
_RESULT_COLUMNS = ("zscore", *_DETECTOR_COLUMNS, "ensemble_score", "ensemble_flag")


def claims_scoring(spark: SparkSession, sources: str) -> DataFrame:
    """Run the claims detection job and return each claim's results from the four detectors and the ensemble."""
    output = create_scratch_output(spark)
    claims, _ = publish_unvalidated(sources, output, "insurance_claims", "agents")
    return score_claims(output).drop(
        *(name for name in claims.columns if name != "transaction_id")
    )


def scenario_insurance(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scenario job on claims, reproducing the claims job from configuration alone."""
    output = create_scratch_output(spark)
    publish_unvalidated(sources, output, "insurance_claims")
    scores = run_domain(sources, CLAIMS, output).scores
    return scores.select(
        CLAIMS.id_col, "days_since_start", "proxy_label", *_RESULT_COLUMNS
    )


def scenario_payments(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scenario job on card payments."""
    scores = run_domain(sources, PAYMENTS, create_scratch_output(spark)).scores
    return scores.select(PAYMENTS.id_col, PAYMENTS.label_col, *_RESULT_COLUMNS)


def scenario_funds(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scenario job on fund settlements."""
    return run_domain(sources, FUNDS, create_scratch_output(spark)).scores.select(
        FUNDS.id_col, FUNDS.label_col, *_RESULT_COLUMNS
    )


def scenario_aml(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scenario job on unlabelled bank transfers, checking for structuring and high-risk jurisdictions."""
    scores = run_domain(sources, TRANSFERS, create_scratch_output(spark)).scores
    return scores.select(
        TRANSFERS.id_col, *(rule.name for rule in TRANSFERS.rules), *_RESULT_COLUMNS
    )


def custom_domain_scoring(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scenario job on raw orders, using the features, detectors and rules configured in ``orders.json``."""
    config = json.loads(
        resources.files(__package__).joinpath("orders.json").read_text(encoding="utf-8")
    )
    scores = run_custom(sources, config, create_scratch_output(spark)).scores
    return scores.select(
        config["id_col"],
        *(feature["name"] for feature in config["features"]),
        *_RESULT_COLUMNS,
    )


def partial_ensemble(spark: SparkSession, sources: str) -> DataFrame:
    """Score payments with a reweighted ensemble of only the z-score and rules, and flag the top 5%."""
    scored = detection.score(load_rule_input(spark, sources, PAYMENTS), QUICK_PAYMENTS)
    ensemble_scores = materialize(
        scored.select(
            "transaction_id", "zscore", "zscore_score", "rule_score", "ensemble_score"
        )
    )
    return detection.with_ensemble_flag(ensemble_scores, QUICK_PAYMENTS)


def payment_quick_shortlist(spark: SparkSession, sources: str) -> DataFrame:
    """Return the 50 most anomalous payments with reasons, using only the z-score and rules."""
    scored = detection.score(load_rule_input(spark, sources, PAYMENTS), QUICK_PAYMENTS)
    return detection.shortlist_report(scored, QUICK_PAYMENTS).drop(PAYMENTS.label_col)


def claims_shortlist(spark: SparkSession, sources: str) -> DataFrame:
    """Return the 500 most anomalous claims with agent name, detector scores and reasons, and write them to CSV."""
    scored = claim_scores.score_claims(load_claims_with_measures(spark, sources))
    shortlist = materialize(
        claim_scores.claims_shortlist(scored, read_source(spark, sources, "agents"))
    )
    create_scratch_output(spark).detect.write_csv("claims_shortlist", shortlist)
    return shortlist


def shortlist_breakdown(spark: SparkSession, sources: str) -> DataFrame:
    """Count shortlisted claims by insurance type, by severity and for the 15 most frequent agent names."""
    return claim_scores.shortlist_breakdown(claims_shortlist(spark, sources))


def scenario_shortlists(spark: SparkSession, sources: str) -> DataFrame:
    """Return the 50 most anomalous records per labelled domain, with domain-specific reasons."""

    def build_shortlist(scenario: Scenario) -> DataFrame:
        scored = detection.score(
            load_model_input(spark, sources, scenario), scenario, shortlisted=True
        )
        return detection.common_shortlist(scored, scenario)

    return union_with_tag(
        "scenario", run_per_scenario(spark, LABELLED_SCENARIOS, build_shortlist)
    )


def shortlist_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Compare each shortlist with its full dataset by mean amount and positive label rate."""

    def summarize_shortlists(scenario: Scenario) -> DataFrame:
        variants = (
            {"claims_top_500": claim_scores.DETAILED_CLAIMS_SCENARIO}
            if scenario is CLAIMS
            else {}
        )
        variants[scenario.name] = scenario
        required_cols = (
            scenario.id_col,
            scenario.amount_col,
            scenario.label_col,
            "ensemble_score",
        )
        scored = materialize(
            _score_scenario(spark, sources, scenario).select(*required_cols)
        )
        return union_with_tag(
            "shortlist",
            {
                name: detection.shortlist_summary(scored, variant)
                for name, variant in variants.items()
            },
        )

    return union_all(
        list(run_per_scenario(spark, LABELLED_SCENARIOS, summarize_shortlists).values())
    )


def ensemble_weight_tuning(spark: SparkSession, sources: str) -> DataFrame:
    """Fit ensemble weights on labelled historical payments and compare them with the defaults on later payments."""
    is_training = col("txn_datetime") < timestamp_literal(PAYMENT_HISTORY_END)
    return supervised.weight_tuning(
        _score_scenario(spark, sources, PAYMENTS), PAYMENTS, is_training
    )


def anomaly_probability(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate each settlement's anomaly probability from the scores and labels of historical settlements."""
    is_training = col("trade_date") < timestamp_literal(SETTLEMENT_HISTORY_END)
    return supervised.anomaly_probability(
        _score_scenario(spark, sources, FUNDS), FUNDS, is_training
    )


def model_feature_attribution(spark: SparkSession, sources: str) -> DataFrame:
    """Compute feature attributions for each claim flagged by isolation forest or local outlier factor (LOF)."""
    return interpretation.feature_attribution(
        load_model_input(spark, sources, CLAIMS), CLAIMS
    )


def score_confidence_intervals(spark: SparkSession, sources: str) -> DataFrame:
    """Return each claim's ensemble score, 95% confidence interval and flag stability (firm, borderline or unflagged)."""
    return interpretation.confidence_intervals(
        load_model_input(spark, sources, CLAIMS), CLAIMS
    )


def _score_scenario(spark: SparkSession, sources: str, scenario: Scenario) -> DataFrame:
    return detection.score(load_model_input(spark, sources, scenario), scenario)
