"""Detect stage: score the clean claims and write the scores, a shortlist with explanations and a detector comparison."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsift.jobs.layout import OutputLayout
from oddsift.plans import claim_scores, detection
from oddsift.plans.domains import CLAIMS
from oddsift.plans.scenario import DETECTORS
from oddsift.session import try_run_concurrently, run_concurrently
from oddsift.sources.scratch import temporary_tables

log = logging.getLogger(__name__)


def score_claims(
    output: OutputLayout, detectors: Sequence[str] = tuple(DETECTORS)
) -> DataFrame:
    """Run the selected detectors, log any diagnostic warnings, and return the persisted scores."""
    scenario = CLAIMS.using(*detectors)
    claims = output.clean.read_parquet("insurance_claims")
    agents = output.clean.read_parquet("agents")
    with temporary_tables(output.spark):
        scored_df = output.detect.write_parquet(
            "scored_claims", claim_scores.score_claims(claims, scenario)
        )

    def evaluate_detectors() -> None:
        comparison = output.detect.write_csv(
            "claims_method_comparison", claim_scores.method_comparison(scored_df)
        )
        diagnostics = claim_scores.diagnostics(scored_df, comparison).first().asDict()
        log.info("scored the claims: %s", diagnostics)
        if diagnostics.get("warn_no_zscore_flags"):
            log.warning(
                "the z-score flags no claim: the largest is %s",
                diagnostics["max_abs_zscore"],
            )
        if diagnostics["warn_weak_label"]:
            log.warning(
                "mean AUC is %.3f: the proxy label says little about being unusual",
                diagnostics["mean_auc"],
            )

    run_concurrently(
        output.spark,
        evaluate_detectors,
        lambda: output.detect.write_csv(
            "claims_shortlist", claim_scores.claims_shortlist(scored_df, agents)
        ),
        lambda: log_rule_rates(
            CLAIMS.name, detection.rule_base_rates(scored_df, scenario)
        ),
    )
    return scored_df


def write_score_charts(output: OutputLayout) -> None:
    """Write the chart data for a scoring run. A failed chart does not affect the scores."""
    scored_df = output.detect.read_parquet("scored_claims")
    shortlist = output.detect.read_csv(
        "claims_shortlist", claim_scores.SHORTLIST_COLUMNS
    )
    write = output.detect.subfolder("charts").write_csv
    charts = {
        "histograms": lambda: write(
            "score_histograms", claim_scores.score_histograms(scored_df)
        ),
        "curves": lambda: write("roc_curves", claim_scores.roc_curves(scored_df)),
        "agreement": lambda: write(
            "score_agreement", claim_scores.score_agreement(scored_df)
        ),
        "shortlist summary": lambda: write(
            "shortlist_summary", claim_scores.shortlist_summary(scored_df)
        ),
        "shortlist breakdown": lambda: write(
            "shortlist_breakdown", claim_scores.shortlist_breakdown(shortlist)
        ),
    }
    try_run_concurrently(output.spark, charts)


def log_rule_rates(scenario_name: str, rates: DataFrame) -> None:
    """Log how often each rule fires, at WARNING level if it is saturated (fires too often to be informative)."""
    for rule, record_count, hit_count, _, saturated in rates.collect():
        level, suffix = (
            (logging.WARNING, ": it is saturated") if saturated else (logging.INFO, "")
        )
        log.log(
            level,
            "%s: %s fires on %d of %d%s",
            scenario_name,
            rule,
            hit_count,
            record_count,
            suffix,
        )
