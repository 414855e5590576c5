"""Scenario jobs: run configurable anomaly detection and compare the results across domains."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from oddsift.errors import JobError, MissingInputError
from oddsift.functions.numeric import finite
from oddsift.jobs.importing import ValidationResult
from oddsift.jobs.layout import OutputLayout
from oddsift.jobs.scoring import log_rule_rates
from oddsift.operators import checks
from oddsift.operators.joins import union_with_tag, union_all
from oddsift.plans import claim_scores, detection, findings, transactions
from oddsift.plans.derivation import with_features
from oddsift.plans.domains import CLAIMS, FUNDS, PAYMENTS, TRANSFERS
from oddsift.plans.scenario import Scenario
from oddsift.session import try_run_concurrently, run_concurrently
from oddsift.sources import files
from oddsift.sources.scratch import materialize, materialize_result, temporary_tables
from oddsift.sources.tables import read_sources, read_typed_csv

log = logging.getLogger(__name__)

LABELLED_SCENARIOS = (CLAIMS, PAYMENTS, FUNDS)

_INPUT_SETTINGS = ("source", "csv_columns", "distinct", "features")
_FEATURE_BUILDERS = {
    PAYMENTS.name: (transactions.payment_features, ["payments"]),
    FUNDS.name: (transactions.settlement_features, ["settlements"]),
    TRANSFERS.name: (
        transactions.transfer_features,
        ["bank_transfers", "jurisdictions"],
    ),
}


class ScenarioResult(NamedTuple):
    scores: DataFrame
    metrics: DataFrame | None
    summary: DataFrame


def run_scenario(
    df: DataFrame, scenario: Scenario, output: OutputLayout
) -> ScenarioResult:
    """Score a DataFrame and write the scores, shortlist, reports and metrics (if labelled) to the scenario folder."""
    folder = output.scenarios.subfolder(scenario.name)

    def write_scores_and_reports() -> tuple[DataFrame, DataFrame]:
        scores = folder.write_parquet("scores", scored_df)
        summary, *_ = run_concurrently(
            output.spark,
            lambda: folder.write_csv(
                "shortlist_summary", detection.shortlist_summary(scores, scenario)
            ),
            lambda: folder.write_csv(
                "shortlist", detection.shortlist_report(scores, scenario)
            ),
            lambda: folder.write_csv(
                "implied_thresholds", detection.implied_thresholds(scores, scenario)
            ),
            lambda: log_rule_rates(
                scenario.name,
                folder.write_csv(
                    "rule_base_rates", detection.rule_base_rates(scores, scenario)
                ),
            ),
        )
        return scores, summary

    def write_metrics() -> DataFrame | None:
        return scenario.label_col and folder.write_csv(
            "metrics", detection.compare_methods(flags_df, scenario)
        )

    with temporary_tables(output.spark):
        scored_df, flags_df = detection.score_and_flag(df, scenario)
        (scores, summary), metrics = run_concurrently(
            output.spark, write_scores_and_reports, write_metrics
        )
    return ScenarioResult(scores, metrics, summary)


def run_custom(
    path: str, settings: Mapping[str, Any], output: OutputLayout
) -> ScenarioResult:
    """Run a scenario on a table from elsewhere, after making sure that every row has an id of its own.

    Besides the fields of a ``Scenario``, the settings may have the ``source``, if the table lies under ``path``; its
    ``csv_columns``, if it is not Parquet; ``distinct``, to count copies of a record once; and ``features`` to derive.
    """
    fields = dict(settings)
    source, csv_columns, distinct, features = (
        fields.pop(key, None) for key in _INPUT_SETTINGS
    )
    scenario = Scenario.from_dict(fields)
    path = files.join(path, source) if source else str(path)
    if not files.exists(output.spark, path):
        raise MissingInputError(f"the table {path} does not exist")
    with temporary_tables(output.spark):
        if csv_columns:
            df = read_typed_csv(
                output.spark, path, csv_columns, [scenario.id_col]
            ).drop("failed_columns")
        else:
            df = output.spark.read.parquet(path)
        df = df.withColumns(
            {
                name: finite(name)
                for name, dtype in df.dtypes
                if dtype in ("float", "double")
            }
        )
        df = materialize(df.distinct()) if distinct else df
        rules = checks.TableRules(
            [checks.required(scenario.id_col)], unique=[scenario.id_col]
        )
        ValidationResult.reach(
            union_with_tag(
                "table_name", {scenario.name: checks.findings(df, rules, {})}
            )
        ).raise_on_errors()
        if features:
            df = materialize_result(
                output.spark, partial(with_features, df, features, scenario.id_col)
            )
        return run_scenario(df, scenario, output)


def build_transaction_features(
    spark: SparkSession, sources: str, scenario: Scenario
) -> DataFrame:
    """Build and materialize the features for payments, settlements or transfers."""
    builder, tables = _FEATURE_BUILDERS[scenario.name]
    return materialize_result(
        spark, lambda: builder(*read_sources(spark, sources, *tables)), compact=True
    )


def run_domain(
    sources: str, scenario: Scenario, output: OutputLayout
) -> ScenarioResult:
    """Run a built-in scenario. Claims are read from the clean output, other domains from their source tables."""
    with temporary_tables(output.spark):
        if scenario.name == CLAIMS.name:
            df = claim_scores.prepare_detection_input(
                output.clean.read_parquet("insurance_claims")
            )
        else:
            df = build_transaction_features(output.spark, sources, scenario)
        return run_scenario(df, scenario, output)


def compare_scenarios(
    sources: str,
    output: OutputLayout,
    scenarios: Sequence[Scenario] = LABELLED_SCENARIOS,
) -> DataFrame:
    """Run the labelled scenarios and write a comparison of their metrics. One failure does not stop the others."""
    output.clean.require("insurance_claims")
    runs = {
        scenario.name: partial(run_domain, sources, scenario, output)
        for scenario in scenarios
    }
    results, _ = try_run_concurrently(output.spark, runs)
    if not results:
        raise JobError("every scenario failed")
    finding_dfs = [
        findings.summary_findings(name, result.summary, "shortlist_size")
        for name, result in results.items()
    ]
    output.scenarios.write_csv(findings.TABLE, union_all(finding_dfs))
    metric_dfs = [result.metrics for result in results.values()]
    comparison = output.scenarios.write_csv(
        "comparison", union_all(metric_dfs).coalesce(1)
    )  # Five rows per scenario
    for summary in detection.scenario_summary(comparison).collect():
        log.info("mean quality of the methods: %s", summary.asDict())
    cross_check_f1(comparison, output)
    return comparison


def cross_check_f1(comparison: DataFrame, output: OutputLayout) -> DataFrame | None:
    """Reconcile the claims scenario's F1 with the detect stage's, if available. Mismatches only log a warning."""
    if not output.detect.has("claims_method_comparison"):
        log.info("the detect stage has not run, so there is nothing to cross-check")
        return None
    detect_metrics = output.detect.read_csv(
        "claims_method_comparison", claim_scores.COMPARISON_COLUMNS
    )
    reconciled_df = claim_scores.reconcile(detect_metrics, comparison)
    for row in reconciled_df.filter("NOT f1_match").collect():
        log.warning(
            "%s has F1 %.6f in the detect stage but %.6f here",
            row.method,
            row.f1_dedicated,
            row.f1_generic,
        )
    return reconciled_df
