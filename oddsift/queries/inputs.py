"""Input loaders and helpers shared across queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsift.jobs.layout import OutputLayout
from oddsift.jobs.scenarios import build_transaction_features
from oddsift.operators.joins import union_with_tag
from oddsift.plans import claim_scores, transactions
from oddsift.plans.claims import with_claim_measures
from oddsift.plans.domains import CLAIMS, FUNDS, PAYMENTS
from oddsift.plans.scenario import Scenario
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize_result, new_scratch_path
from oddsift.sources.tables import TableFolder, read_source, read_sources

# Training cutoffs: models are fitted on records before these dates, and later records are held out.
PAYMENT_HISTORY_END = "2024-03-01"
SETTLEMENT_HISTORY_END = "2024-08-01"


def create_scratch_output(spark: SparkSession) -> OutputLayout:
    return OutputLayout(spark, new_scratch_path(spark, "output"))


def load_claims_with_measures(spark: SparkSession, sources: str) -> DataFrame:
    """Load claims and add row-level features, which is the only preprocessing most analyses need."""
    return with_claim_measures(read_source(spark, sources, "insurance_claims"))


def materialize_scored_claims(
    spark: SparkSession, sources: str, *columns: str
) -> DataFrame:
    """Score all claims and materialize their IDs, the requested columns and the scores."""
    claims = load_claims_with_measures(spark, sources)
    unused_cols = [
        name for name in claims.columns if name not in ("transaction_id", *columns)
    ]
    return materialize_result(
        spark, lambda: claim_scores.score_claims(claims).drop(*unused_cols)
    )


def load_model_input(
    spark: SparkSession, sources: str, scenario: Scenario
) -> DataFrame:
    """Load a built-in scenario's records with the full feature set."""
    if scenario.name == CLAIMS.name:
        return claim_scores.prepare_detection_input(
            load_claims_with_measures(spark, sources)
        )
    return build_transaction_features(spark, sources, scenario)


def load_rule_input(spark: SparkSession, sources: str, scenario: Scenario) -> DataFrame:
    """Load a built-in scenario's records with only the features needed by its z-score and rule detectors."""
    if scenario.name == CLAIMS.name:
        return claim_scores.with_proxy_label(load_claims_with_measures(spark, sources))
    if scenario.name == PAYMENTS.name:
        payments = read_source(spark, sources, "payments").drop(
            "txn_datetime", "posted_at"
        )
        return transactions.with_spend_ratio(
            transactions.materialize_distinct_records(payments)
        )
    if scenario.name == FUNDS.name:
        unused_cols = (
            "fund_id",
            "counterparty_id",
            "counterparty_risk_rating",
            "posted_at",
        )
        settlements = read_source(spark, sources, "settlements").drop(*unused_cols)
        return transactions.with_settlement_days(
            transactions.deduplicate_records(settlements, "settlement_amount")
        )
    return transactions.transfer_features(
        *read_sources(spark, sources, "bank_transfers", "jurisdictions")
    )


def run_per_scenario(
    spark: SparkSession,
    scenarios: Sequence[Scenario],
    query_fn: Callable[[Scenario], DataFrame],
) -> dict[str, DataFrame]:
    results = run_concurrently(
        spark, *(partial(query_fn, scenario) for scenario in scenarios)
    )
    return {scenario.name: df for scenario, df in zip(scenarios, results)}


def summarize_published_tables(
    folder: TableFolder,
    tables: Sequence[str],
    extra_aggs: Callable[[str], Sequence[str]] = lambda _: (),
) -> DataFrame:
    """Read back each published CSV table and return its row count, column count and any ``extra_aggs`` as one row."""

    def summarize_table(name: str) -> DataFrame:
        df = folder.read_csv(name)
        return df.agg(
            *map(
                expr,
                [
                    "count(*) AS row_count",
                    f"{len(df.columns)} AS column_count",
                    *extra_aggs(name),
                ],
            )
        )

    return union_with_tag(
        "table_name",
        dict(
            zip(
                tables,
                run_concurrently(
                    folder.spark, *(partial(summarize_table, t) for t in tables)
                ),
            )
        ),
    )
