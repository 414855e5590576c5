"""Queries for the individual dashboard tables and the full dashboard export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsift.jobs.dashboard import (
    DASHBOARD_TABLES,
    export_dashboard,
    report_claims_without_vendor,
)
from oddsift.jobs.importing import publish_unvalidated
from oddsift.jobs.scoring import score_claims
from oddsift.plans import claim_scores, dashboard
from oddsift.plans.claims import clean_table
from oddsift.queries.inputs import (
    create_scratch_output,
    summarize_published_tables,
    load_claims_with_measures,
    materialize_scored_claims,
)
from oddsift.sources.tables import read_source, read_sources

# Per-row flagged claim counts for tables without a flagged_count column. Columns are read back as strings.
_FLAGGED_EXPRESSIONS = {
    "fact_claims": "boolean(is_top_100_anomaly)",
    "anomaly_dashboard": "1",
    "kpi_summary": "flagged_anomaly_count",
}


def dashboard_export(spark: SparkSession, sources: str) -> DataFrame:
    """Score claims, export the nine tables, and read each back to count its rows, columns and flagged claims."""
    output = create_scratch_output(spark)
    publish_unvalidated(
        sources, output, "insurance_claims", "agents", "service_vendors"
    )
    score_claims(output)
    export_dashboard(output)

    def build_flagged_total_exprs(table_name: str) -> list[str]:
        return [
            f"nvl(sum(bigint({_FLAGGED_EXPRESSIONS.get(table_name, 'flagged_count')})), 0) AS flagged_total"
        ]

    return summarize_published_tables(
        output.dashboard, DASHBOARD_TABLES, build_flagged_total_exprs
    )


def fact_claims(spark: SparkSession, sources: str) -> DataFrame:
    """Return one row per claim with its scores and top-100 flag, excluding PII."""
    scored = claim_scores.score_claims(
        clean_table(load_claims_with_measures(spark, sources))
    )
    return dashboard.fact_claims(dashboard.mark_flagged(scored))


def claims_overview(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate claim counts, amounts, approvals and flagged claims by insurance type."""
    return dashboard.claims_overview(
        _load_claims_with_flags(spark, sources, "insurance_type")
    )


def kpi_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    claims = _load_claims_with_flags(spark, sources, "risk_segmentation", "loss_dt")
    return dashboard.kpi_summary(
        claims, *read_sources(spark, sources, "agents", "service_vendors")
    )


def anomaly_dashboard(spark: SparkSession, sources: str) -> DataFrame:
    """Return the 100 flagged claims with their ranks and reasons."""
    scored = claim_scores.score_claims(load_claims_with_measures(spark, sources))
    return dashboard.anomaly_dashboard(
        claim_scores.claims_shortlist(scored, read_source(spark, sources, "agents"))
    )


def agent_performance(spark: SparkSession, sources: str) -> DataFrame:
    """Return claim counts, amounts, approvals and anomaly metrics for every agent."""
    agents = clean_table(read_source(spark, sources, "agents"))
    return dashboard.agent_performance(
        _load_claims_with_flags(spark, sources, "agent_id"), agents
    )


def vendor_performance(spark: SparkSession, sources: str) -> DataFrame:
    """Return claim counts, amounts and anomaly metrics for every vendor."""
    report_claims_without_vendor(read_source(spark, sources, "insurance_claims"))
    vendors = clean_table(read_source(spark, sources, "service_vendors"))
    return dashboard.vendor_performance(
        _load_claims_with_flags(spark, sources, "vendor_id"), vendors
    )


def geographic_analysis(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate claim counts, amounts and anomaly metrics by policyholder state."""
    return dashboard.geographic_analysis(
        _load_claims_with_flags(spark, sources, "state")
    )


def temporal_analysis(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate claim counts, amounts and flagged claims by loss month and ISO week."""
    return dashboard.temporal_analysis(
        _load_claims_with_flags(spark, sources, "loss_dt")
    )


def risk_segmentation(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate approvals, amounts and anomaly metrics by risk segment (low, medium, high)."""
    return dashboard.risk_segmentation(
        _load_claims_with_flags(spark, sources, "risk_segmentation")
    )


def _load_claims_with_flags(
    spark: SparkSession, sources: str, *columns: str
) -> DataFrame:
    measure_cols = ("claim_status", "claim_amount", "premium_amount")
    return dashboard.mark_flagged(
        materialize_scored_claims(spark, sources, *measure_cols, *columns)
    )
