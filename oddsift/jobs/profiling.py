"""Profile stage: run exploratory analyses on the cleaned claims and write the results as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsift.errors import JobError
from oddsift.jobs.layout import OutputLayout
from oddsift.plans import findings, profile
from oddsift.session import try_run_concurrently
from oddsift.sources.scratch import materialize

log = logging.getLogger(__name__)

PROFILE_TABLES = (
    "summary_stats",
    "correlation_matrix",
    "customer_segments",
    "segment_summary",
    "type_summary",
    "agent_summary",
    "state_summary",
    "temporal_counts",
    "risk_summary",
    "outlier_report",
)


def profile_claims(output: OutputLayout) -> None:
    """Write the summary tables, a ``findings`` table of notable results, and plot data under ``charts``.

    A failure in one analysis does not stop the others.
    """
    claims_df = output.clean.read_parquet("insurance_claims")
    agents_df = output.clean.read_parquet("agents")
    write_table = output.profile.write_csv
    write_chart_data = output.profile.subfolder("charts").write_csv

    def write_correlations() -> None:
        matrix_df = materialize(profile.correlation_matrix(claims_df))
        write_table("correlation_matrix", _round_to_four_decimals(matrix_df))
        agent_findings_df = findings.summary_findings(
            "agents", profile.agent_rate_spread(claims_df), "agent_count"
        )
        write_table(
            findings.TABLE,
            findings.correlation_findings(profile.top_correlations(matrix_df)).union(
                agent_findings_df
            ),
        )

    def write_segments() -> None:
        segments_df = profile.customer_segments(claims_df)
        write_table("customer_segments", segments_df)
        write_table("segment_summary", profile.segment_summary(segments_df))

    analyses = {
        "statistics": lambda: write_table(
            "summary_stats", _round_to_four_decimals(profile.summary_stats(claims_df))
        ),
        "correlations": write_correlations,
        "customers": write_segments,
        "types": lambda: write_table("type_summary", profile.type_summary(claims_df)),
        "agents": lambda: write_table(
            "agent_summary", profile.agent_summary(claims_df, agents_df)
        ),
        "states": lambda: write_table(
            "state_summary", profile.state_summary(claims_df)
        ),
        "periods": lambda: write_table(
            "temporal_counts", profile.temporal_counts(claims_df)
        ),
        "risk": lambda: write_table("risk_summary", profile.risk_summary(claims_df)),
        "outliers": lambda: log_outlier_counts(
            write_table("outlier_report", profile.outlier_report(claims_df))
        ),
        "histograms": lambda: write_chart_data(
            "claim_histograms", profile.claim_histograms(claims_df)
        ),
        "box plots": lambda: write_chart_data(
            "box_stats", profile.box_stats(claims_df)
        ),
        "severities": lambda: write_chart_data(
            "severity_crosstab", profile.severity_crosstab(claims_df)
        ),
    }
    _, failed_analyses = try_run_concurrently(output.spark, analyses)
    if failed_analyses:
        raise JobError(f"these analyses failed: {', '.join(failed_analyses)}")


def log_outlier_counts(outliers_df: DataFrame) -> None:
    counts = outliers_df.selectExpr(
        "count_if(outlier_claim_amount)", "count_if(outlier_ratio)", "count(*)"
    ).first()
    log.info("outliers: %d by amount, %d by ratio, %d by either", *counts)


def _round_to_four_decimals(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {
            name: expr(f"cast(bround({name}, 4) AS decimal(38, 4))")
            for name in double_cols
        }
    )
