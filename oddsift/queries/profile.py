"""Queries for exploratory data analysis of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsift.jobs.importing import publish_unvalidated
from oddsift.jobs.profiling import PROFILE_TABLES, profile_claims, log_outlier_counts
from oddsift.operators.cleaning import impute_median
from oddsift.plans import profile
from oddsift.plans.claims import clean_claims
from oddsift.queries.inputs import (
    create_scratch_output,
    summarize_published_tables,
    load_claims_with_measures,
)
from oddsift.sources.tables import read_source


def claims_profile_report(spark: SparkSession, sources: str) -> DataFrame:
    """Run the claims profiling job and read back its ten tables to count their rows and columns."""
    output = create_scratch_output(spark)
    publish_unvalidated(sources, output, "insurance_claims", "agents")
    profile_claims(output)
    return summarize_published_tables(output.profile, PROFILE_TABLES)


def feature_profile(spark: SparkSession, sources: str) -> DataFrame:
    """Summarize negative durations, zero premiums, missing vendors, state mismatches and typical values in one row."""
    return profile.feature_profile(load_claims_with_measures(spark, sources))


def summary_stats(spark: SparkSession, sources: str) -> DataFrame:
    """Compute moments and exact percentiles of amount, premium, processing days and claim-to-premium ratio."""
    return profile.summary_stats(load_claims_with_measures(spark, sources))


def claim_histograms(spark: SparkSession, sources: str) -> DataFrame:
    """Compute equal-width histograms of amounts, premiums, processing days and agent approval rates."""
    return profile.claim_histograms(load_claims_with_measures(spark, sources))


def box_stats(spark: SparkSession, sources: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for amounts, premiums and processing days."""
    return profile.box_stats(load_claims_with_measures(spark, sources))


def correlation_matrix(spark: SparkSession, sources: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric features of the cleaned claims."""
    return profile.correlation_matrix(
        clean_claims(read_source(spark, sources, "insurance_claims"))
    )


def top_correlations(spark: SparkSession, sources: str) -> DataFrame:
    """Return the ten most strongly correlated pairs of claim features."""
    return profile.top_correlations(correlation_matrix(spark, sources))


def outlier_report(spark: SparkSession, sources: str) -> DataFrame:
    """Return claims whose amount or claim-to-premium ratio falls outside the interquartile range (IQR) fences."""
    outliers = profile.outlier_report(load_claims_with_measures(spark, sources))
    log_outlier_counts(outliers)
    return outliers


def customer_segments(spark: SparkSession, sources: str) -> DataFrame:
    """Segment customers into tertiles (Low to High) by claim count and by total amount."""
    return profile.customer_segments(load_claims_with_measures(spark, sources))


def segment_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Compute customer counts and averages for each combination of frequency and amount segment."""
    return profile.segment_summary(customer_segments(spark, sources))


def type_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Summarize claim volume, typical claim amount, premium and approval rate by insurance type."""
    return profile.type_summary(load_claims_with_measures(spark, sources))


def severity_crosstab(spark: SparkSession, sources: str) -> DataFrame:
    """Cross-tabulate claims by insurance type and severity (minor, major or total loss)."""
    return profile.severity_crosstab(load_claims_with_measures(spark, sources))


def agent_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate claim metrics by agent and rank the top 15 agents by claim count."""
    return profile.agent_summary(
        load_claims_with_measures(spark, sources), read_source(spark, sources, "agents")
    )


def agent_rate_spread(spark: SparkSession, sources: str) -> DataFrame:
    """Measure the variation in approval rates across agents."""
    return profile.agent_rate_spread(load_claims_with_measures(spark, sources))


def state_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Rank policyholder states by claim volume and report their mean and total amounts."""
    return profile.state_summary(load_claims_with_measures(spark, sources))


def temporal_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Count claims by loss month, weekday and incident hour, and identify the peak for each."""
    return profile.temporal_counts(
        impute_median(
            load_claims_with_measures(spark, sources), ["incident_hour_of_the_day"]
        )
    )


def risk_summary(spark: SparkSession, sources: str) -> DataFrame:
    """Summarize volume, amounts, claim-to-premium ratio and approval rate by risk segment (low, medium, high)."""
    return profile.risk_summary(load_claims_with_measures(spark, sources))
