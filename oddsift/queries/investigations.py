"""Investigation queries for agent, vendor, timing, seasonal and collusion patterns across records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsift.plans import investigations, network, sequences
from oddsift.plans.transactions import materialize_distinct_records
from oddsift.queries.inputs import load_claims_with_measures
from oddsift.sources.tables import read_source, read_sources


def agent_outliers(spark: SparkSession, sources: str) -> DataFrame:
    """Identify agents with abnormally high claim counts or amounts, or many out-of-state incidents."""
    return investigations.agent_outliers(
        *read_sources(spark, sources, "insurance_claims", "agents")
    )


def vendor_concentration(spark: SparkSession, sources: str) -> DataFrame:
    """Identify vendors with a disproportionate share of high-value or denied claims, and their top referring agent."""
    return investigations.vendor_concentration(
        read_source(spark, sources, "insurance_claims")
    )


def claim_timing_flags(spark: SparkSession, sources: str) -> DataFrame:
    """Flag claims with a loss near the policy start date, a delayed report or a late-night incident."""
    return investigations.claim_timing_flags(load_claims_with_measures(spark, sources))


def repeated_claims(spark: SparkSession, sources: str) -> DataFrame:
    """Match duplicate claims filed under a new ID to the original, and flag losses that were approved twice."""
    return investigations.repeated_claims(
        read_source(spark, sources, "insurance_claims")
    )


def seasonal_zscore(spark: SparkSession, sources: str) -> DataFrame:
    """Compute seasonal z-scores for settlements to show what the global z-score misses or flags incorrectly."""
    columns = ("settlement_id", "instrument_type", "trade_date", "settlement_amount")
    settlements = materialize_distinct_records(
        read_source(spark, sources, "settlements").select(*columns), "settlement_amount"
    )
    return investigations.seasonal_zscore(settlements)


def agent_vendor_rings(spark: SparkSession, sources: str) -> DataFrame:
    """Find possible collusion rings: connected components of agent-vendor pairs whose claims are mostly denied."""
    return investigations.agent_vendor_rings(
        read_source(spark, sources, "insurance_claims")
    )


def settlement_network_risk(spark: SparkSession, sources: str) -> DataFrame:
    """Score funds and counterparties by their own rule violations and by risk propagated from trading partners."""
    return network.network_risk(read_source(spark, sources, "settlements"))


def payment_sequence_anomalies(spark: SparkSession, sources: str) -> DataFrame:
    """Score each transition between merchant categories by its rarity within the account and across all accounts."""
    return sequences.sequence_anomalies(read_source(spark, sources, "payments"))
