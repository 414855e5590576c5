"""Streaming job backfills from source tables. Each returns the persisted output once the stream has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsift.jobs.importing import read_dimensions
from oddsift.queries.inputs import PAYMENT_HISTORY_END
from oddsift.sources.scratch import new_scratch_path
from oddsift.sources.tables import read_source
from oddsift.streaming.claims import ClaimTotals
from oddsift.streaming.payments import PaymentAlerts, PaymentVelocity
from oddsift.streaming.settlements import RuleRates
from oddsift.streaming.transfers import StructuringEpisodes


def stream_payment_velocity(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each payment's one-hour velocity, handling late, out-of-order and duplicate events."""
    return PaymentVelocity(spark, new_scratch_path(spark, "stream")).replay(
        read_source(spark, sources, "payments")
    )


def stream_payment_alerts(spark: SparkSession, sources: str) -> DataFrame:
    """Emit one alert per new payment flagged by the z-score or a rule, using fixed historical baselines."""
    payments = read_source(spark, sources, "payments")
    job = PaymentAlerts(
        spark, new_scratch_path(spark, "stream"), since=PAYMENT_HISTORY_END
    )
    return job.freeze_baselines(payments).replay(payments)


def stream_claim_totals(spark: SparkSession, sources: str) -> DataFrame:
    """Maintain totals by insurance type and loss month as new and corrected claims are upserted."""
    job = ClaimTotals(
        spark, new_scratch_path(spark, "stream"), read_dimensions(spark, sources)
    )
    job.start_from(read_source(spark, sources, "insurance_claims"))
    return job.replay(read_source(spark, sources, "claim_feed"))


def stream_rule_rates(spark: SparkSession, sources: str) -> DataFrame:
    """Track the daily firing rates of settlement rules to detect rules that fire too often."""
    return RuleRates(spark, new_scratch_path(spark, "stream")).replay(
        read_source(spark, sources, "settlements")
    )


def stream_structuring_episodes(spark: SparkSession, sources: str) -> DataFrame:
    """Detect sequences of three or more transfers on one account, each just below the reporting threshold."""
    return StructuringEpisodes(spark, new_scratch_path(spark, "stream")).replay(
        read_source(spark, sources, "bank_transfers")
    )
