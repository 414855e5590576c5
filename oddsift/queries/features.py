"""Queries for feature engineering and synthetic anomaly injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsift.operators.points import Points
from oddsift.plans import planted, transactions
from oddsift.plans.domains import CLAIMS
from oddsift.queries.inputs import load_claims_with_measures
from oddsift.sources.tables import read_source, read_sources


def payment_features(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each payment's hour, days since start, merchant risk, one-hour velocity and ratio to account mean."""
    payments = read_source(spark, sources, "payments").drop(
        "is_synthetic_anomaly", "posted_at"
    )
    return transactions.payment_features(payments).select(
        *payments.columns,
        "transaction_hour",
        "days_since_start",
        "merchant_risk_score",
        "txn_count_last_1h",
        "amount_to_account_avg_ratio",
    )


def settlement_features(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each settlement's days to settle, days since start, counterparty risk and ratio to fund mean."""
    passthrough_cols = (
        "settlement_id",
        "fund_id",
        "instrument_type",
        "settlement_amount",
    )
    settlements = read_source(spark, sources, "settlements")
    input_df = settlements.select(
        *passthrough_cols, "trade_date", "settlement_date", "counterparty_risk_rating"
    )
    return transactions.settlement_features(input_df).select(
        *passthrough_cols,
        "settlement_days",
        "days_since_start",
        "counterparty_risk_score",
        "fund_concentration_ratio",
    )


def transfer_features(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each transfer's account age, reporting threshold ratio, 24-hour velocity, spend ratio and risk scores."""
    transfers, jurisdictions = read_sources(
        spark, sources, "bank_transfers", "jurisdictions"
    )
    return transactions.transfer_features(
        transfers.drop("transaction_type", "posted_at"), jurisdictions
    ).select(
        "transfer_id",
        "account_id",
        "transaction_amount",
        "days_since_account_opened",
        "pct_of_reporting_threshold",
        "txn_count_last_24h",
        "amount_to_account_avg_ratio",
        "customer_risk_score",
        "counterparty_country_risk_score",
        "is_high_risk",
    )


def claim_feature_matrix(spark: SparkSession, sources: str) -> DataFrame:
    """Return each claim's nine LOF features, imputed and standardized so they contribute equally to distances."""
    return Points.prepare(
        load_claims_with_measures(spark, sources), CLAIMS.id_col, CLAIMS.lof_features
    ).standardized()


def historical_spend_ratio(spark: SparkSession, sources: str) -> DataFrame:
    """Compare each payment with prior account spending only, to avoid look-ahead bias in backtests."""
    input_cols = ("account_id", "txn_datetime", "transaction_amount")
    payments = read_source(spark, sources, "payments").select(
        "transaction_id", *input_cols
    )
    return transactions.with_spend_history(
        transactions.deduplicate_records(payments, "transaction_amount")
    ).drop(*input_cols)


def approx_payment_profile(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate amount percentiles and distinct accounts per merchant category to profile large tables cheaply."""
    return transactions.approx_payment_profile(read_source(spark, sources, "payments"))


def inject_payment_anomalies(spark: SparkSession, sources: str) -> DataFrame:
    """Inject labelled amount spikes, cross-border payments and bursts into the payments."""
    return planted.plant_in_payments(read_source(spark, sources, "payments"))


def inject_settlement_anomalies(spark: SparkSession, sources: str) -> DataFrame:
    """Inject labelled oversized, delayed and wrong-currency trades into the settlements."""
    return planted.plant_in_settlements(read_source(spark, sources, "settlements"))
