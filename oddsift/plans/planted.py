"""Inject synthetic anomalies into real payments and settlements, and measure each detector's recall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, try_divide

from oddsift.operators.injection import AnomalyInjector
from oddsift.operators.joins import reindex_by_keys
from oddsift.plans.scenario import Scenario
from oddsift.plans.transactions import deduplicate_records

LABEL = "is_synthetic_anomaly"
PAYMENT_PATTERNS = ("spike", "mismatch", "burst")
SETTLEMENT_PATTERNS = ("oversized", "delay", "mismatch")

# Candidate values for injected mismatches.
COUNTRIES = ("US", "CA", "GB", "DE", "FR", "MX", "JP", "AU")
CURRENCIES = ("USD", "EUR", "GBP", "JPY")


def plant_in_payments(
    payments: DataFrame, rate: float = 0.035, seed: int = 42
) -> DataFrame:
    """Drop known anomalies, then inject amount spikes, large foreign payments and transaction bursts."""
    return (
        AnomalyInjector.choose(
            _drop_known_anomalies(payments, "transaction_amount"),
            "transaction_id",
            rate,
            PAYMENT_PATTERNS,
            seed,
        )
        .spike("spike", "transaction_amount", 10, 40)
        .spike("mismatch", "transaction_amount", 3, 8)
        .mismatch("mismatch", "merchant_country", "card_country", COUNTRIES)
        .burst("burst", "account_id", "txn_datetime")
        .labelled(LABEL)
    )


def plant_in_settlements(
    settlements: DataFrame, rate: float = 0.04, seed: int = 43
) -> DataFrame:
    """Drop known anomalies, then inject oversized amounts, settlement delays and currency mismatches."""
    clean_df = _drop_known_anomalies(settlements, "settlement_amount")
    return (
        AnomalyInjector.choose(
            clean_df, "settlement_id", rate, SETTLEMENT_PATTERNS, seed
        )
        .spike("oversized", "settlement_amount", 8, 25)
        .assign("oversized", "counterparty_risk_rating", "High")
        .delay("delay", "settlement_date", "trade_date", 15, 44)
        .spike("mismatch", "settlement_amount", 3, 10)
        .mismatch("mismatch", "settlement_currency", "fund_base_currency", CURRENCIES)
        .labelled(LABEL)
    )


def pattern_recall(
    scored: DataFrame, scenario: Scenario, patterns: Sequence[str]
) -> DataFrame:
    """Return the flagged rate per pattern and method: the recall, or the false positive rate for pattern ``none``."""
    flags = {
        **{name: detector.flag for name, detector in scenario.detectors.items()},
        "ensemble": "ensemble_flag",
    }
    counts = scored.groupBy(expr("nvl(pattern, 'none') AS pattern")).agg(
        expr("count(*) AS row_count"),
        *(count_if(flag).alias(name) for name, flag in flags.items()),
    )
    return (
        reindex_by_keys(counts, "pattern", [*patterns, "none"])
        .fillna(0)
        .unpivot(["pattern", "row_count"], list(flags), "method", "flagged_count")
        .selectExpr("pattern", "method", "row_count", "flagged_count")
        .withColumn("flagged_rate", try_divide("flagged_count", "row_count"))
    )


def _drop_known_anomalies(raw_df: DataFrame, amount_col: str) -> DataFrame:
    filtered_df = (
        raw_df.filter(f"NOT {LABEL} <=> 1") if LABEL in raw_df.columns else raw_df
    )
    return deduplicate_records(filtered_df.drop(LABEL, "posted_at"), amount_col)
