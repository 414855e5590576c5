"""Feature engineering for card payments, fund settlements and bank transfers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, hour, percentile_approx

from oddsift.functions.numeric import finite, ordinal_encode, ratio_to_mean
from oddsift.operators.features import (
    with_days_since_start,
    with_prior_amounts,
    with_ratio_to_entity_mean,
    with_velocity,
)
from oddsift.operators.joins import lookup
from oddsift.operators.statistics import SUMMARY_PERCENTILES
from oddsift.sources.scratch import materialize

# Ordinal risk scores by merchant category, counterparty rating and customer rating.
MERCHANT_RISK = {
    "Grocery": 1,
    "Restaurant": 1,
    "Gas Station": 2,
    "Electronics": 3,
    "Travel": 3,
    "Online Retail": 4,
    "Utility": 1,
    "ATM Withdrawal": 5,
}
COUNTERPARTY_RISK = {"Low": 1, "Medium": 2, "High": 3}
CUSTOMER_RISK = {"Low": 1, "Medium": 2, "High": 3, "PEP": 4}

# Transfers above the threshold must be reported; structuring evades this by keeping amounts just below it.
REPORTING_THRESHOLD = 10_000
NEAR_THRESHOLD = f"transaction_amount BETWEEN 8000 AND {REPORTING_THRESHOLD}"
# A payment above this multiple of the account's mean amount counts as a spike.
SPIKE_RATIO = 5


def deduplicate_records(df: DataFrame, amount_col: str) -> DataFrame:
    """Replace non-finite amounts with null and drop the duplicates caused by at-least-once delivery.

    Duplicates match on every column, so partial aggregation collapses any number of them within each task.
    """
    return df.withColumn(amount_col, finite(amount_col)).distinct()


def materialize_distinct_records(
    df: DataFrame, amount_col: str = "transaction_amount"
) -> DataFrame:
    """Deduplicate and materialize records for features that need multiple passes."""
    return materialize(deduplicate_records(df, amount_col), compact=True)


def with_spend_ratio(df: DataFrame) -> DataFrame:
    return with_ratio_to_entity_mean(
        df, "transaction_amount", "account_id", "amount_to_account_avg_ratio"
    )


def with_hourly_velocity(payments: DataFrame) -> DataFrame:
    lookback = timedelta(hours=1)
    return with_velocity(
        payments,
        "account_id",
        "txn_datetime",
        "transaction_id",
        lookback,
        "txn_count_last_1h",
    )


def payment_features(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and add hour, days since start, merchant risk, ratio to account mean and velocity."""
    # Compute velocity first to avoid shuffling the other feature columns.
    df = with_days_since_start(
        with_hourly_velocity(materialize_distinct_records(payments)), "txn_datetime"
    ).withColumns(
        {
            "transaction_hour": hour("txn_datetime"),
            "merchant_risk_score": ordinal_encode("merchant_category", MERCHANT_RISK),
        }
    )
    df = with_spend_ratio(df)
    return df.select(*df.drop("txn_count_last_1h").columns, "txn_count_last_1h")


def with_spend_history(payments: DataFrame) -> DataFrame:
    """Compare deduplicated payments with prior account spending only, to avoid look-ahead bias in backtests."""
    return (
        with_prior_amounts(
            payments,
            "transaction_amount",
            "account_id",
            "txn_datetime",
            "transaction_id",
        )
        .withColumn(
            "amount_to_prior_avg_ratio",
            ratio_to_mean("transaction_amount", "prior_avg_amount"),
        )
        .withColumn(
            "historical_spike", expr(f"amount_to_prior_avg_ratio > {SPIKE_RATIO}")
        )
    )


def with_settlement_days(settlements: DataFrame) -> DataFrame:
    return settlements.withColumn(
        "settlement_days", datediff("settlement_date", "trade_date")
    )


def settlement_features(settlements: DataFrame) -> DataFrame:
    """Deduplicate settlements and add days to settle, days since start, counterparty risk and ratio to fund mean."""
    df = with_settlement_days(
        materialize_distinct_records(settlements, "settlement_amount")
    )
    features_df = with_days_since_start(df, "trade_date").withColumn(
        "counterparty_risk_score",
        ordinal_encode("counterparty_risk_rating", COUNTERPARTY_RISK),
    )
    return with_ratio_to_entity_mean(
        features_df, "settlement_amount", "fund_id", "fund_concentration_ratio"
    )


def transfer_features(transfers: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Deduplicate transfers and add account age, reporting threshold ratio, risk scores, spend ratio and velocity."""
    country_risk = jurisdictions.selectExpr(
        "country_code AS counterparty_country",
        "risk_score AS counterparty_country_risk_score",
        "is_high_risk",
    )
    df = lookup(
        with_spend_ratio(materialize_distinct_records(transfers)),
        country_risk,
        ["counterparty_country"],
    ).withColumns(
        {
            "is_high_risk": expr("nvl(is_high_risk, false)"),
            "days_since_account_opened": expr(
                "datediff(date(txn_datetime), account_opened_dt)"
            ),
            "pct_of_reporting_threshold": expr(
                f"transaction_amount / {REPORTING_THRESHOLD}"
            ),
            "customer_risk_score": ordinal_encode(
                "customer_risk_rating", CUSTOMER_RISK
            ),
        }
    )
    return with_velocity(
        df,
        "account_id",
        "txn_datetime",
        "transfer_id",
        timedelta(hours=24),
        "txn_count_last_24h",
    )


def approx_payment_profile(payments: DataFrame) -> DataFrame:
    """Profile payments by merchant category.

    Payment and amount counts are exact. Distinct account counts have about 1% relative error, and amount
    percentiles have up to 0.01% rank error.
    """
    columns = (
        "transaction_id",
        "merchant_category",
        "account_id",
        "transaction_amount",
    )
    deduplicated = deduplicate_records(
        payments.select(*columns).dropna(subset=["merchant_category"]),
        "transaction_amount",
    )
    profile = deduplicated.groupBy("merchant_category").agg(
        expr("count(*) AS payment_count"),
        expr("count(transaction_amount) AS amount_count"),
        expr("hll_sketch_estimate(hll_sketch_agg(account_id, 14)) AS approx_accounts"),
        percentile_approx(
            "transaction_amount", list(SUMMARY_PERCENTILES.values()), 10_000
        ).alias("marks"),
    )
    return profile.selectExpr(
        "*", *(f"marks[{i}] AS {name}" for i, name in enumerate(SUMMARY_PERCENTILES))
    ).drop("marks")
