"""Built-in scenarios: features, rule thresholds, weights and explanation templates for each domain."""

from oddsift.operators.rules import Rule, differ_or_null
from oddsift.plans.scenario import Scenario
from oddsift.plans.transactions import NEAR_THRESHOLD, SPIKE_RATIO

CLAIMS = Scenario(
    name="insurance_claims",
    id_col="transaction_id",
    amount_col="claim_amount",
    group_col="insurance_type",
    forest_features=(
        "days_to_process",
        "incident_hour_of_the_day",
        "claim_amount",
        "premium_amount",
        "claim_to_premium_ratio",
        "days_since_start",
    ),
    lof_features=(
        "age",
        "tenure",
        "no_of_family_members",
        "claim_amount",
        "premium_amount",
        "claim_to_premium_ratio",
        "days_to_process",
        "any_injury",
        "police_report_available",
    ),
    rules=(
        Rule(
            "ratio_rule",
            "claim_to_premium_ratio > 10",
            weight=0.7,
            reason="claim/premium ratio {claim_to_premium_ratio:.1f}x (>10x threshold)",
        ),
        Rule(
            "state_mismatch_rule",
            differ_or_null("state", "incident_state"),
            weight=0.3,
            reason="policy state {state} ≠ incident state {incident_state}",
        ),
    ),
    shortlist_cols=(
        "customer_id",
        "insurance_type",
        "claim_amount",
        "claim_to_premium_ratio",
        "state",
        "incident_state",
        "incident_severity",
    ),
    label_col="proxy_label",
    label_type="proxy",
)

PAYMENTS = Scenario(
    name="payment_transactions",
    id_col="transaction_id",
    amount_col="transaction_amount",
    group_col="merchant_category",
    forest_features=(
        "days_since_start",
        "transaction_hour",
        "txn_count_last_1h",
        "transaction_amount",
        "amount_to_account_avg_ratio",
    ),
    lof_features=(
        "transaction_amount",
        "amount_to_account_avg_ratio",
        "txn_count_last_1h",
        "merchant_risk_score",
        "transaction_hour",
    ),
    rules=(
        Rule(
            "amount_spike_rule",
            f"amount_to_account_avg_ratio > {SPIKE_RATIO}",
            weight=0.7,
            reason=f"amount {{amount_to_account_avg_ratio:.1f}}x account average (>{SPIKE_RATIO}x threshold)",
        ),
        Rule(
            "geo_mismatch_rule",
            differ_or_null("card_country", "merchant_country"),
            weight=0.3,
            reason="card country {card_country} ≠ merchant country {merchant_country}",
        ),
    ),
    shortlist_cols=(
        "account_id",
        "merchant_category",
        "transaction_amount",
        "amount_to_account_avg_ratio",
        "card_country",
        "merchant_country",
        "is_synthetic_anomaly",
    ),
    label_col="is_synthetic_anomaly",
)

FUNDS = Scenario(
    name="fund_operations",
    id_col="settlement_id",
    amount_col="settlement_amount",
    group_col="instrument_type",
    forest_features=(
        "days_since_start",
        "settlement_days",
        "settlement_amount",
        "fund_concentration_ratio",
    ),
    lof_features=(
        "settlement_amount",
        "settlement_days",
        "counterparty_risk_score",
        "fund_concentration_ratio",
    ),
    rules=(
        Rule(
            "settlement_delay_rule",
            "settlement_days > 5",
            weight=0.6,
            reason="settlement delayed {settlement_days} days (>5 day threshold)",
        ),
        Rule(
            "currency_mismatch_rule",
            differ_or_null("settlement_currency", "fund_base_currency"),
            weight=0.4,
            reason="settlement currency {settlement_currency} ≠ fund base currency {fund_base_currency}",
        ),
    ),
    shortlist_cols=(
        "fund_id",
        "instrument_type",
        "counterparty_id",
        "settlement_amount",
        "settlement_days",
        "fund_base_currency",
        "settlement_currency",
        "is_synthetic_anomaly",
    ),
    label_col="is_synthetic_anomaly",
)

TRANSFERS = Scenario(
    name="aml_transfers",
    id_col="transfer_id",
    amount_col="transaction_amount",
    group_col="transaction_type",
    forest_features=(
        "days_since_account_opened",
        "txn_count_last_24h",
        "pct_of_reporting_threshold",
        "transaction_amount",
        "amount_to_account_avg_ratio",
    ),
    lof_features=(
        "transaction_amount",
        "amount_to_account_avg_ratio",
        "customer_risk_score",
        "txn_count_last_24h",
        "counterparty_country_risk_score",
    ),
    rules=(
        Rule(
            "structuring_rule",
            f"{NEAR_THRESHOLD} AND txn_count_last_24h >= 3",
            weight=0.6,
            reason="{transaction_amount:.2f} is near the reporting threshold ({txn_count_last_24h} transfers in 24h)",
        ),
        Rule(
            "high_risk_jurisdiction_rule",
            "is_high_risk",
            weight=0.4,
            reason="counterparty country {counterparty_country} is on the watch list",
        ),
    ),
    shortlist_cols=(
        "account_id",
        "transaction_type",
        "transaction_amount",
        "txn_count_last_24h",
        "counterparty_country",
    ),
)
