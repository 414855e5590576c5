"""Boundary tests for investigation and monitoring thresholds, with hand-computed expected values."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from oddsift.operators.statistics import correlations, strongest_correlations
from oddsift.plans import investigations, monitoring
from oddsift.plans.claims import with_claim_measures
from oddsift.plans.domains import CLAIMS, PAYMENTS
from oddsift.sources import schemas
from tests.awkward_data import make_agent, make_claim
from tests.support import table


def make_claims_df(spark, overrides):
    return with_claim_measures(
        table(
            spark,
            [make_claim(i, **fields) for i, fields in enumerate(overrides)],
            schemas.CLAIMS,
        )
    )


def test_agent_at_iqr_upper_bound_is_not_an_outlier(spark):
    # Counts 1, 2, 3, 4, 7 have quartiles 2 and 4, so the IQR upper bound is 7.
    # For total amounts the bound is 70, and the last agent's total is 70.07.
    overrides = [
        {
            "agent_id": f"AGENT{count}",
            "claim_amount": Decimal("10.01" if count == 7 else 10),
            "incident_state": state,
        }
        for count in (1, 2, 3, 4, 7)
        for state in [None, "BB", *["AA"] * 5][:count]
    ]
    agents_df = table(
        spark,
        [make_agent(number, state="AA") for number in (1, 2, 3, 4, 7)],
        schemas.AGENTS,
    )
    rows = sorted(
        investigations.agent_outliers(
            make_claims_df(spark, overrides), agents_df
        ).collect()
    )
    assert [(row.high_volume, row.high_value) for row in rows] == [
        (False, False)
    ] * 4 + [(False, True)]
    assert [row.out_of_territory_rate for row in rows] == [None, 1, 1 / 2, 1 / 3, 1 / 6]


def test_vendor_with_zscore_of_exactly_three_is_not_flagged(spark):
    # Half of all claims are denied, so nine denials out of nine give z = (9 - 4.5) / 1.5 = 3.
    # All amounts are equal, so none is an outlier.
    overrides = [
        {
            "vendor_id": vendor,
            "claim_status": status,
            "agent_id": f"AGENT{3 - i % 3}",
            "claim_amount": Decimal(5),
        }
        for vendor, status in (("VNDR1", "D"), ("VNDR2", "A"))
        for i in range(9)
    ]
    assert sorted(
        investigations.vendor_concentration(make_claims_df(spark, overrides)).collect()
    ) == [
        ("VNDR1", 9, 0, 9, 0, 3, False, "AGENT1", 1 / 3),
        ("VNDR2", 9, 0, 0, 0, -3, False, "AGENT1", 1 / 3),
    ]


def test_timing_flags_include_day_thirty_and_hour_four_but_exclude_iqr_upper_bound(
    spark,
):
    # The nine reporting delays have quartiles 2 and 4, so the IQR upper bound is 7.
    cases = [
        (30, 0, 12),
        (31, 1, 5),
        (31, 2, 4),
        (31, 3, None),
        (31, 3, 23),
        (31, 3, 9),
        (31, 4, 9),
        (31, 7, 9),
    ]
    loss_date = date(2025, 1, 1)
    overrides = [
        {
            "insurance_type": "Life",
            "policy_eff_dt": loss_date - timedelta(policy_age),
            "loss_dt": loss_date,
            "report_dt": loss_date + timedelta(report_delay),
            "incident_hour_of_the_day": hour,
        }
        for policy_age, report_delay, hour in (*cases, (-1, 8, 0))
    ]
    assert sorted(
        investigations.claim_timing_flags(make_claims_df(spark, overrides)).collect()
    ) == [
        ("TXN00000", 30, 0, True, False, False, 1),
        ("TXN00002", 31, 2, False, False, True, 1),
        ("TXN00008", -1, 8, True, True, True, 3),
    ]


def test_duplicate_claims_with_same_timestamp_use_lowest_id_as_original(spark):
    base_claim = {
        "policy_number": "P",
        "loss_dt": date(2025, 1, 1),
        "claim_amount": Decimal(9),
    }
    next_day = {"txn_date_time": datetime(2025, 2, 2), "agent_id": "AGENT2"}
    overrides = [
        base_claim | {"claim_status": "D"},
        base_claim,
        base_claim | next_day,
        base_claim | {"claim_amount": Decimal("9.01")},
    ]
    duplicates = sorted(
        investigations.repeated_claims(make_claims_df(spark, overrides)).collect()
    )
    assert [row[:2] + row[-3:] for row in duplicates] == [
        ("TXN00001", "TXN00000", 0, False, False),
        ("TXN00002", "TXN00000", 1, True, True),
    ]


def test_settlement_can_be_seasonal_outlier_only(spark):
    # A single value that differs from n - 1 equal values has z = (n - 1) / sqrt(n): 3.015 for n = 11, 2.846 for n = 10.
    amounts = [(1, 0.0)] * 10 + [(1, 1.0)] + [(2, 100.0)] * 9 + [(2, 101.0)]
    rows = [
        (i, "Bond", date(2024, month, 1), amount)
        for i, (month, amount) in enumerate(amounts)
    ]
    schema = "settlement_id int, instrument_type string, trade_date date, settlement_amount double"
    actual = sorted(
        investigations.seasonal_zscore(table(spark, rows, schema)).collect()
    )
    assert [actual[10].seasonal_z, actual[20].seasonal_z] == pytest.approx(
        [10 / math.sqrt(11), 9 / math.sqrt(10)]
    )
    assert [row.verdict for row in actual] == ["neither"] * 10 + ["seasonal_only"] + [
        "neither"
    ] * 10


def test_drift_assigns_value_on_bin_edge_to_lower_bin(spark):
    # With additive smoothing of 0.5, the bin proportions shift from 0.9 and 0.1 to 0.5 and 0.5,
    # so the population stability index (PSI) is 0.4 * ln(9).
    rows = [(True, 1.0, 1.0)] * 4 + [(False, 1.0, 1.0), (False, 1.0, 2.0)] * 2
    features_df = table(spark, rows, "past boolean, steady double, moved double")
    assert sorted(
        monitoring.feature_drift(
            features_df, ["steady", "moved"], col("past")
        ).collect()
    ) == [
        ("moved", 4, 4, pytest.approx(0.4 * math.log(9)), "drifted"),
        ("steady", 4, 4, 0, "stable"),
    ]


def test_ratio_at_threshold_does_not_trigger_rule(spark):
    # Ten of the ratios 0 to 20 exceed 10. Only one exceeds the 95th percentile, which is 19.
    overrides = [
        {
            "insurance_type": "Life",
            "premium_amount": Decimal(1),
            "claim_amount": Decimal(n),
        }
        for n in range(21)
    ]
    thresholds_df = monitoring.calibrated_limits(
        make_claims_df(spark, overrides),
        CLAIMS,
        CLAIMS.rules[0],
        "claim_to_premium_ratio",
    )
    assert thresholds_df.collect() == [("ratio_rule", "Life", 21, 10 / 21, 19, 1 / 21)]


def test_detector_overlap_lists_only_observed_combinations(spark):
    rows = [(True, False, 1), (True, False, 0), (True, False, None), (False, False, 0)]
    scored_df = table(
        spark, rows, "zscore_flag boolean, rule_flag boolean, is_synthetic_anomaly int"
    )
    overlap_df = monitoring.detector_overlap(
        scored_df, PAYMENTS.using("zscore", "rule_based")
    )
    assert sorted(overlap_df.collect()) == [
        (False, False, 1, 0, 0),
        (True, False, 3, 1, 1 / 3),
    ]


def test_correlation_ties_are_broken_by_column_order(spark):
    df = table(
        spark,
        [(1, 3, 1, 7), (2, 2, 3, 7), (3, 1, 2, 7)],
        "up int, down int, mixed int, flat int",
    )
    assert sorted(
        strongest_correlations(correlations(df, df.columns), df.columns, 10).collect()
    ) == [
        (1, "up", "down", pytest.approx(-1)),
        (2, "up", "mixed", pytest.approx(0.5)),
        (3, "down", "mixed", pytest.approx(-0.5)),
    ]
