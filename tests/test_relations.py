"""Tests for per-account payment sequence anomalies and counterparty network risk."""

import numpy as np
import pytest

from oddsift.plans.network import network_risk
from oddsift.plans.sequences import sequence_anomalies
from oddsift.sources.schemas import SETTLEMENTS
from oddsift.sources.tables import read_source
from tests.support import assert_same_rows, table


def test_sequence_counts_accumulate_when_account_spans_multiple_blocks(spark, awkward):
    anomalies_df = sequence_anomalies(
        read_source(spark, awkward.folder, "payments"), block_rows=7
    )
    assert_same_rows(anomalies_df, awkward.stated("payment_sequence_anomalies"))


def test_risk_propagates_to_clean_fund_distinct_from_counterparty_with_same_id(spark):
    base_trade = {
        "counterparty_id": "A",
        "settlement_amount": 5.0,
        "fund_base_currency": "USD",
    }
    trades = [
        {
            **base_trade,
            "settlement_id": "1",
            "fund_id": "A",
            "settlement_currency": "USD",
        },
        {
            **base_trade,
            "settlement_id": "2",
            "fund_id": "B",
            "settlement_currency": "EUR",
        },
    ]
    risk_scores = [
        row.network_risk
        for row in sorted(network_risk(table(spark, trades, SETTLEMENTS)).collect())
    ]
    assert risk_scores == pytest.approx([0.5, 0.25, 0.75], abs=1e-9)
