from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from oddsift.plans import planted
from oddsift.sources.tables import read_source
from tests.support import assert_same_rows, collect_rows


def get_row_pairs_by_pattern(
    dataset, query: str, reference_query: str, id_col: str, per_mille: int, patterns
) -> dict[str, list[tuple[dict, dict]]]:
    """Validate the rows sampled for injection and return (before, after) row pairs for each pattern."""
    originals_by_id = {
        row[id_col]: row
        for row in dataset.stated(reference_query)
        if row["is_synthetic_anomaly"] != 1
    }
    result_rows = dataset.rows(query)
    assert sorted(row[id_col] for row in result_rows) == sorted(originals_by_id)
    pairs = defaultdict(list)
    for row in result_rows:
        assert row.pop("is_synthetic_anomaly") == (row["pattern"] is not None)
        pairs[row.pop("pattern")].append((originals_by_id[row[id_col]], row))
    num_anomalies = len(originals_by_id) * per_mille // 1000
    assert [len(pairs[pattern]) for pattern in patterns] == [
        (num_anomalies + 2 - i) // 3 for i in range(3)
    ]
    assert_only_changed(pairs[None])
    return pairs


def assert_only_changed(pairs, *columns: str) -> None:
    assert {
        name for old, new in pairs for name in new if old[name] != new[name]
    } <= set(columns)


def assert_multiplied(pairs, amount_col: str, low: float, high: float) -> None:
    for old, new in pairs:
        assert (
            low <= new[amount_col] / old[amount_col] <= high
            if old[amount_col]
            else new[amount_col] == old[amount_col]
        )


def test_injects_payment_anomalies(dataset):
    pairs = get_row_pairs_by_pattern(
        dataset,
        "inject_payment_anomalies",
        "distinct_payments",
        "transaction_id",
        35,
        planted.PAYMENT_PATTERNS,
    )
    assert_only_changed(pairs["spike"], "transaction_amount")
    assert_multiplied(pairs["spike"], "transaction_amount", 10, 40)
    assert_only_changed(pairs["mismatch"], "transaction_amount", "merchant_country")
    assert_multiplied(pairs["mismatch"], "transaction_amount", 3, 8)
    assert all(
        new["merchant_country"] in {*planted.COUNTRIES} - {new["card_country"]}
        for _, new in pairs["mismatch"]
    )

    assert_only_changed(pairs["burst"], "account_id", "txn_datetime")
    original_rows = [old for group in pairs.values() for old, _ in group]
    bursts = defaultdict(list)
    for _, new in pairs["burst"]:
        bursts[new["account_id"]].append(new["txn_datetime"])
    assert len(bursts) == max(1, len(pairs["burst"]) // 5)
    assert set(bursts) <= {row["account_id"] for row in original_rows} - {None}
    assert max(map(len, bursts.values())) - min(map(len, bursts.values())) <= 1
    earliest, *_, latest = sorted(row["txn_datetime"] for row in original_rows)
    for timestamps in bursts.values():
        assert (
            earliest
            <= min(timestamps)
            <= max(timestamps)
            <= min(latest, min(timestamps) + timedelta(minutes=19))
        )


def test_injects_settlement_anomalies(dataset):
    query = "inject_settlement_anomalies"
    patterns = planted.SETTLEMENT_PATTERNS
    pairs = get_row_pairs_by_pattern(
        dataset, query, "distinct_settlements", "settlement_id", 40, patterns
    )
    assert_only_changed(
        pairs["oversized"], "settlement_amount", "counterparty_risk_rating"
    )
    assert_multiplied(pairs["oversized"], "settlement_amount", 8, 25)
    assert {new["counterparty_risk_rating"] for _, new in pairs["oversized"]} == {
        "High"
    }
    assert_only_changed(pairs["delay"], "settlement_date")
    assert all(
        15 <= (new["settlement_date"] - new["trade_date"]).days <= 44
        for _, new in pairs["delay"]
    )
    assert_only_changed(pairs["mismatch"], "settlement_amount", "settlement_currency")
    assert_multiplied(pairs["mismatch"], "settlement_amount", 3, 10)
    for _, new in pairs["mismatch"]:
        assert new["settlement_currency"] in {*planted.CURRENCIES} - {
            new["fund_base_currency"]
        }


def test_injection_ignores_duplicates_and_row_order(spark, awkward):
    payments_df = read_source(spark, awkward.folder, "payments")
    assert_same_rows(
        planted.plant_in_payments(payments_df.union(payments_df).repartition(5)),
        awkward.rows("inject_payment_anomalies"),
    )


def test_burst_preserves_account_and_timestamp_when_all_accounts_are_null(
    spark, awkward
):
    payments_df = read_source(spark, awkward.folder, "payments").withColumn(
        "account_id", lit(None).cast("string")
    )
    txn_times = {
        row["transaction_id"]: row["txn_datetime"] for row in collect_rows(payments_df)
    }
    burst_rows = collect_rows(
        planted.plant_in_payments(payments_df).filter("pattern = 'burst'")
    )
    assert burst_rows and all(
        (row["account_id"], row["txn_datetime"])
        == (None, txn_times[row["transaction_id"]])
        for row in burst_rows
    )
