from datetime import datetime, timedelta

import pytest

from oddsift.errors import JobError
from oddsift.operators import features
from oddsift.plans.derivation import with_features
from oddsift.sources.scratch import materialize
from tests.support import collect_column, get_physical_plan, table

SCHEMA = "id int, account string, at timestamp_ntz, amount double"
HOUR = timedelta(hours=1)


def make_payments_df(spark, *rows):
    start = datetime(2024, 3, 10, 1, 30)
    timestamped_rows = [
        (i, account, start + timedelta(minutes=minute), amount)
        for i, (account, minute, amount) in enumerate(rows)
    ]
    return table(spark, timestamped_rows, SCHEMA)


def test_velocity_excludes_window_start_and_ties_with_higher_ids(spark):
    df = make_payments_df(
        spark,
        *(("a", minute, None) for minute in (0, 30, 30, 60, 90)),
        (None, 30, 1.0),
        ("b", 30, 1.0),
    )
    assert collect_column(
        features.with_velocity(df, "account", "at", "id", HOUR, "n"), "n"
    ) == [1, 2, 3, 3, 2, None, 1]


def test_velocity_handles_single_account_with_identical_timestamps(spark):
    df = spark.range(30_000).selectExpr(
        "id", "'a' AS account", "timestamp_ntz'2024-01-01' AS at"
    )
    velocity_df = features.with_velocity(df, "account", "at", "id", HOUR, "n")
    assert velocity_df.filter("n = id + 1").count() == 30_000


def test_velocity_shuffles_and_sorts_once_and_splits_hot_key(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    payments_df = make_payments_df(
        spark, *(("hot", minute, None) for minute in range(8000))
    )
    velocity_df = features.with_velocity(payments_df, "account", "at", "id", HOUR, "n")
    combined_plan = "".join([*plans, get_physical_plan(velocity_df)])
    assert (
        combined_plan.count("Exchange"),
        combined_plan.count("Sort ["),
        combined_plan.count("Window"),
    ) == (1, 1, 0)
    assert len(velocity_df.inputFiles()) > 3
    assert collect_column(velocity_df, "n") == [
        min(minute + 1, 60) for minute in range(8000)
    ]


def test_features_are_derived_from_config(spark):
    definitions = [
        {"name": "due", "kind": "sql", "expression": "date_add(date(at), 4)"},
        {"name": "days", "kind": "day_gap", "start": "at", "end": "due"},
        {
            "name": "per_day",
            "kind": "ratio",
            "numerator": "amount",
            "denominator": "days",
        },
        {"name": "n", "kind": "frequency", "entity": "account"},
    ]
    df = make_payments_df(spark, ("a", 0, 10.0))
    assert with_features(df, definitions, "id").first()[-3:] == (4, 2.5, 1)
    for invalid_definition in (
        {"name": "x", "kind": "unheard_of"},
        {"name": "x", "kind": "ratio", "numerator": "amount"},
    ):
        with pytest.raises(JobError, match="kind"):
            with_features(df, [invalid_definition], "id")


def test_ratio_to_entity_mean_defaults_to_one_when_undefined(spark):
    df = make_payments_df(
        spark,
        ("a", 0, 1.0),
        ("a", 0, 3.0),
        ("a", 0, None),
        (None, 0, 5.0),
        ("z", 0, 0.1),
        ("z", 0, -0.1),
    )
    assert collect_column(
        features.with_ratio_to_entity_mean(df, "amount", "account", "r"), "r"
    ) == [0.5, 1.5, 1, 1, 1, 1]


def test_prior_amounts_use_only_strictly_earlier_rows(spark):
    df = make_payments_df(
        spark,
        ("a", 0, 2.0),
        ("a", 0, 4.0),
        ("a", 1, None),
        ("a", 2, 1e18),
        (None, 0, 1.0),
        (None, 5, 1.0),
    )
    history_df = features.with_prior_amounts(df, "amount", "account", "at", "id")
    assert collect_column(history_df, "prior_count") == [0, 0, 2, 2, 0, 0]
    assert collect_column(history_df, "prior_avg_amount") == [
        None,
        None,
        3.0,
        3.0,
        None,
        None,
    ]


def test_frequency_is_null_for_null_entity(spark):
    df = make_payments_df(
        spark, ("a", 0, None), ("a", 0, None), ("A", 0, None), (None, 0, None)
    )
    assert collect_column(features.with_entity_frequency(df, "account", "n"), "n") == [
        2,
        2,
        1,
        None,
    ]
