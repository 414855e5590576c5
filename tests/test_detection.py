from dataclasses import replace

import numpy as np
import pytest

from oddsift.operators.rules import Rule, with_rules
from oddsift.operators.thresholds import with_flag_and_score
from oddsift.plans import detection, transactions
from oddsift.plans.domains import CLAIMS, PAYMENTS
from oddsift.plans.scenario import DETECTORS, Scenario
from oddsift.sources.scratch import materialize
from oddsift.sources.tables import read_source
from tests import brute_force
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_column,
    get_physical_plan,
    settings,
    table,
)


@pytest.mark.parametrize("query", ["scenario_payments", "scenario_funds"])
def test_ensemble_detects_labelled_anomalies(typical, query):
    scored = typical.result(query)
    assert (
        brute_force.auc(scored["is_synthetic_anomaly"], scored["ensemble_score"]) > 0.9
    )


def test_scores_are_independent_of_labels_row_order_and_join_strategy(spark, awkward):
    payments_df = read_source(spark, awkward.folder, "payments").drop(
        "is_synthetic_anomaly"
    )
    unlabelled_scenario = replace(PAYMENTS, label_col=None)
    with settings(
        spark,
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "UTC",
        },
    ):
        df = materialize(
            transactions.payment_features(
                payments_df.repartition(5).sortWithinPartitions("posted_at")
            )
        )
        expected = awkward.result("scenario_payments").drop_columns(
            ["is_synthetic_anomaly", "ensemble_flag"]
        )
        for scored_df in (
            detection.score(df, PAYMENTS),
            detection.score_and_flag(df, unlabelled_scenario)[0],
        ):
            assert get_physical_plan(scored_df).count("Join [transaction_id") == 1
            assert_same_rows(
                scored_df.select(expected.column_names), expected.to_pylist(), 1e-12
            )


def test_shortlisted_scoring_matches_full_scoring_without_shuffling_by_id(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS kind", "double(id % 50 * (id % 50)) AS x", "string(id) AS note"
    )
    scenario = Scenario(
        "ties",
        "id",
        "x",
        "kind",
        ["x"],
        ["x"],
        [Rule("large", "x > 2000", 1)],
        shortlist_size=8,
    )
    with settings(spark, NO_BROADCAST_CONF):
        shortlist_df = detection.score(df, scenario, shortlisted=True)
        expected_df = detection.shortlist(detection.score(df, scenario), scenario).drop(
            "rank", "explanation"
        )
        assert "hashpartitioning(id" not in get_physical_plan(shortlist_df)
        assert shortlist_df.columns == expected_df.columns
        assert_same_rows(shortlist_df, expected_df, 1e-12)


def test_order_features_are_derived_from_config(awkward):
    expected = awkward.stated("order_features")
    scored = awkward.result("custom_domain_scoring")
    assert_same_rows(scored.select(list(expected[0])).to_pylist(), expected)
    assert (
        scored["ensemble_score"].null_count == 0
        and 0.05 <= np.mean(scored["ensemble_flag"]) < 0.06
    )


def test_unweighted_rule_sets_flag_without_affecting_score(spark):
    df = table(spark, [(0, 5), (1, 50), (2, None)], "id int, x int")
    scored_df = with_rules(
        df, [Rule("small", "x < 10"), Rule("large", "x > 10", weight=2)]
    )
    assert collect_column(scored_df, "rule_flag") == [True, True, False]
    assert collect_column(scored_df, "rule_score") == [0.0, 2.0, 0.0]


def test_nulls_trigger_only_mismatch_rule(spark):
    df = table(
        spark,
        [(None, None, None)],
        "claim_to_premium_ratio double, state string, incident_state string",
    )
    assert with_rules(df, CLAIMS.rules).first()[3:] == (False, True, True, 0.3)


def test_ensemble_weights_are_normalized(spark):
    df = table(spark, [(0.5, 1.0)], "zscore_score double, rule_score double")
    score_expr = detection.ensemble_score(CLAIMS.using("zscore", "rule_based"))
    assert df.select(score_expr).first()[0] == pytest.approx(2 / 3)


@pytest.mark.parametrize("name", DETECTORS)
def test_each_detector_runs_standalone(spark, name):
    df = spark.range(60).selectExpr(
        "id", "'all' AS kind", "if(id = 0, 500, id % 9) + id / 100 AS amount"
    )
    rules = [Rule("large", "amount > 99", weight=1.0)]
    scenario = Scenario(
        "single", "id", "amount", "kind", ["amount"], ["amount"], rules
    ).using(name)
    first, *_, last = sorted(
        detection.shortlist(detection.score(df, scenario), scenario).collect()
    )
    assert (first.id, first.ensemble_score) == (
        0,
        pytest.approx(first[DETECTORS[name].score]),
    )
    assert first.explanation != detection.FALLBACK_REASON == last.explanation


@pytest.mark.parametrize("detectors", [(), ("autoencoder",)])
def test_scenario_rejects_empty_or_unknown_detectors(detectors):
    with pytest.raises(ValueError, match="detector"):
        CLAIMS.using(*detectors)


def test_tied_scores_flag_no_rows_for_model_and_all_rows_for_ensemble(spark):
    df = spark.range(20).selectExpr("id", "0.4d AS ensemble_score", "0d AS raw_error")
    assert (
        collect_column(with_flag_and_score(df, "ensemble_score", "model"), "model_flag")
        == [False] * 20
    )
    assert (
        collect_column(detection.with_ensemble_flag(df, CLAIMS), "ensemble_flag")
        == [True] * 20
    )
