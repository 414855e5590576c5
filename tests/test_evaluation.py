from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from oddsift.operators import evaluation
from oddsift.operators.learning import (
    tune_weights,
    fit_logistic_regression,
    weight_grid,
)
from oddsift.plans import supervised
from oddsift.plans.domains import FUNDS
from oddsift.plans.scenario import DETECTORS
from tests import brute_force
from tests.support import assert_same_rows, table

SCORE_COLUMNS = [detector.score for detector in DETECTORS.values()]


def make_predictions_df(spark, labels, scores):
    return table(spark, zip(labels, scores), "label int, score double").withColumn(
        "flag", col("score") > 0.5
    )


def metrics(predictions_df):
    return evaluation.compute_method_metrics(
        predictions_df, "label", {"m": ("flag", "score")}
    ).first()


def test_auc_gives_half_credit_for_ties(spark):
    actual = metrics(
        make_predictions_df(spark, [0, 0, 1, 0, 1, 1], [0, 0.3, 0.3, 0.7, 0.7, 1])
    )
    assert actual.roc_auc == pytest.approx(7 / 9)
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == (2, 1, 1, 2)


def test_metrics_handle_no_flags_single_class_and_empty_input(spark):
    assert metrics(make_predictions_df(spark, [0, 1], [0.1, 0.2]))[1:5] == (0, 0, 0, 1)
    assert metrics(make_predictions_df(spark, [0, 2, None], [0.1, 0.9, 0.9]))[1:] == (
        0,
        0,
        0,
        None,
        2,
        2 / 3,
        1,
        2,
        0,
        0,
    )
    assert metrics(make_predictions_df(spark, [], []))[1:] == (
        0,
        0,
        0,
        None,
        0,
        None,
        0,
        0,
        0,
        0,
    )


def test_roc_curve_has_null_tpr_without_positives(spark):
    roc_df = evaluation.roc_curves(
        make_predictions_df(spark, [0, 0], [0.1, 0.2]), "label", {"m": "score"}
    )
    assert sorted(roc_df.collect()) == [
        ("m", 0, None, 0.0, None),
        ("m", 1, 0.2, 0.5, None),
        ("m", 2, 0.1, 1.0, None),
    ]


def test_threshold_sweep_breaks_f1_ties_by_highest_threshold(spark):
    sweep_df = evaluation.threshold_sweep(
        make_predictions_df(spark, [1, 0, 0, 1], [0.9, 0.3, 0.1 + 0.2, 0.1]),
        "label",
        "score",
    )
    assert [(row.n_flagged, row.is_best_f1) for row in sorted(sweep_df.collect())] == [
        (1, True),
        (3, False),
        (4, False),
    ]


def test_tuned_weights_reach_best_grid_search_auc(dataset):
    txn_times = {
        row["transaction_id"]: row["txn_datetime"]
        for row in dataset.stated("distinct_payments")
    }
    scored = dataset.result("scenario_payments")
    train_mask = np.array(
        [
            txn_times[key] < datetime(2024, 3, 1)
            for key in scored["transaction_id"].to_pylist()
        ]
    )
    scores = np.array([scored[name] for name in SCORE_COLUMNS])
    labels = np.array(scored["is_synthetic_anomaly"])

    def compute_auc(weights, mask):
        return brute_force.auc(
            labels[mask],
            sum(weight * score for weight, score in zip(weights, scores))[mask],
        )

    report = dataset.by_id("ensemble_weight_tuning")
    for row in report.values():
        weights = [row[name] for name in ("w_zscore", "w_iso", "w_lof", "w_rule")]
        assert (row["train_rows"], row["test_rows"]) == (
            train_mask.sum(),
            (~train_mask).sum(),
        )
        assert (sum(weights), row["train_auc"], row["test_auc"]) == pytest.approx(
            (1, compute_auc(weights, train_mask), compute_auc(weights, ~train_mask))
        )
    assert report["tuned"]["train_auc"] >= report["default"]["train_auc"]
    assert (
        report["tuned"]["train_auc"]
        >= max(compute_auc(weights, train_mask) for weights in weight_grid(4)) - 0.0005
    )


def test_tuning_resolves_score_differences_below_bin_width(spark):
    df = spark.range(400).selectExpr(
        "int(id % 2) AS label", "id % 2 * 1e-9 AS faint", "id % 7 / 7 AS noise"
    )
    assert tune_weights(df, "label", ["faint", "noise"], (0.5, 0.5)) == (1.0, 0.0)
    assert tune_weights(
        df.filter("label = 0"), "label", ["faint", "noise"], (0.5, 0.5)
    ) == (0.5, 0.5)


def test_probabilities_are_calibrated_and_generalize_to_test_split(dataset):
    trade_dates = {
        row["settlement_id"]: row["trade_date"]
        for row in dataset.stated("distinct_settlements")
    }
    scored = dataset.result("scenario_funds").sort_by("settlement_id")
    predictions = dataset.result("anomaly_probability").sort_by("settlement_id")
    train_mask = np.array(
        [
            trade_dates[key] < date(2024, 8, 1)
            for key in predictions["settlement_id"].to_pylist()
        ]
    )
    labels = np.array(predictions["label"])
    probs = np.array(predictions["probability"])
    assert predictions["split"].to_pylist() == [
        "train" if is_train else "test" for is_train in train_mask
    ]
    assert probs[train_mask].mean() == pytest.approx(
        labels[train_mask].mean(), abs=0.001
    )

    design_matrix = np.column_stack(
        [np.ones(len(labels)), *(scored[name] for name in SCORE_COLUMNS)]
    )
    weights = np.zeros(5)
    x_train = design_matrix[train_mask]
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (fitted * (1 - fitted)) @ x_train,
            x_train.T @ (labels[train_mask] - fitted),
        )
    reference_probs = 1 / (1 + np.exp(-design_matrix @ weights))
    assert ((probs - labels)[~train_mask] ** 2).mean() <= (
        (reference_probs - labels)[~train_mask] ** 2
    ).mean() + 0.001


def test_holdout_labels_do_not_leak_into_probabilities(spark):
    def predict_probabilities(holdout_label: int):
        label_expr = f"if(id < 200, int(id % 10 > id % 13), {holdout_label}) AS is_synthetic_anomaly"
        df = spark.range(300).selectExpr(
            "id AS settlement_id", "id % 10 / 10 AS zscore_score", label_expr
        )
        return supervised.anomaly_probability(
            df, FUNDS.using("zscore"), col("settlement_id") < 200
        ).drop("label")

    assert_same_rows(predict_probabilities(0), predict_probabilities(1))


def test_logistic_regression_handles_single_class_and_empty_input(spark):
    df = make_predictions_df(spark, [1, 1], [0.2, 0.9])
    assert (
        df.select(fit_logistic_regression(df, "label", ["score"], prior=0.05)).first()[
            0
        ]
        == 1.0
    )
    assert (
        df.select(
            fit_logistic_regression(df.limit(0), "label", ["score"], prior=0.05)
        ).first()[0]
        == 0.05
    )
