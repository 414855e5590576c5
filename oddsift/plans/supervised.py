"""Supervised learning on labelled history: ensemble weight tuning and probability calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from oddsift.functions.text import literal, quoted
from oddsift.operators.evaluation import roc_auc
from oddsift.operators.learning import (
    tune_weights,
    fit_logistic_regression,
    with_blended_scores,
)
from oddsift.operators.statistics import aggregate_rows
from oddsift.plans.scenario import Scenario
from oddsift.sources.scratch import materialize, materialize_observed


def weight_tuning(scored: DataFrame, scenario: Scenario, is_train: Column) -> DataFrame:
    """Compare the scenario's weights with weights tuned on the training split, reporting train and test AUC."""
    score_cols = [detector.score for detector in scenario.detectors.values()]
    df, split_sizes = materialize_observed(
        scored.select(*score_cols, *_split_and_label(scenario, is_train)),
        **{split: expr(f"count_if(split = '{split}')") for split in ("train", "test")},
    )
    default = tuple(
        scenario.weights[name] / sum(scenario.weights.values())
        for name in scenario.detectors
    )
    weightings = {
        "default": default,
        "tuned": tune_weights(
            df.filter("split = 'train'"), "label", score_cols, default
        ),
    }
    auc_df = roc_auc(
        with_blended_scores(df, score_cols, list(weightings.values())),
        "label",
        "blend",
        ["candidate", "split"],
    )
    report_exprs = [
        [
            f"'{name}' AS weighting",
            *(
                f"{size}L AS {split}_rows"
                for split, size in sorted(split_sizes.items(), reverse=True)
            ),
            *(
                f"{literal(weight)} AS w_{column.removesuffix('_score')}"
                for weight, column in zip(weights, score_cols)
            ),
            *(
                f"max(roc_auc) FILTER (WHERE candidate = {candidate} AND split = '{split}') AS {split}_auc"
                for split in ("train", "test")
            ),
        ]
        for candidate, (name, weights) in enumerate(weightings.items())
    ]
    return aggregate_rows(auc_df, report_exprs)


def anomaly_probability(
    scored: DataFrame, scenario: Scenario, is_train: Column
) -> DataFrame:
    """Fit a logistic regression on the training split's detector scores and predict each row's anomaly probability."""
    score_cols = [detector.score for detector in scenario.detectors.values()]
    df = materialize(
        scored.select(
            scenario.id_col, *score_cols, *_split_and_label(scenario, is_train)
        )
    )
    probability = fit_logistic_regression(
        df.filter("split = 'train'"), "label", score_cols, prior=scenario.contamination
    )
    return df.select(
        scenario.id_col, "split", "label", probability.alias("probability")
    )


def _split_and_label(scenario: Scenario, is_train: Column) -> tuple[Column, Column]:
    split = when(is_train, "train").otherwise("test").alias("split")
    return split, expr(f"int(int({quoted(scenario.label_col)}) <=> 1) AS label")
