"""Supervised ensembling of detector scores."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, lit

from oddsift.functions.text import literal, quoted
from oddsift.operators.evaluation import roc_auc

Weights = tuple[float, ...]

AUC_TOLERANCE = 0.0005
_SCORE_BINS = 2_048


def weight_grid(size: int, steps: int = 10) -> list[Weights]:
    """Return all non-negative weight vectors in multiples of 1 / ``steps`` that sum to 1."""
    return [
        tuple(n / steps for n in parts)
        for parts in product(range(steps + 1), repeat=size)
        if sum(parts) == steps
    ]


def with_blended_scores(
    df: DataFrame, score_cols: Sequence[str], candidates: Sequence[Weights]
) -> DataFrame:
    """Explode each row per weight vector, with the vector's index in ``candidate`` and weighted score in ``blend``."""
    terms = [
        f"array({', '.join(f'{weights[i]}d' for weights in candidates)})[candidate] * {quoted(score_col)}"
        for i, score_col in enumerate(score_cols)
    ]
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(candidates) - 1})) AS candidate"
    )
    return exploded_df.selectExpr("*", f"{' + '.join(terms)} AS blend")


def tune_weights(
    train_df: DataFrame,
    label_col: str,
    score_cols: Sequence[str],
    default_weights: Weights,
) -> Weights:
    """Grid-search for weights whose AUC is at least the default's and within ``AUC_TOLERANCE`` of the grid's best.

    Scores must be in [0, 1]. A single scan builds a fixed-size score histogram per class and candidate, giving lower
    and upper AUC bounds. Exact AUC is then computed only for the candidates that these bounds do not prune.
    """
    candidates = [default_weights, *weight_grid(len(score_cols))]
    bounds = (
        with_blended_scores(train_df, score_cols, candidates)
        .groupBy("candidate", expr(f"int(blend * {_SCORE_BINS}) AS bin"))
        .agg(
            expr(f"count_if({quoted(label_col)} = 1) AS positives"),
            expr("count(*) AS size"),
        )
        .selectExpr(
            "*",
            "double(size - positives) AS negatives",
            "sum(positives) OVER (PARTITION BY candidate ORDER BY bin DESC) AS so_far",
        )
        .groupBy("candidate")
        .agg(
            expr(
                "try_divide(sum(negatives * (so_far - positives)), sum(positives) * sum(negatives)) AS low"
            ),
            expr(
                "try_divide(sum(negatives * so_far), sum(positives) * sum(negatives)) AS high"
            ),
        )
        .dropna()
        .collect()
    )
    if not bounds:
        return default_weights
    best = max(sorted(bounds), key=lambda row: row.low)
    shortlist_idx = sorted(
        {
            0,
            best.candidate,
            *(row.candidate for row in bounds if row.high > best.low + AUC_TOLERANCE),
        }
    )
    shortlist = [candidates[i] for i in shortlist_idx]
    auc_rows = roc_auc(
        with_blended_scores(train_df, score_cols, shortlist),
        label_col,
        "blend",
        ["candidate"],
    ).collect()
    return shortlist[max(sorted(auc_rows), key=lambda row: row.roc_auc).candidate]


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, score_cols: Sequence[str], prior: float
) -> Column:
    """Fit an unregularised logistic regression on the scores and return the probability of label 1 as a column.

    Falls back to the constant label if the training set has a single class, or to ``prior`` if it is empty.
    """
    positive_rate = train_df.agg(avg(label_col)).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return lit(prior if positive_rate is None else positive_rate)
    features_df = VectorAssembler(
        inputCols=list(score_cols), outputCol="_scores"
    ).transform(train_df)
    model = LogisticRegression(
        featuresCol="_scores", labelCol=label_col, maxIter=200, tol=1e-9
    ).fit(features_df)
    terms = [
        f"{literal(float(weight))} * {quoted(name)}"
        for weight, name in zip(model.coefficients, score_cols)
    ]
    return expr(f"1 / (1 + exp(-({' + '.join([literal(model.intercept), *terms])})))")
