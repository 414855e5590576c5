"""Detector evaluation against a binary label, where 1 is positive and anything else is negative.

Rows are first counted per distinct score and the counts are then summed across tasks, so ROC curves and AUC are
exact without sorting a method's rows in a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from oddsift.functions.text import literal, quoted
from oddsift.operators.joins import reindex_by_keys
from oddsift.operators.ordering import running_totals, partition_running_totals

METRICS_SCHEMA = (
    "precision double, recall double, f1 double, roc_auc double, n_flagged bigint, flagged_rate double,"
    " tn bigint, fp bigint, fn bigint, tp bigint"
)
_CLASS_CONDITIONS = {"positives": "positive", "negatives": "NOT positive"}


def compute_method_metrics(
    scored_df: DataFrame, label_col: str, methods: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and AUC per method from its flag and score columns."""
    columns = {
        name: {"flag": flag_col, "score": score_col}
        for name, (flag_col, score_col) in methods.items()
    }
    predictions = _unpivot_methods(scored_df, label_col, columns)
    metrics = _compute_roc_auc(
        predictions, ["method"], tp="flag AND positive", fp="flag AND NOT positive"
    )
    metrics = metrics.selectExpr("*", "negatives - fp AS tn", "positives - tp AS fn")
    return (
        reindex_by_keys(metrics, "method", list(methods))
        .fillna(0, ["tn", "fp", "fn", "tp"])
        .selectExpr(
            "method",
            "nvl(try_divide(tp, tp + fp), 0d) AS precision",
            "nvl(try_divide(tp, tp + fn), 0d) AS recall",
            "nvl(try_divide(2 * tp, 2 * tp + fp + fn), 0d) AS f1",
            "roc_auc",
            "tp + fp AS n_flagged",
            "try_divide(tp + fp, tn + fp + fn + tp) AS flagged_rate",
            "tn",
            "fp",
            "fn",
            "tp",
        )
    )


def roc_auc(
    scored_df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ROC AUC per group: the fraction of correctly ranked positive-negative pairs; null if a class is absent."""
    predictions = scored_df.select(
        *by, col(score_col).alias("score"), expr(_positive_label_sql(label_col))
    )
    return _compute_roc_auc(predictions, by).select(*by, "roc_auc")


def roc_curves(
    scored_df: DataFrame, label_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Return each method's ROC curve: the origin and one point per distinct score. An absent class's rate is null."""
    score_counts = _cumulative_counts_by_score(
        _unpivot_methods(
            scored_df, label_col, {name: {"score": c} for name, c in score_cols.items()}
        ),
        ["method"],
    )
    origins = scored_df.sparkSession.tvf.explode(lit(list(score_cols))).selectExpr(
        "col AS method",
        "0L AS point_no",
        "double(NULL) AS score",
        "0L AS positives_so_far",
        "0L AS negatives_so_far",
    )
    positives, negatives = (
        total // len(score_cols) for total in _count_classes(score_counts)
    )
    return origins.unionByName(score_counts.select(origins.columns)).selectExpr(
        "method",
        "point_no",
        "score AS threshold",
        f"try_divide(negatives_so_far, {negatives}L) AS fpr",
        f"try_divide(positives_so_far, {positives}L) AS tpr",
    )


def threshold_sweep(
    scored_df: DataFrame, label_col: str, score_col: str, decimals: int = 9
) -> DataFrame:
    """Compute metrics for alerting at or above each distinct score. Rounding stops numerical noise from breaking ties."""
    score_counts = _cumulative_counts_by_score(
        scored_df.select(
            F.round(score_col, decimals).alias("score"),
            expr(_positive_label_sql(label_col)),
        ),
        [],
    )
    positives, negatives = _count_classes(score_counts)
    sweep = score_counts.selectExpr(
        "point_no",
        "score AS threshold",
        "positives_so_far + negatives_so_far AS n_flagged",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
    ).selectExpr(
        "*",
        "tp / n_flagged AS precision",
        f"tp / {max(positives, 1)}L AS recall",
        f"fp / {max(negatives, 1)}L AS fpr",
        f"2 * tp / (n_flagged + {positives}L) AS f1",
    )
    best = sweep.orderBy(desc("f1"), "point_no").select("point_no").first()
    return sweep.withColumn(
        "is_best_f1", col("point_no") == (best.point_no if best else 0)
    )


def _positive_label_sql(label_col: str) -> str:
    return f"int({quoted(label_col)}) <=> 1 AS positive"


def _unpivot_methods(
    scored_df: DataFrame, label_col: str, methods: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    rows = [
        ", ".join(
            [
                f"{literal(name)} AS method",
                *(f"{quoted(column)} AS {alias}" for alias, column in columns.items()),
            ]
        )
        for name, columns in methods.items()
    ]
    return scored_df.selectExpr(
        _positive_label_sql(label_col),
        f"inline(array({', '.join(f'struct({row})' for row in rows)}))",
    )


def _count_by_score(
    predictions: DataFrame, by: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    return predictions.groupBy(*by, "score").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def _compute_roc_auc(
    predictions: DataFrame, by: Sequence[str], **extra_conditions: str
) -> DataFrame:
    """Compute ``roc_auc``, the class counts and a row count for each of ``extra_conditions``, per group.

    A negative is outranked by the higher-scoring positives in its range partition, by half of those tied with it,
    and by all positives in earlier partitions.
    """
    conditions = {**_CLASS_CONDITIONS, **extra_conditions}
    sums = [F.sum(name).alias(name) for name in conditions]
    preceding_positives = F.sum("positives").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - col("positives")
    auc_expr = "try_divide(sum(wins + double(earlier) * negatives), double(sum(positives)) * sum(negatives))"
    return (
        partition_running_totals(
            _count_by_score(predictions, by, conditions),
            {"so_far": "positives"},
            [desc("score")],
            by,
        )
        .groupBy("_slice", *by)
        .agg(expr("sum(negatives * (so_far - positives / 2)) AS wins"), *sums)
        .withColumn("earlier", preceding_positives)
        .groupBy(*by)
        .agg(expr(f"{auc_expr} AS roc_auc"), *sums)
    )


def _cumulative_counts_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the class counts and their running totals per group and distinct score, highest score first."""
    totals = {
        "point_no": "1",
        "positives_so_far": "positives",
        "negatives_so_far": "negatives",
    }
    return running_totals(
        _count_by_score(predictions, by, _CLASS_CONDITIONS), totals, [desc("score")], by
    )


def _count_classes(score_counts: DataFrame) -> tuple[int, int]:
    return tuple(
        score_counts.selectExpr(
            "nvl(sum(positives), 0)", "nvl(sum(negatives), 0)"
        ).first()
    )
