"""Train and save an isolation forest on historical payments, then score new payments without retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hour, lit

from oddsift.jobs.layout import OutputLayout
from oddsift.operators.cleaning import fill_numeric_nulls
from oddsift.operators.forest import IsolationForest, build_trees, score_points
from oddsift.operators.points import Points
from oddsift.operators.thresholds import score_cutoff
from oddsift.plans.transactions import (
    deduplicate_records,
    with_hourly_velocity,
    with_spend_history,
)
from oddsift.sources.scratch import materialize, temporary_tables

MODEL_NAME = "payment_forest"
# These features have no lookahead, so later payments cannot change the features of historical ones.
POINT_IN_TIME_FEATURES = (
    "transaction_hour",
    "txn_count_last_1h",
    "transaction_amount",
    "amount_to_prior_avg_ratio",
)


def build_point_in_time_features(payments_df: DataFrame) -> DataFrame:
    columns = ("transaction_id", "txn_datetime", "account_id", "transaction_amount")
    features_df = with_spend_history(
        with_hourly_velocity(
            deduplicate_records(payments_df.select(*columns), "transaction_amount")
        )
    )
    features_df = features_df.withColumn("transaction_hour", hour("txn_datetime"))
    return materialize(
        features_df.select("transaction_id", "txn_datetime", *POINT_IN_TIME_FEATURES)
    )


def train_forest(
    train_df: DataFrame,
    id_col: str,
    output: OutputLayout,
    feature_cols: Sequence[str] = POINT_IN_TIME_FEATURES,
) -> None:
    """Train and save the forest with its imputation values and alert threshold. Fewer than two rows yield an empty model."""
    with temporary_tables(output.spark):
        points = Points.prepare(train_df, id_col, feature_cols)
        trees_df = materialize(build_trees(points))
        metadata_cols = {
            "features": lit(list(points.features)),
            "fill_values": lit(
                [feature.median for feature in points.features.values()]
            ),
            "threshold": lit(
                score_cutoff(
                    score_points(points, IsolationForest.load(trees_df)), "raw_score"
                )
            ).cast("double"),
        }
        output.models.write_parquet(
            MODEL_NAME,
            trees_df.withColumns(metadata_cols).filter(lit(points.count > 1)),
        )


def with_pretrained_scores(df: DataFrame, output: OutputLayout) -> DataFrame:
    """Add ``raw_score``, ``threshold`` and ``is_flagged`` using the saved model. An empty model flags no rows."""
    model_df = output.models.read_parquet(MODEL_NAME)
    metadata = model_df.select("features", "fill_values", "threshold").first()
    if metadata is None:
        return df.selectExpr(
            "*",
            "double(NULL) AS raw_score",
            "double(NULL) AS threshold",
            "false AS is_flagged",
        )
    return (
        fill_numeric_nulls(df, dict(zip(metadata.features, metadata.fill_values)))
        .withColumn(
            "raw_score",
            IsolationForest.load(model_df).score(metadata.features).raw_score,
        )
        .withColumn("threshold", lit(metadata.threshold))
        .withColumn("is_flagged", expr("raw_score > threshold"))
    )
