import numpy as np
import pytest
from pyspark.sql.functions import desc

from oddsift.errors import MissingInputError
from oddsift.jobs import frozen_forest
from oddsift.operators.forest import compute_isolation_scores
from oddsift.operators.points import Points
from tests.support import collect_column


def assert_scores_match_reference(actual: np.ndarray, reference: np.ndarray) -> None:
    assert np.abs(actual - reference).mean() < 0.02
    assert np.corrcoef(actual, reference)[0, 1] > 0.95


def test_scores_are_order_independent_and_rank_outlier_highest(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id = 7, 900d, id % 100) AS x", "if(id = 7, -900d, id % 37) AS y"
    )
    scores, reordered_scores = (
        compute_isolation_scores(Points.prepare(input_df, "id", ["x", "y"]))
        .toArrow()
        .sort_by("id")["raw_score"]
        .to_numpy()
        for input_df in (df, df.repartition(5, "y").sortWithinPartitions(desc("id")))
    )
    np.testing.assert_array_equal(scores, reordered_scores)
    assert scores[7] == scores.max()
    assert scores[1] == scores[3701]


@pytest.mark.parametrize("count", [1, 2, 300])
def test_identical_points_score_one_half(spark, count):
    points = Points.prepare(spark.range(count).selectExpr("id", "1 AS x"), "id", ["x"])
    assert (
        collect_column(compute_isolation_scores(points), "raw_score") == [0.5] * count
    )


def test_scoring_requires_saved_model_and_returns_nulls_if_trained_on_one_row(
    spark, output
):
    df = spark.range(3).selectExpr("id", "id AS x")
    with pytest.raises(MissingInputError, match="train-forest"):
        frozen_forest.with_pretrained_scores(df, output)
    frozen_forest.train_forest(df.limit(1), "id", output, ["x"])
    assert {
        row[2:] for row in frozen_forest.with_pretrained_scores(df, output).collect()
    } == {(None, None, False)}
