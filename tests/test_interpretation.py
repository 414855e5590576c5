from dataclasses import replace

import numpy as np
import pytest
from oddsift.plans.domains import CLAIMS
from oddsift.plans.scenario import Scenario
from oddsift.sources.scratch import materialize

FEATURES = ["a", "b", "c"]
POINT_CLOUD_SCENARIO = Scenario(
    "cloud",
    "id",
    amount_col="a",
    group_col="kind",
    forest_features=FEATURES,
    lof_features=FEATURES,
)


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a DataFrame of Gaussian noise where rows 0, 1 and 2 are each an outlier in one feature."""
    feature_exprs = [
        f"CASE WHEN id = {i} THEN 9 WHEN id < 3 THEN 0 ELSE randn({i}000) END AS {name}"
        for i, name in enumerate(FEATURES)
    ]
    return materialize(
        spark.range(0, 800, 1, 2).selectExpr("id", "'all' AS kind", *feature_exprs)
    )


def test_confidence_intervals_contain_claim_scores(dataset):
    scored = dataset.by_id("claims_scoring")
    intervals = dataset.by_id("score_confidence_intervals")
    assert intervals.keys() == scored.keys()
    for key, row in intervals.items():
        assert row["ensemble_score"] == pytest.approx(scored[key]["ensemble_score"])
        assert 0 <= row["score_low"] <= row["ensemble_score"] <= row["score_high"] <= 1
        assert row["verdict"] in (
            "borderline",
            "firm" if row["ensemble_flag"] else "clear",
        )
    assert {row["verdict"] for row in intervals.values()} == {
        "firm",
        "borderline",
        "clear",
    }
