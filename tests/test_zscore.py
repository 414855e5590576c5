from collections import defaultdict

import numpy as np
import pytest

from oddsift.operators.clipping import with_sigma_clipping
from oddsift.operators.zscore import with_zscore, with_zscore_flag_and_score
from tests.support import assert_same_rows, collect_column, table


def make_amounts_df(spark, rows):
    return table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id int, kind string, amount double",
    )


def compute_reference_sigma_clipping(rows) -> dict:
    """Sigma-clip (id, group, amount) rows and map each id to (removal pass or None, final z-score)."""
    groups = defaultdict(dict)
    result = {row_id: (None, 0.0) for row_id, _, _ in rows}
    for row_id, group, amount in rows:
        if group is not None and amount is not None:
            groups[group][row_id] = amount
    for amounts_by_id in groups.values():
        values, removed_in_pass = np.array(list(amounts_by_id.values())), np.zeros(
            len(amounts_by_id), int
        )
        while True:
            inliers = values[removed_in_pass == 0]
            z = (
                (values - inliers.mean()) / inliers.std(ddof=1)
                if np.ptp(inliers)
                else np.zeros(len(values))
            )
            outlier_mask = (removed_in_pass == 0) & (np.abs(z) > 3)
            if not outlier_mask.any():
                break
            removed_in_pass[outlier_mask] = removed_in_pass.max() + 1
        result.update(
            {
                row_id: (int(pass_number) or None, score)
                for row_id, pass_number, score in zip(amounts_by_id, removed_in_pass, z)
            }
        )
    return result


def test_single_large_amount_is_flagged(spark):
    scored_df = with_zscore_flag_and_score(
        with_zscore(
            make_amounts_df(spark, [("a", 10)] * 11 + [("a", 130)]), "amount", ["kind"]
        )
    )
    assert collect_column(scored_df, "zscore") == pytest.approx(
        [-0.288675] * 11 + [3.175426], abs=1e-6
    )
    assert collect_column(scored_df, "zscore_flag") == [False] * 11 + [True]
    assert collect_column(scored_df, "zscore_score")[-1] == pytest.approx(
        0.529238, abs=1e-6
    )


def test_undefined_zscore_defaults_to_zero(spark):
    amounts_df = make_amounts_df(
        spark,
        [("lone", 5), (None, 1), (None, 9), ("flat", None), *[("flat", 0.1)] * 1000],
    ).repartition(3)
    assert set(
        collect_column(with_zscore(amounts_df, "amount", ["kind"]), "zscore")
    ) == {0.0}


def test_sigma_clipping_is_exact_when_bounds_fall_inside_bins(spark):
    rng = np.random.default_rng(2)
    rows = (
        [("tail", float(x)) for x in rng.lognormal(0, 0.5, 600)]
        + [("flat", 1.0)] * 30
        + [("flat", 1e9), (None, 1.0)]
    )
    actual_df = with_sigma_clipping(
        make_amounts_df(spark, rows), "amount", "kind", bins=8
    ).drop("kind", "amount")
    expected = compute_reference_sigma_clipping(
        [(i, *row) for i, row in enumerate(rows)]
    )
    assert_same_rows(
        actual_df,
        [
            {"id": i, "removed_in_pass": pass_number, "final_zscore": z}
            for i, (pass_number, z) in expected.items()
        ],
    )
