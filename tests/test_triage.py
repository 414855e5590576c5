import numpy as np
import pytest

from oddsift.errors import MissingInputError
from oddsift.jobs.triage import fit_detectors, triage_feed
from oddsift.operators.lof import (
    DENSITY_EPSILON,
    compute_novelty_lof,
    build_reference_points,
)
from oddsift.operators.neighbors import Neighborhoods, NeighborSearch
from oddsift.operators.points import Points
from oddsift.sources.scratch import materialize
from tests.awkward_data import make_claim, make_feed_record
from tests.support import collect_column, get_physical_plan, collect_rows, write_source
from tests.test_neighbors import matrix_to_points


def test_novelty_lof_scores_new_points_against_nearest_reference_points(spark):
    rng = np.random.default_rng(1)
    reference_matrix = rng.normal(size=(900, 3))
    query_matrix = rng.normal(0, 2, (200, 3))
    reference_matrix[::3], query_matrix[:50] = (
        reference_matrix[0],
        reference_matrix[0] + 0.01,
    )
    reference_points = matrix_to_points(spark, reference_matrix)
    query_points = Points(
        matrix_to_points(spark, query_matrix).rows,
        "id",
        len(query_matrix),
        reference_points.features,
    )
    reference_df = build_reference_points(
        Neighborhoods(reference_points, NeighborSearch(neighbors=5))
    )
    actual_df = compute_novelty_lof(
        query_points, reference_df, 5, NeighborSearch(cell_points=60)
    )

    def compute_distances(matrix):
        return np.linalg.norm(
            (matrix[:, None] - reference_matrix) / reference_matrix.std(axis=0), axis=2
        )

    def compute_density(distances):
        neighbor_indices = np.argsort(distances, axis=1, kind="stable")[:, :5]
        return (
            1
            / (
                np.maximum(
                    np.take_along_axis(distances, neighbor_indices, 1),
                    k_distances[neighbor_indices],
                ).mean(1)
                + DENSITY_EPSILON
            ),
            neighbor_indices,
        )

    reference_distances = compute_distances(reference_matrix) + np.diag(
        np.full(len(reference_matrix), np.inf)
    )
    k_distances = np.sort(reference_distances, axis=1)[:, 4]
    query_density, neighbor_indices = compute_density(compute_distances(query_matrix))
    np.testing.assert_allclose(
        collect_column(actual_df, "lof"),
        compute_density(reference_distances)[0][neighbor_indices].mean(1)
        / query_density,
        rtol=1e-8,
    )


def test_novelty_lof_plan_has_one_shuffle_and_no_joins(spark):
    points = matrix_to_points(spark, np.random.default_rng(2).normal(size=(50, 2)))
    plan = get_physical_plan(
        compute_novelty_lof(
            points, materialize(build_reference_points(Neighborhoods(points))), 20
        )
    )
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_copy_of_training_claim_gets_same_scores(typical, sources, output):
    for name in ("insurance_claims", "agents", "service_vendors"):
        write_source(sources, name, typical.select(f"FROM {name}"))
    training_claims = typical.select("FROM insurance_claims")
    claim_copies = [
        make_feed_record(i, claim, transaction_id=f"{claim['transaction_id']}+")
        for i, claim in enumerate(training_claims)
    ]
    outlier_record = make_feed_record(
        -1,
        training_claims[1],
        transaction_id="TXN-extreme",
        claim_amount="9999999999",
        age="900",
    )
    write_source(
        sources,
        "claim_feed",
        [
            *claim_copies,
            outlier_record,
            make_feed_record(-2, training_claims[0]),
            make_feed_record(-3, {}),
        ],
    )
    with pytest.raises(MissingInputError, match="run 'fit-detectors' first"):
        triage_feed(sources, output)
    fit_detectors(sources, output)
    feed_scores = {
        row["transaction_id"]: row for row in collect_rows(triage_feed(sources, output))
    }

    training_scores = typical.by_id("claims_scoring")
    review_threshold = np.quantile(
        [row["ensemble_score"] for row in training_scores.values()], 0.95
    )
    review_queue = {
        row.transaction_id: row.explanation
        for row in output.feed.read_csv("review_queue").collect()
    }
    assert set(review_queue) == {
        txn_id for txn_id, row in feed_scores.items() if row["needs_review"]
    }
    assert set(review_queue) == {
        txn_id
        for txn_id, row in feed_scores.items()
        if row["ensemble_score"] >= review_threshold
    }
    assert (
        feed_scores.pop("TXN-extreme")["lof_flag"]
        and "LOF density anomaly" in review_queue["TXN-extreme"]
    )
    assert (
        len(feed_scores) > len(training_claims) / 2
        and output.feed.read_parquet("quarantine").filter("feed_id = -3").count()
    )
    for txn_id, row in feed_scores.items():
        for name in (
            "claim_zscore",
            "zscore_flag",
            "iso_flag",
            "iso_score",
            "rule_flag",
            "rule_score",
        ):
            assert row[name] == pytest.approx(training_scores[txn_id[:-1]][name])


def test_scores_beyond_training_range_are_clipped(sources, output):
    write_source(
        sources,
        "claim_feed",
        [make_feed_record(1, make_claim(99), claim_amount="9999999999", age="900")],
    )
    fit_detectors(sources, output)
    (row,) = triage_feed(sources, output).collect()
    assert (
        row.lof > 1000 and row.lof_score == row.zscore_score == 1 and row.needs_review
    )


def test_single_training_claim_produces_no_scores(sources, output):
    write_source(
        write_source(sources, "insurance_claims", [make_claim(1)]),
        "claim_feed",
        [make_feed_record(1, make_claim(2))],
    )
    fit_detectors(sources, output)
    assert (
        triage_feed(sources, output).isEmpty()
        and output.feed.read_csv("review_queue").isEmpty()
    )
