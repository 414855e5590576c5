import gc
import tracemalloc
import weakref
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from oddsift.operators.cells import SpatialPartitioner, FeatureSpace
from oddsift.operators.kdtree import PointIndex, position_in_run
from oddsift.operators.lof import local_outlier_factors, compute_lof_from_neighborhoods
from oddsift.operators.neighbors import (
    APPROXIMATE,
    Neighborhoods,
    NeighborSearch,
    _CellProcessor,
    _StoredCell,
    knn_graph,
)
from oddsift.operators.parcels import read_blocks, iter_blocks
from oddsift.operators.points import Points
from oddsift.plans.domains import CLAIMS
from tests import brute_force
from tests.support import collect_column, get_physical_plan, table


def matrix_to_points(spark, matrix) -> Points:
    feature_cols = [f"f{i}" for i in range(len(matrix[0]))]
    df = table(
        spark,
        [(i, *map(float, row)) for i, row in enumerate(matrix)],
        f"id long, {' double, '.join(feature_cols)} double",
    )
    return Points.prepare(df, "id", feature_cols)


def graph_to_arrays(
    graph, id_col: str, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    edges = graph.sort_by([(id_col, "ascending"), ("neighbor_rank", "ascending")])
    return tuple(
        np.array(edges[name].to_pylist()).reshape(num_points, -1)
        for name in ("neighbor_id", "distance")
    )


def by_id(rows: list[dict], id_col: str) -> list[dict]:
    return sorted(rows, key=lambda row: row[id_col])


def make_point_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    points = rng.normal(size=(1500, 4))
    return {
        "far outliers": np.vstack([points, rng.normal(size=(8, 4)) * 1e4]),
        "a tight cluster": np.vstack(
            [points[:800], 5 + points[800:] * 1e-9, [[1e12, 0, 0, 0]]]
        ),
        "ties on a grid": rng.integers(0, [9, 14, 2], size=(1500, 3)),
        "a third are copies": rng.permutation(
            np.vstack([points[:1000], np.tile(points[0], (500, 1))])
        ),
    }


@pytest.mark.parametrize("layout", make_point_distributions())
def test_search_with_multilevel_partitioning_matches_brute_force(spark, layout):
    matrix = make_point_distributions()[layout]
    neighborhoods = Neighborhoods(
        matrix_to_points(spark, matrix),
        NeighborSearch(neighbors=7, cell_points=15, fan_out=12),
    )
    neighbors, distances = graph_to_arrays(
        neighborhoods.graph().toArrow(), "id", len(matrix)
    )
    expected_neighbors, expected_distances = brute_force.nearest(matrix, 7)
    np.testing.assert_array_equal(neighbors, expected_neighbors)
    np.testing.assert_allclose(distances, expected_distances, rtol=1e-9)
    np.testing.assert_allclose(
        collect_column(compute_lof_from_neighborhoods(neighborhoods), "lof"),
        brute_force.local_outlier_factor(matrix, 7),
        rtol=1e-9,
    )


def test_cell_sizes_are_balanced_on_skewed_features(spark):
    df = spark.range(60_000).selectExpr(
        "id", "exp(3 * randn(1)) AS x", "double(id % 10 = 0) AS y"
    )
    partitioner = SpatialPartitioner(
        df,
        FeatureSpace(["x", "y"], np.ones(2)),
        count=60_000,
        cells=30,
        min_points=21,
        fan_out=6,
    )
    cell_sizes = [
        row["count"] for row in partitioner.route(df).groupBy("cell").count().collect()
    ]
    assert sum(cell_sizes) == 60_000
    assert max(cell_sizes) < 2 * 60_000 / 30


def test_cross_cell_replication_is_low_for_nearly_overlapping_clusters(spark):
    velocity_expr = "CASE id % 20 DIV 7 WHEN 2 THEN 1500 + 40 * randn(3000) ELSE 1 + int(id % 20 > 9) END AS velocity"
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id", "exp(randn(1000)) AS amount", velocity_expr
    )
    neighborhoods_df = Neighborhoods(
        Points.prepare(df, "id", ["amount", "velocity"])
    ).table
    assert neighborhoods_df.count() < 1.1 * 40_000


def test_stored_neighborhoods_use_under_four_bytes_per_neighbor(spark):
    neighborhoods = Neighborhoods(
        matrix_to_points(spark, np.random.default_rng(4).normal(size=(8000, 2)))
    )
    assert (
        sum(
            Path(urlparse(uri).path).stat().st_size
            for uri in neighborhoods.table.inputFiles()
        )
        < 8000 * 20 * 4
    )


def test_cell_size_can_exceed_uint16_range(spark):
    points = Points.prepare(
        spark.range(70_000).selectExpr("id", "double(id * id) AS x"), "id", ["x"]
    )
    graph_df = knn_graph(
        points, NeighborSearch(neighbors=1, reach=0.9, cell_points=70_000)
    )
    assert (
        graph_df.filter("neighbor_id = abs(id - 1)").count()
        == graph_df.count()
        == 70_000
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    count=st.integers(6, 900),
    levels=st.lists(st.sampled_from([1, 2, 7, 10**6]), min_size=1, max_size=5),
    offset=st.sampled_from([0, 1e9]),
)
def test_search_within_cell_matches_brute_force(seed, count, levels, offset):
    rng = np.random.default_rng(seed)
    points = offset + rng.integers(0, levels, size=(count, len(levels))) / 10
    scale = rng.lognormal(0, 2, len(levels))
    index = PointIndex(points, scale)
    query_idx, point_idx, _ = index.nearest(points, index.block_radius(5), 5)
    distances = np.sqrt((((points[:, None] - points[None]) * scale) ** 2).sum(axis=2))
    np.testing.assert_array_equal(
        point_idx[position_in_run(query_idx) < 5],
        np.argsort(distances, kind="stable")[:, :5].ravel(),
    )


def test_point_index_is_freed_without_garbage_collection():
    gc.disable()
    try:
        scaled_ref = weakref.ref(
            PointIndex(
                np.random.default_rng(2).normal(size=(1000, 3)), np.ones(3)
            ).scaled
        )
        assert scaled_ref() is None
    finally:
        gc.enable()


def test_large_query_batch_uses_bounded_memory():
    rng = np.random.default_rng(3)
    index = PointIndex(rng.normal(size=(256, 3)), np.ones(3))
    queries = rng.normal(size=(50_000, 3))
    tracemalloc.start()
    try:
        query_idx, point_idx, _ = index.nearest(
            queries, np.full(len(queries), np.inf), 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50 * 2**20
    np.testing.assert_array_equal(query_idx, np.arange(len(queries)))
    np.testing.assert_array_equal(
        point_idx[::50],
        np.linalg.norm(queries[::50, None] - index.points, axis=2).argmin(1),
    )


def test_search_over_equidistant_points_uses_bounded_memory_and_breaks_ties_by_position():
    rng = np.random.default_rng(8)
    index = PointIndex(rng.normal(size=(5000, 2)) * [1e-10, 0], np.ones(2))
    queries = rng.uniform(1, 2, size=(1000, 2)) * [0, 1]
    tracemalloc.start()
    try:
        query_idx, point_idx, _ = index.nearest(
            queries, np.full(len(queries), np.inf), 5
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * 2**20
    np.testing.assert_array_equal(
        point_idx[position_in_run(query_idx) < 5], np.tile(np.arange(5), len(queries))
    )


def test_cell_replicates_smallest_ids_among_equidistant_points():
    ids = np.random.default_rng(9).permutation(3000)
    steps = np.arange(1000)
    local_points = pa.table({"id": ids, "x": np.arange(3000) * 1e-13, "y": 0.0 * ids})
    remote_queries = pa.table(
        {
            "x": 0.0 * steps,
            "y": 1.0 + steps,
            "radius": 2.0 + steps,
            "home": 0 * steps + 1,
        }
    )
    _, *replica_batches = _CellProcessor(
        FeatureSpace(["x", "y"], np.ones(2)), 5, 1.0, None, guest_limit=0
    ).lend(0, local_points, [remote_queries])
    replicated_ids = sorted(read_blocks(iter_blocks(replica_batches))["id"].to_pylist())
    assert replicated_ids[:5] == [0, 1, 2, 3, 4]
    assert len(replicated_ids) < len(ids) / 10


def test_search_stages_use_at_most_one_python_worker_per_task(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or write_parquet(writer, path),
    )
    local_outlier_factors(
        matrix_to_points(spark, np.random.default_rng(6).normal(size=(100, 2)))
    )
    assert (
        max(
            stage.count("InArrow") for plan in plans for stage in plan.split("Exchange")
        )
        == 1
    )


def test_stored_neighbor_lists_and_coordinates_use_under_two_bytes_per_neighbor(spark):
    neighborhoods = Neighborhoods(
        matrix_to_points(spark, np.random.default_rng(7).normal(size=(8000, 2)))
    )
    assert (
        sum(
            Path(urlparse(uri).path).stat().st_size
            for uri in neighborhoods.table.inputFiles()
        )
        < 8000 * 20 * 2
    )


def test_stored_lof_scores_use_under_19_bytes_per_row(spark):
    df = spark.range(20_000).selectExpr(
        "format_string('record %09d', id) AS id", "randn(1) AS x"
    )
    lof_df = local_outlier_factors(Points.prepare(df, "id", ["x"]))
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in lof_df.inputFiles())
        < 20_000 * 19
    )


def test_lof_rejects_duplicate_ids(spark):
    points = Points.prepare(
        spark.range(30).selectExpr("id % 29 AS id", "double(id) AS x"), "id", ["x"]
    )
    with pytest.raises(ValueError, match="an id of its own"):
        local_outlier_factors(points)


def test_lof_matches_known_values(spark):
    lof_df = local_outlier_factors(
        matrix_to_points(spark, [[0], [1], [3], [7], [20]]), NeighborSearch(neighbors=2)
    )
    assert collect_column(lof_df, "lof") == pytest.approx(
        [0.916667, 1.2, 0.916667, 1.833333, 4.5], abs=1e-6
    )


@pytest.mark.parametrize("count", [1, 2, 30])
def test_lof_and_knn_graph_handle_identical_points(spark, count):
    points = matrix_to_points(spark, [[1.5, 0]] * count)
    assert collect_column(local_outlier_factors(points), "lof") == [1.0] * count
    expected = [
        (i, rank, neighbor_id, 0.0)
        for i in range(count)
        for rank, neighbor_id in zip(range(1, 21), sorted({*range(count)} - {i}))
    ]
    assert sorted(knn_graph(points).collect()) == expected


def test_stored_cell_yields_edges_in_batches():
    ids = np.arange(12_000)
    space = FeatureSpace(["x"], np.ones(1))
    local_points = pa.table(
        {"id": ids, "x": ids**2.0, "radius": 2.0 * ids + 2, "home": 0 * ids}
    )
    (cell_data,) = _CellProcessor(space, 1, 1.0, None, guest_limit=0).list_neighbors(
        0, local_points, []
    )
    batches = list(_StoredCell(space, 1, cell_data).edges())
    assert max(map(len, batches)) < len(ids) / 2
    np.testing.assert_array_equal(
        pa.Table.from_batches(batches)["neighbor_id"], abs(ids - 1)
    )


def test_approximate_search_has_high_recall_with_many_cells(spark):
    matrix = np.random.default_rng(5).normal(size=(12 * APPROXIMATE.cell_points, 6))
    query_ids = range(0, len(matrix), 200)
    edges = (
        knn_graph(matrix_to_points(spark, matrix), APPROXIMATE)
        .filter("id % 200 = 0")
        .collect()
    )
    scaled = matrix / matrix.std(axis=0)
    exact_neighbors = {
        i: set(np.argsort(np.linalg.norm(scaled - scaled[i], axis=1))[1:21])
        for i in query_ids
    }
    assert len(edges) == 20 * len(query_ids)
    assert (
        np.mean(
            [
                neighbor_id in exact_neighbors[query_id]
                for query_id, _, neighbor_id, _ in edges
            ]
        )
        > 0.95
    )
