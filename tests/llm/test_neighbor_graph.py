import math

import numpy as np
import pytest

from oddsift.llm import neighbor_graph, queries
from oddsift.llm.neighbor_graph import build_graph
from tests.llm import brute_force
from tests.llm.corpus import embeddings, read_sample_table


def recall(actual, vectors, query_ids, k):
    """Return recall@k against brute-force search, asserting that the results are correctly scored and ordered."""
    expected = brute_force.top_k_neighbors(vectors, query_ids, k, brute_force.cosines)
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, neighbor_id, score in actual:
        (cosine,) = brute_force.cosines(
            np.array([vectors[neighbor_id]]), np.array(vectors[query_id])
        )
        assert score == pytest.approx(cosine, rel=1e-12)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(data_dir / "sf0.1", "embeddings")
    }
    neighbors_df = queries.find_nearest_embeddings(spark, str(data_dir / "sf0.1"))
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            neighbors_df,
            vectors,
            [vec_id for vec_id in sorted(vectors) if vec_id % 50 == 0],
            5,
        )
        >= 0.95
    )


def test_recall_across_shards_with_duplicate_and_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16))
    matrix[::3], matrix[1::6] = matrix[0], matrix[1] + rng.normal(0, 0.05, (500, 16))
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    neighbors_df = build_graph(df, shard_size=700).search(
        df.filter("vec_id % 25 = 0"), 5, beam=32, batch_size=50
    )
    assert recall(neighbors_df, vectors, range(0, 3000, 25), 5) >= 0.95


def test_recall_is_measured_against_exhaustive_search(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(900, 32)).tolist()))
    df = embeddings(spark, vectors.items())
    query_ids = range(0, 900, 3)
    graph = build_graph(df, degree=4, max_steps=1, shard_size=500)
    queries_df = df.filter("vec_id % 3 = 0")
    approx_df = graph.search(queries_df, 5, beam=6)
    exact_df = graph.exhaustive_search(queries_df, 5)
    assert recall(exact_df, vectors, query_ids, 5) == 1
    assert (
        neighbor_graph.recall(approx_df, exact_df)
        == recall(approx_df, vectors, query_ids, 5)
        < 0.9
    )
    assert neighbor_graph.recall(approx_df, exact_df.limit(0)) is None


def test_nn_descent_converges_to_nearest_neighbors(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 6)).tolist()))
    nodes = build_graph(embeddings(spark, vectors.items()), degree=10).nodes.collect()
    vec_id_by_node = {node.node: node.ids[0] for node in nodes}
    edges = {
        (node.ids[0], vec_id_by_node[edge % 2**32])
        for node in nodes
        for edge in node.links
    }
    expected_edges = {
        row[::2]
        for row in brute_force.top_k_neighbors(vectors, vectors, 5, brute_force.cosines)
    }
    assert len(nodes) == 600 and len(edges & expected_edges) > 0.95 * len(
        expected_edges
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (10, None),
        (20, [0.0, -0.0]),
        (30, []),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [math.inf]),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e-200]),
        (2, [1e200, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [3.0, 4.0]),
    ]
    df = embeddings(spark, [*valid_rows, *invalid_rows, (None, [1.0])])
    neighbors_df = build_graph(df).search(df.filter("vec_id % 10 = 0"), 5)
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 0.6),
        (0, 4, 1, -1.0),
    ]


def test_empty_graph_returns_no_rows_and_enforces_max_k(spark):
    graph = build_graph(embeddings(spark, []), max_k=3)
    query_df = embeddings(spark, [(1, [1.0])])
    assert graph.search(query_df, 3).collect() == []
    with pytest.raises(ValueError, match="up to 3"):
        graph.search(query_df, 4)
