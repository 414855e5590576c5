"""Approximate nearest neighbours by cosine: NN-descent (Dong, Charikar and Li, WWW 2011) and greedy graph search.

Vectors are randomly partitioned into fixed-size shards, each with its own graph. Spark joins refine all graphs at
once. Each query searches every shard, so recall matches that of a single shard regardless of table size, and a
task never holds more than one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from oddsift.llm import vectors
from oddsift.llm.arrays import (
    binary_to_matrix,
    sizes_to_offsets,
    matrix_to_binary,
    run_offsets,
    expand_group_indices,
)
from oddsift.llm.frames import lean_steps
from oddsift.operators.joins import union_all
from oddsift.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

# A link packs the similarity into its upper 32 bits and the neighbour's index in the shard into its lower 32 bits.
_POSITION_MASK = 2**32 - 1
_CANDIDATES_PER_LOCAL_JOIN = 4
_HUB_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 256

# Takes query groups, a shard's unit vectors and the shard, and yields the candidate nodes for each group's queries.
_CandidateSelector = Callable[
    [list[np.ndarray], np.ndarray, pa.Table], Iterator[np.ndarray]
]


@dataclass(frozen=True)
class NeighborGraph:
    """A sharded nearest-neighbour graph.

    ``nodes`` has one row per distinct vector, with its shard (``block``), ``node``, ``vector``, ``ids`` and ``links``.
    """

    nodes: DataFrame
    shards: int
    degree: int
    max_k: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 96,
        batch_size: int = 2048,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as ``query_id``, 1-based ``rank``, neighbour id and ``score``.

        In each shard, the search keeps the best ``beam`` nodes visited and expands the best unexpanded one until
        none remain. The score is the double-precision cosine similarity of the original vectors. Self-matches are
        excluded and ties go to the smaller id. If there are fewer than ``k`` other rows, all are returned.
        Queries are filtered by the same rules as the input to ``build_graph``.
        """
        selector = partial(_beam_search_shard, max(beam, k + 1), self.degree)
        return self._nearest(queries, k, selector, batch_size, id_col, vector_col)

    def exhaustive_search(
        self,
        queries: DataFrame,
        k: int,
        batch_size: int = 2048,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the exact top ``k``, in the same format as ``search``, by comparing every query with every node."""
        return self._nearest(
            queries, k, partial(_scan_shard, k + 1), batch_size, id_col, vector_col
        )

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        choose: _CandidateSelector,
        batch_size: int,
        id_col: str,
        vector_col: str,
    ) -> DataFrame:
        if k > self.max_k:
            raise ValueError(
                f"the graph was built for up to {self.max_k} neighbours, not {k}"
            )
        queries, num_queries = materialize_counted(
            _filter_nonzero_vectors(queries, id_col, vector_col)
        )
        num_batches = vectors.block_count(num_queries, batch_size)
        search_fn = partial(_search_shard, k, choose)
        hits = vectors.search_tiles(
            queries, num_batches, self.nodes, self.shards, search_fn, "double"
        )
        return vectors.rank_hits(hits, k, id_col)


def recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours found in ``approximate``, or ``None`` if ``exact`` is empty.

    A neighbour that ties with a query's lowest exact score counts as a hit. Only queries in ``exact`` are evaluated,
    so a small sample is enough to tune ``beam``.
    """
    query_stats = materialize(
        exact.groupBy("query_id").agg(
            F.count("*").alias("wanted"), F.min("score").alias("least")
        )
    )
    num_expected = query_stats.agg(F.sum("wanted")).first()[0]
    return (
        num_expected
        and approximate.join(query_stats, "query_id").filter("score >= least").count()
        / num_expected
    )


def build_graph(
    df: DataFrame,
    degree: int = 20,
    max_steps: int = 4,
    convergence_threshold: float = 0.02,
    shard_size: int = 8192,
    max_k: int = 100,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighborGraph:
    """Build a graph that links each vector to its approximate ``degree`` nearest neighbours within its shard.

    The graph supports searches for up to ``max_k`` neighbours. Links are initialised randomly. Each step compares a
    node's forward and reverse neighbours with each other to generate candidate links. Iteration stops after
    ``max_steps``, or once the fraction of changed links is at most ``convergence_threshold``.

    Identical vectors share a node. Rows are skipped if the id or vector is null, or if the vector is zero or has a
    null or non-finite component. Duplicate ids keep their smallest vector, and shorter vectors are zero-padded.
    Extra columns are ignored, and empty input produces a graph whose searches return no rows.
    """
    with lean_steps(df.sparkSession):
        valid_vectors = vectors.limit_duplicate_vectors(
            _filter_nonzero_vectors(df, id_col, vector_col), max_k
        )
        distinct_vectors = valid_vectors.groupBy("vector").agg(
            sort_array(collect_list("id")).alias("ids")
        )
        distinct_vectors, metrics = materialize_observed(
            distinct_vectors, count=F.count("*"), width=F.max(size("vector"))
        )
        num_shards = vectors.block_count(metrics["count"], shard_size)
        nodes = materialize(
            _init_random_graph(distinct_vectors, num_shards, degree, metrics["width"])
        )

        graph = nodes
        for step in range(max_steps):
            graph, step_metrics = materialize_observed(
                _nn_descent_step(graph, degree, step), changed=F.sum("changed")
            )
            if (
                step_metrics["changed"] or 0
            ) <= convergence_threshold * degree * metrics["count"]:
                break
    linked_nodes = nodes.drop("code", "links").join(
        graph.select("block", "node", "links"), ["block", "node"]
    )
    return NeighborGraph(linked_nodes, num_shards, degree, max_k)


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return vectors.filter_valid_vectors(
        df, id_col, vector_col, exists("vector", lambda x: x != 0)
    )


def _init_random_graph(
    distinct_vectors: DataFrame, num_shards: int, degree: int, dimensions: int
) -> DataFrame:
    """Index the nodes in each shard and initialise them with random links of minimum similarity.

    Each vector is quantised to a ``code`` of one byte per component, which later joins use instead of the vector.
    """

    @arrow_udf("binary")
    def quantize(values: pa.Array) -> pa.Array:
        matrix = vectors.as_matrix(values, dimensions, np.float64)
        return matrix_to_binary(
            np.rint(matrix / np.abs(matrix).max(axis=1, keepdims=True) * 127).astype(
                np.int8
            )
        )

    first_id = col("ids")[0]
    shard_window = Window.partitionBy("block")
    indexed = distinct_vectors.withColumn(
        "block", vectors.assign_block(first_id, num_shards)
    ).withColumns(
        {
            "node": row_number().over(shard_window.orderBy(xxhash64(first_id))) - 1,
            "size": F.count("*").over(shard_window),
        }
    )
    random_links = transform(
        sequence(lit(1), lit(degree)), lambda i: pmod(xxhash64(first_id, i), "size")
    )
    return indexed.withColumns(
        {"links": array_distinct(random_links), "code": quantize("vector")}
    ).drop("size")


def _nn_descent_step(graph: DataFrame, degree: int, step: int) -> DataFrame:
    """Run one NN-descent step: group neighbours by node (the hub), join them locally and keep the best links."""
    edges = graph.select("block", "node", "code", explode("links").alias("link"))
    edges = edges.withColumn(
        "neighbor", col("link").bitwiseAND(_POSITION_MASK).cast("int")
    )
    codes = graph.selectExpr("block", "node AS neighbor", "code")

    def key_by_hub(
        df: DataFrame, hub_col: str, member_col: str, priority: Column
    ) -> DataFrame:
        entry = struct(priority.alias("turn"), col(member_col).alias("node"), "code")
        return df.select("block", col(hub_col).alias("hub"), entry.alias("guest"))

    member_dfs = [
        key_by_hub(graph, "node", "node", lit(-1)),
        key_by_hub(
            edges.drop("code").join(codes, ["block", "neighbor"]),
            "node",
            "neighbor",
            lit(-1),
        ),
        key_by_hub(
            edges,
            "neighbor",
            "node",
            pmod(F.hash("node", "neighbor", lit(step)), lit(2**15)),
        ),
    ]
    neighborhoods = (
        union_all(member_dfs)
        .groupBy("block", "hub")
        .agg(collect_list("guest").alias("guests"))
    )
    candidates = neighborhoods.mapInArrow(
        partial(_local_join, 2 * degree + 1), "block int, node int, links array<long>"
    )
    previous = graph.selectExpr(
        "block", "node", "links", "struct(code, links) AS before"
    )
    top_links = F.slice(
        array_distinct(sort_array(flatten(collect_list("links")), asc=False)), 1, degree
    )
    return (
        candidates.unionByName(previous, allowMissingColumns=True)
        .groupBy("block", "node")
        .agg(
            top_links.alias("links"), first("before", ignorenulls=True).alias("before")
        )
        .selectExpr(
            "block",
            "node",
            "before.code",
            "links",
            "size(array_except(links, before.links)) AS changed",
        )
    )


def _local_join(
    seats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the nodes in each hub's neighbourhood pairwise and yield each node's best candidate links.

    At most ``seats`` nodes are compared per hub: first the hub and its forward neighbours, then a sample of its
    reverse neighbours that is redrawn at each step.
    """
    for batch in batches:
        for start in range(0, len(batch), _HUB_BATCH_SIZE):
            hubs = batch.slice(start, _HUB_BATCH_SIZE)
            members = hubs["guests"].flatten()
            hub = expand_group_indices(hubs["guests"].value_lengths().to_numpy())[0]
            node = members.field("node").to_numpy()
            priority = members.field("turn").to_numpy()
            selected, slot = _first_distinct_per_group(hub, node, priority, seats)
            hub, node = hub[selected], node[selected]

            codes = binary_to_matrix(members.field("code"), np.int8)
            padded_codes = np.zeros((len(hubs), seats, codes.shape[1]))
            node_ids = np.full((len(hubs), seats), -1)
            padded_codes[hub, slot], node_ids[hub, slot] = codes[selected], node
            dot_products = padded_codes @ padded_codes.transpose(0, 2, 1)
            norms = np.sqrt(np.maximum(np.einsum("hii->hi", dot_products), 1))
            cosines = dot_products[hub, slot] / (norms[hub] * norms[hub, slot][:, None])

            # The dot products are exact, so every hub encodes the same link for a given pair of nodes.
            links = ((cosines + 2) * 2**29).astype(np.int64) << 32 | node_ids[hub]
            links[np.arange(len(slot)), slot] = -1
            links = np.sort(links, axis=1)[:, -_CANDIDATES_PER_LOCAL_JOIN:]
            candidates = pa.ListArray.from_arrays(
                sizes_to_offsets((links >= 0).sum(axis=1)), links[links >= 0]
            )
            yield pa.record_batch(
                {"block": hubs["block"].take(hub), "node": node, "links": candidates}
            )


def _first_distinct_per_group(
    group: np.ndarray, value: np.ndarray, priority: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and ranks of each group's first ``limit`` distinct values, by ascending ``priority``."""
    order = np.lexsort((priority, value, group))
    distinct = order[run_offsets(group[order], value[order])[:-1]]
    distinct = distinct[np.lexsort((priority[distinct], group[distinct]))]
    rank = expand_group_indices(np.diff(run_offsets(group[distinct])))[1]
    return distinct[rank < limit], rank[rank < limit]


def _search_shard(
    k: int, choose: _CandidateSelector, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("node")
    query_vectors, node_vectors = map(
        _rescale_rows, vectors.as_aligned_matrices(queries, shard, np.float64)
    )
    query_norms = np.linalg.norm(query_vectors, axis=1)
    node_norms = np.linalg.norm(node_vectors, axis=1)
    groups = np.split(
        query_vectors, range(_QUERY_BATCH_SIZE, len(query_vectors), _QUERY_BATCH_SIZE)
    )
    candidates = np.vstack(
        list(choose(groups, node_vectors / node_norms[:, None], shard))
    )

    rows = np.repeat(np.arange(len(candidates)), candidates.shape[1])
    nodes = candidates.ravel()
    cosines = vectors.inner_products(query_vectors, rows, node_vectors, nodes) / (
        query_norms[rows] * node_norms[nodes]
    )
    id_counts = pc.list_value_length(shard["ids"]).to_numpy()
    hit_index, id_index = expand_group_indices(np.minimum(id_counts[nodes], k + 1))
    ids = pc.list_flatten(shard["ids"]).to_numpy()[
        sizes_to_offsets(id_counts)[nodes[hit_index]] + id_index
    ]
    return vectors.local_top_k(
        queries["id"].to_numpy()[rows[hit_index]], ids, cosines[hit_index], k
    )


def _beam_search_shard(
    beam: int,
    degree: int,
    groups: list[np.ndarray],
    directions: np.ndarray,
    shard: pa.Table,
) -> Iterator[np.ndarray]:
    adjacency = _add_reverse_edges(
        vectors.as_matrix(shard["links"], degree, np.int64, padding=-1)
    )
    return (
        _beam_search(query_vectors, directions, adjacency, beam)
        for query_vectors in groups
    )


def _scan_shard(
    count: int, groups: list[np.ndarray], directions: np.ndarray, shard: pa.Table
) -> Iterator[np.ndarray]:
    id_order = np.argsort(pc.list_element(shard["ids"], 0).to_numpy())
    return (
        id_order[
            np.argsort(-query_vectors @ directions[id_order].T, kind="stable")[
                :, :count
            ]
        ]
        for query_vectors in groups
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep squared values in range while preserving cosines exactly."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _add_reverse_edges(links: np.ndarray) -> np.ndarray:
    """Return each node's forward then reverse neighbours, capped at twice the degree and padded with self-loops."""
    sources, ranks = np.nonzero(links >= 0)
    targets = links[sources, ranks] & _POSITION_MASK
    degree = links.shape[1]
    nodes = np.concatenate([sources, targets])
    neighbors = np.concatenate([targets, sources])
    selected, slot = _first_distinct_per_group(
        nodes, neighbors, np.concatenate([ranks, degree + ranks]), 2 * degree
    )
    adjacency = np.repeat(np.arange(len(links))[:, None], 2 * degree, axis=1)
    adjacency[nodes[selected], slot] = neighbors[selected]
    return adjacency


def _beam_search(
    query_vectors: np.ndarray, directions: np.ndarray, adjacency: np.ndarray, beam: int
) -> np.ndarray:
    """Return the best nodes found for each query by greedy beam search, vectorised across queries.

    Node indices are assigned randomly, so the first ``beam`` nodes serve as entry points.
    """
    beam = min(beam, len(directions))
    nodes = np.tile(np.arange(beam), (len(query_vectors), 1))
    scores = query_vectors @ directions[:beam].T
    visited, expanded = np.zeros((2, len(query_vectors), len(directions)), bool)
    visited[:, :beam] = True
    active = np.arange(len(query_vectors))
    while len(active):
        frontier_scores = np.where(
            expanded[active[:, None], nodes[active]], -np.inf, scores[active]
        )
        has_frontier = frontier_scores.max(axis=1) > -np.inf
        active, current = (
            active[has_frontier],
            nodes[active, frontier_scores.argmax(axis=1)][has_frontier],
        )
        expanded[active, current] = True

        neighbors = adjacency[current]
        row, slot = np.nonzero(~visited[active[:, None], neighbors])
        visited[active[:, None], neighbors] = True
        new_scores = np.full(neighbors.shape, -np.inf)
        new_scores[row, slot] = vectors.inner_products(
            query_vectors, active[row], directions, neighbors[row, slot]
        )

        all_nodes, all_scores = np.hstack([nodes[active], neighbors]), np.hstack(
            [scores[active], new_scores]
        )
        top_indices = np.argpartition(all_scores, -beam, axis=1)[:, -beam:]
        nodes[active], scores[active] = (
            np.take_along_axis(values, top_indices, axis=1)
            for values in (all_nodes, all_scores)
        )
    return nodes
