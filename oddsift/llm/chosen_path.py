"""Candidate generation using the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree starts with all documents in its root. A node samples random positions of the MinHash signature and, for
each position, assigns every document to the child for its token there. It samples ``1 / threshold`` positions on
average, so a pair at the threshold shares one child in expectation, while less similar pairs are quickly separated.
Small nodes are compared pairwise and large nodes are split again. Independent trees raise the recall to the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from oddsift.llm.arrays import (
    GOLDEN_GAMMA,
    binary_to_matrix,
    sizes_to_offsets,
    splitmix64,
    label_components,
    expand_group_indices,
)
from oddsift.llm.shingles import SIGNATURE_LENGTH, TOKEN_TYPE
from oddsift.operators.joins import union_all
from oddsift.sources.scratch import materialize, materialize_observed

# Number of tree levels to descend before recomputing node sizes.
_LEVELS_PER_STEP = 3
# The forest is sized assuming pairs are not compared until this depth. Most are compared after one step and have
# much higher recall.
_PLANNED_DEPTH = 9
_SIGNATURE_MISS_RATE = 1e-6
_MAX_TREES = 1000
_NODE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest parameters: tree count, branching factor, minimum matching tokens for a candidate pair, and leaf size."""

    trees: int
    fan_out: float
    min_agreement: int
    leaf_size: int

    @classmethod
    def planned(
        cls, threshold: float, recall: float, leaf_size: int
    ) -> ChosenPathForest:
        """Return the smallest forest that finds a pair with similarity ``threshold`` with probability ``recall``."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
        )
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), _SIGNATURE_MISS_RATE))

        min_children, extra_child_prob = divmod(1 / threshold, 1)
        collision_prob = (match_counts >= min_agreement).astype(float)
        for _ in range(_PLANNED_DEPTH):
            miss_prob = 1 - collision_prob * match_counts / SIGNATURE_LENGTH
            collision_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        for num_trees in range(1, _MAX_TREES):
            if match_pmf @ (1 - collision_prob) ** num_trees <= 1 - recall:
                return cls(num_trees, 1 / threshold, min_agreement, leaf_size)
        raise ValueError(
            f"a recall of {recall} at a similarity of {threshold} is out of reach"
        )


def find_candidate_edges(signatures: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges between the ``doc`` ids in ``signatures`` that connect every candidate pair, possibly transitively.

    Each node emits at most one edge per member. Splitting cannot shrink an oversized node whose members are nearly
    all similar, so all of its members are connected and left for the exact comparison to verify.
    """
    edge_dfs = []
    frontier = signatures.withColumn(
        "nodes", sequence(lit(1).cast("long"), lit(forest.trees))
    )
    is_oversized = col("size") > forest.leaf_size
    while True:
        assignments = materialize(
            frontier.mapInArrow(partial(_expand_nodes, forest), "node long, doc long")
        )
        members = materialize(_find_shared_nodes(assignments, forest))
        sampled_members = members.filter(
            pmod(xxhash64("node", "doc"), col("size")) < forest.leaf_size
        )
        nodes = sampled_members.join(signatures, "doc").groupBy(
            "node", is_oversized.alias("crowded")
        )
        nodes = nodes.agg(collect_list(struct("doc", "signature")).alias("members"))
        results = nodes.mapInArrow(
            partial(_compare_signatures, forest), "doc long, first long, node long"
        )
        results, metrics = materialize_observed(results, mixed=F.count("node"))

        nodes_to_split = results.select("node").dropna()
        edge_dfs.append(results.select("doc", "first").dropna())
        edge_dfs.append(
            members.filter(is_oversized)
            .join(nodes_to_split, "node", "left_anti")
            .select("doc", "first")
        )
        if not metrics["mixed"]:
            return union_all(edge_dfs).filter("doc != first").distinct()
        pending_members = members.filter(is_oversized).join(
            nodes_to_split, "node", "left_semi"
        )
        frontier = (
            pending_members.groupBy("doc")
            .agg(collect_set("node").alias("nodes"))
            .join(signatures, "doc")
        )


def _find_shared_nodes(assignments: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return the members of nodes with multiple documents, with the node's ``size`` and smallest id (``first``).

    Near-duplicates collide in most trees, so leaf nodes with identical members are deduplicated.
    """
    nodes = assignments.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc").alias("first"),
        bit_xor(xxhash64("doc")).alias("company"),
    )
    dedup_key = (
        when(col("size") <= forest.leaf_size, col("company"))
        .otherwise(col("node"))
        .alias("identity")
    )
    unique_nodes = (
        nodes.filter("size > 1")
        .groupBy("size", "first", dedup_key)
        .agg(F.min("node").alias("node"))
    )
    return assignments.join(materialize(unique_nodes.drop("identity")), "node")


def _expand_nodes(
    forest: ChosenPathForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each document to descendants of its ``nodes``. Sampling is seeded by the node id, a hash of its path."""
    for batch in batches:
        tokens = binary_to_matrix(batch["signature"], TOKEN_TYPE)
        rows = expand_group_indices(batch["nodes"].value_lengths().to_numpy())[0]
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for _ in range(_LEVELS_PER_STEP):
            seeds = splitmix64(nodes + GOLDEN_GAMMA)
            parent, child = expand_group_indices(
                (forest.fan_out + (seeds >> 11) / 2**53).astype(np.int64)
            )
            branch_hashes = splitmix64(
                seeds[parent] + child.view(np.uint64) * GOLDEN_GAMMA
            )
            rows = rows[parent]
            nodes = splitmix64(
                branch_hashes + tokens[rows, branch_hashes % SIGNATURE_LENGTH]
            )
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "doc": batch["doc"].take(rows)}
        )


def _compare_signatures(
    forest: ChosenPathForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each leaf, and yield edges from documents to their component root (``first``).

    Oversized nodes contain only a sample of their members. Their id is yielded as ``node`` if the sample is
    dissimilar enough to split further.
    """
    for batch in batches:
        for start in range(0, len(batch), _NODE_BATCH_SIZE):
            nodes = batch.slice(start, _NODE_BATCH_SIZE)
            members = nodes["members"].flatten()
            sizes = nodes["members"].value_lengths().to_numpy()
            node_idx, positions = expand_group_indices(sizes)
            members = members.take(
                np.lexsort(
                    (
                        splitmix64(members.field("doc").to_numpy().view(np.uint64)),
                        node_idx,
                    )
                )
            )
            doc_ids, doc_idx = np.unique(
                members.field("doc").to_numpy(), return_inverse=True
            )
            tokens = binary_to_matrix(members.field("signature"), TOKEN_TYPE)
            is_oversized = nodes["crowded"].to_numpy(False)
            max_distance = sizes[node_idx] - positions - 1

            roots = np.arange(len(doc_ids))
            rows = np.flatnonzero(~is_oversized[node_idx])
            for distance in range(1, sizes[~is_oversized].max(initial=0)):
                rows = rows[max_distance[rows] >= distance]
                unmerged = rows[roots[doc_idx[rows]] != roots[doc_idx[rows + distance]]]
                matches = unmerged[
                    _count_matching_tokens(tokens, unmerged, unmerged + distance)
                    >= forest.min_agreement
                ]
                if len(matches):
                    roots = label_components(
                        len(doc_ids),
                        roots[doc_idx[matches]],
                        roots[doc_idx[matches + distance]],
                    )[roots]
            non_roots = np.flatnonzero(roots != np.arange(len(doc_ids)))
            yield _build_result_batch(
                len(non_roots), doc=doc_ids[non_roots], first=doc_ids[roots[non_roots]]
            )

            sampled = np.flatnonzero(is_oversized[node_idx] & (sizes[node_idx] > 1))
            next_rows = (
                sizes_to_offsets(sizes)[node_idx[sampled]]
                + (positions[sampled] + 1) % sizes[node_idx[sampled]]
            )
            mean_agreement = (
                np.bincount(
                    node_idx[sampled],
                    _count_matching_tokens(tokens, sampled, next_rows),
                    len(sizes),
                )
                / sizes
            )
            nodes_to_split = nodes["node"].filter(
                is_oversized & (mean_agreement < forest.min_agreement)
            )
            yield _build_result_batch(len(nodes_to_split), node=nodes_to_split)


def _count_matching_tokens(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (
        (tokens.take(left, axis=0) == tokens.take(right, axis=0))
        .view(np.uint8)
        .sum(axis=1, dtype=np.uint8)
    )


def _build_result_batch(count: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(count, pa.int64()))
            for name in ("doc", "first", "node")
        }
    )
