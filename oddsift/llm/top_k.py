"""Exact top-k search by inner product with the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

A score is the sum of partial scores over a few slices of the dimensions. For one query, each block of candidates
holds one local list of partial scores per slice.

1. Each block computes full scores for the top entries of its lists and reports the best few. The k-th best reported
   score is a safe cutoff: k candidates are known to reach it.
2. The cutoff is sent to every block. A candidate can only reach it if one of its partial scores is at least
   ``cutoff / slices``, so each list returns only those entries. Entries with an upper bound below the cutoff are pruned.
3. The missing partial scores of the remaining candidates are computed, and those that reach the cutoff are ranked.

With many blocks, a naive search emits k rows per query from each block. Here each block emits one in phase 1, and
the later phases emit about k in total.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, transform, when

from oddsift.llm import vectors
from oddsift.llm.frames import lean_steps
from oddsift.sources.scratch import materialize, materialize_counted

# Exclusive upper bound on squared norms, and therefore on the magnitude of every score and partial score.
_SCORE_LIMIT = 2**61
_QUERY_BATCH_SIZE = 128


def quantize(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null if NaN or at least 2**53 in magnitude."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float(2**53), floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    block_size: int = 8192,
    batch_size: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Vectors hold integers, and shorter ones are zero-padded. Self-matches are excluded, ties go to the smaller id,
    and all candidates are returned if there are fewer than ``k``. A task holds about ``block_size`` candidates
    and ``batch_size`` queries at a time.

    A row is dropped if its id, vector or any component is null, or if its squared norm reaches 2**61, beyond which
    sums of scores could overflow. Rows are deduplicated by id, keeping the smallest vector. Extra columns are
    ignored, and the result is empty if either input is empty.
    """
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    in_range = squared_norm < float(_SCORE_LIMIT)
    queries, candidates = (
        vectors.filter_valid_vectors(df, id_col, vector_col, in_range)
        for df in (queries, candidates)
    )
    with lean_steps(queries.sparkSession):
        queries, query_count = materialize_counted(queries)
        candidates, candidate_count = materialize_counted(
            vectors.limit_duplicate_vectors(candidates, k)
        )
        num_batches = vectors.block_count(query_count, batch_size)
        num_blocks = vectors.block_count(candidate_count, block_size)
        candidates = candidates.withColumn(
            "block", vectors.assign_block("id", num_blocks)
        )

        initial_search = partial(
            _score_top_candidates, slices, k, min(k, math.ceil(2 * k / num_blocks))
        )
        initial_hits = vectors.search_tiles(
            queries, num_batches, candidates, num_blocks, initial_search, "long"
        )
        cutoffs = vectors.rank_hits(initial_hits, k, "id").filter(col("rank") == k)
        queries_with_cutoff = materialize(
            queries.join(
                cutoffs.selectExpr("query_id AS id", "score AS cutoff"), "id", "left"
            )
        )
    hits = vectors.search_tiles(
        queries_with_cutoff,
        num_batches,
        candidates,
        num_blocks,
        partial(_score_candidates_at_threshold, slices, k),
        "long",
    )
    return vectors.rank_hits(hits, k, id_col)


def _iter_partial_scores(
    query_matrix: np.ndarray, candidate_matrix: np.ndarray, slices: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each query batch's row offset and its per-slice partial scores against all candidates."""
    score_bound = (
        int(np.abs(query_matrix).max(initial=0))
        * int(np.abs(candidate_matrix).max(initial=0))
        * query_matrix.shape[1]
    )
    exact_dtype = np.float64 if score_bound < 2**53 else np.int64
    left, right = (
        np.array_split(matrix.astype(exact_dtype), slices, axis=1)
        for matrix in (query_matrix, candidate_matrix)
    )
    for offset in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        yield offset, [
            (a[offset : offset + _QUERY_BATCH_SIZE] @ b.T).astype(np.int64)
            for a, b in zip(left, right)
        ]


def _score_top_candidates(
    slices: int, k: int, reported: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Run phase 1: return the ``reported`` best full scores among each list's top ``k``, excluding self-matches."""
    query_matrix, candidate_matrix = vectors.as_aligned_matrices(
        queries, candidates, np.int64
    )
    depth = min(k + 1, len(candidate_matrix))
    flat_indices = []
    for offset, partial_scores in _iter_partial_scores(
        query_matrix, candidate_matrix, slices
    ):
        top_indices = np.hstack(
            [
                np.argpartition(scores, -depth, axis=1)[:, -depth:]
                for scores in partial_scores
            ]
        )
        flat_indices.append(
            np.unique(
                (offset + np.arange(len(top_indices)))[:, None] * len(candidate_matrix)
                + top_indices
            )
        )
    rows, columns = np.divmod(np.concatenate(flat_indices), len(candidate_matrix))
    scores = vectors.inner_products(query_matrix, rows, candidate_matrix, columns)
    return vectors.local_top_k(
        queries["id"].to_numpy()[rows],
        candidates["id"].to_numpy()[columns],
        scores,
        reported,
    )


def _score_candidates_at_threshold(
    slices: int, k: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Run phases 2 and 3, which share a task because a block holds all slices of its candidates."""
    query_matrix, candidate_matrix = vectors.as_aligned_matrices(
        queries, candidates, np.int64
    )
    left, right = (
        [part.copy() for part in np.array_split(matrix, slices, axis=1)]
        for matrix in (query_matrix, candidate_matrix)
    )
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    cutoffs = queries["cutoff"].fill_null(-2 * _SCORE_LIMIT).to_numpy()
    thresholds, results = -(-cutoffs // slices), []
    for offset, partial_scores in _iter_partial_scores(
        query_matrix, candidate_matrix, slices
    ):
        threshold_masks = [
            scores >= thresholds[offset : offset + len(scores), None]
            for scores in partial_scores
        ]
        indices = np.nonzero(np.logical_or.reduce(threshold_masks))
        rows, columns = offset + indices[0], indices[1]
        missing_masks = [~mask[indices] for mask in threshold_masks]
        totals = sum(
            np.where(is_missing, 0, scores[indices])
            for scores, is_missing in zip(partial_scores, missing_masks)
        )
        can_reach_cutoff = (
            totals + sum(missing_masks) * (thresholds[rows] - 1) >= cutoffs[rows]
        )

        for query_slice, candidate_slice, is_missing in zip(left, right, missing_masks):
            to_score = np.flatnonzero(is_missing & can_reach_cutoff)
            totals[to_score] += vectors.inner_products(
                query_slice, rows[to_score], candidate_slice, columns[to_score]
            )
        meets_cutoff = can_reach_cutoff & (totals >= cutoffs[rows])
        results.append(
            vectors.local_top_k(
                query_ids[rows[meets_cutoff]],
                candidate_ids[columns[meets_cutoff]],
                totals[meets_cutoff],
                k,
            )
        )
    return pa.concat_tables(results)
