"""Shared helpers for the two vector searches: input validation, query/candidate tiling and result ranking."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from oddsift.llm.arrays import run_offsets, expand_group_indices
from oddsift.llm.frames import quoted_col
from oddsift.operators.ordering import first_per_key

_PRODUCT_BATCH_SIZE = 2**17


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, condition: Column
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows that meet ``condition`` and have only non-null, finite components.

    Rows with a null id are dropped. The rest are deduplicated by id, keeping the smallest vector.
    """
    vectors = df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    ).dropna()
    is_finite = forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return first_per_key(vectors.filter(is_finite & condition), ["id"], ["vector"])


def limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Ties go to the smaller id and a query excludes one id, so no other duplicate can be in any query's top ``k``.
    """
    return first_per_key(vectors, ["vector"], ["id"], k + 1)


def block_count(num_rows: int, block_size: int) -> int:
    return max(1, math.ceil(num_rows / block_size))


def assign_block(key: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def search_tiles(
    queries: DataFrame,
    num_batches: int,
    candidates: DataFrame,
    num_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Split the queries into ``num_batches`` batches and call ``search_fn`` on each with every candidate ``block``.

    ``search_fn`` must return ``query_id``, ``id`` and ``score``. It is not called if either side is empty.
    """

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if len(tile_queries) and len(tile_candidates):
            return search_fn(tile_queries, tile_candidates)
        return local_top_k(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_type), 0
        )

    tile_queries = queries.withColumn(
        "batch", assign_block("id", num_batches)
    ).withColumn("block", _explode_range(num_blocks))
    tile_candidates = candidates.withColumn("batch", _explode_range(num_batches))
    tiles = tile_queries.groupBy("batch", "block").cogroup(
        tile_candidates.groupBy("batch", "block")
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, id long, score {score_type}"
    )


def rank_hits(hits: DataFrame, k: int, id_col: str) -> DataFrame:
    """Return the top ``k`` hits per query. Each task shuffles only its local top ``k``."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def local_top_k(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits within a tile, ordered as in ``rank_hits`` and excluding self-matches."""
    order = np.lexsort((candidate_ids, -scores, query_ids))
    order = order[candidate_ids[order] != query_ids[order]]
    top_indices = order[
        expand_group_indices(np.diff(run_offsets(query_ids[order])))[1] < k
    ]
    return pa.table(
        {
            "query_id": query_ids[top_indices],
            "id": candidate_ids[top_indices],
            "score": scores[top_indices],
        }
    )


def as_matrix(
    lists: pa.ChunkedArray | pa.Array, width: int, dtype: type, padding: int = 0
) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to matrix rows, right-padded with ``padding``."""
    matrix = np.full((len(lists), width), padding, dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def as_aligned_matrices(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a tile's query and candidate vectors to matrices, zero-padded to the same width."""
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    return as_matrix(queries["vector"], width, dtype), as_matrix(
        candidates["vector"], width, dtype
    )


def inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute ``left[left_indices[i]] @ right[right_indices[i]]`` for each i, in batches to bound memory use."""
    products = np.zeros(len(left_indices), left.dtype)
    batch_size = max(1, _PRODUCT_BATCH_SIZE // max(left.shape[1], 1))
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[batch], axis=0),
            right.take(right_indices[batch], axis=0),
        )
    return products


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
