"""Best-fit decreasing packing of document chunks into training sequences, with lower-bound certificates.

Each partition is packed independently, and its bin count is compared with lower bounds from dual feasible functions
(Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001). Partitions that meet their
bound are optimal and final. The rest are paired up, and each pair repacks the chunks in its partially filled bins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from oddsift.errors import JobError
from oddsift.llm.arrays import sizes_to_offsets
from oddsift.llm.frames import quoted_col, lean_steps
from oddsift.operators.joins import union_all
from oddsift.operators.ordering import with_rank
from oddsift.sources.scratch import materialize_observed

_PLACEMENT_SCHEMA = "key long, rank long, length long, part long, bin long, offset long, bins long, lower_bound long"
_HAS_GAP = "bins > lower_bound"
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


@dataclass(frozen=True)
class PackingResult:
    """Chunk placements and per-partition packing statistics.

    ``pieces`` contains every input row with its ``sequence_id`` and ``offset``. ``certificates`` has one row per
    ``partition``, with its ``pieces`` and ``sequences`` counts and its ``lower_bound``.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self, ids_col: str = "ids") -> DataFrame:
        """Return one row per sequence, with its chunks' binary ``ids`` concatenated in order and their ``offsets``."""
        parts = sort_array(
            collect_list(struct("offset", quoted_col(ids_col).alias("ids")))
        ).alias("parts")
        ids = aggregate(
            "parts.ids", lit(b""), lambda acc, part: concat(acc, part)
        ).alias("ids")
        grouped = (
            self.pieces.filter("sequence_id IS NOT NULL")
            .groupBy("sequence_id")
            .agg(parts)
        )
        return grouped.select("sequence_id", ids, col("parts.offset").alias("offsets"))


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    partition_size: int = 16_384,
    exchanges: int = 3,
    length_col: str = "length",
) -> PackingResult:
    """Pack chunks, without splitting them, into sequences of at most ``capacity``, contiguously from offset 0.

    Chunks are sorted by length and partitioned round-robin, so each partition has at most ``partition_size`` rows
    and the same length distribution, even when lengths are skewed. Only lengths are shuffled until the final join.
    Ties are broken by a hash of the row, so results do not depend on the input partitioning.

    Duplicate rows are packed separately. Rows whose length is null or below 1 use no space and get a null
    placement; a length above ``capacity`` raises ``JobError``. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input returns an empty result.
    """
    length = quoted_col(length_col).cast("long").alias("length")
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"), length)
    with lean_steps(chunks.sparkSession):
        rows, input_metrics = materialize_observed(
            rows.withColumns(
                {
                    "key": monotonically_increasing_id(),
                    "tie": xxhash64(col("row").cast("string")),
                }
            ),
            count=count("*"),
            longest=F.max("length"),
        )
        if (input_metrics["longest"] or 0) > capacity:
            raise JobError(
                f"a piece of length {input_metrics['longest']} does not fit a sequence of {capacity}"
            )
        num_partitions = max(1, math.ceil(input_metrics["count"] / partition_size))
        ranked = with_rank(
            rows.filter("length > 0").drop("row"),
            "rank",
            [desc("length"), "tie", "key"],
        )
        partitioned = ranked.withColumn("part", col("rank") % num_partitions).groupBy(
            "part"
        )
        packed = partitioned.applyInArrow(
            lambda table: _pack_partition(table, capacity), _PLACEMENT_SCHEMA
        )
        placements, packing_metrics = materialize_observed(
            packed, gaps=count_if(expr(_HAS_GAP))
        )

        optimal_placements = []
        for step in range(min(exchanges, (num_partitions - 1).bit_length())):
            if not packing_metrics["gaps"]:
                break
            optimal_placements.append(placements.filter(f"NOT {_HAS_GAP}"))
            pairs = (
                placements.filter(_HAS_GAP)
                .withColumn("pair", col("part").bitwiseOR(1 << step))
                .groupBy("pair")
            )
            repacked = pairs.applyInArrow(
                lambda table: _repack_partition_pair(table, capacity), _PLACEMENT_SCHEMA
            )
            placements, packing_metrics = materialize_observed(
                repacked, gaps=count_if(expr(_HAS_GAP))
            )

    placements = union_all([*optimal_placements, placements])
    assignments = placements.selectExpr(
        "key", "shiftleft(part, 32) + bin AS sequence_id", "offset"
    )
    certificates = placements.groupBy(col("part").alias("partition")).agg(
        count("*").alias("pieces"),
        F.max("bins").alias("sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )
    return PackingResult(
        rows.join(assignments, "key", "left").select("row.*", "sequence_id", "offset"),
        certificates,
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin that fits it, and return the bin indices and offsets.

    Bit r of ``free_space_mask`` is set if some bin has exactly r free, so the best fit is the lowest set bit at or
    above the length.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    bins, offsets = [], []
    for length in lengths.tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths that fit in one bin to values that also fit in one bin, so the mapped total
    gives a bound. This takes the best bound from the identity and the staircase functions u(k). Each is evaluated for
    every margin, dropping lengths below the margin and counting those within it of the capacity as a full bin.
    """
    sizes = np.arange(capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    large_cutoffs = capacity - margins + 1
    num_large = len(lengths) - sizes_to_offsets(counts)[large_cutoffs]
    staircase_functions = (
        np.where(
            sizes * (k + 1) % capacity == 0,
            sizes * k,
            sizes * (k + 1) // capacity * capacity,
        )
        for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
    )
    best_bound = 0
    for values in (sizes, *staircase_functions):
        prefix_sums = sizes_to_offsets(values * counts)
        mapped_capacity = values[capacity]
        best_bound = max(
            best_bound,
            (
                num_large
                + (
                    prefix_sums[large_cutoffs]
                    - prefix_sums[margins]
                    + mapped_capacity
                    - 1
                )
                // mapped_capacity
            ).max(),
        )
    return int(best_bound)


def _pack_partition(chunks: pa.Table, capacity: int) -> pa.Table:
    chunks = chunks.sort_by("rank")
    return _build_placement_table(
        chunks,
        chunks["part"][0].as_py(),
        *best_fit(chunks["length"].to_numpy(), capacity),
        capacity,
    )


def _repack_partition_pair(chunks: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions' partially filled bins together. If that saves a bin, assign the new bins round-robin."""
    chunks = chunks.drop_columns("pair").sort_by("rank")
    lengths, partition_ids, bins, offsets = (
        chunks[name].to_numpy().copy() for name in ("length", "part", "bin", "offset")
    )
    partition_pair = np.unique(partition_ids)
    bins = bins * 2 + (partition_ids != partition_pair[0])
    in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
    new_bins, offsets[in_partial_bin] = best_fit(lengths[in_partial_bin], capacity)
    if len(np.unique(new_bins)) >= len(np.unique(bins[in_partial_bin])):
        return chunks
    partition_ids[in_partial_bin], bins[in_partial_bin] = (
        partition_pair[new_bins % len(partition_pair)],
        bins.max() + 1 + new_bins,
    )
    masks = {
        partition_id: partition_ids == partition_id
        for partition_id in np.unique(partition_ids).tolist()
    }
    return pa.concat_tables(
        _build_placement_table(
            chunks.filter(mask), partition_id, bins[mask], offsets[mask], capacity
        )
        for partition_id, mask in masks.items()
    )


def _build_placement_table(
    chunks: pa.Table,
    partition_id: int,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    used_bins, bins = np.unique(bins, return_inverse=True)
    constants = {
        "part": partition_id,
        "bins": len(used_bins),
        "lower_bound": lower_bound(chunks["length"].to_numpy(), capacity),
    }
    columns = {name: chunks[name] for name in ("key", "rank", "length")} | {
        "bin": bins,
        "offset": offsets,
    }
    return pa.table(
        columns
        | {name: np.full(len(chunks), value) for name, value in constants.items()}
    )
