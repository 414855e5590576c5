"""Spatial partitioning of feature space into bounded-size cells, and the shuffles that route points to them."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import asc_nulls_first, col, expr

from oddsift.functions.draws import uniform
from oddsift.operators.kdtree import Tree, build_kd_tree, find_intersecting_leaves
from oddsift.operators.ordering import running_totals
from oddsift.operators.parcels import (
    OUTSIDE,
    BLOCK_SCHEMA,
    CellBlock,
    rebatch,
    read_blocks,
    serialize_block,
    iter_blocks,
    deserialize_blocks,
)
from oddsift.session import shuffle_partitions
from oddsift.sources.schemas import to_ddl
from oddsift.sources.scratch import materialize

_SAMPLE_PER_CELL = 256
_SHARD_POINTS = 32_000
_ROUTING_BATCH_SIZE = 64_000
_QUERY_BATCH_SIZE = 8_192


class FeatureSpace(NamedTuple):
    """The coordinate columns and the scale factor applied to differences along each axis."""

    axes: list[str]
    scale: np.ndarray

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.column_stack([rows[axis].to_numpy() for axis in self.axes])


class SpatialPartitioner:
    """Partition ``count`` rows into about ``cells`` balanced cells, each with at least ``min_points`` distinct points.

    Cells are the leaves of k-d trees built from samples, in levels that each split a region into at most about
    ``fan_out`` parts. The top-level tree has a bounded size and is serialized in the task closure. The number of
    deeper trees grows with the data, so they stay in a DataFrame and are co-located with their rows by a shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        space: FeatureSpace,
        count: int,
        cells: int,
        min_points: int,
        fan_out: int,
    ):
        self.space = space
        self.tasks = min(cells, shuffle_partitions(rows.sparkSession))
        self.top: Tree = 0
        self.deeper: list[tuple[DataFrame, int]] = []
        depth = math.ceil(math.log(cells, fan_out))
        for level in range(depth):
            num_regions = cells ** (level / depth)
            num_leaves = cells ** ((level + 1) / depth)
            sample_rate = min(
                1.0, num_leaves * max(_SAMPLE_PER_CELL, 4 * min_points) / count
            )
            sample = (
                rows.filter(uniform("id", 0, "cells") < sample_rate)
                .select(space.axes)
                .distinct()
            )
            trees = _build_kd_trees(
                self.send(sample), space, sample_rate * count / num_leaves, min_points
            )
            if level:
                trees_with_offsets = materialize(
                    running_totals(materialize(trees), {"end": "leaves"}, ["cell"])
                )
                self.deeper.append(
                    (trees_with_offsets, math.ceil(count / num_regions / _SHARD_POINTS))
                )
            else:
                self.top = json.loads(trees.collect()[0].tree)

    def route(self, rows: DataFrame) -> DataFrame:
        """Append each row's ``cell``."""
        return deserialize_blocks(self.send(rows), rows.columns, to_ddl(rows.schema))

    def send(self, rows: DataFrame) -> DataFrame:
        """Serialize rows into blocks keyed by their containing cell, with ``OUTSIDE`` as the sender."""
        router = self.addresser()

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _tables_to_batches(router(OUTSIDE, map(pa.table, batches)))

        return self.forward(rows.mapInArrow(route_partition, BLOCK_SCHEMA))

    def settle(self, rows: DataFrame) -> DataFrame:
        """Serialize rows into local blocks, whose ``sender`` equals their ``cell``."""
        return self.send(rows).withColumn("sender", col("cell"))

    def addresser(
        self, reach: float = 0.0
    ) -> Callable[[int, Iterable[pa.Table]], Iterator[pa.Table]]:
        """Return a function that serializes a sender's rows into blocks per top-level region, ready for ``forward``.

        With a nonzero ``reach``, a row is replicated to all regions within ``reach * radius``. Each task routes its
        own output, because a second Python operator in its stage would need a second worker process per core.
        """
        return partial(_route_to_leaves, self.space, reach, self.top, 0)

    def forward(self, blocks: DataFrame, reach: float = 0.0) -> DataFrame:
        """Split blocks keyed by top-level region into blocks keyed by cell."""
        space = self.space

        def route_within_region(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches)
            tree = json.loads(first_batch["tree"][0].as_py())
            first_cell = first_batch["start"][0].as_py()
            for sender, sender_blocks in groupby(
                iter_blocks(chain([first_batch.slice(1)], batches)),
                key=lambda block: block.sender,
            ):
                yield from _tables_to_batches(
                    _route_to_leaves(
                        space,
                        reach,
                        tree,
                        first_cell,
                        sender,
                        map(CellBlock.open, sender_blocks),
                    )
                )

        for trees, num_shards in self.deeper:
            all_shards_expr = f"explode(sequence(0, {num_shards - 1})) AS shard"
            regions = trees.selectExpr(
                "cell", "tree", "`end` - leaves AS start", all_shards_expr
            )
            shard_expr = f"int(if(sender = {OUTSIDE}, spark_partition_id(), sender) % {num_shards}) AS shard"
            blocks = (
                blocks.selectExpr("*", shard_expr)
                .unionByName(regions, allowMissingColumns=True)
                .repartition(self.tasks, "cell", "shard")
                .sortWithinPartitions("cell", "shard", asc_nulls_first("sender"))
                .groupBy("cell", "shard")
                .applyInArrow(route_within_region, BLOCK_SCHEMA)
            )
        return blocks

    def receive(
        self, blocks: DataFrame, cell_fn: Callable, schema: str = BLOCK_SCHEMA
    ) -> DataFrame:
        """Call ``cell_fn`` with each cell's id, its local rows and a stream of any number of remote rows, by sender."""

        def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_groups = groupby(
                iter_blocks(batches),
                key=lambda block: (block.cell, block.cell == block.sender),
            )
            (cell, _), local_blocks = next(block_groups)
            local_rows = read_blocks(local_blocks)
            remote_tables = (
                block.open()
                for _, remote_blocks in block_groups
                for block in remote_blocks
            )
            yield from _tables_to_batches(
                cell_fn(cell, local_rows, rebatch(remote_tables, _QUERY_BATCH_SIZE))
            )
            pa.default_memory_pool().release_unused()

        sorted_blocks = self.shuffle(blocks).sortWithinPartitions(
            "task", "cell", expr("cell != sender"), "sender"
        )
        return sorted_blocks.groupBy("task", "cell").applyInArrow(process_cell, schema)

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Assign cells to partitions round-robin; hash partitioning would give some tasks several and leave others idle."""
        return rows.selectExpr(
            "*", f"int(cell % {self.tasks}) AS task"
        ).repartitionById(self.tasks, "task")

    def group(self, rows: DataFrame) -> GroupedData:
        return self.shuffle(rows).groupBy("task", "cell")


def _build_kd_trees(
    sample: DataFrame, space: FeatureSpace, leaf_size: float, min_points: int
) -> DataFrame:
    def build_region_tree(region: pa.Table) -> pa.Table:
        tree, leaves = build_kd_tree(
            space.matrix(read_blocks(iter_blocks([region]))) * space.scale,
            leaf_size,
            min_points,
        )
        return pa.table(
            {
                "cell": region["cell"][:1],
                "tree": [json.dumps(tree)],
                "leaves": [len(leaves)],
            }
        )

    return sample.groupBy("cell").applyInArrow(
        build_region_tree, "cell long, tree string, leaves long"
    )


def _route_to_leaves(
    space: FeatureSpace,
    reach: float,
    tree: Tree,
    first_cell: int,
    sender: int,
    tables: Iterable[pa.Table],
) -> Iterator[pa.Table]:
    """Yield bounded-size blocks for the tree's leaves, one at a time regardless of how many leaves a row intersects."""
    for rows in rebatch(tables, _ROUTING_BATCH_SIZE):
        radius = reach * rows["radius"].to_numpy() if reach else None
        for leaf, indices in find_intersecting_leaves(
            tree, space.matrix(rows) * space.scale, radius
        ):
            yield serialize_block(first_cell + leaf, sender, rows.take(indices))


def _tables_to_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(table.to_batches() for table in tables)
