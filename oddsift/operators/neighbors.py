"""k-nearest-neighbour search as a partition-and-prune join (after Lu, Shen, Chen and Ooi, VLDB 2012).

1. Duplicate points are capped at the first k + 1 by id, since no later duplicate can be a neighbour of any point.
2. Space is partitioned into cells of bounded size. Each point gets a radius covering k other points in its home cell.
3. Each point queries the other cells within its radius, which replicate their nearest candidates to its home cell.
4. Each cell now holds all true neighbours of its members, and stores them as cell-local row indices.

Only points are shuffled, never pairs. Distances are Euclidean over standardised features; ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    xxhash64,
)

from oddsift.operators.cells import SpatialPartitioner, FeatureSpace
from oddsift.operators.joins import LookupTable, lookup
from oddsift.operators.kdtree import PointIndex, pair_distances, position_in_run
from oddsift.operators.ordering import first_per_key
from oddsift.operators.parcels import (
    OUTSIDE,
    BLOCK_SCHEMA,
    read_blocks,
    serialize_block,
    iter_blocks,
    deserialize_blocks,
)
from oddsift.operators.points import Points
from oddsift.session import run_concurrently
from oddsift.sources.schemas import to_ddl
from oddsift.sources.scratch import materialize

_MIN_CELLS, _MIN_CELL_POINTS = 8, 1_000
_MEMBER_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class NeighborSearch:
    """Configuration for the nearest-neighbour search.

    With ``reach`` 1 the search is exact. Below 1, a point only queries the cells within that fraction of its radius.
    This skips most queries in high dimensions at little cost in recall, because a point also sees the candidates
    replicated for other members of its cell. ``cell_points`` is the target cell size and ``fan_out`` the maximum
    number of splits per partitioning level. Exact search uses smaller cells on small tables to increase parallelism.
    Approximate search always uses ``cell_points``, because the cell boundaries determine which neighbours it misses.
    """

    neighbors: int = 20
    reach: float = 1.0
    cell_points: int = 32_000
    fan_out: int = 512


EXACT = NeighborSearch()
APPROXIMATE = NeighborSearch(reach=0.25, cell_points=4_000)


class NeighborValues(NamedTuple):
    """Each cell member's own value, plus its neighbours' values and distances (one row per member)."""

    own: np.ndarray
    neighbors: np.ndarray
    distances: np.ndarray


class Neighborhoods:
    """The min(k, n - 1) nearest neighbours of every point, materialised by cell.

    For each cell, ``stored`` has one block with its members, its replicas and the members' neighbour indices, plus a
    block addressed to each source cell with the ids replicated from it. Distances are recomputed from the
    coordinates on demand, since storing them would take several times the space.
    """

    def __init__(self, points: Points, search: NeighborSearch = EXACT):
        self.space = space = _build_feature_space(points)
        self.count = max(1, min(search.neighbors, points.count - 1))
        self.rows = points_df = points.rows.select(
            points.id_col, *points.features
        ).toDF("id", *space.axes)
        exact_cell_points = min(
            search.cell_points, max(_MIN_CELL_POINTS, points.count / _MIN_CELLS)
        )
        cell_points = exact_cell_points if search.reach == 1 else search.cell_points
        cell_count = max(1, math.ceil(points.count / cell_points))
        self.cells, (search_df, self.crowded) = run_concurrently(
            points_df.sparkSession,
            lambda: SpatialPartitioner(
                points_df,
                space,
                points.count,
                cell_count,
                self.count + 1,
                search.fan_out,
            ),
            lambda: (
                _split_frequent_points(points_df, space.axes, self.count + 1)
                if points.count > 1
                else (points_df.limit(0), points_df)
            ),
        )
        self.all_searched = self.crowded is None
        if not self.all_searched:
            duplicates_df = self.crowded.filter(lit(points.count > 1))
            self.first_copies = first_per_key(
                duplicates_df, space.axes, ["id"], self.count + 1
            )
            search_df = search_df.unionByName(self.first_copies)

        cells, reach = self.cells, search.reach
        processor = _CellProcessor(
            space,
            self.count,
            reach,
            cells.addresser(reach),
            guest_limit=4 * search.cell_points,
        )
        routed_df = cells.forward(
            cells.receive(cells.settle(search_df), processor.measure), reach
        )
        self.stored = materialize(
            cells.receive(
                cells.receive(routed_df, processor.lend), processor.list_neighbors
            )
        )

    @property
    def table(self) -> DataFrame:
        """One row per point held by each ``cell``, either as a member or as a replica from its ``home`` cell."""
        blocks_df = self.stored.filter("cell = sender")
        return deserialize_blocks(
            blocks_df,
            [*self.rows.columns, "home"],
            f"{to_ddl(self.rows.schema)}, home long",
        )

    @property
    def unsearched(self) -> DataFrame:
        """The ``id`` of each skipped point: duplicates beyond the first k + 1, or the only point in the table."""
        if self.all_searched:
            return self.rows.select("id").limit(0)
        return self.crowded.select("id").join(
            self.first_copies.select("id"), "id", "left_anti"
        )

    def gather(
        self,
        value_fn: Callable[[NeighborValues], np.ndarray],
        combine_fn: Callable[[NeighborValues], dict],
        schema: str,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate neighbour values with ``combine_fn``, returning one row per searched ``id`` with ``keep_cols``.

        ``value_fn`` computes a point's value from the radii (k-th neighbour distances) of its neighbourhood.
        Each replica's radius and value are sent to a cell once, however many members have it as a neighbour.
        """
        if (
            not self.rows.groupBy("id")
            .count()
            .filter("count > 1 OR id IS NULL")
            .isEmpty()
        ):
            raise ValueError("every point needs an id of its own")
        load_cell = partial(_StoredCell, self.space, self.count)

        def emit_radii(cell_blocks: pa.Table) -> pa.Table:
            cell = load_cell(cell_blocks)
            return cell.tell(cell.distances[:, -1], itself=False)

        def emit_values(cell_blocks: pa.Table, radii: pa.Table) -> pa.Table:
            cell = load_cell(cell_blocks)
            return cell.tell(
                value_fn(cell.surroundings(radii, own=cell.distances[:, -1]))
            )

        def combine_values(cell_blocks: pa.Table, values: pa.Table) -> pa.Table:
            cell = load_cell(cell_blocks)
            passthrough = {
                name: cell.known[name].take(cell.members) for name in ("id", *keep_cols)
            }
            return pa.table(passthrough | combine_fn(cell.surroundings(values)))

        group_by_cell = self.cells.group
        radii_df = group_by_cell(self.stored).applyInArrow(emit_radii, BLOCK_SCHEMA)
        values_df = (
            group_by_cell(self.stored)
            .cogroup(group_by_cell(radii_df))
            .applyInArrow(emit_values, BLOCK_SCHEMA)
        )
        cogrouped = group_by_cell(self.stored).cogroup(group_by_cell(values_df))
        return cogrouped.applyInArrow(
            combine_values,
            f"{to_ddl(self.rows.select('id', *keep_cols).schema)}, {schema}",
        )

    def graph(self) -> DataFrame:
        """Return the kNN edge list: ``id``, 1-based ``neighbor_rank``, ``neighbor_id`` and ``distance``."""
        space = self.space
        count = self.count
        id_type = self.rows.dtypes[0][1]

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _StoredCell(space, count, pa.Table.from_batches(batches)).edges()

        schema = (
            f"id {id_type}, neighbor_rank int, neighbor_id {id_type}, distance double"
        )
        edges_df = self.cells.group(self.stored.filter("cell = sender")).applyInArrow(
            emit_edges, schema
        )
        return (
            edges_df
            if self.all_searched
            else edges_df.unionByName(self._edges_of_further_copies())
        )

    def _edges_of_further_copies(self) -> DataFrame:
        """Build edges from each skipped duplicate to the first k of the k + 1 duplicates that were searched."""
        axes = self.space.axes
        searched_ids_df = self.first_copies.groupBy(*axes).agg(
            expr("sort_array(collect_list(id)) AS copies")
        )
        return (
            lookup(self.crowded, searched_ids_df, axes)
            .filter("id > try_element_at(copies, -1)")
            .selectExpr(
                "id",
                f"posexplode(slice(copies, 1, {self.count})) AS (place, neighbor_id)",
            )
            .selectExpr(
                "id", "place + 1 AS neighbor_rank", "neighbor_id", "0d AS distance"
            )
        )


def knn_graph(points: Points, search: NeighborSearch = EXACT) -> DataFrame:
    """Return the kNN edge list: the id column, 1-based ``neighbor_rank``, ``neighbor_id`` and ``distance``."""
    return Neighborhoods(points, search).graph().withColumnRenamed("id", points.id_col)


def find_nearest_neighbors(
    points: Points,
    reference_df: DataFrame,
    count: int,
    search: NeighborSearch = EXACT,
    values: Sequence[str] = (),
) -> DataFrame:
    """Return each point's ``id`` and a ``neighbors`` array of its ``count`` nearest reference points, nearest first.

    ``reference_df`` is materialised, with the columns of ``Neighborhoods.rows`` and at most ``count + 1`` copies of a
    point. Each query point gets a radius from its enclosing cell, then queries all cells within that radius. Each cell
    returns one array of ``distance``, ``neighbor_id`` and the neighbours' ``values``, which avoids a pairwise join.
    """
    space = _build_feature_space(points)
    num_rows = reference_df.count()
    neighbor_type = reference_df.select(
        lit(0.0).alias("distance"), col("id").alias("neighbor_id"), *values
    ).schema
    coords_df = reference_df.select("id", *space.axes)
    cells = SpatialPartitioner(
        coords_df,
        space,
        num_rows,
        max(1, math.ceil(num_rows / search.cell_points)),
        count,
        search.fan_out,
    )
    processor = _CellProcessor(space, count, 1.0, cells.addresser(1.0), guest_limit=0)

    query_df = points.rows.select(points.id_col, *points.features).toDF(
        "id", *space.axes
    )
    radii_df = cells.receive(
        cells.settle(coords_df).unionByName(cells.send(query_df)),
        processor.measure_guests,
    )
    members_df = reference_df.select(
        "id", *space.axes, *(col(name).alias(f"known_{name}") for name in values)
    )
    routed_df = cells.settle(members_df).unionByName(cells.forward(radii_df, 1.0))
    result_schema = (
        f"id {query_df.dtypes[0][1]}, neighbors array<{neighbor_type.simpleString()}>"
    )
    candidates_df = cells.receive(
        routed_df, partial(processor.answer_guests, values=values), result_schema
    )
    # A point's candidates come from different tasks, so map-side aggregation would only add a needless sort.
    top_neighbors = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, count)
    return (
        candidates_df.repartition("id")
        .groupBy("id")
        .agg(top_neighbors.alias("neighbors"))
    )


def _build_feature_space(points: Points) -> FeatureSpace:
    axes = [f"x{i}" for i in range(len(points.features))]
    return FeatureSpace(
        axes,
        np.array([1 / std if std else 0.0 for *_, std in points.features.values()]),
    )


def _split_frequent_points(
    df: DataFrame, axes: Sequence[str], max_copies: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into points that occur at most ``max_copies`` times and those that may exceed it (None if empty).

    Only hashes are counted, so the coordinates stay out of this shuffle.
    """
    hashed_df = df.withColumn("spot", xxhash64(*axes))
    hot_keys = LookupTable.store(
        hashed_df.groupBy("spot").count().filter(col("count") > max_copies)
    )
    if not hot_keys.measured["bytes"]:
        return df, None
    joined_df = hot_keys.attach(hashed_df, ["spot"])
    return joined_df.filter("count IS NULL").select(df.columns), joined_df.filter(
        "count IS NOT NULL"
    ).select(df.columns)


class _CellProcessor(NamedTuple):
    """Per-cell task logic for steps 2, 3 and 4 of the search."""

    space: FeatureSpace
    count: int
    reach: float
    address: Callable
    guest_limit: int

    def measure(
        self, cell: int, members: pa.Table, _: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        """Add each member's search ``radius`` and ``home`` cell, and route it to the cells within reach."""
        index = self._index(members, self.reach)
        order = index.spatial_order()
        *_, radius = index.candidates(
            index.points[order],
            index.block_radius(self.count + 1)[order],
            self.count + 1,
        )
        queries = members.take(order).append_column("radius", pa.array(radius))
        return self.address(
            cell, [queries.append_column("home", pa.array(np.full(len(order), cell)))]
        )

    def lend(
        self, cell: int, members: pa.Table, queries: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        """Emit the members, and replicate each query's candidates to its home cell, deduplicated per home cell."""
        yield serialize_block(cell, cell, members)
        id_order = pc.sort_indices(members["id"]).to_numpy().astype(np.intp)
        index = self._index(members.take(id_order), self.reach)
        sent_keys = np.arange(0)
        for batch in queries:
            query_idx, member_idx, _ = index.candidates(
                self.space.matrix(batch), batch["radius"].to_numpy(), self.count
            )
            new_keys = np.setdiff1d(
                batch["home"].to_numpy()[query_idx] * len(members)
                + id_order[member_idx],
                sent_keys,
            )
            # Queries arrive ordered by home cell, so only the last home cell's keys can recur.
            sent_keys = np.concatenate([sent_keys, new_keys])
            sent_keys = sent_keys[sent_keys >= batch["home"][-1].as_py() * len(members)]
            target_cells, member_idx = np.divmod(new_keys, len(members))
            for target_cell in np.unique(target_cells):
                yield serialize_block(
                    target_cell,
                    cell,
                    members.take(member_idx[target_cells == target_cell]),
                )

    def list_neighbors(
        self, cell: int, rows: pa.Table, replicas: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        """Find neighbours among members and replicas, pruning unused replicas whenever the buffer exceeds its limit."""
        max_rows = len(rows) + self.guest_limit
        for batch in replicas:
            rows = pa.concat_tables([rows, batch])
            if len(rows) > max_rows:
                rows, _ = self._settle(cell, rows)
                max_rows = len(rows) + self.guest_limit
        rows, neighbors = self._settle(cell, rows)
        home_cells = rows["home"].to_numpy()
        encoded = _encode_neighbor_indices(neighbors, home_cells == cell)
        yield serialize_block(
            cell, cell, rows.drop_columns("radius").append_column("neighbors", encoded)
        )
        for source_cell in np.setdiff1d(home_cells, [cell]):
            yield serialize_block(
                source_cell, cell, rows.select(["id"]).filter(home_cells == source_cell)
            )

    def measure_guests(
        self, cell: int, members: pa.Table, queries: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        """Add a ``radius`` covering k members to each external query point, and route it to the cells within it."""
        index = self._index(members)

        def with_radius(batch: pa.Table) -> pa.Table:
            *_, radius = index.candidates(
                self.space.matrix(batch), np.full(len(batch), np.inf), self.count
            )
            return batch.append_column("radius", pa.array(radius))

        return self.address(OUTSIDE, map(with_radius, queries))

    def answer_guests(
        self,
        cell: int,
        members: pa.Table,
        queries: Iterator[pa.Table],
        values: Sequence[str],
    ) -> Iterator[pa.Table]:
        """Yield the nearest members within each external query point's radius, omitting queries with no match."""
        members = members.sort_by("id")
        index = self._index(members)
        payload_cols = [
            members[name].combine_chunks()
            for name in ("id", *(f"known_{name}" for name in values))
        ]
        for batch in queries:
            matches = index.nearest(
                self.space.matrix(batch), batch["radius"].to_numpy(), self.count
            )
            is_top_k = position_in_run(matches[0]) < self.count
            query_idx, member_idx, distance = (array[is_top_k] for array in matches)
            fields = [distance, *(column.take(member_idx) for column in payload_cols)]
            neighbors = pa.StructArray.from_arrays(
                fields, ["distance", "neighbor_id", *values]
            )
            matched_idx, offsets = np.unique(query_idx, return_index=True)
            knn_lists = pa.ListArray.from_arrays(
                pa.array(np.append(offsets, len(query_idx)), pa.int32()), neighbors
            )
            yield pa.table(
                {"id": batch["id"].take(matched_idx), "neighbors": knn_lists}
            )

    def _settle(self, cell: int, rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return the members and their neighbours in spatial order, and each member's neighbour indices into them."""
        rows = rows.sort_by("id")
        index = self._index(rows)
        is_needed = rows["home"].to_numpy() == cell
        order = index.spatial_order()
        radius = rows["radius"].to_numpy()
        neighbor_batches = []
        for members in np.array_split(
            order[is_needed[order]], math.ceil(is_needed.sum() / _MEMBER_BATCH_SIZE)
        ):
            query_idx, point_idx, _ = index.nearest(
                index.points[members], radius[members], self.count + 1
            )
            non_self = np.flatnonzero(members[query_idx] != point_idx)
            neighbor_batches.append(
                point_idx[non_self[position_in_run(query_idx[non_self]) < self.count]]
            )
        neighbors = np.concatenate(neighbor_batches).reshape(-1, self.count)
        new_idx = np.zeros(len(rows), np.int32)
        is_needed[neighbors] = True
        retained_idx = order[is_needed[order]]
        new_idx[retained_idx] = np.arange(len(retained_idx))
        return rows.take(retained_idx), new_idx[neighbors]

    def _index(self, rows: pa.Table, reach: float = 1.0) -> PointIndex:
        return PointIndex(self.space.matrix(rows), self.space.scale, reach)


class _StoredCell:
    """A deserialised cell: its members and replicas (``known``) and each member's neighbours, nearest first."""

    def __init__(self, space: FeatureSpace, count: int, cell_blocks: pa.Table):
        self.number = cell_blocks["cell"][0].as_py()
        blocks = list(iter_blocks([cell_blocks]))
        self.known = read_blocks(
            block for block in blocks if block.sender == self.number
        )
        self.loans = [block for block in blocks if block.sender != self.number]
        self.members, points = np.flatnonzero(
            self.known["home"].to_numpy() == self.number
        ), space.matrix(self.known)
        self.places = _decode_neighbor_indices(
            self.known["neighbors"], len(self.members), count
        )
        self.distances = np.empty(self.places.shape)
        id_rank = pc.rank(self.known["id"]).to_numpy()
        for batch in self._slices():
            indices = self.places[batch]
            distances = pair_distances(
                points, self.members[batch, None], points, indices, space.scale
            )
            order = np.lexsort((id_rank[indices], distances))
            self.places[batch], self.distances[batch] = (
                np.take_along_axis(a, order, 1) for a in (indices, distances)
            )

    def tell(self, values: np.ndarray, itself: bool = True) -> pa.Table:
        """Build a block of values for each cell with replicas, plus one for this cell (empty unless ``itself``)."""
        ids = self.known["id"].take(self.members)
        payload = pa.table({"value": values})
        blocks = [
            serialize_block(
                self.number, self.number, payload if itself else payload.slice(0, 0)
            )
        ]
        for request in self.loans:
            blocks.append(
                serialize_block(
                    request.sender,
                    self.number,
                    payload.take(pc.index_in(request.open()["id"], ids)),
                )
            )
        return pa.concat_tables(blocks)

    def surroundings(
        self, value_blocks: pa.Table, own: np.ndarray | None = None
    ) -> NeighborValues:
        """Align received values with each member's neighbours. ``own`` supplies member values the blocks omit."""
        home_cells = self.known["home"].to_numpy()
        values = np.empty(len(self.known))
        home_order = np.argsort(home_cells, kind="stable")
        if own is not None:
            values[self.members], home_order = (
                own,
                home_order[home_cells[home_order] != self.number],
            )
        values[home_order] = read_blocks(iter_blocks([value_blocks.sort_by("sender")]))[
            "value"
        ].to_numpy()
        return NeighborValues(values[self.members], values[self.places], self.distances)

    def edges(self) -> Iterator[pa.RecordBatch]:
        """Yield one row per member and neighbour, in batches because the edges use far more memory than the cell."""
        ids = self.known["id"].combine_chunks()
        count = self.places.shape[1]
        for batch in self._slices():
            yield pa.record_batch(
                {
                    "id": ids.take(np.repeat(self.members[batch], count)),
                    "neighbor_rank": np.tile(
                        np.arange(1, count + 1, dtype=np.int32),
                        len(self.members[batch]),
                    ),
                    "neighbor_id": ids.take(self.places[batch].ravel()),
                    "distance": self.distances[batch].ravel(),
                }
            )

    def _slices(self) -> Iterator[slice]:
        return (
            slice(start, start + _MEMBER_BATCH_SIZE)
            for start in range(0, len(self.members), _MEMBER_BATCH_SIZE)
        )


def _encode_neighbor_indices(indices: np.ndarray, is_member: np.ndarray) -> pa.Array:
    """Delta-encode each member's sorted neighbour indices into as many byte planes as needed, lowest byte first.

    Neighbours lie close together in spatial order, so the deltas are small and compress well.
    """
    deltas = np.diff(np.sort(indices, axis=1), axis=1, prepend=indices.dtype.type(0))
    shifts = range(0, max(1, int(deltas.max()).bit_length()), 8)
    packed = np.hstack([(deltas >> shift).astype(np.uint8) for shift in shifts])
    offsets = (np.append(0, np.cumsum(is_member)) * packed.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(is_member), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    )


def _decode_neighbor_indices(
    encoded: pa.Array | pa.ChunkedArray, num_members: int, count: int
) -> np.ndarray:
    packed = np.frombuffer(
        b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(num_members, -1, count)
    deltas = sum(
        packed[:, byte].astype(np.int32) << 8 * byte for byte in range(packed.shape[1])
    )
    return deltas.cumsum(axis=1, dtype=np.int32)
