"""Connected components using only DataFrame operations. Each component is labelled with its smallest node id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from oddsift.operators.joins import LookupTable, lookup
from oddsift.sources.scratch import materialize, materialize_counted

_MIN_LABEL_STEPS = 3


def find_connected_components(df: DataFrame) -> DataFrame:
    """Return one row per ``node`` of a two-column edge list, with its smallest reachable node id as ``component``.

    Each step contracts the graph by relabelling every node with its lowest-ranked neighbour, including itself. The
    initial steps rank by id, which resolves the stars and cliques formed by duplicates. Later steps rank nodes
    randomly, which shrinks any graph by a constant factor, so a chain takes a logarithmic number of steps.
    A high-degree node costs a partial aggregation and a hot key in a lookup join. Edges with a null endpoint are
    ignored.
    """
    edges = df.toDF("a", "b").dropna()
    edge_count = None
    label_maps: list[LookupTable] = []
    while edge_count != 0:
        incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        label_map = LookupTable.store(
            incident_edges.groupBy("node").agg(
                _min_rank_endpoint(len(label_maps)).alias("component")
            )
        )
        label_maps.append(label_map)
        relabelled_df = label_map.renamed("b", "new_b").attach(
            label_map.renamed("a", "new_a").attach(edges, ["a"]), ["b"]
        )
        cross_edges = relabelled_df.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, edge_count = materialize_counted(cross_edges.distinct())

    labels = label_maps[-1]
    for previous_map in reversed(label_maps[:-1]):
        joined_df = labels.renamed("component", "later").attach(
            previous_map.table, ["component"]
        )
        labels = LookupTable.store(
            joined_df.selectExpr("node", "nvl(later, component) AS component")
        )
    if len(label_maps) <= _MIN_LABEL_STEPS:
        return labels.table
    min_nodes = labels.table.groupBy("component").agg(F.min("node").alias("smallest"))
    return materialize(
        lookup(labels.table, min_nodes, ["component"]).selectExpr(
            "node", "smallest AS component"
        )
    )


def _min_rank_endpoint(step: int) -> Column:
    if step < _MIN_LABEL_STEPS:
        return F.min(least("a", "b"))
    hashed_endpoints = (
        struct(xxhash64(lit(step), name).alias("draw"), col(name).alias("end"))
        for name in "ab"
    )
    return F.min(least(*hashed_endpoints))["end"]
