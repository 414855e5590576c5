"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from oddsift.operators.joins import LookupTable, lookup
from oddsift.sources.scratch import materialize, materialize_counted


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` in the edge list, labelled with its connected ``component``.

    Each iteration merges every node into the neighbour with the smallest hash, itself included. The graph shrinks
    by a constant factor each time, so even a long chain takes a logarithmic number of iterations, and a high-degree
    node costs no more than a hot key in a join. The merges are then resolved in reverse order to assign the labels.
    """
    edges_df = df.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    edge_count = None
    mappings: list[DataFrame] = []
    while edge_count != 0:
        a, b = (
            f"struct(xxhash64({len(mappings)}, {endpoint}) AS draw, {endpoint} AS target)"
            for endpoint in "ab"
        )
        candidates_df = edges_df.selectExpr(
            "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
        )
        mapping = LookupTable.store(
            candidates_df.groupBy("node").agg(expr("min(offer).target AS component"))
        )
        mappings.append(mapping.table)
        mapped_df = mapping.renamed("b", "new_b").attach(
            mapping.renamed("a", "new_a").attach(edges_df, ["a"]), ["b"]
        )
        contracted_df = mapped_df.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges_df, edge_count = materialize_counted(contracted_df.distinct())

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup(
            mapping_df, labels_df.toDF("component", "later"), ["component"]
        )
        labels_df = joined_df.selectExpr("node", "nvl(later, component) AS component")
    return materialize(labels_df)
