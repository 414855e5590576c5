"""Near-duplicate document detection by Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. Chosen-path trees over MinHash signatures then group
candidates into clusters, which are verified against the full shingle sets. Each step emits at most about one edge
per input document, so a group of duplicates never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from oddsift.llm.arrays import (
    sizes_to_offsets,
    matrix_to_binary,
    run_offsets,
    label_components,
)
from oddsift.llm.chosen_path import ChosenPathForest, find_candidate_edges
from oddsift.llm.components import find_connected_components
from oddsift.llm.frames import quoted_col, lean_steps
from oddsift.llm.shingles import ShingleSets
from oddsift.llm.texts import slice_batches
from oddsift.operators.joins import LookupTable, lookup
from oddsift.operators.ordering import first_per_key
from oddsift.sources.scratch import (
    materialize,
    materialize_observed,
    materialize_result,
)

# A cluster's anchor documents are replicated to all of its blocks and total about 1 / _ANCHOR_RARITY of a block.
_ANCHOR_RARITY = 16
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching criteria and partitioning settings for near-duplicate detection.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and deep in the trees. Tree
    nodes with up to ``leaf_size`` documents are compared exhaustively. Full shingle sets are compared in blocks
    limited to roughly ``block_docs`` documents and ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    block_docs: int = 1024
    block_bytes: int = 4 * 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingle set is its distinct word n-grams after ASCII lowercasing; a text with fewer than n words is
    a single shingle. Two documents share an edge if their similarity is at least the threshold, compared exactly.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    Null texts and texts without words match nothing. Rows with a null id also match nothing; they get a null
    component and are kept. Rows with the same id are treated as versions of one document and share their edges.
    Extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_col).cast("long").alias("doc"), quoted_col(text_col).alias("text")
    )
    forest = ChosenPathForest.planned(
        similarity.threshold, similarity.recall, similarity.leaf_size
    )
    with lean_steps(spark):
        schema = "doc long, n_shingles long, fingerprint binary, signature binary"
        signatures = materialize(
            texts.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
        valid_docs = signatures.filter("doc IS NOT NULL AND n_shingles > 0")
        distinct_sets = valid_docs.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), first("signature").alias("signature")
        )
        distinct_sets = materialize(distinct_sets)
        candidate_edges = materialize_result(
            spark,
            lambda: find_candidate_edges(
                distinct_sets.select("doc", "signature"), forest
            ),
        )
        clusters = find_connected_components(candidate_edges).toDF("doc", "cluster")
        verified_edges = _verify_candidate_edges(
            materialize(texts.join(clusters, "doc").distinct()), similarity
        )
        duplicate_edges = valid_docs.join(
            distinct_sets.selectExpr("fingerprint", "doc AS first"), "fingerprint"
        ).select("doc", "first")
        components = find_connected_components(
            materialize(verified_edges.union(duplicate_edges).filter("doc != first"))
        )
    component = coalesce("component", "doc")
    return signatures.join(components.toDF("doc", "component"), "doc", "left").select(
        col("doc").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group found by ``find_near_duplicate_groups``.

    Ties on id are broken by a hash of the row. All rows with a null id are kept. The lookup table holds only ids
    with rows to drop, so the texts are not shuffled unless that table is too large to broadcast.
    """
    groups = find_near_duplicate_groups(docs, similarity, id_col, text_col).dropna()
    id_stats = groups.groupBy(quoted_col(id_col).alias("doc")).agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_lookup = LookupTable.store(
        id_stats.filter("rows > 1 OR NOT kept").drop("rows"), repeated=count_if("kept")
    )
    flagged = duplicate_lookup.attach(
        docs.select(
            quoted_col(id_col).cast("long").alias("doc"), struct("*").alias("row")
        ),
        ["doc"],
    )
    deduplicated = flagged.filter("kept IS NULL")
    if duplicate_lookup.measured["repeated"]:
        deduplicated = deduplicated.union(
            first_per_key(
                flagged.filter("kept"), ["doc"], [xxhash64(col("row").cast("string"))]
            )
        )
    return deduplicated.select("row.*")


def _verify_candidate_edges(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges that connect each cluster's ``members`` exactly as comparing all their shingle sets would.

    Comparisons run within blocks, and most clusters fit in one block. In larger clusters, a few anchor documents
    are replicated to every block, which connects all documents that reach the largest anchor component. Only the
    remaining documents, flagged ``stray``, can have a missing edge that changes the result, so they are compared
    against every block in a second pass.
    """

    def count_partitions(df: DataFrame, count_col: str) -> DataFrame:
        size_in_blocks = greatest(
            count("*") / similarity.block_docs,
            F.sum(octet_length("text")) / similarity.block_bytes,
        )
        return df.groupBy("cluster").agg(
            least(ceil(size_in_blocks), count("*")).alias(count_col)
        )

    def assign_partitions(count_col: str, replicate: Column) -> Column:
        hash_partition = array(pmod(xxhash64("doc"), col(count_col)))
        return explode(
            when(replicate, expr(f"sequence(0L, {count_col} - 1)")).otherwise(
                hash_partition
            )
        )

    def compare_within_tiles(df: DataFrame, *keys: str) -> DataFrame:
        entries = sort_array(
            collect_list(struct("leads", "anchor", "doc", "text")), asc=False
        )
        tiles = df.groupBy("cluster", expr("blocks > 1 AS split"), *keys).agg(
            entries.alias("members")
        )
        return tiles.mapInArrow(
            partial(_compare_tiles, similarity), "doc long, first long, stray boolean"
        )

    members = lookup(members, count_partitions(members, "blocks"), ["cluster"])
    is_anchor = pmod(xxhash64("doc"), col("blocks") * _ANCHOR_RARITY) == 0
    partitioned = members.withColumns(
        {"leads": lit(True), "anchor": is_anchor}
    ).withColumn("block", assign_partitions("blocks", is_anchor))
    block_edges, metrics = materialize_observed(
        compare_within_tiles(partitioned, "block"), strays=count_if("stray")
    )
    if not metrics["strays"]:
        return block_edges.drop("stray")

    members = members.filter("blocks > 1").withColumn("anchor", lit(False))
    unanchored = materialize(
        members.join(block_edges.filter("stray"), "doc", "left_semi")
    )
    combined = unanchored.withColumn("leads", lit(True)).unionByName(
        members.withColumn("leads", lit(False))
    )
    partitioned = (
        lookup(combined, count_partitions(unanchored, "batches"), ["cluster"])
        .filter("batches IS NOT NULL")
        .withColumn("batch", assign_partitions("batches", ~col("leads")))
        .withColumn("block", assign_partitions("blocks", col("leads")))
    )
    return block_edges.union(compare_within_tiles(partitioned, "batch", "block")).drop(
        "stray"
    )


def _compute_signatures(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        hash_columns = {
            "fingerprint": matrix_to_binary(shingle_sets.fingerprints()),
            "signature": matrix_to_binary(shingle_sets.signatures()),
        }
        yield pa.record_batch(
            {"doc": batch["doc"], "n_shingles": shingle_sets.sizes, **hash_columns}
        )


def _compare_tiles(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probe rows (``leads``) with all its rows and yield edges to each component's smallest id."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    for batch in batches:
        members, bounds = batch["members"].flatten(), sizes_to_offsets(
            batch["members"].value_lengths().to_numpy()
        )
        doc_ids, is_probe, is_anchor = (
            members.field(name).to_numpy(False) for name in ("doc", "leads", "anchor")
        )
        texts = members.field("text")
        is_split = batch["split"].to_pylist()
        min_ids = doc_ids.copy()
        is_unanchored = np.zeros(len(doc_ids), bool)
        byte_offsets = sizes_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy()
        )[bounds[:-1]]
        for start_tile, end_tile in pairwise(
            run_offsets(byte_offsets // _BATCH_BYTES).tolist()
        ):
            base = bounds[start_tile]
            shingle_sets = ShingleSets.of(
                texts[base : bounds[end_tile]], similarity.shingle_words
            )
            for tile in range(start_tile, end_tile):
                tile_rows = slice(bounds[tile], bounds[tile + 1])
                adjacency = shingle_sets.part(
                    tile_rows.start - base, tile_rows.stop - base
                ).similar(np.count_nonzero(is_probe[tile_rows]), threshold)
                labels = label_components(adjacency.shape[1], *np.nonzero(adjacency))
                np.minimum.at(min_ids[tile_rows], labels, doc_ids[tile_rows])
                min_ids[tile_rows] = min_ids[tile_rows][labels]
                if is_split[tile]:
                    is_unanchored[tile_rows] = ~_is_connected_to_anchors(
                        adjacency, labels, np.count_nonzero(is_anchor[tile_rows])
                    )
        yield pa.record_batch(
            {"doc": doc_ids, "first": min_ids, "stray": is_unanchored}
        ).filter((doc_ids != min_ids) | is_unanchored)


def _is_connected_to_anchors(
    adjacency: np.ndarray, labels: np.ndarray, num_anchors: int
) -> np.ndarray:
    """Return a mask of the rows connected to the largest anchor component.

    Anchors are sorted first. The component is computed from the anchors alone, so it is the same in every block.
    """
    if not num_anchors:
        return np.zeros(len(labels), bool)
    anchor_labels = label_components(
        num_anchors, *np.nonzero(adjacency[:num_anchors, :num_anchors])
    )
    return labels == labels[np.bincount(anchor_labels).argmax()]
