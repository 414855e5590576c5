"""Remove long repeated substrings using a compacted word-level de Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1 words.

1. Identical windows share a minimizer, so only the text segments around repeated minimizers are kept. These
   segments are deduplicated and stored with their occurrence counts.
2. The windows in the segments are counted, and those that occur at least twice become the edges of the graph.
3. Joining each node's incoming edge to its outgoing edge finds the junctions, where occurrences diverge or merge.
   The edges between two junctions form a nonbranching path, identified by its first edge and its length.
4. A path is located wherever its first edge occurs. The words at those positions are digested, and a span counts
   only if the same words also occur elsewhere. Hash collisions therefore add work but never remove a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    inline,
    lead,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from oddsift.llm.arrays import run_offsets, expand_group_indices
from oddsift.llm.frames import quoted_col, lean_steps
from oddsift.llm.texts import Words, as_bytes, slice_batches
from oddsift.sources.scratch import materialize, materialize_result

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    Repeats within a document count, and all occurrences are removed. Words are compared exactly, ignoring the
    whitespace between them. Returns one row per input row: its id, ``n_words``, ``n_removed``, the removed ``spans``
    as word indices (zero-based, end exclusive) and the remaining ``text`` with its original whitespace.

    A null text has no words and stays null, and a text shorter than the window is unchanged. Every row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Other columns are ignored, and
    empty input returns no rows. Frequent passages are handled by partial aggregation and Spark's skew join
    optimization; no list is longer than one document.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    texts = texts.withColumn("doc", xxhash64("id", "text"))
    with lean_steps(spark):
        spans = materialize_result(
            spark, lambda: _collect_spans_by_document(texts, window)
        )
    joined = texts.join(spans, expr("doc = owner AND id <=> owner_id"), "left").select(
        "id", "text", "spans"
    )
    return joined.mapInArrow(
        _remove_spans, f"{_id_field_ddl(texts)}, {_RESULT_SCHEMA}"
    ).withColumnRenamed("id", id_col)


def _collect_spans_by_document(texts: DataFrame, window: int) -> DataFrame:
    spark = texts.sparkSession
    candidates = materialize_result(
        spark, lambda: _find_candidate_segments(texts, window)
    )
    deduplicated = candidates.groupBy("content").agg(
        count("*").alias("copies"), first("text").alias("text")
    )
    segments = materialize(
        deduplicated.withColumn("stretch", monotonically_increasing_id())
    )
    paths = materialize_result(
        spark, lambda: _find_nonbranching_paths(segments, window)
    )
    verified = materialize(_verify_spans(segments, paths, window))
    span = struct(expr("offset + start AS start"), expr("offset + end AS end"))
    doc_spans = candidates.selectExpr(
        "doc AS owner", "id AS owner_id", "offset", "content"
    ).join(verified, "content")
    doc_spans = doc_spans.select("owner", "owner_id", "offset", inline("spans"))
    return doc_spans.groupBy("owner", "owner_id").agg(collect_set(span).alias("spans"))


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments covering all repeated windows, each with its document, word ``offset``, text and digest."""
    schema = "seed long, doc long, start long, end long"
    minimizers = materialize(
        texts.select("doc", "text").mapInArrow(
            partial(_compute_minimizers, window), schema
        )
    )
    repeated = materialize(
        minimizers.groupBy("seed").count().filter("count > 1").select("seed")
    )
    candidates = minimizers.join(repeated, "seed", "left_semi")
    doc_spans = materialize(
        candidates.groupBy("doc").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
    )
    schema = (
        f"doc long, {_id_field_ddl(texts)}, offset long, content binary, text binary"
    )
    return texts.join(doc_spans, "doc").mapInArrow(_extract_segments, schema)


def _find_edge_occurrences(segments: DataFrame, window: int) -> DataFrame:
    schema = "edge long, successor long, copies long, stretch long, start long, coordinate long"
    return segments.select("stretch", "copies", "text").mapInArrow(
        partial(_generate_edges, window), schema
    )


def _find_nonbranching_paths(segments: DataFrame, window: int) -> DataFrame:
    """Return the first ``edge`` and the ``length`` in words of every maximal path whose edges always occur together.

    The first occurrences of such edges are also adjacent. Nodes are therefore joined on their first coordinate, which
    is never a hot key, and a path of any length ends at the next junction in coordinate order.
    """
    edge_counts = (
        _find_edge_occurrences(segments, window)
        .groupBy("edge")
        .agg(
            F.sum("copies").alias("copies"),
            when(F.min("successor") == F.max("successor"), F.min("successor")).alias(
                "successor"
            ),
            F.min("coordinate").alias("node"),
            F.min(expr("coordinate - start")).alias("home"),
        )
    )
    edges = materialize(edge_counts.filter("copies > 1"))
    incoming = edges.selectExpr(
        "home", "node + 1 AS node", "successor", "copies AS arriving"
    )
    outgoing = edges.selectExpr("home", "node", "edge", "copies AS leaving")
    nodes = incoming.join(outgoing, ["home", "node"], "full")
    junctions = nodes.filter("NOT (successor <=> edge AND arriving <=> leaving)")
    num_edges = lead("node").over(Window.partitionBy("home").orderBy("node")) - col(
        "node"
    )
    return junctions.select("edge", (num_edges + window - 1).alias("length")).dropna()


def _verify_spans(segments: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """For each segment's ``content``, return the ``spans`` of the paths whose exact words occur more than once."""
    occurrences = _find_edge_occurrences(segments, window).join(paths, "edge")
    spans = occurrences.groupBy("stretch").agg(
        expr("collect_list(struct(start, start + length AS end)) AS spans")
    )
    schema = "content binary, copies long, start long, end long, words binary"
    hashed_spans = materialize(
        segments.join(spans, "stretch").mapInArrow(_hash_spans, schema)
    )
    counts = hashed_spans.groupBy("words").agg(
        F.sum("copies").alias("copies"), first("content").alias("content")
    )
    verified = hashed_spans.join(
        counts.filter("copies = 1"), ["content", "words"], "left_anti"
    )
    return verified.groupBy("content").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _id_field_ddl(texts: DataFrame) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}"


def _compute_minimizers(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that share a minimizer (the leftmost seed n-gram with the lowest hash)."""
    seed_length = max(1, 2 * window // 5)
    seeds_per_window = window - seed_length + 1
    for batch in slice_batches(batches):
        words = Words(as_bytes(batch["text"]))
        rows, window_starts = words.windows(window)
        if not len(window_starts):
            continue
        seed_starts = np.arange(len(words.starts) - seed_length + 1)
        seeds = words.sequence_hashes(seed_starts, seed_length).view(np.int64)
        rolling_min = seeds >> 32 << 32 | seed_starts
        width = 1
        while width < seeds_per_window:
            shift = min(width, seeds_per_window - width)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift
        min_indices = rolling_min[window_starts] & (2**32 - 1)
        run_bounds = run_offsets(min_indices)
        run_first = run_bounds[:-1]
        run_last = run_bounds[1:] - 1
        doc_starts = words.bounds[rows[run_first]]
        span = {
            "start": window_starts[run_first] - doc_starts,
            "end": window_starts[run_last] + window - doc_starts,
        }
        yield pa.record_batch(
            {
                "seed": seeds[min_indices[run_first]],
                "doc": batch["doc"].take(rows[run_first]),
                **span,
            }
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, offsets, segments = [], [], []
        for row, (text, spans) in enumerate(
            zip(as_bytes(batch["text"]), _merge_spans(batch["spans"]))
        ):
            words = text.split()
            for start, end in spans:
                rows.append(row)
                offsets.append(start)
                segments.append(b" ".join(words[start:end]))
        doc_keys = {name: batch[name].take(rows) for name in ("doc", "id")}
        yield pa.record_batch(
            {
                **doc_keys,
                "offset": offsets,
                "content": _compute_digests(segments),
                "text": segments,
            }
        )


def _generate_edges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each window's edge hash, its successor and a coordinate that increases with each word in the task.

    Edge hashes are odd, and the last window of a segment has successor 0. The input is materialized, so a retried
    task produces the same coordinates.
    """
    base_coordinate = TaskContext.get().partitionId() << 40
    for batch in slice_batches(batches):
        words = Words(as_bytes(batch["text"]))
        rows, window_starts = words.windows(window)
        edges = words.sequence_hashes(window_starts, window).view(np.int64) | 1
        successors = np.where(
            window_starts + window < words.bounds[rows + 1], np.roll(edges, -1), 0
        )
        segment_cols = {name: batch[name].take(rows) for name in ("copies", "stretch")}
        position_cols = {
            "start": window_starts - words.bounds[rows],
            "coordinate": base_coordinate + window_starts,
        }
        yield pa.record_batch(
            {"edge": edges, "successor": successors, **segment_cols, **position_cols}
        )
        base_coordinate += len(words.starts)


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(as_bytes(batch["text"]))
        rows, starts, ends = _flatten_spans(batch["spans"])
        byte_ranges = zip(
            words.starts[words.bounds[rows] + starts].tolist(),
            words.ends[words.bounds[rows] + ends - 1].tolist(),
        )
        segment_cols = {name: batch[name].take(rows) for name in ("content", "copies")}
        yield pa.record_batch(
            {
                **segment_cols,
                "start": starts,
                "end": ends,
                "words": _compute_digests(words.data[a:b] for a, b in byte_ranges),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span from its text, along with the whitespace that follows it."""
    for batch in slice_batches(batches):
        texts, spans = as_bytes(batch["text"]), _merge_spans(batch["spans"])
        words = Words(texts)
        for row, row_spans in enumerate(spans):
            if row_spans:
                starts = (
                    words.starts[words.bounds[row] : words.bounds[row + 1]]
                    - words.offsets[row]
                )
                bounds = [
                    0,
                    *np.append(starts, len(texts[row]))[np.ravel(row_spans)].tolist(),
                    len(texts[row]),
                ]
                texts[row] = b"".join(
                    texts[row][start:end]
                    for start, end in zip(bounds[0::2], bounds[1::2])
                )
        remaining = pa.array(
            texts, pa.binary(), mask=batch["text"].is_null().to_numpy(False)
        ).view(pa.string())
        counts = {
            "n_words": words.counts,
            "n_removed": [
                sum(end - start for start, end in row_spans) for row_spans in spans
            ],
        }
        yield pa.record_batch(
            {
                "id": batch["id"],
                **counts,
                "spans": pa.array(spans, _SPANS_TYPE),
                "text": remaining,
            }
        )


def _flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spans = span_lists.flatten()
    rows = expand_group_indices(span_lists.value_lengths().fill_null(0).to_numpy())[0]
    return rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def _merge_spans(span_lists: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Sort each row's spans and merge those that are adjacent or overlapping."""
    rows, starts, ends = _flatten_spans(span_lists)
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    group_ids = np.cumsum(starts > np.roll(ends, 1))
    merged = [[] for _ in range(len(span_lists))]
    for group_start, group_end in pairwise(run_offsets(group_ids).tolist()):
        row, start = divmod(int(starts[group_start]), 2**32)
        merged[row].append((start, int(ends[group_end - 1]) % 2**32))
    return merged


def _compute_digests(values: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [blake2b(value, digest_size=16).digest() for value in values], pa.binary()
    )
