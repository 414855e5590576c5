import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddsift.errors import JobError
from oddsift.llm import queries
from oddsift.llm.packing import best_fit, lower_bound, pack
from oddsift.llm.tokens import (
    CachingEncoder,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import table

EDGE_CASE_FRAGMENTS = [
    *"   \n\xa0\x1c \x85'é😀.",
    "the",
    "!?",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return CachingEncoder.from_file(resolve_tokenizer_path(request.param))


def count_gapless_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def make_pieces_df(spark, lengths):
    return with_conflicting_columns(
        table(spark, [(length, -1) for length in lengths], "length int, offset int")
    )


def test_packs_sample_corpus_with_minimal_padding(spark, samples, ids_of):
    expected = []
    for doc in read_sample_table(samples, "documents"):
        ids = ids_of(doc["text"])
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    chunks = queries.pack_corpus(spark, samples).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert (
        count_gapless_sequences(chunks, 2048)
        < 1.005 * sum(chunk.length for chunk in chunks) / 2048
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_full_text_tokenization(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)
    ] == expected


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text(5, 20_000)),
        (None, "no id"),
        (3, " a" * 63),
    ]
    packing = pack(
        tokenize_and_chunk(
            documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER), 64
        ),
        64,
    )
    chunks = packing.pieces.collect()
    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    assert count_gapless_sequences(chunks, 64) == len(sequences)
    assert sorted(chunk[:4] for chunk in chunks if chunk.doc_id in (3, 4)) == [
        *[(3, 0, 0, 64)] * 2,
        (4, 0, 0, 1),
        (4, 1, 1, 64),
    ]
    for doc_id, text in rows:
        doc_chunks = sorted(
            {chunk.start: chunk for chunk in chunks if chunk.doc_id == doc_id}.items()
        )
        packed_ids = (
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            for _, chunk in doc_chunks
        )
        assert b"".join(packed_ids) == ids_of(text).tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    bins, _ = best_fit(np.array(sorted(lengths, reverse=True)), 20)
    optimum = brute_force.min_bin_count(lengths, 20)
    assert (
        sum(lengths) / 20
        <= lower_bound(np.array(lengths), 20)
        <= optimum
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit(np.array([12, 10, 9, 1]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 10, 19])


def test_exchange_between_suboptimal_partitions_reduces_sequence_count(spark):
    # Each partition has lengths 4, 4, 3, 3, 3, 3: the optimum is two bins, but best fit uses three.
    chunks_df = make_pieces_df(spark, [4, 4, 3, 3, 3, 3] * 2)
    baseline_certificates = pack(
        chunks_df, 10, partition_size=6, exchanges=0
    ).certificates.collect()
    assert sorted(baseline_certificates) == [(0, 6, 3, 2), (1, 6, 3, 2)]
    repacked = pack(chunks_df, 10, partition_size=6)
    assert count_gapless_sequences(repacked.pieces.collect(), 10) == 5
    assert sum(row.sequences for row in repacked.certificates.collect()) == 5


def test_equal_chunks_are_partitioned_evenly_and_null_or_zero_lengths_are_unassigned(
    spark,
):
    packing = pack(
        make_pieces_df(spark, [5] * 1000 + [None, 0]), 10, partition_size=101
    )
    assert {row[1:] for row in packing.certificates.collect()} == {(100, 50, 50)}
    assert {
        (row.length, row.offset)
        for row in packing.pieces.filter("sequence_id IS NULL").collect()
    } == {
        (None, None),
        (0, None),
    }


def test_accepts_empty_input_and_rejects_oversized_chunk(spark):
    assert queries.build_packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(JobError, match="does not fit"):
        pack(make_pieces_df(spark, [11]), 10)
