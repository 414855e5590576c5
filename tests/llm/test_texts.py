import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsift.llm.arrays import label_components
from oddsift.llm.frames import sample_training_rows
from oddsift.llm.shingles import ShingleSets
from oddsift.llm.texts import Words, as_bytes, iter_slices
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\0\xa0😀 \t\n\x0b\x1c", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words(as_bytes(pa.array(texts, pa.string())))
    assert tokenized.counts.tolist() == [
        len(brute_force.split_words(text)) for text in texts
    ]
    words = [word for text in texts for word in brute_force.split_words(text)]
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_set_sizes_and_distinct_count_match_brute_force(texts, length):
    expected = [brute_force.shingles(text, length) for text in texts]
    shingle_sets = ShingleSets.of(pa.array(texts, pa.string()), length)
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert len(set(map(tuple, shingle_sets.fingerprints()))) == len(set(expected))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_connected_components_match_brute_force(links):
    src, dst = np.array(links, int).reshape(-1, 2).T
    assert label_components(20, src, dst).tolist() == list(
        brute_force.connected_components(range(20), links).values()
    )


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * 400_000, None, *["y"] * 3000, "z" * 200_000, ""])
    slices = list(iter_slices(texts))
    assert (
        len(slices) > 3
        and pa.concat_arrays([texts[batch_slice] for batch_slice in slices]) == texts
    )


def test_training_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "lpad(string(id % 300), if(id = 7, 5000, 10), 'x') AS text"
    )
    assert sample_training_rows(df, 40, 1000).count() == 40
    first, second = (
        sorted(sample_training_rows(df.repartition(num_partitions), 40, 255).collect())
        for num_partitions in (1, 5)
    )
    assert first == second and len(first) == 25
