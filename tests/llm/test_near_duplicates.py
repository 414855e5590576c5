import pytest

from oddsift.llm import queries
from oddsift.llm.chosen_path import ChosenPathForest
from oddsift.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(actual_df, texts, shingle_size):
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(brute_force.shingles(texts[doc_id], shingle_size)),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in brute_force.near_duplicate_components(
            texts, shingle_size
        ).items()
    ]
    assert_same_rows(actual_df, expected)


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}.{i}" for i in range(count))


def test_sample_corpus_matches_brute_force(spark, samples):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(samples, "documents")
    }
    assert_matches_brute_force(
        queries.find_near_duplicate_components(spark, samples), texts, 4
    )


def test_handles_threshold_pairs_transitive_matches_and_edge_cases(spark):
    long_text = generate_text("long", 60_000)
    edge_cases = [
        None,
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 900),
    ]
    # Pairs sharing 80 of 100 shingles meet the Jaccard threshold; pairs sharing 79 do not.
    pairs = [
        make_numbered_words(pair_id, count)
        for pair_id in range(300)
        for count in (104, 84 - pair_id % 2)
    ]
    chain = [
        " ".join(make_numbered_words("chain", 400).split()[start : start + 104])
        for start in range(0, 100, 10)
    ]
    texts = dict(enumerate([*edge_cases, *pairs, *reversed(chain)], -3))
    assert_matches_brute_force(
        find_near_duplicate_groups(documents(spark, texts.items())), texts, 5
    )


def test_handles_oversized_nodes_and_multi_block_clusters(spark):
    original = generate_text("original", 150)
    template = generate_text("template", 90)
    variants = [
        replace_random_words(original, seed, 1 + seed % 7) for seed in range(300)
    ]
    derived_variants = [
        replace_random_words(text, 1000 + seed, 2)
        for seed, text in enumerate(variants[:80])
    ]
    templated = [
        f"{template} {replace_random_words(generate_text(seed // 2, 45), seed, 1)}"
        for seed in range(200)
    ]
    texts = dict(
        enumerate([*derived_variants, *variants, *templated, *[original] * 300])
    )
    actual_df = find_near_duplicate_groups(
        documents(spark, texts.items()), SimilaritySettings(leaf_size=24, block_docs=64)
    )
    assert_matches_brute_force(actual_df, texts, 5)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (7, replace_random_words(text, 1, 1)),
        (3, text),
        (3, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=str
    ) == sorted(rows[2:], key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathForest.planned(0.8, 0.9, 256).trees
        < ChosenPathForest.planned(0.8, 0.999, 256).trees
    )
    assert ChosenPathForest.planned(1.0, 0.999, 256).trees == 1
    with pytest.raises(ValueError, match="out of reach"):
        ChosenPathForest.planned(0.8, 1.0, 256)
