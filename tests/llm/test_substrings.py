from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from oddsift.llm import queries, substrings
from oddsift.llm.substrings import remove_repeated_spans
from oddsift.llm.texts import Words
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, read_sample_table
from tests.support import assert_same_rows, table


def assert_matches_brute_force(spark, rows, window):
    retained_words = brute_force.kept_words([text for _, text in rows], window)
    word_counts = [len(brute_force.split_words(text)) for _, text in rows]
    expected = Counter(
        (doc_id, count, count - len(words), *words)
        for (doc_id, _), count, words in zip(rows, word_counts, retained_words)
    )
    actual = remove_repeated_spans(documents(spark, rows), window).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, *brute_force.split_words(row.text))
            for row in actual
        )
        == expected
    )
    return {row.doc_id: row for row in actual}


def make_repetitive_texts(count):
    """Generate texts from a small vocabulary so that their graph has many branches and cycles."""
    rng = Random(2)
    return [
        (i, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for i in range(count)
    ]


def test_sample_corpus_matches_brute_force(spark, samples):
    docs = read_sample_table(samples, "documents")
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_words": len(brute_force.split_words(doc["text"])),
            "n_removed": len(brute_force.split_words(doc["text"]))
            - len(retained_words),
            "kept_sha256": sha256(" ".join(retained_words).encode()).hexdigest(),
        }
        for doc, retained_words in zip(
            docs, brute_force.kept_words([doc["text"] for doc in docs], 35)
        )
    ]
    assert_same_rows(queries.summarize_repeated_spans(spark, samples), expected)


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text("shared", 9)
    rows = [
        (1, " keep\tthis\n1 2 3 4 5 6  and\xa0this "),
        (2, "1\n2\x0b3 4\r\n5 6"),
        (3, "1 2 3 4 5"),
        (4, "A b c d e f x a b c d e f"),
        (5, "é " * 7),
        (6, "ü " * 6),
        (7, None),
        (8, ""),
        *[(9, generate_text(9, 20))] * 2,
        (9, generate_text("other version", 20)),
        (None, generate_text("no id", 8) + " " + passage),
        (10, f"{generate_text(10, 120_000)} {passage} end"),
        *(
            (100 + i, f"{generate_text(100 + i, 7)} {passage} {generate_text(-i, 7)}")
            for i in range(1, 200)
        ),
    ]
    rows_by_id = assert_matches_brute_force(spark, rows, window=6)
    assert (rows_by_id[1].text, rows_by_id[1].spans) == (
        " keep\tthis\nand\xa0this ",
        [(2, 8)],
    )
    assert [rows_by_id[doc_id].text for doc_id in (2, 3, 7, 8)] == [
        "",
        "1 2 3 4 5",
        None,
        "",
    ]


@pytest.mark.parametrize("window", [1, 6])
def test_branching_and_cyclic_paths(spark, window):
    assert_matches_brute_force(
        spark, [*make_repetitive_texts(60), (99, "once")], window
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    class WeakHashWords(Words):
        def sequence_hashes(self, first, length):
            return super().sequence_hashes(first, length) & np.uint64(0xFF << 40)

    monkeypatch.setattr(substrings, "Words", WeakHashWords)
    assert_matches_brute_force(spark, make_repetitive_texts(30), window=6)


def test_long_repeated_span_forms_single_path(spark):
    passage = generate_text("shared", 500)
    segments = [(i, 1, f"before{i} {passage} after{i}".encode()) for i in range(3)]
    paths_df = substrings._find_nonbranching_paths(
        table(spark, segments, "stretch long, copies long, text binary"), 10
    )
    assert [path.length for path in paths_df.collect()] == [500]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
