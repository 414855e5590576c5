import zlib

import numpy as np
import pytest

from oddsift.errors import JobError
from oddsift.llm import queries
from oddsift.llm.language import filter_by_language, fit_profiles
from tests.llm.corpus import documents, generate_text, read_sample_table
from tests.support import collect_column, collect_rows

LATIN = ("ba", "ke", "lo")
GREEK = ("αβ", "γδ", "ικ")


def guesses(spark, profiles, texts):
    predictions_df = documents(spark, enumerate(texts)).withColumn(
        "guess", profiles.identify("text")
    )
    return [
        tuple(prediction.values())
        for prediction in collect_column(predictions_df, "guess", order="doc_id")
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, generate_text(1, 300, LATIN), "la"),
        (2, generate_text(2, 300, GREEK), "el"),
        (3, None, "xx"),
        (4, "12", "yy"),
    ]
    return fit_profiles(documents(spark, [*rows, rows[0], (None, "unlabelled", None)]))


def test_predicts_language_of_held_out_documents(spark, samples):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(samples, "documents")
    }
    rows = collect_rows(queries.predict_languages(spark, samples))
    assert len(rows) == len(labels) and list(rows[0]) == [
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    ]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_distance_sums_rank_differences_and_ties_break_alphabetically(spark):
    # The word has the n-grams a, aa, aaa and aaaa 6, 5, 4 and 3 times, and six word-boundary n-grams once each.
    tied_profiles = fit_profiles(
        documents(spark, [(1, "aaaaaa", "zz"), (2, "aaaaaa", "aa")]), size=4
    )
    same_ranks, shifted_ranks = guesses(
        spark, tied_profiles, ["AAAAAA", "aaaaaa " + "b " * 7]
    )
    assert same_ranks == ("aa", pytest.approx(1 - 6 * 4 / (10 * 4)))
    # The four n-grams of b shift the profile's n-grams down by four ranks, which is the maximum penalty.
    assert shifted_ranks == ("aa", 0)


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert set(
        guesses(
            spark, profiles, [None, "", " 12 ½ _ -", "\N{COMBINING ACUTE ACCENT}", "😀"]
        )
    ) == {("und", 0)}


def test_classifies_long_text_without_truncation(spark, profiles):
    ((language, score),) = guesses(
        spark,
        profiles,
        [
            generate_text(3, 5000, LATIN)
            + " "
            + generate_text(4, 100_000, GREEK).upper()
        ],
    )
    assert language == "el" and score > 0.4


def test_filter_keeps_known_language_rows_unchanged(spark, profiles):
    texts = [
        generate_text(5, 30, LATIN),
        generate_text(6, 30, GREEK),
        "другой язык",
        "404",
        None,
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    assert sorted(filter_by_language(docs_df, profiles).collect()) == sorted(
        docs_df.filter("doc_id < 2").collect()
    )
    assert [
        row.doc_id for row in filter_by_language(docs_df, profiles, ["el"]).collect()
    ] == [1]


def test_filter_with_empty_profiles_drops_only_texts_without_letters(spark):
    empty_profiles = fit_profiles(documents(spark, []))
    assert guesses(spark, empty_profiles, ["words"]) == [("und", 0)]
    filtered_df = filter_by_language(
        documents(spark, [(1, "words"), (2, "1")]), empty_profiles
    )
    assert [row.text for row in filtered_df.collect()] == ["words"]


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(JobError, match="more than 2 languages"):
        fit_profiles(
            documents(spark, [(i, "word", f"l{i}") for i in range(3)]), max_languages=2
        )
