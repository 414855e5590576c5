import zlib

import numpy as np
import pytest

from oddsift.llm import queries
from oddsift.llm.quality import TrainingSettings, train_classifier
from tests.llm.corpus import documents, generate_text, read_sample_table
from tests.support import collect_column, get_physical_plan, collect_rows, table

FAST_TRAINING = TrainingSettings(updates=1500)
LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def scores(spark, classifier, texts, label=1):
    scored_df = documents(spark, enumerate(texts)).withColumn(
        "score", classifier.probability("text", label)
    )
    return collect_column(scored_df, "score", order="doc_id")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (i, generate_text(i, 40) if i % 2 else make_corrupted_text(i))
        for i in range(60)
    ]
    edge_case_texts = [texts[1], (60, None), (61, ""), (None, "no id")]
    edge_case_labels = [
        (1, 1),
        (3, 0),
        (5, None),
        (7, 9),
        (None, 1),
        (60, 0),
        (61, 0),
        (404, 1),
    ]
    return documents(spark, texts + edge_case_texts), table(
        spark, [(i, i % 2) for i in range(60)] + edge_case_labels, LABELS_SCHEMA
    )


def test_held_out_documents_have_high_recall_per_class(spark, samples):
    scored_df = queries.score_document_quality(spark, samples)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert "Exchange" not in get_physical_plan(scored_df)
    rows_by_id = {row["doc_id"]: row for row in collect_rows(scored_df)}
    assert len(rows_by_id) == len(read_sample_table(samples, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in read_sample_table(samples, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            rows_by_id[label["doc_id"]]["predicted"]
            for label in labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) > 0.9 * len(predictions)


def test_scores_edge_case_texts_without_truncating_long_text(spark, examples):
    clean = generate_text("new", 50)
    corrupted = make_corrupted_text("new")
    mostly_corrupted = " ".join([generate_text(1, 2000), *[corrupted] * 2000])
    actual = scores(
        spark,
        train_classifier(*examples, "quality", FAST_TRAINING),
        [clean, clean, corrupted, mostly_corrupted, None, "", " \n"],
    )
    assert actual[0] == actual[1] > 0.7 and max(actual[2:4]) < 0.1
    assert 0 < actual[4] == actual[5] == actual[6] < 1


def test_training_is_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    first, second = (
        train_classifier(
            docs_df.repartition(num_partitions), labels_df, "quality", FAST_TRAINING
        )
        for num_partitions in (1, 7)
    )
    np.testing.assert_array_equal(first.embeddings, second.embeddings)


def test_multiclass_classification(spark):
    styles = [("ab", "ba"), ("xy", "yx"), ("mn", "nm")]
    docs_df = documents(
        spark, [(i, generate_text(i, 20, styles[i % 3])) for i in range(30)]
    )
    labels_df = table(spark, [(i, i % 3) for i in range(30)], LABELS_SCHEMA)
    classifier = train_classifier(
        docs_df, labels_df, "quality", TrainingSettings(classes=3, updates=600)
    )
    assert scores(
        spark, classifier, [generate_text(99, 20, style) for style in styles], 2
    ) == pytest.approx([0, 0, 1], abs=0.1)


def test_empty_training_set_yields_uniform_probabilities(spark, examples):
    classifier = train_classifier(documents(spark, []), examples[1], "quality")
    assert scores(spark, classifier, ["any text", None]) == [0.5, 0.5]
    assert scores(spark, classifier, []) == []
