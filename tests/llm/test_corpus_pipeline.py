from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from oddsift.llm.queries import TOKENIZER
from oddsift.llm.tokens import resolve_tokenizer_path
from oddsift.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import table

# Covers a null in each column, an empty and a very long text, a duplicate row, and distinct rows with the same text.
EDGE_CASE_ROWS = [
    (1, None, "xx", "a", 0),
    (2, "", "xx", "a", 0),
    (3, generate_text(3, 60_000), None, "a", None),
    (4, generate_text(4, 30), "xx", None, 1),
    (4, generate_text(4, 30), "xx", None, 1),
    (5, generate_text(4, 30), "xx", "b", 1),
    (None, generate_text(6, 30), "xx", "b", 1),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return materialize(documents(spark, EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_known_languages, [2, 3, 4, 5, 6]),
        (corpus_pipeline.drop_near_duplicates, [0, 1, 2, 3, 6, 7]),
        (corpus_pipeline.mask_secrets, range(8)),
    ],
)
def test_cleaning_stage_handles_edge_cases(spark, odd_docs, stage, kept):
    result_df = stage(spark, odd_docs, "unused")
    assert result_df.dtypes == odd_docs.dtypes
    assert Counter(row[:5] for row in result_df.collect()) == Counter(
        EDGE_CASE_ROWS[i] for i in kept
    )


def test_mixing_stage_handles_edge_cases(spark, odd_docs):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, "unused")
    output_counts = Counter(row[:5] for row in mixed_df.collect())
    input_counts = Counter(EDGE_CASE_ROWS)
    assert (
        mixed_df.dtypes == odd_docs.dtypes
        and output_counts <= input_counts + input_counts
    )
    # The budget fits one copy of the long text and two copies of the others.
    assert [output_counts[row] // input_counts[row] for row in EDGE_CASE_ROWS[2:7]] == [
        1,
        2,
        2,
        2,
        2,
    ]
    sort_keys = dict(
        odd_docs.selectExpr("doc_id", "xxhash64(1, doc_id, text)").collect()
    )
    assert [output_counts[row] for row in EDGE_CASE_ROWS[:2]] == [
        sort_keys[doc_id] < sort_keys[3] for doc_id in (1, 2)
    ]


def test_packing_stage_handles_edge_cases(spark, odd_docs):
    chunks = corpus_pipeline.pack_sequences(spark, odd_docs, "unused").collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {chunk.length for chunk in chunks if chunk.doc_id in (1, 2)} == {1}
    assert {(chunk.doc_id, chunk.length) for chunk in chunks if chunk.piece > 0} == {
        (3, 2048)
    }
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(40)}
    edge_case_texts = {
        100: None,
        101: "12 34",
        102: "совсем другой язык",
        103: clean_texts[1],
        104: replace_random_words(clean_texts[2], 1, 1),
        # Dummy password, not a real credential.
        105: f"{generate_text(105, 80)} password: hunter2222",
        106: generate_text(106, 3000),
    }
    texts = clean_texts | edge_case_texts
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id in clean_texts else None,
            ["a", None][doc_id % 2],
            -1,
        )
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[0]])
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in results[stage_name])

    assert get_doc_ids("language_id") == [0, *clean_texts, 103, 104, 105, 106]
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("secret_scan")
        == [*clean_texts, 105, 106]
    )
    (masked_row,) = set(results["secret_scan"]) - set(results["near_dedup"])
    assert (
        masked_row.text == f"{generate_text(105, 80)} password: [SECRET]"
        and masked_row.n_chars == len(masked_row.text)
    )
    assert (
        set(results["source_mix"]) <= set(results["secret_scan"])
        and len(get_doc_ids("source_mix")) > len(clean_texts) + 2
    )
    assert sorted(
        row.doc_id for row in results["best_fit_packing"] if row.piece == 0
    ) == get_doc_ids("source_mix")


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.isEmpty()


def test_output_sequences_decode_to_output_documents(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 100), "xx", "only") for doc_id in range(30)]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.write_training_data(spark, str(tmp_path), str(tmp_path / "results"))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    decoded_texts = [
        tokenizer.decode(chunk[:-1])
        for row in spark.read.parquet(str(tmp_path / "results" / "sequences")).collect()
        for chunk in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    output_texts = [
        row.text
        for row in spark.read.parquet(str(tmp_path / "results" / "documents")).collect()
    ]
    assert sorted(decoded_texts) == sorted(output_texts) and len(output_texts) == 45
