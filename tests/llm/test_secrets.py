"""Tests for secret detection and masking. All credentials in this module are fake."""

import string
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from oddsift.llm import queries
from oddsift.llm.secrets import (
    build_training_samples,
    mask_spans,
    find_secret_spans,
    train_model,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, read_sample_table
from tests.support import collect_column, get_physical_plan, collect_rows, table

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2


@pytest.fixture(scope="module")
def model(spark, samples):
    return train_model(
        build_training_samples(
            queries.read_table(spark, samples, "documents"), max_docs=100
        )
    )


def evaluate_on_texts(spark, expression, texts):
    return collect_column(
        documents(spark, enumerate(texts)).select("doc_id", expression.alias("x")),
        "x",
        order="doc_id",
    )


def detect_spans(spark, model, texts):
    spans_per_text = evaluate_on_texts(
        spark, find_secret_spans(col("text"), model), texts
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, samples):
    findings_df = queries.scan_secrets(spark, samples)
    assert not any(
        operator in get_physical_plan(findings_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    rows_by_id = {row["doc_id"]: row for row in collect_rows(findings_df)}
    for doc in read_sample_table(samples, "documents"):
        row = rows_by_id.pop(doc["doc_id"])
        spans = [
            "%s:%d:%d" % span
            for span in brute_force.pattern_spans(doc["text"], whole_matches=True)
        ]
        assert row["base_sha256"] == sha256(
            ",".join(spans).encode()
        ).hexdigest() and row["spans"] == ",".join(spans)
        assert all(
            row[f"n_{kind}"] == row["spans"].count(kind)
            for kind in ("assign", "access", "hex")
        )
    assert not rows_by_id


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{HEX}"',
        "password=12345 api_key:123456",
        f"secret={ACCESS}",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = ["assign:2:35,hex:11:35", "assign:15:29", "assign:0:27,access:7:27", ""]
    actual = sorted(queries.scan_secrets(spark, str(tmp_path)).collect())
    assert [row.spans for row in actual] == expected
    assert [row.base_sha256 for row in actual] == [
        sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_pattern_spans_match_brute_force_on_edge_cases(spark, model):
    rng = Random(3)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "x.y-z",
        HEX,
        ACCESS,
        "AKIA",
    ]
    texts = [
        None,
        "",
        f'😀é Token = "{HEX}"',
        "token=token: skipped, as the short match consumes its name",
        f"secret=12345 secret=123456 {HEX[1:]} {ACCESS[:-1]} to\N{KELVIN SIGN}en=abcdefgh",
        "filler " * 100_000 + f"{HEX} " * 5000,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    for text, spans in zip(texts, detect_spans(spark, model, texts)):
        assert [
            span for span in spans if span[0] != "random"
        ] == brute_force.pattern_spans(text)
        assert spans == sorted(spans, key=lambda span: span[1])


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model, samples):
    rng = Random(4)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    words = [
        word
        for doc in read_sample_table(samples, "documents")[:50]
        for word in doc["text"].split()
        if word.isalpha()
    ]
    identifiers = [
        separator.join(rng.choices(words, k=6))
        for separator in ("", "_", "-", "/")
        for _ in range(50)
    ]
    spans_per_text = detect_spans(
        spark, model, [f"ü {token}." for token in keys + identifiers]
    )
    assert sum(spans == [("random", 2, 34)] for spans in spans_per_text[:200]) >= 195
    assert sum(map(bool, spans_per_text[200:])) <= 2


def test_log_likelihood_ratio_reflects_training_labels(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("", False),
        ("zz", None),
    ]
    model = train_model(
        table(spark, rows, "token string, is_random boolean"), smoothing=0.67
    )
    # Both classes share the first character. The next transition has probability 0.33 + 0.01 if seen in training
    # and 0.01 otherwise, giving ln(34) / 2 per character.
    ratios = evaluate_on_texts(
        spark, model.log_likelihood_ratio(col("text")), ["ab", "aa", "zz"]
    )
    assert ratios == pytest.approx([1.7632, -1.7632, 0], abs=1e-4)


def test_masking_merges_overlapping_spans(spark, model):
    texts = [None, "", "clean 😀", f"😀 token='{HEX}.x' and {ACCESS}", f"{HEX} {HEX}!"]
    assert evaluate_on_texts(
        spark,
        mask_spans(col("text"), find_secret_spans(col("text"), model), "#"),
        texts,
    ) == [
        *texts[:3],
        "😀 token='#' and #",
        "# #!",
    ]


def test_empty_training_corpus_yields_only_pattern_matches(spark):
    model = train_model(build_training_samples(documents(spark, [])))
    assert detect_spans(spark, model, [f"{HEX} qZ7xK2mPv9Lw4RtY8bNc"]) == [
        [("hex", 0, 24)]
    ]
    assert detect_spans(spark, model, []) == []
