from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from oddsift.llm import queries
from oddsift.llm.mixing import weights_by_source, plan_mix, cyclic_weights
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, read_sample_table
from tests.support import collect_rows


def test_sample_corpus_mix_matches_weighted_fair_queue(spark, samples):
    docs = read_sample_table(samples, "documents")
    sort_keys_df = queries.read_table(spark, samples, "documents").selectExpr(
        "doc_id", "xxhash64(1, doc_id, text)"
    )
    sort_keys = dict(sort_keys_df.collect())
    sizes = {doc["doc_id"]: len(brute_force.split_words(doc["text"])) for doc in docs}
    totals = Counter()
    for doc in docs:
        totals[doc["source"]] += sizes[doc["doc_id"]]
    budget = 1.5 * totals.total()
    targets = brute_force.water_filling_targets(
        totals, dict(zip(sorted(totals), cycle([3, 1, 2]))), budget, 2
    )
    running_totals = Counter()
    queue = []
    sampled_sizes = Counter()
    for doc in sorted(docs, key=lambda doc: sort_keys[doc["doc_id"]]) * 2:
        running_totals[doc["source"]] += sizes[doc["doc_id"]]
        queue.append(
            (
                running_totals[doc["source"]] / targets[doc["source"]],
                doc["source"],
                doc["doc_id"],
            )
        )
    for *_, doc_id in sorted(queue):
        budget -= sizes[doc_id]
        sampled_sizes[doc_id] += sizes[doc_id] * (budget >= 0)

    actual = {
        row["doc_id"]: row for row in collect_rows(queries.source_mix(spark, samples))
    }
    assert len(actual) == len(docs)
    for doc in docs:
        doc_id, source = doc["doc_id"], doc["source"]
        expected = [
            doc_id,
            sizes[doc_id],
            totals[source],
            pytest.approx(targets[source]),
            sampled_sizes[doc_id],
        ]
        assert list(actual[doc_id].values())[:5] == expected


def test_mix_is_deterministic_and_handles_edge_cases_and_skew(spark):
    sources = ["hot"] * 5 + ["", "ﬁ", "😀", None]
    rows = [(i, generate_text(i, 5 + i % 9), None, sources[i % 9]) for i in range(900)]
    rows += [
        rows[0],
        (None, "no id", None, "hot"),
        (901, None, None, "silent"),
        (902, " ", None, "hot"),
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, cyclic_weights(3, 1, 2), budget_share=1.5)
    report = mix.report().collect()
    source_by_id = {row[0]: row[3] for row in rows}
    totals, sampled_sizes = Counter(), Counter()
    for row in report:
        totals[source_by_id[row.doc_id]] += row.size
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    weights = {"": 3, "hot": 1, "silent": 2, "ﬁ": 3, "😀": 1, None: 2}
    targets = brute_force.water_filling_targets(
        totals, weights, 1.5 * totals.total(), 2
    )
    assert len(report) == len(rows) and all(0 <= row.copies <= 2 for row in report)
    assert all(
        row.target == pytest.approx(targets[source_by_id[row.doc_id]]) for row in report
    )
    assert dict(sampled_sizes) == pytest.approx(targets, abs=14)

    rerun_df = plan_mix(
        docs_df.repartition(7), cyclic_weights(3, 1, 2), budget_share=1.5
    ).documents()
    assert rerun_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in rerun_df.collect()) == Counter(
        r.doc_id for r in report for _ in range(r.copies)
    )


def test_handles_named_weights_custom_sizes_and_over_budget_document(spark):
    rows = [(i, None, None, "abc"[i % 3], 10) for i in range(300)] + [
        (300, "x " * 200_000, None, "huge", 3000)
    ]
    weights = weights_by_source({"a": 3, "b": 1, "huge": 1})
    mix = plan_mix(
        documents(spark, rows),
        weights,
        budget_share=0.2,
        max_epochs=1,
        size=col("n_chars"),
    )
    assert Counter(row.source for row in mix.documents().collect()) == {
        "a": 90,
        "b": 30,
    }


def test_empty_input_returns_no_rows(spark):
    mix = plan_mix(documents(spark, []), cyclic_weights(1))
    assert mix.report().collect() == mix.documents().collect() == []
