from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from oddsift.operators.ordering import (
    TERTILES,
    sample_rows,
    first_per_key,
    running_totals,
    top_rows,
    with_tertiles,
)
from tests.support import assert_same_rows, collect_column, table


def test_running_totals_accumulate_across_partitions(spark):
    rng = Random(1)
    rows = [
        (
            i,
            rng.choice(["hot", "hot", None, f"g{i % 40}"]),
            rng.choice([None, 1, 5, -2]),
        )
        for i in range(3000)
    ]
    totals, expected = {}, []
    for i, group, weight in sorted(rows, key=lambda row: -row[0]):
        if weight is not None:
            totals[group] = totals.get(group, 0) + weight
        expected.append(
            {"id": i, "group": group, "weight": weight, "total": totals.get(group)}
        )
    df = table(spark, rows, "id int, group string, weight int")
    assert_same_rows(
        running_totals(df, {"total": "weight"}, [desc("id")], by=["group"]), expected
    )


def test_running_totals_split_single_group_across_partitions(spark):
    totals_df = running_totals(
        spark.range(20_000).selectExpr("id", "'only' AS group"),
        {"n": "1"},
        ["id"],
        by=["group"],
    )
    partition_sizes = [
        row["count"]
        for row in totals_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 20_000 / 3
    assert totals_df.filter("n != id + 1").isEmpty()


@pytest.mark.parametrize(
    "count, sizes",
    [
        (1, [1, 0, 0]),
        (2, [1, 0, 1]),
        (4, [1, 1, 2]),
        (5, [2, 1, 2]),
        (10_000, [3333, 3333, 3334]),
    ],
)
def test_tertile_sizes(spark, count, sizes):
    labels = collect_column(
        with_tertiles(
            spark.range(count).selectExpr("id", "id DIV 3 AS x"), {"third": "x"}, "id"
        ),
        "third",
    )
    assert labels == [
        label for label, size in zip(TERTILES, sizes) for _ in range(size)
    ]


def test_top_rows_breaks_ties_by_secondary_sort_key(spark):
    df = table(spark, [(3, 1.0), (1, 1.0), (2, 2.0), (4, 0.0)], "id int, score double")
    assert collect_column(
        top_rows(df, 3, [desc("score"), "id"]), "id", order="rank"
    ) == [2, 1, 3]


def test_first_per_key_applies_limit_before_shuffle(spark, capsys):
    limited_df = first_per_key(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], count=2
    )
    limited_df.explain()
    assert "Partial" in next(
        line
        for line in reversed(capsys.readouterr().out.splitlines())
        if "WindowGroupLimit" in line
    )
    assert collect_column(limited_df, "id") == [0, 1, 2, 3]


def test_sample_rows_returns_uniform_sample_of_exact_size(spark):
    sampled_rows = sample_rows(
        spark.range(50_000), "id", 2000, 50_000, seed=1, name="place"
    ).collect()
    assert sorted(row.place for row in sampled_rows) == list(range(2000))
    assert all(
        320 < count < 480
        for count in Counter(row.id // 10_000 for row in sampled_rows).values()
    )
