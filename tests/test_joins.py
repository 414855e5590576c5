import pytest
from pyspark.sql.functions import spark_partition_id

from oddsift.operators.joins import join_facts_to_dimension, lookup, reindex_by_keys
from tests.support import NO_BROADCAST_CONF, assert_same_rows, settings, table


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one join key and a third have a null key."""
    return spark.range(0, 9000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "1 AS part"
    )


@pytest.fixture
def values(spark):
    return spark.range(5000).selectExpr(
        "nullif(id, 0) AS key", "1 AS part", "id * 2 AS value"
    )


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_lookup_matches_left_join_with_and_without_broadcast(
    spark, rows, values, limits, keys
):
    values = values.select(*keys, "value")
    with settings(spark, limits):
        assert_same_rows(lookup(rows, values, keys), rows.join(values, keys, "left"))


def test_lookup_avoids_partition_skew_from_hot_and_null_keys(spark, rows, values):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(rows, values, ["key", "part"]).withColumn(
            "task", spark_partition_id()
        )
        assert (
            max(row["count"] for row in joined_df.groupBy("task").count().collect())
            < 9000 / 6
        )


def test_unmatched_dimension_row_has_zero_counts_and_null_sums(spark):
    facts_df = table(spark, [(0, 2, 9.5), (7, 1, 1.0)], "id long, n long, total double")
    joined_df = join_facts_to_dimension(spark.range(2), facts_df, "id", ["n"])
    assert sorted(joined_df.collect()) == [(0, 2, 9.5), (1, 0, None)]


def test_reindex_returns_exactly_the_given_keys_in_order(spark):
    summary_df = table(
        spark, [("H", 1), ("x", 2), (None, 3), ("L", 4)], "risk string, n long"
    )
    assert reindex_by_keys(summary_df, "risk", ["L", "M", "H"]).collect() == [
        ("L", 1, 4),
        ("M", 2, None),
        ("H", 3, 1),
    ]
