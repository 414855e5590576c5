import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from oddsift.llm import queries, statements
from oddsift.llm.top_k import quantize, top_inner_products
from tests.llm import brute_force
from tests.llm.corpus import embeddings


def test_sample_embeddings_match_reference_sql(spark, samples):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{samples}/embeddings.parquet'")
    result_df = queries.find_highest_inner_products(spark, samples)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == sorted(
        connection.sql(statements.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    )


@pytest.mark.parametrize("slices, spread", [(2, 2), (3, 50), (9, 2**29)])
def test_multiple_blocks_with_ties_duplicates_and_large_values(spark, slices, spread):
    matrix = np.random.default_rng(slices).integers(-spread, spread + 1, (600, 7))
    matrix[::3], matrix[5] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(spark, vectors.items(), "long")
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 5 = 0"),
        embeddings_df,
        6,
        slices,
        block_size=40,
        batch_size=50,
    )
    assert sorted(result_df.collect()) == brute_force.top_k_neighbors(
        vectors, range(0, 600, 5), 6, np.matmul
    )


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (8, [1e300]),
        (None, [1.0]),
    ]
    rows = [
        (0, [1.0, -0.01]),
        (1, [-1.0, 1.0]),
        (1, [-1.0, 1.0]),
        (2, [0.5]),
        (3, []),
        *invalid_rows,
    ]
    quantized_df = embeddings(spark, rows).withColumn(
        "embedding", quantize(col("embedding"), 64)
    )
    result_df = top_inner_products(
        quantized_df.filter("vec_id % 4 = 0"), quantized_df, 20, block_size=1
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 64 * 32),
        (0, 2, 3, 0),
        (0, 3, 1, -64 * 64 - 64),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = embeddings(spark, [], "long")
    single_row_df = embeddings(spark, [(1, [1])], "long")
    assert (
        top_inner_products(empty_df, single_row_df, 3).collect()
        == top_inner_products(single_row_df, empty_df, 3).collect()
        == []
    )
