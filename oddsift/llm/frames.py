"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from oddsift.functions.text import quoted

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return col(quoted(name))


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to reduce disk and memory usage.

    Spark deletes each step's shuffle files once its output is materialized, and limits the Arrow batches sent to
    Python to a few megabytes.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    for name, value in _LOW_FOOTPRINT_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def sample_training_rows(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows whose untruncated ``text`` values total at most ``max_bytes``.

    Adds a row hash as ``ticket`` and selects the smallest hashes, so the sample does not depend on partitioning.
    """
    size = coalesce(octet_length("text"), lit(0))
    hashed_df = df.filter(size <= max_bytes).withColumn("ticket", xxhash64(*df.columns))
    sample = (
        hashed_df.select("ticket", size.alias("size"))
        .distinct()
        .orderBy("ticket")
        .limit(max_rows)
        .collect()
    )
    selected_hashes = [
        row.ticket
        for row, total in zip(sample, accumulate(row.size for row in sample))
        if total <= max_bytes
    ]
    return hashed_df.filter(
        col("ticket") <= lit(max(selected_hashes, default=None))
    ).dropDuplicates(["ticket"])
