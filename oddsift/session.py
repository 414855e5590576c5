"""Helpers for Spark session setup, repartitioning and concurrent job submission."""

from __future__ import annotations

import contextvars
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_CORE = 1_000_000


def session_builder() -> SparkSession.Builder:
    """Settings that suit the jobs. Master, memory and ``spark.checkpoint.dir`` are left to the deployment.

    A detection run generates more classes than Spark caches by default, and would keep compiling them anew.
    """
    return (
        SparkSession.builder.appName("oddsift")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def start_session() -> SparkSession:
    """Get or create the session for a CLI command. In local mode, default to one shuffle partition per core."""
    spark = session_builder().getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def repartition_small_table(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a small table with fewer input files than cores, to parallelize expensive per-row operations."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if row_count < num_cores * _ROWS_PER_CORE and len(df.inputFiles()) < num_cores
        else df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, to parallelize writing wide rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.select().rdd.getNumPartitions() < num_cores
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps concurrently. Return their results in input order, or raise the first exception."""
    return [future.result() for future in _run_all(spark, steps)]


def try_run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> tuple[dict[str, Any], list[str]]:
    """Like ``run_concurrently``, but log failures instead of raising. Return results by name and failed step names."""
    results, failed_steps = {}, []
    for name, future in zip(steps, _run_all(spark, list(steps.values()))):
        if future.exception() is None:
            results[name] = future.result()
        else:
            log.error("%s failed", name, exc_info=future.exception())
            failed_steps.append(name)
    return results, failed_steps


def _run_all(spark: SparkSession, steps) -> list[Future]:
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
