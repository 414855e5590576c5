"""Materialize intermediate tables in the cluster's shared storage.

Reused results are written as Parquet under ``spark.checkpoint.dir``. This truncates their lineage, tolerates executor
loss and allows column pruning on each read. All tables go in a single uniquely named directory, which is deleted
when the application exits.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from oddsift.errors import JobError
from oddsift.session import CHECKPOINT_SETTING, is_local
from oddsift.sources import files

# Intermediate tables are mostly IDs and doubles, so dictionary encoding does not help. They need no _SUCCESS marker.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    files.SUCCESS_MARKER_OPTION: "false",
}
# Record and feature tables have many repeated values, so a little extra CPU time makes them much smaller.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", files.SUCCESS_MARKER_OPTION: "false"}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the scratch directory."""
    return files.join(
        _temporary_folder.get() or _application_folder(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def materialize(
    df: DataFrame, path: str | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once. If given, ``path`` must not exist yet.

    Set ``compact`` to use less disk space at the cost of a somewhat slower write.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.options(
        **(_COMPACT_WRITE_OPTIONS if compact else _FAST_WRITE_OPTIONS)
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(
    df: DataFrame, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return materialize(observed_df, compact=compact), observation.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_observed(df, rows=count("*"))
    return materialized_df, metrics["rows"]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit."""
    folder = new_scratch_path(spark, "step")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs, hadoop_path = files.resolve(spark, folder)
        fs.delete(hadoop_path, True)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], compact: bool = False
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate tables it created."""
    result_path = new_scratch_path(spark)
    with temporary_tables(spark):
        return materialize(build_df(), result_path, compact)


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        shared_root = _shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_root)
        if key not in _application_folders:
            folder = files.join(shared_root, f"oddsift-{uuid.uuid4().hex}")
            fs, hadoop_path = files.resolve(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = folder
        return _application_folders[key]


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse unless it is on local disk in a cluster."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if files.resolve(spark, warehouse_dir)[0].getScheme() == "file" and not is_local(
        spark
    ):
        raise JobError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
    return warehouse_dir
