"""Shared streaming job infrastructure: the file source, checkpointing and historical replay.

Late records must never be dropped, so there is no watermark and Spark's state store would grow without bound. Jobs
keep their state in Parquet tables instead. Each micro-batch reads the affected partitions as of the previous version
and writes one new version of each table. Spark retries an incomplete batch with the same records and batch ID, so
retries overwrite the same versions and are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from oddsift.errors import JobError
from oddsift.functions.temporal import timestamp_literal
from oddsift.sources.schemas import SOURCE_TABLES
from oddsift.sources.scratch import materialize, new_scratch_path, temporary_tables
from oddsift.sources.tables import TableFolder
from oddsift.sources.versioned import VersionedTable


class Batch(NamedTuple):
    """A micro-batch's deduplicated records, with their event date in ``day``, and the table version to write."""

    rows: DataFrame
    days: Sequence[date]
    version: int

    def near(self, margin: int = 0) -> Callable[[str], bool]:
        """Return a predicate matching daily partitions within ``margin`` days of any record in the batch."""
        days = {
            str(day + timedelta(days=offset))
            for day in self.days
            for offset in range(-margin, margin + 1)
        }
        return days.__contains__


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a directory. Tables and the checkpoint go in ``folder``."""

    source: str
    event_col = "txn_datetime"
    arrival_col = "posted_at"
    batches_per_compaction = 200

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = TableFolder(spark, str(folder), "stream")
        self.tables: list[VersionedTable] = []
        self._resumed = False

    def relevant(self, records: DataFrame) -> DataFrame:
        """Select the source rows and columns that the job needs. Must be idempotent."""
        return records

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Write this batch's version of each table, computed from its records and earlier table versions."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if set; otherwise process available files and stop."""
        self._resumed = False
        reader = self.spark.readStream.schema(SOURCE_TABLES[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        records = self.relevant(reader.parquet(str(input_dir))).withColumn(
            "day", col(self.event_col).cast("date")
        )
        writer = records.writeStream.foreachBatch(self._on_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=self.folder.table_path("checkpoint"))

    def replay(self, history: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Backfill a new job from ``history`` in chunks ordered by arrival time, restarting the query for each."""
        input_dir = self.folder.table_path("replayed")
        arrival_time = col(self.arrival_col)
        bounds = history.agg(
            F.min(arrival_time).cast("string"), F.max(arrival_time).cast("string")
        ).first()
        if all(bounds):
            first, last = map(datetime.fromisoformat, bounds)
            step = (last - first + timedelta(seconds=1)) / num_chunks
            for start, end in pairwise(
                timestamp_literal(str(first + i * step)) for i in range(num_chunks + 1)
            ):
                chunk = history.filter((arrival_time >= start) & (arrival_time < end))
                self.relevant(chunk).write.parquet(input_dir, mode="append")
                self.start(input_dir).awaitTermination()
        return self.result()

    def _table(
        self, name: str, ddl: str, keys: Sequence[str] = (), partition: str = "0"
    ) -> VersionedTable:
        self.tables.append(
            VersionedTable(self.folder.subfolder(name), ddl, keys, partition)
        )
        return self.tables[-1]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version, observation = batch_id + 1, Observation()
        if not self._resumed and any(
            (table.latest_version() or 0) > version for table in self.tables
        ):
            raise JobError(
                f"the tables in {self.folder.path} are ahead of the checkpoint: start in a new folder"
            )
        self._resumed = True
        with temporary_tables(self.spark):
            # The batch is bound to the stream's private session. Materialize it and read it back in the job's session.
            path = new_scratch_path(self.spark, "batch")
            materialize(
                batch_df.distinct().observe(
                    observation, expr("collect_set(string(day)) AS days")
                ),
                path,
            )
            days = [date.fromisoformat(day) for day in observation.get["days"]]
            if days:
                self.apply(
                    Batch(
                        self.spark.read.schema(batch_df.schema).parquet(path),
                        days,
                        version,
                    )
                )
        if version % self.batches_per_compaction == 0:
            for table in self.tables:
                table.compact()
