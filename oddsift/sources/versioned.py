"""Merge-on-read Parquet tables. Each version gets its own directory, so writes leave earlier versions intact."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import collect_set, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from oddsift.sources import files
from oddsift.sources.tables import TableFolder

# Maps each partition to the directories that contain its rows.
PartitionFolders = dict[str, list[str]]

_INDEX_FILE = "_partitions.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a snapshot plus subsequent changes per partition. Without keys, changes are append-only.

    ``partition`` is a SQL expression that evaluates to a date or number and must be constant for a given key. Each
    version has a manifest of every partition's directories, which readers use for partition pruning.

    A version becomes visible only once committed. Rewriting a version replaces it, so a step that reads the table
    ``before`` its own version is idempotent: it can be retried without losing or duplicating rows. Directories not
    in the latest manifest are no longer read, and their cleanup is left to the storage retention policy.
    """

    folder: TableFolder
    columns: str
    keys: Sequence[str] = ()
    partition: str = "0"

    def write_snapshot(self, df: DataFrame, version: int) -> None:
        """Write a full snapshot of the table."""
        self._write_partitions(df, version, untouched={})

    def write_changes(
        self, df: DataFrame, version: int, removed: Column | None = None
    ) -> None:
        """Upsert rows by key, or delete the key where ``removed`` is true."""
        name, (_, manifest) = f"changes_{version}", self._state(before=version)
        metadata = {
            "_version": lit(version).cast("long"),
            "_removed": lit(False) if removed is None else removed,
        }
        observed_df, observation = self._observed(
            df.withColumns(metadata).select(*self._names, *metadata)
        )
        self.folder.write_parquet(name, observed_df.drop("_part"))
        self._finish(
            name,
            manifest
            | {
                part: [*manifest.get(part, ()), name]
                for part in observation.get["parts"]
            },
        )

    def latest_version(self) -> int | None:
        return self._state()[0]

    def read(
        self,
        before: int | None = None,
        partitions: Callable[[str], bool] = lambda _: True,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key in the selected ``partitions``, optionally prior to version ``before``.

        ``only`` filters the stored rows before the merge. If it keeps a row, it must keep all later rows for that key.
        """
        manifest = {
            part: folders
            for part, folders in self._state(before)[1].items()
            if partitions(part)
        }
        all_folders = {name for folders in manifest.values() for name in folders}
        change_folders = {name for name in all_folders if name.startswith("changes")}
        snapshot = only(self._scan(all_folders - change_folders, self.columns))
        if not change_folders:
            return snapshot
        changes = self._scan(
            change_folders, f"{self.columns}, _version long, _removed boolean"
        )
        changes = only(
            changes.filter(f"{self._part} IN ({', '.join(map(repr, manifest))})")
        )
        if not self.keys:
            return snapshot.unionByName(changes.select(self._names))
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        upserts = (
            changes.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _removed")
            .select(self._names)
        )
        return (
            upserts.unionByName(snapshot.join(changes, list(self.keys), "left_anti"))
            if all_folders - change_folders
            else upserts
        )

    def compact(self) -> None:
        """Merge accumulated changes into new partition snapshots. Partitions without changes are not rewritten."""
        version, manifest = self._state()
        unchanged = {
            part: folders
            for part, folders in manifest.items()
            if not folders[-1].startswith("changes")
        }
        if len(unchanged) < len(manifest):
            self._write_partitions(
                self.read(partitions=lambda part: part not in unchanged),
                version,
                unchanged,
            )

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def _part(self) -> str:
        return f"nvl(string({self.partition}), 'none')"

    def _observed(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        observation = Observation()
        with_partition = df.withColumn("_part", expr(self._part))
        return (
            with_partition.observe(observation, collect_set("_part").alias("parts")),
            observation,
        )

    def _write_partitions(
        self, df: DataFrame, version: int, untouched: PartitionFolders
    ) -> None:
        name = f"snapshot_{version}"
        df = df.select(self._names)
        if not self.partition.isdigit():
            df = df.repartitionByRange(expr(self._part), *(self.keys or self._names))
        observed_df, observation = self._observed(df)
        self.folder.write_parquet(name, observed_df, partition_by=["_part"])
        self._finish(
            name,
            untouched
            | {part: [f"{name}/_part={part}"] for part in observation.get["parts"]},
        )

    def _finish(self, name: str, manifest: PartitionFolders) -> None:
        files.write_text(
            self.folder.spark,
            files.join(self.folder.path, name, _INDEX_FILE),
            json.dumps(manifest),
        )

    def _state(self, before: int | None = None) -> tuple[int | None, PartitionFolders]:
        """Return the latest committed version and its manifest, trying ``before - 1`` first to avoid a listing."""
        spark = self.folder.spark

        def iter_versions_descending() -> Iterable[int]:
            if before:
                yield before - 1
            matches = (
                re.fullmatch(r"(?:snapshot|changes)_(\d+)", n)
                for n in files.list_children(spark, self.folder.path)
            )
            versions = {int(match[1]) for match in matches if match}
            yield from sorted(
                (
                    version
                    for version in versions
                    if before is None or version < before - 1
                ),
                reverse=True,
            )

        for version in iter_versions_descending():
            for name in (f"snapshot_{version}", f"changes_{version}"):
                manifest_path = files.join(self.folder.path, name, _INDEX_FILE)
                if self.folder.has(name) and files.exists(spark, manifest_path):
                    with suppress(json.JSONDecodeError):
                        return version, json.loads(
                            files.read_text(spark, manifest_path)
                        )
        return None, {}

    def _scan(self, folders: set[str], ddl: str) -> DataFrame:
        if not folders:
            return self.folder.spark.createDataFrame([], ddl).limit(0)
        return self.folder.spark.read.schema(ddl).parquet(
            *(files.join(self.folder.path, n) for n in sorted(folders))
        )
