"""Read source tables, and write and read job output tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from oddsift.errors import DataQualityError, JobError, MissingInputError
from oddsift.sources import files
from oddsift.sources.csv_text import CSV_OPTIONS, read_csv_files
from oddsift.sources.schemas import REQUIRED_COLUMNS, SOURCE_TABLES
from oddsift.sources.scratch import materialize
from oddsift.sources.typed_text import apply_schema, report_failed_cells


@dataclass(frozen=True)
class SourceFiles:
    """A source table stored as a single file or a directory of part files."""

    spark: SparkSession
    table: str
    path: str

    @classmethod
    def find(cls, spark: SparkSession, folder: str, table: str) -> SourceFiles:
        """Locate ``<table>.parquet`` in ``folder``, falling back to ``<table>.csv``."""
        candidates = [f"{table}.parquet", f"{table}.csv"]
        for path in (files.join(folder, name) for name in candidates):
            if files.exists(spark, path):
                return cls(spark, table, path)
        raise MissingInputError(
            f"source table {table} is missing: there is no {' or '.join(candidates)} in {folder}"
        )

    def listing(self) -> DataFrame:
        """List each file's ``path``, ``file_name`` and ``stamp`` (a hash of size and mtime) without opening it."""
        files_df = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        fingerprint_expr = "xxhash64(length, modificationTime) AS stamp"
        return files_df.selectExpr(
            "path", "_metadata.file_path AS file_name", fingerprint_expr
        )

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files with the declared schema, adding a ``file_name`` column.

        CSV columns are resolved against each file's own header. Unparseable cells become null with a warning,
        except in required columns, where they raise ``DataQualityError``.
        """
        schema = SOURCE_TABLES[self.table]
        if self.path.endswith(".parquet"):
            return (
                self.spark.read.schema(schema)
                .parquet(*paths)
                .selectExpr("*", "_metadata.file_path AS file_name")
            )
        return _read_csv_with_schema(
            self.spark, self.table, paths, schema, REQUIRED_COLUMNS
        ).drop("failed_columns")


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an entire source table with its declared schema."""
    source = SourceFiles.find(spark, folder, table)
    return source.read([source.path]).drop("file_name")


def read_sources(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_source(spark, folder, table) for table in tables]


def read_typed_csv(
    spark: SparkSession, path: str, ddl: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read an arbitrary CSV table with a DDL schema such as ``id int, at date``, adding ``failed_columns``."""
    if not files.exists(spark, path):
        raise MissingInputError(f"the table {path} does not exist")
    return _read_csv_with_schema(
        spark, str(path), [path], StructType.fromDDL(ddl.lower()), required_columns
    ).drop("file_name")


def _read_csv_with_schema(
    spark: SparkSession,
    table: str,
    paths: Sequence[str],
    schema: StructType,
    required_columns: Sequence[str],
) -> DataFrame:
    raw_df = read_csv_files(spark, paths, schema.names)
    parsed_df = materialize(
        apply_schema(raw_df, schema, keep=["file_name"], any_time_form=True)
    )
    failed_required = [
        name
        for name in report_failed_cells(parsed_df, table)
        if name in required_columns
    ]
    if failed_required:
        raise DataQualityError(
            f"{table} has unreadable cells in {', '.join(failed_required)}, which may never be null"
        )
    return parsed_df.select(*schema.names, "file_name", "failed_columns")


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write CSV with a header and nulls as empty cells, so that ``read_source`` can read it back losslessly."""
    writer.options(**CSV_OPTIONS).csv(str(path))


@dataclass(frozen=True)
class TableFolder:
    """The output directory for one job's tables. Each write overwrites only the named table."""

    spark: SparkSession
    path: str
    written_by: str

    def subfolder(self, name: str) -> TableFolder:
        return TableFolder(self.spark, self.table_path(name), self.written_by)

    def table_path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a plain table name")
        return files.join(self.path, name)

    def has(self, name: str) -> bool:
        return files.is_complete(self.spark, self.table_path(name))

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        self._writer(name, df).partitionBy(*partition_by).parquet(
            self.table_path(name), compression="snappy"
        )
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and nulls as empty cells, and return the stored table."""
        write_csv(self._writer(name, df), self.table_path(name))
        return self.read_csv(name, df.schema)

    def read_parquet(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.require(name))

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a CSV output table. Without a schema, column names come from the header and all values are strings."""
        reader = self.spark.read.options(
            multiLine=True, enforceSchema=False, **CSV_OPTIONS
        )
        return reader.csv(self.require(name), schema=schema)

    def require(self, name: str) -> str:
        """Return the table's path, raising ``MissingInputError`` if it is missing or incomplete."""
        require_tables({self: [name]})
        return self.table_path(name)

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        path = self.table_path(name)
        unexpected = [
            entry
            for entry in files.list_children(self.spark, path)
            if not entry.startswith(("part-", "_", "."))
        ]
        if unexpected:
            raise JobError(
                f"{path} holds {unexpected[0]}, so it is not an earlier table and will not be replaced"
            )
        return df.write.mode("overwrite").option(files.SUCCESS_MARKER_OPTION, "true")


def require_tables(tables_by_folder: Mapping[TableFolder, Sequence[str]]) -> None:
    """Fail with the stages to run first if any of the tables is absent or half-written."""
    missing = [
        (folder, name)
        for folder, names in tables_by_folder.items()
        for name in names
        if not folder.has(name)
    ]
    if missing:
        paths = ", ".join(folder.table_path(name) for folder, name in missing)
        stages = " and ".join(
            dict.fromkeys(f"'{folder.written_by}'" for folder, _ in missing)
        )
        raise MissingInputError(f"missing {paths}: run {stages} first")
