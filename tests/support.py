"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from oddsift.operators.joins import BROADCAST_SETTING
from oddsift.queries import sql
from oddsift.queries.catalog import QUERIES
from oddsift.sources.schemas import SOURCE_TABLES, to_ddl

NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
RESULT_COLUMNS = {
    name: " ".join(columns)
    for name, *columns in map(
        str.split,
        Path(__file__).with_name("result_columns.txt").read_text().split("\n\n"),
    )
}


class Dataset:
    """A directory of source tables. Query results are cached across tests, so each query runs only once."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.results = {}
        self.database = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self.database.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def run(self, *query_names: str) -> Dataset:
        """Run uncached queries concurrently, since a single query on small tables leaves most cores idle."""
        with ThreadPoolExecutor(4) as pool:
            for query_name in set(query_names) - set(self.results):
                self.results[query_name] = pool.submit(
                    lambda name: QUERIES[name](self.spark, self.folder).toArrow(),
                    query_name,
                )
        return self

    def result(self, query_name: str) -> pa.Table:
        """Return the query result after validating column order and types against its declared schema, if any."""
        result = self.run(query_name).results[query_name].result()
        schema_ddl = to_ddl(from_arrow_schema(result.schema, prefer_timestamp_ntz=True))
        assert schema_ddl == RESULT_COLUMNS.get(query_name, schema_ddl)
        return result

    def rows(self, query_name: str) -> list[dict]:
        return self.result(query_name).to_pylist()

    def by_id(self, query_name: str) -> dict:
        id_col = self.result(query_name).column_names[0]
        return {row[id_col]: row for row in self.rows(query_name)}

    def stated(self, name: str) -> list[dict]:
        """Run the named reference SQL statement in DuckDB and return its rows."""
        if name in sql.names(given_scores=True):
            self.run(*sql.SCORE_TABLES)
            for score_table in sql.SCORE_TABLES:
                self.database.register(score_table, self.result(score_table))
        return self.select(sql.render_statement(name))

    def select(self, statement: str) -> list[dict]:
        relation = self.database.sql(statement)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def table(spark, rows, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_source(
    folder: Path, name: str, rows: list[dict], file_name: str | None = None
) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[name])),
        folder / f"{file_name or name}.parquet",
    )
    return folder


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str, order: str = "id") -> list:
    return [row[name] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that rows match in any order, comparing floats within the tolerance and other values exactly."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list[str]:
        normalized = [
            str(row[name].normalize() if isinstance(row[name], Decimal) else row[name])
            for name in actual[0]
        ]
        return [
            text for name, text in zip(actual[0], normalized) if name not in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in actual_row.items():
            if name in float_cols and None not in (value, expected_row[name]):
                matches = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                matches = value == expected_row[name]
            assert (
                matches
            ), f"{name} is {value!r}, not {expected_row[name]!r}, in {actual_row}"


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
