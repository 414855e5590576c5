"""Read records from multiple CSV files with different headers.

Spark's CSV source applies a single header to every file in a scan. This module resolves columns against each file's
own header, whether the files are in a directory or stored as values in a table. Header matching ignores order and
case. Missing columns and cells become null; unknown columns, extra cells and empty lines are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    transform,
    translate,
    when,
)

from oddsift.functions.text import literal
from oddsift.operators.joins import LookupTable

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers never backtrack, so these run in linear time and constant stack space for any cell length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    pattern: str = "*",
) -> DataFrame:
    """Read the CSV files under ``paths``, returning ``file_name`` and the lowercase ``columns`` as strings.

    Files are streamed, so there is no size limit. A first pass extracts each file's header and detects multiline
    cells. If there are none, large files are split across tasks. Otherwise each file is read by a single task, and
    the records are repartitioned if there are fewer files than cores.
    """
    paths = list(map(str, paths))
    listing_options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    file_name = col("_metadata.file_path").alias("file_name")
    lines = spark.read.options(lineSep="\n", **listing_options).text(paths)
    numbered_lines = lines.select(
        file_name, "value", monotonically_increasing_id().alias("place")
    )
    file_summaries = (
        numbered_lines.filter(~col("value").isin("", "\r"))
        .groupBy("file_name")
        .agg(
            min_by("value", "place").alias("line"),
            bool_or(regexp_count("value", lit('"')) % 2 == 1).alias("_broken_lines"),
        )
    )
    header = _parse_header(rtrim(ltrim("line", lit(_BYTE_ORDER_MARK)), lit("\r")))
    headers = file_summaries.withColumns(
        {"_header": header, "_crlf": col("line").endswith("\r")}
    )
    headers = LookupTable.store(
        headers.select(
            "file_name",
            _column_indices(columns),
            "_crlf",
            "_broken_lines",
            size("_header").alias("_width"),
        ),
        width=F.max("_width"),
        broken_lines=bool_or("_broken_lines"),
        files=count("*"),
    )

    cell_columns = [f"_c{i}" for i in range(headers.measured["width"] or 1)]
    reader = spark.read.options(
        multiLine=bool(headers.measured["broken_lines"]),
        **CSV_OPTIONS,
        **listing_options,
    )
    records = reader.csv(
        paths, schema=", ".join(f"{name} string" for name in cell_columns)
    )
    records = records.select(file_name, array(*cell_columns).alias("_cells"))
    parallelism = spark.sparkContext.defaultParallelism
    if headers.measured["broken_lines"] and headers.measured["files"] < parallelism:
        records = records.repartition(parallelism)
    trimmed_cells = expr(
        r"if(_crlf, transform(_cells, cell -> trim(TRAILING '\r' FROM cell)), _cells)"
    )
    return (
        headers.attach(records, ["file_name"])
        .filter(r"NOT (_cells[0] <=> '\r' AND size(array_compact(_cells)) = 1)")
        .withColumn("_cells", explode(array(trimmed_cells)))
        .select("file_name", *_cells_by_name(columns))
    )


def parse_csv_records(
    files_df: DataFrame, file_col: str, text_col: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the CSV file contents in ``text_col``, returning ``file_col`` and the lowercase ``columns`` as strings.

    Records are repartitioned before their cells are parsed, so that one large file does not cause a straggler task.
    """
    lines = regexp_extract_all(
        ltrim(text_col, lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 1
    )
    return (
        files_df.select(file_col, array_remove(lines, "").alias("_lines"))
        .withColumn("_header", explode(array(_parse_header(get("_lines", 0)))))
        .select(file_col, _column_indices(columns), "_lines")
        .select(file_col, "_at", posexplode("_lines").alias("_line_no", "_line"))
        .filter("_line_no > 0")
        .repartition(file_col, "_line_no")
        .withColumn("_cells", explode(array(_parse_cells(col("_line")))))
        .select(file_col, *_cells_by_name(columns))
    )


def _parse_header(line: Column) -> Column:
    return transform(
        _parse_cells(line),
        lambda name: translate(name, ascii_uppercase, ascii_lowercase),
    )


def _column_indices(columns: Sequence[str]) -> Column:
    name_literals = ", ".join(map(literal, columns))
    return expr(
        f"transform(array({name_literals}), name -> int(array_position(_header, name)) - 1) AS _at"
    )


def _cells_by_name(columns: Sequence[str]) -> list[Column]:
    return [
        expr(f"get(_cells, _at[{i}])").alias(name) for i, name in enumerate(columns)
    ]


def _parse_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Callers explode this from a one-element array so it is evaluated only once."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1),
        unquote,
    )
