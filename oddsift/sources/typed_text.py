"""Parse string columns into their declared types and report parse failures."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit
from pyspark.sql.types import StringType, StructType

from oddsift.functions.parsing import parse_cell
from oddsift.functions.text import literal, quoted

log = logging.getLogger(__name__)


def apply_schema(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str | Column] = (),
    any_time_form: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, the ``schema`` columns matched by name and parsed, and ``failed_columns``.

    Missing columns, empty cells and unparseable cells all become null, but only unparseable cells count as failures.
    ``failed_columns`` is a sorted, comma-separated list of the columns that failed to parse in each row.
    """
    df = df.select(
        "*",
        *(
            lit(None).cast("string").alias(c)
            for c in schema.names
            if c not in df.columns
        ),
    )
    typed_columns = sorted(
        field.name for field in schema if not isinstance(field.dataType, StringType)
    )
    parsed_df = df.select(
        *keep,
        *(
            parse_cell(field.name, field.dataType, any_time_form).alias(field.name)
            for field in schema
        ),
        expr(
            f"transform(array({', '.join(map(quoted, typed_columns))}), cell -> cell != '') AS _given"
        ),
    )
    failure_exprs = [
        f"if(_given[{i}] AND {quoted(name)} IS NULL, {literal(name)}, NULL)"
        for i, name in enumerate(typed_columns)
    ]
    return parsed_df.withColumn(
        "failed_columns", concat_ws(",", *map(expr, failure_exprs))
    ).drop("_given")


def failed_cell_counts(parsed_df: DataFrame) -> DataFrame:
    """Count unparseable cells per column, omitting columns with no failures."""
    return (
        parsed_df.filter("failed_columns != ''")
        .selectExpr("explode(split(failed_columns, ',')) AS column_name")
        .groupBy("column_name")
        .agg(expr("count(*) AS failed_cells"))
    )


def report_failed_cells(parsed_df: DataFrame, table: str) -> dict[str, int]:
    """Log a warning for each column with unparseable cells and return the counts by column."""
    counts = dict(sorted(failed_cell_counts(parsed_df).collect()))
    for column, count in counts.items():
        log.warning("%s.%s: %d unreadable cells became null", table, column, count)
    return counts
