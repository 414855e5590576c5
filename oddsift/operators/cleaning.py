"""Data cleaning steps. Each skips columns that are missing from the DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif

from oddsift.functions.numeric import finite
from oddsift.functions.text import literal, quoted, strip
from oddsift.operators.quantiles import exact_medians
from oddsift.operators.statistics import aggregate_rows

UNKNOWN = "Unknown"


def consolidate_address(df: DataFrame, address_cols: Sequence[str]) -> DataFrame:
    """Replace the address line columns with a single trimmed ``address``; null if the result is empty."""
    existing_cols = _existing_columns(df, address_cols)
    if not existing_cols:
        return df
    return df.withColumn(
        "address", nullif(strip(concat_ws(" ", *existing_cols)), lit(""))
    ).drop(*existing_cols)


def fill_unknown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, lit(UNKNOWN)) for name in _existing_columns(df, columns)}
    )


def fill_numeric_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast the named columns to double and replace missing values with each column's fill value."""
    return df.withColumns(
        {name: coalesce(finite(name), lit(value)) for name, value in values.items()}
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's exact median. An all-null column stays null."""
    return fill_numeric_nulls(df, exact_medians(df, _existing_columns(df, columns)))


def summarize_imputation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize ``impute_median`` per column: present and missing counts, fill value, and mean before and after."""
    summary_exprs = [
        [
            f"{literal(name)} AS column_name",
            f"count({quoted(name)}) AS present_count",
            f"count_if({quoted(name)} IS NULL) AS missing_count",
            f"{literal(median)} AS fill_value",
            f"avg({quoted(name)}) AS mean_before",
            f"avg(nvl({quoted(name)}, {literal(median)})) AS mean_after",
        ]
        for name, median in exact_medians(df, columns).items()
    ]
    return aggregate_rows(fill_numeric_nulls(df, dict.fromkeys(columns)), summary_exprs)


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in df.columns]
