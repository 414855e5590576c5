"""Descriptive statistics computed over multiple numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from oddsift.functions.numeric import finite, sample_std
from oddsift.functions.text import literal, quoted
from oddsift.operators.ordering import top_rows
from oddsift.operators.quantiles import exact_quantiles, tukey_fences

SUMMARY_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def aggregate_rows(
    df: DataFrame, row_exprs: Sequence[Sequence[str | Column]]
) -> DataFrame:
    """Compute multiple rows of aggregates in a single scan.

    Each aggregate is a Column or a SQL expression, and every row must use the same aliases.
    """
    structs = [
        struct(*(F.expr(expr) if isinstance(expr, str) else expr for expr in row))
        for row in row_exprs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per column.

    Includes counts, mean, standard deviation, exact percentiles, and bias-corrected skewness and excess kurtosis.
    """
    quantiles = exact_quantiles(df, columns, list(SUMMARY_PERCENTILES.values()))

    def build_agg_exprs(name: str) -> list[str | Column]:
        x = quoted(name)
        n = f"double(count({x}))"
        is_constant = f"min({x}) = max({x})"
        skew = f"try_divide(skewness({x}) * sqrt({n} * ({n} - 1)), {n} - 2)"
        kurtosis = f"try_divide((({n} + 1) * kurtosis({x}) + 6) * ({n} - 1), ({n} - 2) * ({n} - 3))"
        return [
            f"{literal(name)} AS column_name",
            f"count({x}) AS value_count",
            f"count(*) - count({x}) AS missing_count",
            f"avg({x}) AS mean",
            sample_std(name).alias("std"),
            f"min({x}) AS min_value",
            *(
                f"{literal(value)} AS {label}"
                for label, value in zip(SUMMARY_PERCENTILES, quantiles[name])
            ),
            f"max({x}) AS max_value",
            f"CASE WHEN {n} < 3 THEN NULL WHEN {is_constant} THEN 0d ELSE {skew} END AS skew",
            f"CASE WHEN {n} < 4 THEN NULL WHEN {is_constant} THEN 0d ELSE {kurtosis} END AS kurtosis",
        ]

    return aggregate_rows(
        _select_finite(df, columns), [build_agg_exprs(name) for name in columns]
    )


def box_plots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with quartiles, whiskers, outlier counts, mean, standard deviation, min and max."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])

    def build_agg_exprs(name: str) -> list[str | Column]:
        x = quoted(name)
        q1, median, q3 = map(literal, quartiles[name])
        lower_fence, upper_fence = map(
            literal, tukey_fences(quartiles[name][0], quartiles[name][2])
        )
        return [
            f"{literal(name)} AS measure",
            f"{q1} AS q1",
            f"{median} AS median",
            f"{q3} AS q3",
            f"least(min(if({x} >= {lower_fence}, {x}, NULL)), {q1}) AS whisker_lo",
            f"greatest(max(if({x} <= {upper_fence}, {x}, NULL)), {q3}) AS whisker_hi",
            f"count_if({x} < {lower_fence}) AS below_count",
            f"count_if({x} > {upper_fence}) AS above_count",
            f"avg({x}) AS mean",
            sample_std(name).alias("std"),
            f"min({x}) AS min_value",
            f"max({x}) AS max_value",
        ]

    return aggregate_rows(
        _select_finite(df, columns), [build_agg_exprs(name) for name in columns]
    )


def with_iqr_outliers(
    df: DataFrame, columns_by_flag: Mapping[str, str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Add an outlier flag for each mapped column, true where the value is strictly outside its Tukey fences."""
    quartiles = exact_quantiles(df, list(columns_by_flag.values()), [0.25, 0.75])

    def is_outlier(name: str) -> Column:
        lower_fence, upper_fence = tukey_fences(*quartiles[name], iqr_multiplier)
        return coalesce(
            ~finite(name).between(lit(lower_fence), lit(upper_fence)), lit(False)
        )

    return df.withColumns(
        {flag: is_outlier(name) for flag, name in columns_by_flag.items()}
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values in equal-width bins between each column's minimum and maximum, including empty bins.

    Bins are left-closed, and the last bin also includes the maximum. A constant column gets a range of width 1.
    """
    values = (
        _select_finite(df, columns)
        .unpivot([], list(columns), "measure", "value")
        .dropna()
    )
    ranges = values.groupBy("measure").agg(
        F.expr("min(value) - if(min(value) = max(value), 0.5d, 0d) AS low"),
        F.expr("max(value) + if(min(value) = max(value), 0.5d, 0d) AS high"),
    )
    bin_expr = f"int(least({bins - 1}, floor(try_divide({bins} * (value - low), high - low) + 1e-9))) AS bin_no"
    counts = (
        values.join(broadcast(ranges), "measure")
        .groupBy("measure", F.expr(bin_expr))
        .count()
    )
    return (
        ranges.withColumn("bin_no", F.expr(f"explode(sequence(0, {bins - 1}))"))
        .join(counts, ["measure", "bin_no"], "left")
        .selectExpr(
            "measure",
            "bin_no",
            f"low + bin_no * (high - low) / {bins} AS bin_lo",
            f"low + (bin_no + 1) * (high - low) / {bins} AS bin_hi",
            "nvl(count, 0) AS value_count",
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, using pairwise complete rows.

    The result is null if either column is constant on those rows. Column pairs are exploded and partially
    aggregated within each task, so only one row per pair and task is shuffled.
    """
    names_expr = f"array({', '.join(map(literal, columns))})"
    pearson = "greatest(-1d, least(1d, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    # An all-null row does not affect the aggregates, but ensures an output row per pair even for empty input.
    null_row_df = df.sparkSession.sql(
        f"SELECT array_repeat(double(NULL), {len(columns)}) AS row"
    )
    return (
        df.select(array(*map(finite, columns)).alias("row"))
        .unionByName(null_row_df)
        .selectExpr("row", "posexplode(row) AS (a, x)")
        .selectExpr(
            "a", "x", f"posexplode(slice(row, a + 1, {len(columns)})) AS (ahead, y)"
        )
        .selectExpr(
            "a",
            "a + ahead AS b",
            "if(y IS NULL, NULL, x) AS x",
            "if(x IS NULL, NULL, y) AS y",
        )
        .groupBy("a", "b")
        .agg(
            F.expr("count(x) AS pair_count"),
            F.expr(f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS r"),
        )
        .selectExpr("*", "explode(array_distinct(array(a, b))) AS first")
        .selectExpr(
            f"{names_expr}[first] AS feature_a",
            f"{names_expr}[a + b - first] AS feature_b",
            "pair_count",
            "if(a = b AND r IS NOT NULL, 1d, r) AS correlation",
        )
    )


def strongest_correlations(
    matrix: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the top pairs of distinct columns by absolute correlation, breaking ties by the order of ``columns``."""
    pos_a, pos_b = (
        array_position(lit(list(columns)), col(name))
        for name in ("feature_a", "feature_b")
    )
    pairs = matrix.filter((pos_a < pos_b) & isnotnull("correlation")).drop("pair_count")
    return top_rows(
        pairs, limit, [F.round(F.abs("correlation"), 12).desc(), pos_a, pos_b]
    )


def crosstab_shares(
    df: DataFrame, group_col: str, pivot_col: str, shares: Mapping[str, str], total: str
) -> DataFrame:
    """Return a row-normalized crosstab of ``group_col`` by ``pivot_col``, ignoring rows where either is null.

    ``shares`` maps output column names to ``pivot_col`` values, and ``total`` names the row count column.
    """
    share_exprs = [
        (count_if(col(pivot_col) == value) / count("*")).alias(name)
        for name, value in shares.items()
    ]
    return (
        df.dropna(subset=[group_col, pivot_col])
        .groupBy(group_col)
        .agg(count("*").alias(total), *share_exprs)
    )


def _select_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(finite(name).alias(name) for name in columns))
