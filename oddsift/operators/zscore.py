"""Per-group z-scores based on the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, least, lit, try_divide

from oddsift.functions.numeric import finite, sample_std, stable_mean
from oddsift.operators.joins import lookup

Z_THRESHOLD = 3.0
BASELINE_COLUMNS = ("amount_count", "mean_amount", "std_amount")


def group_baselines(
    df: DataFrame, amount_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``amount_count``, ``mean_amount`` and ``std_amount`` over the finite amounts in each non-null group."""
    amounts_df = df.select(*group_cols, finite(amount_col).alias("_amount")).dropna(
        subset=list(group_cols)
    )
    agg_exprs = (count("_amount"), stable_mean("_amount"), sample_std("_amount"))
    return amounts_df.groupBy(*group_cols).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, BASELINE_COLUMNS))
    )


def zscore(amount_col: str) -> Column:
    """Return the z-score computed from the row's baseline columns, or 0 where it is undefined."""
    return coalesce(
        try_divide(finite(amount_col) - finite("mean_amount"), finite("std_amount")),
        lit(0.0),
    )


def with_zscore(
    df: DataFrame, amount_col: str, group_cols: Sequence[str], name: str = "zscore"
) -> DataFrame:
    """Add each row's z-score within its group.

    Uses an aggregation and a join because there are too few groups for a window to parallelize well.
    """
    return (
        lookup(df, group_baselines(df, amount_col, group_cols), group_cols)
        .withColumn(name, zscore(amount_col))
        .drop(*BASELINE_COLUMNS)
    )


def with_zscore_flag_and_score(
    df: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Add ``zscore_flag`` and ``zscore_score`` from ``zscore``. The score is 0.5 at the threshold and capped at 1."""
    score = least(F.abs("zscore") / (2 * threshold), lit(1.0))
    return df.withColumns(
        {"zscore_flag": F.abs("zscore") > threshold, "zscore_score": score}
    )


def implied_thresholds(
    df: DataFrame, amount_col: str, group_col: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Convert the z-score threshold to an amount per group, using the mean and standard deviation rounded to cents."""
    rounded_cols = {name: bround(name, 2) for name in ("mean_amount", "std_amount")}
    amount_threshold = bround(col("mean_amount") + threshold * col("std_amount"), 2)
    baselines = group_baselines(df, amount_col, [group_col]).withColumnRenamed(
        group_col, "group_value"
    )
    return baselines.withColumns(rounded_cols).withColumn(
        "implied_z3_dollar_threshold", amount_threshold
    )
