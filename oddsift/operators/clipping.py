"""Sigma clipping: iteratively remove outliers and recompute each group's statistics until convergence.

A group's retained amounts always form a range. Each scan aggregates them into a bounded number of bins per group,
and clipping passes run on those aggregates for as long as every bound falls between bins. The result is exact.
Small groups take a few scans for dozens of passes; groups of millions of distinct amounts take nearly one per pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from oddsift.functions.numeric import finite
from oddsift.operators.joins import LookupTable, lookup, union_all
from oddsift.operators.zscore import Z_THRESHOLD, zscore

BINS = 65_536
_STATE_SCHEMA = "lows array<double>, highs array<double>, mean_amount double, std_amount double, settled boolean"


def with_sigma_clipping(
    df: DataFrame,
    amount_col: str,
    group_col: str,
    threshold: float = Z_THRESHOLD,
    bins: int = BINS,
) -> DataFrame:
    """Append ``removed_in_pass`` (null for retained rows) and ``final_zscore`` relative to the retained amounts."""
    amounts = df.select(
        col(group_col).alias("_group"), finite(amount_col).alias("_amount")
    ).dropna()
    schema = f"_group {amounts.dtypes[0][1]}, {_STATE_SCHEMA}"
    inliers = amounts.selectExpr(
        "*",
        "0L AS bin",
        "array(double('-inf')) AS lows",
        "array(double('inf')) AS highs",
    )
    converged_states = []
    while True:
        bin_stats = inliers.groupBy("_group", "lows", "highs", "bin").agg(
            expr("count(*) AS size"),
            expr("avg(_amount) AS mean"),
            expr("var_pop(_amount) AS variance"),
            expr("min(_amount) AS smallest"),
            expr("max(_amount) AS largest"),
        )
        updated_states = bin_stats.groupBy("_group").applyInArrow(
            lambda group_bins: _run_clipping_passes(group_bins, threshold), schema
        )
        states = LookupTable.store(updated_states, open=expr("count_if(NOT settled)"))
        converged_states.append(states.table.filter("settled"))
        if not states.measured["open"]:
            break
        inliers = (
            states.attach(amounts, ["_group"])
            .selectExpr(
                "*", "element_at(lows, -1) AS low", "element_at(highs, -1) AS high"
            )
            .filter("NOT settled AND _amount BETWEEN low AND high")
            .withColumn(
                "bin", expr(f"floor({bins} * try_divide(_amount - low, high - low))")
            )
        )

    keyed_df = df.withColumns({"_group": col(group_col), "_amount": finite(amount_col)})
    out_of_bounds_expr = (
        "zip_with(lows, highs, (low, high) -> _amount < low OR _amount > high)"
    )
    return lookup(keyed_df, union_all(converged_states), ["_group"]).select(
        *df.columns,
        expr(
            f"int(nullif(array_position({out_of_bounds_expr}, true), 0)) - 1 AS removed_in_pass"
        ),
        zscore("_amount").alias("final_zscore"),
    )


def _run_clipping_passes(bins: pa.Table, threshold: float) -> pa.Table:
    """Resume clipping on one group's bins, appending each pass's retained range to ``lows`` and ``highs``."""
    bins = bins.sort_by("bin")
    lows = bins["lows"][0].as_py()
    highs = bins["highs"][0].as_py()
    bin_stats = np.array(
        [
            bins[name].to_numpy()
            for name in ("size", "mean", "variance", "smallest", "largest")
        ]
    )
    while True:
        counts, means, variances, bin_min, bin_max = bin_stats
        mean, std = np.average(means, weights=counts), 0.0
        if bin_min[0] < bin_max[-1]:
            std = math.sqrt(
                (counts * (variances + (means - mean) ** 2)).sum() / (counts.sum() - 1)
            )
        low = max(bin_min[0], mean - threshold * std)
        high = min(bin_max[-1], mean + threshold * std)
        converged = std == 0 or (low == bin_min[0] and high == bin_max[-1])
        if converged:
            break
        lows.append(low)
        highs.append(high)
        inside = (bin_min >= low) & (bin_max <= high)
        outside = (bin_max < low) | (bin_min > high)
        if not (inside | outside).all():
            break
        bin_stats = bin_stats[:, inside]
    state = {
        "lows": [lows],
        "highs": [highs],
        "mean_amount": [mean],
        "std_amount": [std],
        "settled": [bool(converged)],
    }
    return pa.table({"_group": bins["_group"][:1], **state})
