"""Exact, linearly interpolated quantiles in bounded memory.

Spark's ``percentile`` holds every distinct value of a group in one buffer. Here each scan builds a histogram with a
bounded number of bins, and the next refines only the bin containing the target rank. The first bins are logarithmic
and need no knowledge of the range; later ones are equal-width, and the last are single values. Only counts are
shuffled. A million rows typically take two scans and 10^12 rows four; no distribution needs more than six.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, posexplode

from oddsift.functions.numeric import finite
from oddsift.functions.text import literal, quoted
from oddsift.operators.joins import LookupTable, union_all

BINS = 16_384
_LOG_BIN = "nvl(signum(_value) * (floor(log2(abs(_value)) * 32) + 65536), 0d)"


class _Bin(NamedTuple):
    """A histogram bin's minimum, maximum and value count. The default, with size 0, covers the whole column."""

    low: float = -math.inf
    high: float = math.inf
    size: int = 0


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    num_bins: int = BINS,
) -> dict[str, list[float | None]]:
    """Return the quantiles of each column's finite values; each quantile is None if the column has none."""
    quantiles: dict[str, list[float | None]] = {
        name: [None] * len(probabilities) for name in columns
    }
    pending = {
        (name, i): (_Bin(), None) for name in columns for i in range(len(probabilities))
    }
    while pending:
        histograms = _refine_bins(
            df,
            sorted({(name, bin_) for (name, _), (bin_, _) in pending.items()}),
            num_bins,
        )
        for (name, i), (bin_, rank) in list(pending.items()):
            sub_bins = sorted(histograms[name, bin_])
            if rank is None:
                rank = Decimal(str(probabilities[i])) * (
                    sum(sub_bin.size for sub_bin in sub_bins) - 1
                )
            quantiles[name][i], pending[name, i] = _locate_quantile(sub_bins, rank)
        pending = {target: search for target, search in pending.items() if search}
    return quantiles


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def _refine_bins(
    df: DataFrame, ranges: list[tuple[str, _Bin]], num_bins: int
) -> dict[tuple[str, _Bin], list[_Bin]]:
    """Split the given range of each column into finer bins in a single scan."""
    bounds = [
        f"array({', '.join(literal(getattr(bin_, field)) for _, bin_ in ranges)})[_range] AS _{field}"
        for field in _Bin._fields
    ]
    predicate = " OR ".join(
        f"double({quoted(c)}) BETWEEN {literal(r.low)} AND {literal(r.high)}"
        for c, r in ranges
    )
    values_df = df.filter(predicate).select(
        posexplode(array(*(finite(c) for c, _ in ranges))).alias("_range", "_value")
    )
    in_range_df = values_df.selectExpr("*", *bounds).filter(
        "_value BETWEEN _low AND _high"
    )
    histograms = defaultdict(list)
    for i, *bin_stats in _aggregate_bins(
        in_range_df, ["_range"], f"if(_size = 0, {_LOG_BIN}, {_sub_bin_expr(num_bins)})"
    ).collect():
        histograms[ranges[i]].append(_Bin(*bin_stats))
    return histograms


def _locate_quantile(
    bins: list[_Bin], rank: Decimal
) -> tuple[float | None, tuple[_Bin, Decimal] | None]:
    """Return the value at a zero-based fractional rank, or else the bin to refine and the rank within that bin."""
    for i, bin_ in enumerate(bins):
        if rank >= bin_.size:
            rank -= bin_.size
        elif rank > bin_.size - 1:
            lower = Decimal(repr(bin_.high))
            upper = Decimal(repr(bins[i + 1].low))
            return float(lower + (upper - lower) * (rank % 1)), None
        elif rank == bin_.size - 1:
            return bin_.high, None
        elif rank == 0 or bin_.low == bin_.high:
            return bin_.low, None
        else:
            return None, (bin_, rank)
    return None, None


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    num_bins: int = BINS,
) -> DataFrame:
    """Return one row per non-null key that has a finite value, with one named quantile column per probability.

    The number of groups is unbounded, so the search state stays in a table. A window only holds one group's bins.
    """
    values_df = df.select(*keys, finite(column).alias("_value")).dropna()
    search_keys = [*keys, "_target"]
    target_idx = explode(lit(list(range(len(probabilities)))))
    probability = expr(
        f"cast(array({', '.join(map(str, probabilities.values()))})[_target] AS decimal(12, 11))"
    )
    group_size = F.sum("_size").over(Window.partitionBy(*search_keys))
    bins_df = _aggregate_bins(values_df, keys, _LOG_BIN).withColumn(
        "_target", target_idx
    )
    bins_df = bins_df.withColumn("_place", probability * (group_size - 1))
    resolved_dfs = []
    while True:
        state = LookupTable.store(
            _locate_grouped_quantiles(bins_df, search_keys),
            open=expr("count_if(_quantile IS NULL)"),
        )
        resolved_dfs.append(state.table.filter("_quantile IS NOT NULL"))
        if not state.measured["open"]:
            break
        in_range_df = state.attach(
            values_df.withColumn("_target", target_idx), search_keys
        )
        in_range_df = in_range_df.filter(
            "_quantile IS NULL AND _value BETWEEN _low AND _high"
        )
        bins_df = _aggregate_bins(
            in_range_df, [*search_keys, "_place"], _sub_bin_expr(num_bins)
        )
    aggs = (
        expr(f"max(if(_target = {i}, _quantile, NULL))").alias(name)
        for i, name in enumerate(probabilities)
    )
    return union_all(resolved_dfs).groupBy(*keys).agg(*aggs)


def _locate_grouped_quantiles(
    bins_df: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Resolve each ``_quantile`` that lies between two bins or in a single-value bin, else return the bin to refine."""
    rank_offset = F.sum("_size").over(
        Window.partitionBy(*search_keys).orderBy("_low")
    ) - col("_size")
    interpolated = "min(_high) + (max(_low) - min(_high)) * double(max(_place) % 1)"
    quantile = expr(
        f"CASE WHEN count(*) = 2 THEN {interpolated} WHEN min(_low) = max(_high) THEN min(_low) END"
    )
    return (
        bins_df.withColumn(
            "_place", (col("_place") - rank_offset).cast("decimal(30, 11)")
        )
        .filter("_place > -1 AND _place < _size")
        .groupBy(*search_keys)
        .agg(
            quantile.alias("_quantile"),
            *(F.max(name).alias(name) for name in ("_place", "_low", "_high", "_size")),
        )
    )


def _sub_bin_expr(num_bins: int) -> str:
    return f"if(_size <= {num_bins}, _value, floor((_value - _low) / (_high - _low) * {num_bins}))"


def _aggregate_bins(values: DataFrame, keys: Sequence[str], bin_expr: str) -> DataFrame:
    agg_exprs = ("min(_value) AS _low", "max(_value) AS _high", "count(*) AS _size")
    return (
        values.groupBy(*keys, expr(f"{bin_expr} AS _bin"))
        .agg(*map(expr, agg_exprs))
        .drop("_bin")
    )


def tukey_fences(
    q1: float | None, q3: float | None, iqr_multiplier: float = 1.5
) -> tuple[float | None, float | None]:
    """Return the lower and upper fences, ``iqr_multiplier`` interquartile ranges beyond the quartiles.

    Uses decimal arithmetic so that a monetary amount exactly on a fence compares equal to it.
    """
    if q1 is None:
        return None, None
    low, high = Decimal(repr(q1)), Decimal(repr(q3))
    margin = Decimal(repr(iqr_multiplier)) * (high - low)
    return float(low - margin), float(high + margin)
