"""Numeric expressions and aggregates. Missing values are always null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, map_from_arrays, try_element_at

from oddsift.functions.text import quoted

MEAN_EPSILON = 1e-9
RANGE_EPSILON = 1e-12


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value_sql = f"double({quoted(name)})"
    return expr(f"if(abs({value_sql}) < double('inf'), {value_sql}, NULL)")


def divide_if_positive(numerator_col: str, denominator_col: str) -> Column:
    """Return the quotient as a double if the denominator is positive, otherwise null."""
    numerator_sql = quoted(numerator_col)
    denominator_sql = quoted(denominator_col)
    return expr(
        f"if({denominator_sql} > 0, try_divide(double({numerator_sql}), double({denominator_sql})), NULL)"
    )


def ratio_to_mean(amount_col: str, mean_col: str) -> Column:
    """Divide the amount by the mean, defaulting to a neutral 1.0 if either is null or the mean is near zero."""
    amount_sql = quoted(amount_col)
    mean_sql = quoted(mean_col)
    return expr(
        f"coalesce(if(abs({mean_sql}) > {MEAN_EPSILON}, try_divide({amount_sql}, {mean_sql}), NULL), 1d)"
    )


def minmax_scale(name: str, low: float | None, high: float | None) -> Column:
    """Scale the column so that ``low`` maps to 0 and ``high`` to 1. Return 0 if the range is missing or near zero."""
    if low is None or high - low < RANGE_EPSILON:
        return lit(0.0)
    return (col(name) - low) / (high - low)


def ordinal_encode(name: str, levels: dict[str, int]) -> Column:
    """Map each string to its ordinal in ``levels``, or to null if there is no exact match."""
    return try_element_at(
        map_from_arrays(lit(list(levels)), lit(list(levels.values()))), col(name)
    )


def fraction_where(condition: str) -> Column:
    """Aggregate: return the fraction of rows that satisfy a SQL condition, or null for empty input."""
    return expr(f"try_divide(count_if({condition}), count(*))")


def decimal_mean(name: str) -> Column:
    """Aggregate: return the mean of a decimal column as a double. ``avg`` would round it to six decimal places."""
    return expr(f"try_divide(double(sum({quoted(name)})), count({quoted(name)}))")


def stable_mean(name: str) -> Column:
    """Aggregate: return the mean of a double column without the order-dependent floating-point error of ``avg``.

    The integer parts, the next 24 fractional bits and the residuals are summed separately, which keeps rounding
    error far below the result's precision. Equal inputs therefore produce equal scores, preserving ties.
    """
    value_sql = quoted(name)
    integer_sql = f"rint({value_sql})"
    fraction_sql = f"rint(({value_sql} - {integer_sql}) * {2**24}d) / {2**24}d"
    residual_sql = f"{value_sql} - {integer_sql} - {fraction_sql}"
    return expr(
        f"try_divide(sum({integer_sql}) + (sum({fraction_sql}) + sum({residual_sql})), count({value_sql}))"
    )


def sample_std(name: str) -> Column:
    """Aggregate: return the sample standard deviation; null for fewer than two values, exactly 0 if all are equal."""
    value_sql = quoted(name)
    return expr(
        f"if(count({value_sql}) > 1 AND min({value_sql}) = max({value_sql}), 0d, stddev_samp({value_sql}))"
    )
