"""Seeded random values hashed from a row's key, deterministic across partitioning, retries and row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

from oddsift.functions.text import literal, quoted


def uniform(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1). Different salts produce independent values."""
    return expr(
        f"shiftrightunsigned(xxhash64({seed}L, {literal(salt)}, {quoted(key_col)}), 11) / {2**53}d"
    )


def uniform_int(
    key_col: str, seed: int, salt: str, low: int, high: int | Column
) -> Column:
    """Return a uniform random integer between ``low`` and ``high``, inclusive."""
    return (floor(uniform(key_col, seed, salt) * (high - low + 1)) + low).cast("int")


def oversampling_rate(sample_size: int, population_size: int) -> float:
    """Return a sampling rate that yields fewer than ``sample_size`` rows with probability below 1e-21 (Chernoff bound)."""
    return min(
        1.0, (sample_size + 10 * math.sqrt(sample_size) + 100) / max(population_size, 1)
    )
