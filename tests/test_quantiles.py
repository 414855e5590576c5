import math
from fractions import Fraction

import numpy as np
import pytest

from oddsift.operators.quantiles import (
    BINS,
    exact_quantiles,
    grouped_quantiles,
    tukey_fences,
)
from tests.support import table

FRACTIONS = [0, 0.05, 0.25, 0.5, 0.95, 1]


def compute_reference_quantiles(values) -> list[float]:
    """Compute quantiles with rational arithmetic, since NumPy's rounding of the position exceeds the test tolerance."""
    sorted_values = sorted(map(Fraction, values))
    positions = [Fraction(str(fraction)) * (len(values) - 1) for fraction in FRACTIONS]
    return [
        float(
            sorted_values[math.floor(pos)] * (1 - pos % 1)
            + sorted_values[math.ceil(pos)] * (pos % 1)
        )
        for pos in positions
    ]


def make_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "long_tail": rng.lognormal(5, 3, 3000),
        "both_signs": rng.normal(0, 1, 3000) * 10.0 ** rng.integers(-200, 200, 3000),
        "narrow": 1e9 + rng.integers(0, 10**6, 3000) / 1024,
        "one_third_equal": np.where(rng.random(3000) < 1 / 3, 0.5, rng.random(3000)),
        "few_values": rng.integers(-1, 2, 3000).astype(float),
        "constant": np.full(3000, 0.1),
    }


@pytest.mark.parametrize("bins", [16, BINS])
def test_column_quantiles_are_exact(spark, bins):
    columns = make_distributions()
    df = table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    actual = exact_quantiles(df, list(columns), FRACTIONS, bins)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            compute_reference_quantiles(values), rel=1e-13, abs=0
        )


@pytest.mark.parametrize("bins", [16, BINS])
def test_grouped_quantiles_are_exact(spark, bins):
    groups = {
        **make_distributions(),
        "lone": np.array([4.0]),
        "pair": np.array([1.0, 2.0]),
    }
    invalid_rows = [
        (None, 1.0),
        ("nothing_finite", math.nan),
        ("pair", None),
        ("pair", math.inf),
    ]
    df = table(
        spark,
        [(name, x) for name, values in groups.items() for x in values] + invalid_rows,
        "name string, x double",
    )
    actual = grouped_quantiles(
        df, ["name"], "x", {f"q{i}": p for i, p in enumerate(FRACTIONS)}, bins
    ).collect()
    assert {row.name for row in actual} == set(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            compute_reference_quantiles(groups[name]), rel=1e-13, abs=0
        )


def test_quantiles_ignore_null_and_non_finite_values(spark):
    df = table(spark, [(1, None), (2, math.nan), (None, math.inf)], "a int, b double")
    assert exact_quantiles(df, ["a", "b"], [0.5]) == {"a": [1.5], "b": [None]}
    assert exact_quantiles(df.limit(0), ["a"], [0, 1]) == {"a": [None, None]}


def test_tukey_fences_use_exact_decimal_arithmetic():
    assert tukey_fences(2.0, 4.0) == (-1.0, 7.0)
    assert tukey_fences(0.1, 0.3) == (-0.2, 0.6)
