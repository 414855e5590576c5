from decimal import Decimal

import pytest

from oddsift.operators import statistics
from oddsift.operators.cleaning import consolidate_address, impute_median
from oddsift.operators.points import Points
from tests.support import collect_column, collect_rows, table


def make_numeric_df(spark, values, data_type="double"):
    return table(spark, enumerate(values), f"id int, x {data_type}")


def test_describe_corrects_skew_and_kurtosis_for_sample_size(spark):
    (row,) = statistics.describe(
        make_numeric_df(spark, [1, 2, 3, 4, 10, None]), ["x"]
    ).collect()
    assert (row.value_count, row.missing_count) == (5, 1)
    assert (row.p05, row.p95, row.skew, row.kurtosis) == pytest.approx(
        (1.2, 8.8, 1.697056, 3.152)
    )


@pytest.mark.parametrize(
    "size, expected",
    [
        (0, (None, None, None)),
        (1, (None, None, None)),
        (3, (0, 0, None)),
        (1000, (0, 0, 0)),
    ],
)
def test_describe_constant_column(spark, size, expected):
    (row,) = statistics.describe(
        make_numeric_df(spark, [0.1] * size).repartition(3), ["x"]
    ).collect()
    assert (row.std, row.skew, row.kurtosis) == expected


@pytest.mark.parametrize(
    "values, counts, span",
    [([0, 1, 2, 3, 4, None], [1, 1, 1, 2], (0, 4)), ([5, 5], [0, 0, 2, 0], (4.5, 5.5))],
)
def test_histogram_edges(spark, values, counts, span):
    bins = sorted(
        statistics.histograms(make_numeric_df(spark, values), ["x"], bins=4).collect()
    )
    assert [row.value_count for row in bins] == counts
    assert (bins[0].bin_lo, bins[-1].bin_hi) == span


def test_box_plot(spark):
    (row,) = statistics.box_plots(
        make_numeric_df(spark, [1, 2, 3, 4, 10]), ["x"]
    ).collect()
    assert row[1:8] == (2, 3, 4, 1, 4, 0, 1)


@pytest.mark.parametrize("largest, outlier", [("1.30", False), ("1.31", True)])
def test_amount_exactly_on_iqr_fence_is_not_an_outlier(spark, largest, outlier):
    amounts_df = make_numeric_df(
        spark,
        [*map(Decimal, ["0.2", "0.3", "0.5", "0.7", largest]), None],
        "decimal(12,2)",
    )
    assert collect_column(
        statistics.with_iqr_outliers(amounts_df, {"out": "x"}), "out"
    ) == [False] * 4 + [outlier, False]


def test_correlations_use_pairwise_complete_rows(spark):
    df = table(
        spark,
        [(1, 2, 0.1, 0), (2, 4, 0.1, 0), (3, 6, 0.1, 0), (9, None, 0.1, 1)],
        "a int, b int, flat double, d int",
    )
    matrix = {
        row[:2]: row[2:] for row in statistics.correlations(df, df.columns).collect()
    }
    assert len(matrix) == 16
    assert matrix["a", "b"] == matrix["b", "a"] == pytest.approx((3, 1.0))
    assert matrix["flat", "flat"] == matrix["a", "flat"] == (4, None)
    assert matrix["b", "d"] == (3, None)


def test_address_lines_are_concatenated(spark):
    address_df = table(
        spark,
        [(0, "1 Elm", None), (1, None, "Apt 2"), (2, None, None), (3, "a ", " b")],
        "id int, one string, two string",
    )
    assert collect_column(
        consolidate_address(address_df, ["one", "two"]), "address"
    ) == ["1 Elm", "Apt 2", None, "a   b"]
    assert collect_column(
        consolidate_address(address_df.drop("two"), ["one", "two"]), "address"
    ) == ["1 Elm", None, None, "a"]


def test_median_imputation_widens_integers(spark):
    assert collect_column(
        impute_median(make_numeric_df(spark, [1, 2, None], "int"), ["x", "absent"]), "x"
    ) == [1.0, 2.0, 1.5]


def test_standardization_uses_population_stddev(spark):
    df = table(
        spark,
        [(0, 1, 0.1, None), (1, 3, 0.1, None)],
        "id int, x int, flat double, empty double",
    )
    standardized_df = Points.prepare(df, "id", ["x", "flat", "empty"]).standardized()
    assert sorted(tuple(row.values()) for row in collect_rows(standardized_df)) == [
        (0, -1, 0, 0),
        (1, 1, 0, 0),
    ]


def test_approx_payment_profile_is_within_error_bounds(dataset):
    payments = dataset.stated("distinct_payments")
    profile = dataset.by_id("approx_payment_profile")
    assert set(profile) == {row["merchant_category"] for row in payments} - {None}
    for category, row in profile.items():
        category_payments = [
            payment for payment in payments if payment["merchant_category"] == category
        ]
        amounts = sorted(
            p["transaction_amount"]
            for p in category_payments
            if p["transaction_amount"] is not None
        )
        assert (row["payment_count"], row["amount_count"]) == (
            len(category_payments),
            len(amounts),
        )
        assert row["approx_accounts"] == pytest.approx(
            len({p["account_id"] for p in category_payments} - {None}), rel=0.03
        )
        for name, quantile in statistics.SUMMARY_PERCENTILES.items():
            rank = int(quantile * len(amounts))
            assert row[name] in (amounts[max(rank - 2, 0) : rank + 2] or [None])
