import math
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from oddsift.functions import numeric, temporal
from oddsift.functions.parsing import parse_cell
from oddsift.functions.text import literal, format_template, strip
from tests.support import collect_column, table


def evaluate_expression(spark, expression, data_type, values):
    return collect_column(
        table(spark, enumerate(values), f"id int, x {data_type}").withColumn(
            "y", expression
        ),
        "y",
    )


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            DateType(),
            {
                "2020-06-01": date(2020, 6, 1),
                " 6/1/2020 ": date(2020, 6, 1),
                "12/31/2020": date(2020, 12, 31),
            },
            [
                "2020-02-30",
                "2020-6-1",
                "2020",
                "31/12/2020",
                "2020-06-01 10:00:00",
                "2020-06-01\n",
                " ",
                "",
            ],
        ),
        (
            TimestampNTZType(),
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10T02:30:00",
                "2024-03-10 02:30:60",
            ],
        ),
        (
            DecimalType(12, 2),
            {
                "+1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                " 007 ": Decimal(7),
            },
            ["1,204.55", "NaN", "1e3", ".5", "5.", "9999999999.995", "١٢"],
        ),
        (
            IntegerType(),
            {"37.0": 37, "044": 44, "-2147483648": -(2**31)},
            ["41.5", "2147483648", "7.", "\t7"],
        ),
        (StringType(), {"NA": "NA", "None": "None", " 05677": " 05677"}, [""]),
    ],
)
def test_parse_cell_casts_valid_values_and_returns_null_for_invalid(
    spark, data_type, readable, unreadable
):
    parsed = evaluate_expression(
        spark, parse_cell("x", data_type), "string", [*readable, *unreadable, None]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable), None]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    spaces = " " * 200_000
    texts = ["\t\u00a0a \n b\u2003\r\n", " \u3000", f"a{spaces}b{spaces}", None]
    assert evaluate_expression(spark, strip(col("x")), "string", texts) == [
        "a \n b",
        "",
        f"a{spaces}b",
        None,
    ]


def test_format_template_matches_python_number_formatting(spark):
    values = [10.25, 10.75, 0.15, -3.04, 1234567.35, 1e22]
    formatted = evaluate_expression(
        spark, format_template("it's {x:.1f}% or {x:.0f}"), "double", [*values, None]
    )
    assert formatted == [
        *(f"it's {x:.1f}% or {x:.0f}" for x in values),
        "it's None% or None",
    ]


def test_format_template_rejects_unsupported_format_spec(spark):
    with pytest.raises(ValueError, match="unsupported format"):
        format_template("{x:>10}")


def test_literals_round_trip_through_sql(spark):
    values = ["it's a \\ backslash", "${java:version}", -0.1, 1e-300, math.inf, 7, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_calendar_keys(spark):
    dates = [date(2021, 1, 3), date(2024, 12, 30), date(2020, 6, 1)]
    assert evaluate_expression(spark, temporal.iso_week_key("x"), "date", dates) == [
        "2020-W53",
        "2025-W01",
        "2020-W23",
    ]
    assert evaluate_expression(spark, temporal.month_key("x"), "date", dates) == [
        "2021-01",
        "2024-12",
        "2020-06",
    ]
    assert evaluate_expression(spark, temporal.weekday_name("x"), "date", dates) == [
        "Sunday",
        "Monday",
        "Monday",
    ]


def test_whole_days_since_ignores_dst_transitions(spark):
    elapsed_days = temporal.whole_days_since(
        temporal.timestamp_literal("2024-03-09 03:00:00"), "x"
    )
    timestamps = [
        datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3),
    ]
    assert evaluate_expression(spark, elapsed_days, "timestamp_ntz", timestamps) == [
        0,
        0,
        1,
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, numeric.finite("x"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_minmax_scale_returns_zero_for_constant_column(spark):
    assert evaluate_expression(
        spark, numeric.minmax_scale("x", 5.0, 5.0), "double", [5.0, 5.0]
    ) == [0.0, 0.0]
    assert evaluate_expression(
        spark, numeric.minmax_scale("x", 1.0, 5.0), "double", [1.0, 2.0, 5.0]
    ) == [0.0, 0.25, 1.0]


def test_stable_mean_is_order_independent(spark):
    rng = Random(3)
    values = [round(rng.lognormvariate(8, 3), 2) for _ in range(5000)]
    for num_partitions in (1, 7):
        rng.shuffle(values)
        df = table(spark, zip(values), "x double").repartition(num_partitions)
        assert df.agg(numeric.stable_mean("x")).first()[0] == math.fsum(values) / len(
            values
        )
