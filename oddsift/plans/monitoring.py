"""Scenario monitoring: feature drift, rule threshold calibration and detector overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from oddsift.functions.numeric import finite, fraction_where
from oddsift.functions.text import literal, quoted
from oddsift.operators.joins import lookup
from oddsift.operators.quantiles import exact_quantiles, grouped_quantiles
from oddsift.operators.rules import Rule
from oddsift.plans.scenario import Scenario

# Conventional population stability index (PSI) thresholds.
SHIFTING, DRIFTED = 0.1, 0.25


def feature_drift(
    df: DataFrame, features: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Return each feature's population stability index (new rows against baseline rows) and a ``verdict``.

    Values are binned by the baseline deciles, with an extra bin for missing values. Each count is smoothed by 0.5 so
    that a bin empty on one side adds a large but finite term. The index is null if either side has no rows.
    """
    deciles = exact_quantiles(
        df.filter(is_baseline), features, [i / 10 for i in range(1, 10)]
    )
    bin_structs = ", ".join(
        f"struct({literal(name)} AS feature,"
        f" {' + '.join(f'int({quoted(name)} > {literal(edge)})' for edge in deciles[name])} AS bin)"
        for name in features
    )
    return (
        df.select(
            is_baseline.alias("_past"), *(finite(name).alias(name) for name in features)
        )
        .selectExpr("_past", f"inline(array({bin_structs}))")
        .groupBy("feature", "bin")
        .agg(expr("count_if(_past) AS past"), expr("count_if(NOT _past) AS new"))
        .selectExpr(
            "*",
            *(
                f"({n} + 0.5d) / sum({n} + 0.5d) OVER (PARTITION BY feature) AS {n}_share"
                for n in ("past", "new")
            ),
        )
        .groupBy("feature")
        .agg(
            expr("sum(past) AS past_rows"),
            expr("sum(new) AS new_rows"),
            expr(
                "sum((new_share - past_share) * ln(new_share / past_share)) AS stability_index"
            ),
        )
        .withColumn(
            "stability_index",
            expr("if(past_rows > 0 AND new_rows > 0, stability_index, NULL)"),
        )
        .selectExpr(
            "*",
            f"CASE WHEN stability_index > {DRIFTED} THEN 'drifted' WHEN stability_index > {SHIFTING} THEN 'shifting'"
            " WHEN stability_index IS NOT NULL THEN 'stable' END AS verdict",
        )
    )


def calibrated_limits(
    df: DataFrame, scenario: Scenario, rule: Rule, measure_col: str
) -> DataFrame:
    """Return each group's rule hit rate and the ``measure_col`` threshold that matches the contamination rate."""
    group_col = scenario.group_col
    thresholds = grouped_quantiles(
        df, [group_col], measure_col, {"calibrated_limit": 1 - scenario.contamination}
    )
    return (
        lookup(df.dropna(subset=[group_col]), thresholds, [group_col])
        .groupBy(lit(rule.name).alias("rule_name"), col(group_col).alias("group_value"))
        .agg(
            expr("count(*) AS record_count"),
            fraction_where(rule.fires).alias("fired_rate"),
            expr("max(calibrated_limit) AS calibrated_limit"),
            fraction_where(f"{quoted(measure_col)} > calibrated_limit").alias(
                "calibrated_rate"
            ),
        )
    )


def detector_overlap(scored: DataFrame, scenario: Scenario) -> DataFrame:
    """Count records and positives per observed combination of flags, to show what each detector uniquely catches."""
    is_positive = f"int({quoted(scenario.label_col)}) = 1"
    return scored.groupBy(
        *(detector.flag for detector in scenario.detectors.values())
    ).agg(
        expr("count(*) AS record_count"),
        expr(f"count_if({is_positive}) AS positive_count"),
        fraction_where(is_positive).alias("positive_rate"),
    )
