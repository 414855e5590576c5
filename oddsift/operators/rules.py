"""Named, weighted business rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, inline, when

from oddsift.functions.text import literal, format_template, quoted

ANY_RULE = "any_rule"
# A rule that fires on more than this fraction of the rows is too common to be a signal.
SATURATED_RULE, SATURATED_ANY = 0.5, 0.9


@dataclass(frozen=True)
class Rule:
    """A business rule. ``condition`` is a SQL predicate (null is false); ``reason`` is a ``format_template`` template.

    A rule without a weight sets the flag but adds nothing to the score.
    """

    name: str
    condition: str
    weight: float = 0.0
    reason: str | None = None

    @property
    def fires(self) -> str:
        return f"nvl(({self.condition}), false)"


def differ_or_null(left_col: str, right_col: str) -> str:
    """Return a SQL predicate that is true when the two columns differ or at least one is null."""
    return f"nvl({quoted(left_col)} != {quoted(right_col)}, true)"


def with_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a boolean column per rule, ``rule_flag`` (any rule fired) and ``rule_score`` (sum of the fired weights)."""
    score = " + ".join(
        [
            "0d",
            *(f"if({rule.fires}, {literal(float(rule.weight))}, 0d)" for rule in rules),
        ]
    )
    rule_cols = {rule.name: expr(rule.fires) for rule in rules}
    return df.withColumns(
        {**rule_cols, "rule_flag": expr(_any_fires(rules)), "rule_score": expr(score)}
    )


def firing_counts(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``record_count`` and ``fired_count`` per group and ``rule_name``, including ``any_rule``."""
    conditions = {
        **{rule.name: rule.fires for rule in rules},
        ANY_RULE: _any_fires(rules),
    }
    struct_exprs = ", ".join(
        f"struct({literal(name)} AS rule_name, count(*) AS record_count, count_if({condition}) AS fired_count)"
        for name, condition in conditions.items()
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({struct_exprs}) AS _rows"))
        .select(*by, inline("_rows"))
    )


def with_base_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``fired_rate`` and ``is_saturated`` to the output of ``firing_counts``."""
    threshold = f"if(rule_name = '{ANY_RULE}', {SATURATED_ANY}d, {SATURATED_RULE}d)"
    rates_df = counts_df.selectExpr(
        "*", "try_divide(fired_count, record_count) AS fired_rate"
    )
    return rates_df.selectExpr(
        "*", f"nvl(fired_rate > {threshold}, false) AS is_saturated"
    )


def explanation(rules: Sequence[Rule], fallback: str) -> Column:
    """Return the reasons of the rules that fire, in order and joined by semicolons, or ``fallback`` if none does."""
    reasons = [
        when(expr(rule.fires), format_template(rule.reason or rule.name))
        for rule in rules
    ]
    return when(expr(_any_fires(rules)), concat_ws("; ", *reasons)).otherwise(fallback)


def _any_fires(rules: Sequence[Rule]) -> str:
    return " OR ".join(["false", *(rule.fires for rule in rules)])
