"""Inject labelled synthetic anomalies into real data, so that detectors can be evaluated without ground truth."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    date_add,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
    make_dt_interval,
    when,
)

from oddsift.functions.draws import uniform, uniform_int
from oddsift.functions.temporal import timestamp_literal
from oddsift.operators.joins import lookup
from oddsift.operators.ordering import sample_rows
from oddsift.sources.scratch import materialize_counted


@dataclass(frozen=True)
class AnomalyInjector:
    """Injects anomalies into sampled rows tagged with a ``pattern``. Each method modifies only one pattern's rows."""

    source: DataFrame
    rows: DataFrame
    id_col: str
    seed: int
    sizes: Mapping[str, int]

    @classmethod
    def choose(
        cls, df: DataFrame, id_col: str, rate: float, patterns: Sequence[str], seed: int
    ) -> AnomalyInjector:
        """Sample exactly floor(n * rate) rows and assign patterns round-robin; earlier patterns get the remainder."""
        source_df, row_count = materialize_counted(df)
        sample_size = math.floor(row_count * Decimal(str(rate)))
        num_patterns = len(patterns)
        sampled_df = sample_rows(
            source_df.select(id_col), id_col, sample_size, row_count, seed, "_draw"
        ).select(
            id_col,
            get(lit(list(patterns)), expr(f"int(_draw % {num_patterns})")).alias(
                "pattern"
            ),
            expr(f"_draw DIV {num_patterns} AS _place"),
        )
        pattern_counts = {
            pattern: len(range(i, sample_size, num_patterns))
            for i, pattern in enumerate(patterns)
        }
        return cls(
            source_df,
            source_df.join(sampled_df, id_col, "left"),
            id_col,
            seed,
            pattern_counts,
        )

    def assign(self, pattern: str, column: str, value: Column | str) -> AnomalyInjector:
        updated_value = when(col("pattern") == pattern, value).otherwise(col(column))
        return replace(self, rows=self.rows.withColumn(column, updated_value))

    def spike(
        self, pattern: str, amount_col: str, min_factor: float, max_factor: float
    ) -> AnomalyInjector:
        """Multiply ``amount_col`` by a uniformly sampled factor."""
        factor = min_factor + (max_factor - min_factor) * uniform(
            self.id_col, self.seed, "factor"
        )
        return self.assign(pattern, amount_col, col(amount_col) * factor)

    def mismatch(
        self, pattern: str, column: str, expected_col: str, domain: Sequence[str]
    ) -> AnomalyInjector:
        """Set the column to a random value from ``domain`` other than the row's ``expected_col`` value."""
        alternatives = array_except(lit(list(domain)), array(expected_col))
        index = uniform_int(self.id_col, self.seed, "mismatch", 1, F.size(alternatives))
        return self.assign(pattern, column, element_at(alternatives, index))

    def delay(
        self, pattern: str, end_col: str, start_col: str, min_days: int, max_days: int
    ) -> AnomalyInjector:
        """Set ``end_col`` to a uniformly sampled number of days after ``start_col``."""
        days = uniform_int(self.id_col, self.seed, "delay", min_days, max_days)
        return self.assign(pattern, end_col, date_add(start_col, days))

    def burst(
        self,
        pattern: str,
        entity_col: str,
        time_col: str,
        size: int = 5,
        minutes: int = 20,
    ) -> AnomalyInjector:
        """Reassign each group of about ``size`` rows to a random entity and a short window in the data's time range."""
        entities_df, entity_count = materialize_counted(
            self.source.select(entity_col).dropna().distinct()
        )
        num_bursts = min(entity_count, max(1, self.sizes[pattern] // size))
        if not num_bursts:
            return self
        min_time, time_span = self.source.agg(
            F.min(time_col).cast("string"), F.max(time_col) - F.min(time_col)
        ).first()
        max_start_offset = max(0, int(time_span.total_seconds()) // 60 - minutes)
        bursts_df = sample_rows(
            entities_df, entity_col, num_bursts, entity_count, self.seed, "_burst"
        ).select(
            "_burst",
            col(entity_col).alias("_host"),
            uniform_int(entity_col, self.seed, "start", 0, max_start_offset).alias(
                "_start"
            ),
        )
        keyed_df = self.rows.withColumn(
            "_burst", when(col("pattern") == pattern, col("_place") % num_bursts)
        )
        minute_offset = col("_start") + uniform_int(
            self.id_col, self.seed, "minute", 0, minutes - 1
        )
        return (
            replace(self, rows=lookup(keyed_df, bursts_df, ["_burst"]))
            .assign(pattern, entity_col, col("_host"))
            .assign(
                pattern,
                time_col,
                timestamp_literal(min_time) + make_dt_interval(mins=minute_offset),
            )
            ._without("_burst", "_host", "_start")
        )

    def labelled(self, label_col: str) -> DataFrame:
        """Return the modified DataFrame with a 0/1 label in ``label_col`` and the ``pattern`` column."""
        return self.rows.select(
            *self.source.columns,
            isnotnull("pattern").cast("int").alias(label_col),
            "pattern",
        )

    def _without(self, *columns: str) -> AnomalyInjector:
        return replace(self, rows=self.rows.drop(*columns))
