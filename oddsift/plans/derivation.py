"""Config-driven feature derivation, so that a new domain needs no custom code."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, hour

from oddsift.errors import JobError
from oddsift.functions.numeric import ordinal_encode, divide_if_positive
from oddsift.operators import features


def _derive_sql(df: DataFrame, name: str, expression: str) -> DataFrame:
    return df.withColumn(name, expr(expression))


def _derive_hour(df: DataFrame, name: str, time: str) -> DataFrame:
    return df.withColumn(name, hour(time))


def _derive_day_gap(df: DataFrame, name: str, start: str, end: str) -> DataFrame:
    return df.withColumn(name, datediff(end, start))


def _derive_ratio(
    df: DataFrame, name: str, numerator: str, denominator: str
) -> DataFrame:
    return df.withColumn(name, divide_if_positive(numerator, denominator))


def _derive_ordinal(
    df: DataFrame, name: str, column: str, levels: dict[str, int]
) -> DataFrame:
    return df.withColumn(name, ordinal_encode(column, levels))


def _derive_velocity(
    df: DataFrame, name: str, entity: str, time: str, hours: float, id_col: str
) -> DataFrame:
    return features.with_velocity(
        df, entity, time, id_col, timedelta(hours=hours), name
    )


# The config keys for each feature kind are its function's parameter names, excluding the leading DataFrame.
DERIVATIONS_BY_KIND = {
    "sql": _derive_sql,
    "hour": _derive_hour,
    "day_gap": _derive_day_gap,
    "ratio": _derive_ratio,
    "ordinal": _derive_ordinal,
    "days_since_start": features.with_days_since_start,
    "frequency": features.with_entity_frequency,
    "ratio_to_mean": features.with_ratio_to_entity_mean,
    "velocity": _derive_velocity,
}


def with_features(
    rows: DataFrame, definitions: Sequence[Mapping[str, Any]], id_col: str
) -> DataFrame:
    """Add one column per feature definition, each given as a ``name``, a ``kind`` and that kind's settings.

    Definitions are applied in order, so each may reference earlier features.
    """
    for definition in definitions:
        settings = {key: value for key, value in definition.items() if key != "kind"}
        derive = DERIVATIONS_BY_KIND.get(definition.get("kind"))
        if derive is None:
            raise JobError(
                f"the feature {definition.get('name')} needs a kind out of {', '.join(DERIVATIONS_BY_KIND)}"
            )
        _, *param_names = inspect.signature(derive).parameters
        if "id_col" in param_names:
            settings.setdefault("id_col", id_col)
        if set(settings) != set(param_names):
            raise JobError(
                f"a feature of kind {definition['kind']} takes {', '.join(param_names)}, not {dict(definition)}"
            )
        rows = derive(rows, **settings)
    return rows
