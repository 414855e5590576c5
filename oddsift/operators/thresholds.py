"""Convert anomaly scores to flags using an assumed contamination rate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from oddsift.functions.numeric import minmax_scale
from oddsift.operators.quantiles import exact_quantiles

CONTAMINATION = 0.05


def score_cutoff(
    df: DataFrame, score_col: str, contamination: float = CONTAMINATION
) -> float | None:
    """Return the exact ``1 - contamination`` quantile of the scores."""
    return exact_quantiles(df, [score_col], [_complement(contamination)])[score_col][0]


def score_range(
    df: DataFrame, score_col: str, contamination: float = CONTAMINATION
) -> list[float | None]:
    """Return the minimum score, the ``score_cutoff`` and the maximum score."""
    return exact_quantiles(df, [score_col], [0, _complement(contamination), 1])[
        score_col
    ]


def with_flag_and_score(
    df: DataFrame, score_col: str, prefix: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add ``<prefix>_flag`` (strictly above the cutoff) and ``<prefix>_score`` (min-max scaled to [0, 1]).

    The model's ``raw_error`` is replaced by ``<prefix>_error`` on the same scale.
    """
    min_score, cutoff, max_score = score_range(df, score_col, contamination)
    output_cols = {
        f"{prefix}_flag": col(score_col) > lit(cutoff),
        f"{prefix}_score": minmax_scale(score_col, min_score, max_score),
        f"{prefix}_error": minmax_scale(
            "raw_error", 0.0, 0.0 if min_score is None else max_score - min_score
        ),
    }
    return df.withColumns(output_cols).drop("raw_error")


def _complement(fraction: float) -> float:
    return float(1 - Decimal(str(fraction)))
