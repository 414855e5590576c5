"""Purchase sequence anomalies: merchant category transitions that are rare both for the account and globally."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lag,
    last,
    lit,
    row_number,
    when,
    xxhash64,
)

from oddsift.operators.joins import lookup
from oddsift.operators.ordering import with_rank
from oddsift.operators.thresholds import score_cutoff
from oddsift.sources.scratch import materialize

# Smoothing pseudo-count: the global prior has the weight of this many of the account's own transitions.
PRIOR_WEIGHT = 10

_TRANSITION_COLUMNS = ["previous_category", "merchant_category"]
_PRIOR_COUNT_KEYS = {
    "prior_steps": ["account_id", "previous_category"],
    "prior_same": ["account_id", *_TRANSITION_COLUMNS],
}


def sequence_anomalies(payments: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Score each account's payment transitions by ``surprise`` (negative log probability) and flag unusual ones."""
    transitions = _transitions_with_history(payments, block_rows)
    counts = materialize(transitions.groupBy(*_TRANSITION_COLUMNS).count())
    totals = counts.groupBy("previous_category").agg(F.sum("count").alias("total"))
    global_probs = lookup(counts, totals, ["previous_category"]).selectExpr(
        *_TRANSITION_COLUMNS, "count / total AS overall_probability"
    )
    smoothed_prob = f"(prior_same + {PRIOR_WEIGHT} * overall_probability) / (prior_steps + {PRIOR_WEIGHT})"
    scored = lookup(transitions, global_probs, _TRANSITION_COLUMNS).selectExpr(
        "transaction_id",
        "account_id",
        *_TRANSITION_COLUMNS,
        "overall_probability",
        *_PRIOR_COUNT_KEYS,
        f"0 - ln({smoothed_prob}) AS surprise",
    )
    scored = materialize(scored.withColumn("rounded", F.round("surprise", 9)))
    return scored.withColumn(
        "is_unusual", col("rounded") > lit(score_cutoff(scored, "rounded"))
    ).drop("rounded")


def _transitions_with_history(payments: DataFrame, block_rows: int) -> DataFrame:
    """Return category transitions with running counts of the account's earlier transitions.

    Sorted payments are partitioned into blocks to spread a skewed account across tasks. Each block also includes the
    preceding payment. Only a block's first and last accounts need their counts carried across block boundaries.
    """
    valid_df = (
        payments.select(
            "transaction_id", "account_id", "txn_datetime", "merchant_category"
        )
        .dropna()
        .distinct()
    )
    ranked = with_rank(
        valid_df,
        "rank",
        [xxhash64("account_id"), "account_id", "txn_datetime", "transaction_id"],
    )
    block_window = Window.partitionBy("block").orderBy("rank")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_account = lag("account_id").over(block_window) == col("account_id")
    window_cols = {
        "previous_category": when(
            same_account, lag("merchant_category").over(block_window)
        ),
        "at_end": col("account_id").isin(
            *(fn("account_id").over(full_block_window) for fn in (first, last))
        ),
    }
    prior_counts = {
        name: row_number()
        .over(Window.partitionBy("block", *keys).orderBy("rank"))
        .cast("long")
        - 1
        for name, keys in _PRIOR_COUNT_KEYS.items()
    }
    block_ids = expr(
        f"explode(sequence(rank DIV {block_rows}, (rank + 1) DIV {block_rows}))"
    )
    transitions = (
        ranked.withColumn("block", block_ids)
        .withColumns(window_cols)
        .filter("previous_category IS NOT NULL")
    )
    result = transitions = materialize(
        transitions.withColumns(prior_counts).drop("txn_datetime", "rank")
    )
    for name, keys in _PRIOR_COUNT_KEYS.items():
        offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("block")) - col(
            "count"
        )
        offsets = (
            transitions.filter("at_end")
            .groupBy("block", *keys)
            .count()
            .select("block", *keys, offset.alias("carry"))
        )
        result = lookup(result, offsets.filter("carry > 0"), ["block", *keys])
        result = result.withColumn(name, expr(f"{name} + nvl(carry, 0)")).drop("carry")
    return result
