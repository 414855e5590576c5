"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, SIGCOMM 1989).

Each source queues its documents in pseudorandom order, once per allowed epoch. A document's virtual finish time is
the cumulative size of its queue up to that document, divided by the source's target size. The queues are merged by
finish time, and the mix is the longest prefix that fits the budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from oddsift.llm.frames import quoted_col, lean_steps
from oddsift.llm.texts import word_count
from oddsift.operators.joins import LookupTable, lookup
from oddsift.operators.ordering import running_totals, with_rank
from oddsift.sources.scratch import materialize, materialize_observed

# Maps a source's name and index (zero-based, in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the given weights to sources in round-robin order."""
    return lambda _, index: lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]


def weights_by_source(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Look up weights by source name, falling back to ``default`` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda source, _: coalesce(
        try_element_at(weight_map, source), lit(float(default))
    )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. It stores the cutoff for each source's queue, so applying it needs no document-level join.

    ``rows`` and ``sizes`` both include every input row's ``queue`` and ``ticket``, its sort key within the queue.
    """

    rows: DataFrame
    sizes: DataFrame
    queues: LookupTable
    id_col: str

    def report(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, source ``target``, ``taken`` and ``copies``."""
        return self._with_copies(self.sizes).select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            expr("size * copies AS taken"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it was sampled."""
        return (
            self._with_copies(self.rows)
            .select("row", explode(array_repeat(lit(0), "copies")))
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = expr("nvl(cut.epoch + int(ticket <= cut.ticket), 0)")
        return self.queues.attach(df, ["queue"]).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 1,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of whole documents that fills, without exceeding, a budget of ``budget_share`` times the corpus size.

    ``size`` defaults to the word count; null and negative sizes are treated as 0. The budget is allocated to sources
    by weight. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight. Sources without a positive weight are excluded, and null is treated as a regular source.

    Documents are ordered by a hash of seed, id and text, so the result is deterministic regardless of partitioning.
    Rows with the same source, id and text are selected together. Ties in finish time are broken by source. A row of
    size 0 is selected whenever a later row in its queue is. Both sorts are range-partitioned, so neither a large
    source nor a large number of sources ends up in a single task. Extra columns have no effect, and empty input
    produces an empty mix.
    """
    source = quoted_col(source_col).cast("string")
    queue_cols = (
        when(source.isNull(), "1").otherwise(concat(lit("0"), source)).alias("queue"),
        xxhash64(lit(seed), quoted_col(id_col), quoted_col(text_col)).alias("ticket"),
    )
    size = greatest(
        word_count(quoted_col(text_col)) if size is None else size.cast("long"), lit(0)
    )
    with lean_steps(docs.sparkSession):
        sizes = docs.select(
            quoted_col(id_col).alias("id"), size.alias("size"), *queue_cols
        )
        sizes, metrics = materialize_observed(sizes, total=expr("nvl(sum(size), 0)"))
        budget = budget_share * metrics["total"]
        targets = materialize(_allocate_budget(sizes, weights, budget, max_epochs))

        entries = (
            sizes.filter("size > 0")
            .groupBy("queue", "ticket")
            .agg(F.sum("size").alias("size"))
        )
        queued_df = (
            lookup(
                running_totals(entries, {"served": "size"}, ["ticket"], by=["queue"]),
                targets,
                ["queue"],
            )
            .filter("target > 0")
            .withColumn("epoch", explode(lit(list(range(max_epochs)))))
            .selectExpr(
                "(epoch * source_size + served) / target AS finish",
                "queue",
                "epoch",
                "ticket",
                "size",
            )
        )
        merged_df = running_totals(
            queued_df, {"spent": "size"}, ["finish", "queue", "epoch", "ticket"]
        )
        selected_df = merged_df.filter(col("spent") <= budget)
        cutoffs = selected_df.groupBy("queue").agg(
            F.max(struct("epoch", "ticket")).alias("cut")
        )
        queues = LookupTable.store(targets.join(cutoffs, "queue", "left"))
    return MixPlan(
        docs.select(struct("*").alias("row"), *queue_cols), sizes, queues, id_col
    )


def _allocate_budget(
    sizes: DataFrame, weights: WeightFunction, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets its weight times a common level, up to its capacity.

    Sources saturate in order of capacity divided by weight. Assuming that the first k sources are saturated gives a
    lower bound on the level, which is exact for the correct k, so the level is the maximum of these bounds.
    """
    sources = materialize(
        sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    weight = weights(expr("if(queue = '1', NULL, substr(queue, 2))"), col("place") - 1)
    weighted_df = with_rank(sources, "place", ["queue"]).withColumns(
        {"weight": greatest(weight, lit(0.0)), "most": col("source_size") * max_epochs}
    )
    weighted_df, metrics = materialize_observed(
        weighted_df, room=expr("nvl(sum(if(weight > 0, most, 0)), 0)")
    )
    order_by = [expr("most / weight").desc(), "queue"]
    cumulative_df = running_totals(
        weighted_df.filter("weight > 0"),
        {"open_weight": "weight", "open_room": "most"},
        order_by,
    )
    level = cumulative_df.agg(
        F.max((budget - (metrics["room"] - col("open_room"))) / col("open_weight"))
    ).first()[0]
    return weighted_df.select(
        "queue",
        "source_size",
        least(col("weight") * (level or 0.0), "most").alias("target"),
    )
