"""Skew-resistant running totals, ranks and top-N queries that never shuffle a whole group to one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from oddsift.functions.draws import oversampling_rate, uniform
from oddsift.session import shuffle_partitions
from oddsift.sources.scratch import materialize, materialize_counted

Order = Sequence[Column | str]

TERTILES = ("Low", "Medium", "High")


def range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the table with one exchange and one sort, adding the partition id as ``_slice``.

    The range boundaries are sampled and differ between evaluations, so the result must be materialised.
    """
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", spark_partition_id())
    )


def partition_row_number() -> Column:
    """Return a 1-based row number per partition, counting only evaluated rows. Unlike a window, it needs no shuffle."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1


def partition_offset(partitioned_df: DataFrame, increment_expr: str) -> Column:
    """Sum the integer ``increment_expr`` over all preceding partitions. Collects one sum per partition."""
    sums = dict(
        partitioned_df.groupBy("_slice").agg(F.expr(f"sum({increment_expr})")).collect()
    )
    offsets = accumulate(
        (sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


def partition_running_totals(
    df: DataFrame, totals: Mapping[str, str], order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition the table and compute running totals within each partition, identified by ``_slice``.

    A large group spans many partitions, and so many tasks. The range boundaries are sampled and differ between
    evaluations, so the result must be used only once or be materialised.
    """
    group_window = Window.partitionBy(_sort_prefix(["_slice", *by]), "_slice", *by)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumns(
            {
                name: F.expr(f"sum({expr})").over(running_window)
                for name, expr in totals.items()
            }
        )
    )


def running_totals(
    df: DataFrame, totals: Mapping[str, str], order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running total for each column name and SQL expression in ``totals``.

    Each partition is summed independently, then offset by the totals of earlier partitions. Only a partition's first
    group can have an offset, so at most one row per partition is broadcast. ``order`` should leave no ties.
    """
    local_df = materialize(partition_running_totals(df, totals, order, by)).withColumn(
        "_group", struct(lit(0), *by)
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carry_{name}" for name in totals}
    offsets_df = (
        local_df.groupBy("_slice", "_group")
        .agg(
            *(
                F.expr(f"sum({totals[name]})").alias(offset)
                for name, offset in offset_cols.items()
            )
        )
        .withColumns(
            {
                offset: F.sum(offset).over(preceding_window)
                for offset in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    total_cols = {
        name: coalesce(col(offset) + col(name), name, offset)
        for name, offset in offset_cols.items()
    }
    joined_df = local_df.join(broadcast(offsets_df), ["_slice", "_group"], "left")
    return joined_df.withColumns(total_cols).select(*df.columns, *totals)


def with_rank(
    df: DataFrame, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group."""
    if by:
        return running_totals(df, {name: "1"}, order, by)
    partitioned_df = materialize(
        range_partition_and_sort(df, order).withColumn(name, partition_row_number())
    )
    return partitioned_df.withColumn(
        name, col(name) + partition_offset(partitioned_df, "1")
    ).drop("_slice")


def with_tertiles(
    df: DataFrame, label_cols: Mapping[str, str], id_col: str
) -> DataFrame:
    """Add Low, Medium or High rank tertiles. ``label_cols`` maps each output name to a non-null input column.

    Ties are broken by id. Bucket sizes differ from ``ntile``: five rows give 2, 1 and 2 here. Ranking is only used
    to find the cutoff rows where the upper two tertiles begin; all rows are then compared with those cutoffs.
    """
    materialized_df, count = materialize_counted(df)
    start_ranks = [1 + math.ceil(tertile * max(count - 1, 1) / 3) for tertile in (1, 2)]
    values_df = materialized_df.unpivot(
        id_col, list(label_cols.values()), "_column", "_value"
    )
    cutoffs_df = with_rank(
        values_df, "_rank", ["_value", id_col], by=["_column"]
    ).filter(col("_rank").isin(start_ranks))
    cutoffs = {
        (column, rank): (value, row_id)
        for row_id, column, value, rank in cutoffs_df.collect()
    }

    def meets_cutoff(column: str, rank: int) -> Column:
        value, row_id = map(lit, cutoffs.get((column, rank), (None, None)))
        return (col(column) > value) | (
            (col(column) == value) & (col(id_col) >= row_id)
        )

    def assign_tertile(column: str) -> Column:
        low, medium, high = TERTILES
        return (
            when(meets_cutoff(column, start_ranks[1]), high)
            .when(meets_cutoff(column, start_ranks[0]), medium)
            .otherwise(low)
        )

    return materialized_df.withColumns(
        {name: assign_tertile(column) for name, column in label_cols.items()}
    )


def top_rows(df: DataFrame, count: int, order: Order, name: str = "rank") -> DataFrame:
    """Return the top ``count`` rows with a leading 1-based rank column. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key. Spark also applies the limit before the shuffle, which reduces skew."""
    row_number = F.row_number().over(
        Window.partitionBy(_sort_prefix(keys), *keys).orderBy(*order)
    )
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def sample_rows(
    df: DataFrame, key: str, count: int, total_rows: int, seed: int, name: str
) -> DataFrame:
    """Uniformly sample exactly ``count`` of the ``total_rows`` rows, numbered from 0 in random order."""
    randomized_df = df.withColumn("_ticket", uniform(key, seed, name))
    candidates_df = randomized_df.filter(
        col("_ticket") < oversampling_rate(count, total_rows)
    )
    ranked_df = with_rank(candidates_df, name, ["_ticket", key])
    return (
        ranked_df.filter(col(name) <= count)
        .withColumn(name, col(name) - 1)
        .drop("_ticket")
    )


def _sort_prefix(keys: Sequence[str]) -> Column:
    """Hash the keys. A window sorts fastest when the first eight bytes of its first key distinguish the groups."""
    return xxhash64(*keys)
