"""Features that compare a row with the other rows of its account, fund or customer.

To avoid skew, none uses a window partitioned by entity, which would put a very active account in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from oddsift.functions.numeric import ratio_to_mean, stable_mean
from oddsift.functions.temporal import (
    interval_literal,
    timestamp_literal,
    whole_days_since,
)
from oddsift.operators.joins import LookupTable, lookup
from oddsift.operators.ordering import (
    partition_offset,
    partition_row_number,
    running_totals,
    range_partition_and_sort,
)
from oddsift.sources.scratch import materialize


def with_days_since_start(
    df: DataFrame, time: str, name: str = "days_since_start"
) -> DataFrame:
    """Append the number of whole days since the DataFrame's earliest ``time``."""
    start = df.agg(F.min(time).cast("string")).first()[0]
    return df.withColumn(name, whole_days_since(timestamp_literal(start), time))


def entity_frequencies(df: DataFrame, entity: str, name: str) -> LookupTable:
    return LookupTable.store(df.groupBy(entity).agg(count("*").alias(name)))


def with_entity_frequency(df: DataFrame, entity: str, name: str) -> DataFrame:
    """Append the entity's row count; null if the entity is null."""
    return entity_frequencies(df, entity, name).attach(df, [entity])


def with_ratio_to_entity_mean(
    df: DataFrame, amount: str, entity: str, name: str
) -> DataFrame:
    """Append the ratio of the amount to the entity's overall mean, which includes the current and later rows."""
    means = df.groupBy(entity).agg(stable_mean(amount).alias("_mean"))
    return (
        lookup(df, means, [entity])
        .withColumn(name, ratio_to_mean(amount, "_mean"))
        .drop("_mean")
    )


def with_velocity(
    df: DataFrame, entity: str, time: str, id_col: str, lookback: timedelta, name: str
) -> DataFrame:
    """Append the count of the entity's rows less than ``lookback`` older than this one; null if entity or time is null.

    Rows are counted up to and including the current row, ordered by time, then id. Each row emits +1 at its timestamp
    and -1 after ``lookback``, so the count is a running total whose cost is unaffected by entity skew. The total
    returns to 0 after each entity, so it can run over the whole sorted DataFrame without a window function.
    """
    events = _explode_row_and_marker(
        df, entity, id_col, col(time), col(time) + interval_literal(lookback)
    )
    sort_keys = [xxhash64("_entity"), "_entity", "_time", "_is_row", "_id"]
    # In the running total, data rows count as +1 and expiry markers as -1.
    numbered_events = range_partition_and_sort(events, sort_keys).withColumn(
        "_events", partition_row_number()
    )
    local_total = when(col("_is_row"), 2 * partition_row_number() - col("_events"))
    partitioned_events = materialize(
        numbered_events.select(
            "_slice", "_is_row", "_row", local_total.alias("_balance")
        )
    )
    rolling_count = col("_balance") + partition_offset(
        partitioned_events, "if(_is_row, 1, -1)"
    )
    has_entity_and_time = (
        col("_row")[entity].isNotNull() & col("_row")[time].isNotNull()
    )
    return partitioned_events.filter("_is_row").select(
        "_row.*", when(has_entity_and_time, rolling_count).alias(name)
    )


def with_prior_amounts(
    df: DataFrame, amount: str, entity: str, time: str, id_col: str
) -> DataFrame:
    """Append ``prior_count`` and ``prior_avg_amount`` of the entity's strictly earlier, non-null amounts.

    Amounts are added to the running total by marker events that sort after all rows with the same timestamp.
    """
    marker_amount = when(~col("_is_row") & isnotnull(entity), col(amount)).alias(
        "_amount"
    )
    events = _explode_row_and_marker(
        df, entity, id_col, col(time), col(time), marker_amount
    )
    totals = {"prior_count": "int(_amount IS NOT NULL)", "_sum": "_amount"}
    events_with_totals = running_totals(
        events, totals, ["_time", desc("_is_row"), "_id"], by=["_entity"]
    )
    return events_with_totals.filter("_is_row").selectExpr(
        "_row.*", "prior_count", "try_divide(_sum, prior_count) AS prior_avg_amount"
    )


def _explode_row_and_marker(
    df: DataFrame,
    entity: str,
    id_col: str,
    row_time: Column,
    marker_time: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Explode each row into two events: the row itself and a marker without the row payload."""
    is_row = col("_is_row")
    return df.withColumn("_is_row", explode(lit([True, False]))).select(
        "_is_row",
        col(entity).alias("_entity"),
        when(is_row, row_time).otherwise(marker_time).alias("_time"),
        col(id_col).alias("_id"),
        when(is_row, struct(*df.columns)).alias("_row"),
        *extra_cols,
    )
