"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct

from oddsift.functions.text import quoted
from oddsift.session import shuffle_partitions
from oddsift.sources.scratch import materialize_counted, materialize_observed

BROADCAST_SETTING = "spark.oddsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per key and its observed metrics, including its estimated size in ``bytes``."""

    table: DataFrame
    measured: Mapping[str, Any]

    @classmethod
    def store(cls, df: DataFrame, **aggregates: Column) -> LookupTable:
        varlen_cols = [
            name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_WIDTH)
        ]
        widths = [
            f"{8 * (len(df.columns) + 1)}L",
            *(f"nvl(octet_length(string({quoted(c)})), 0)" for c in varlen_cols),
        ]
        return cls(
            *materialize_observed(
                df, bytes=expr(f"nvl(sum({' + '.join(widths)}), 0)"), **aggregates
            )
        )

    def renamed(self, *columns: str) -> LookupTable:
        return replace(self, table=self.table.toDF(*columns))

    def attach(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Left-join the table to ``df``, using a broadcast join if it is small enough and a skew-aware join if not."""
        if self.measured["bytes"] <= int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        ):
            joined_df = df.join(broadcast(self.table), list(join_keys), "left")
        else:
            joined_df = _skew_aware_left_join(df, self.table, list(join_keys))
        return joined_df.select(
            *df.columns, *(name for name in self.table.columns if name not in join_keys)
        )


def lookup(df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df``, which must have one row per key. Its columns are null for null or unmatched keys."""
    return LookupTable.store(lookup_df).attach(df, join_keys)


def _skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join using a broadcast join for hot keys, which may include null, and a shuffle join for the rest.

    A key is hot if its rows exceed a quarter of an average shuffle partition. There are therefore fewer than four
    hot keys per partition, which bounds the broadcast size.
    """
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    counts_df, metrics = materialize_observed(
        counts_df, total=expr("nvl(sum(_rows), 0)")
    )
    hot_keys_df = counts_df.filter(
        col("_rows") > metrics["total"] / (4 * shuffle_partitions(df.sparkSession))
    )
    hot_df, hot_key_count = materialize_counted(
        hot_keys_df.drop("_rows").join(lookup_df, keys, "left")
    )
    if not hot_key_count:
        return df.join(lookup_df, keys, "left")
    hot_df = broadcast(hot_df.withColumn("_key", struct(*keys)).drop(*keys))
    is_hot = struct(*keys) == col("_key")
    non_skewed_df = df.join(hot_df, is_hot, "left_anti").join(lookup_df, keys, "left")
    return df.join(hot_df, is_hot).drop("_key").unionByName(non_skewed_df)


def join_facts_to_dimension(
    dim_df: DataFrame, facts_df: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Left-join aggregated facts to a dimension. Unmatched rows get 0 in ``count_cols`` and null in other measures."""
    return dim_df.join(facts_df, key, "left").fillna(0, list(count_cols))


def reindex_by_keys(
    summary_df: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Return exactly the keys in ``values``, in order, with a 1-based ``sort_order``. Missing keys get null measures."""
    keys_df = summary_df.sparkSession.tvf.posexplode(lit(list(values)))
    keys_df = keys_df.selectExpr(f"col AS {quoted(key)}", "pos + 1 AS sort_order")
    filtered_df = summary_df.filter(col(key).isin(list(values)))
    return keys_df.join(broadcast(filtered_df), key, "left").sortWithinPartitions(
        "sort_order"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(tag_col: str, dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``tag_col`` column with each row's source name."""
    return union_all(
        [df.select(lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()]
    )
