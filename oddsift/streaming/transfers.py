"""Structuring detection: series of transfers on one account that stay just under the reporting threshold."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull

from oddsift.functions.temporal import interval_literal
from oddsift.plans.transactions import NEAR_THRESHOLD
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize
from oddsift.streaming.runner import Batch, StreamJob

MIN_TRANSFERS = 3
_SESSION_GAP = timedelta(days=1)


def merge_runs(runs_df: DataFrame) -> DataFrame:
    """Sessionize each account's transfer runs, merging those less than a day apart.

    Runs that start on the same date always merge, so they are pre-aggregated. This limits the window's input to one
    row per account and date, regardless of how many transfers the account has.
    """
    agg_exprs = [
        expr("min(first_txn_datetime) AS first_txn_datetime"),
        expr("max(last_txn_datetime) AS last_txn_datetime"),
        expr("sum(transfer_count) AS transfer_count"),
        expr("sum(total_amount) AS total_amount"),
    ]
    account_window = Window.partitionBy("account_id").orderBy("day")
    previous_end = F.max("last_txn_datetime").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.groupBy("account_id", expr("date(first_txn_datetime) AS day"))
        .agg(*agg_exprs)
        .withColumn(
            "after_gap",
            col("first_txn_datetime") >= previous_end + interval_literal(_SESSION_GAP),
        )
        .withColumn("episode", count_if("after_gap").over(account_window))
        .groupBy("account_id", "episode")
        .agg(*agg_exprs)
        .drop("episode")
    )


class StructuringEpisodes(StreamJob):
    """Maintains episodes per account. Short ones stay in state, since a late transfer may extend or merge them."""

    source = "bank_transfers"
    _KEY = ("account_id", "last_day")

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.seen = self._table("seen", "transfer_id string, day date", partition="day")
        self.episodes = self._table(
            "episodes",
            "account_id string, first_txn_datetime timestamp_ntz, last_txn_datetime timestamp_ntz,"
            " transfer_count bigint, total_amount double, last_day date",
            self._KEY,
            partition="last_day",
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        near_threshold_df = df.filter(f"account_id IS NOT NULL AND {NEAR_THRESHOLD}")
        return near_threshold_df.select(
            "transfer_id", "account_id", "txn_datetime", "transaction_amount"
        )

    def apply(self, batch: Batch) -> None:
        new_df = batch.rows.join(
            self.seen.read(batch.version, batch.near()), "transfer_id", "left_anti"
        )
        new_runs_df = new_df.selectExpr(
            "account_id",
            "txn_datetime AS first_txn_datetime",
            "txn_datetime AS last_txn_datetime",
            "1L AS transfer_count",
            "transaction_amount AS total_amount",
        )
        accounts_df = batch.rows.select("account_id").distinct()
        min_day = str(min(batch.days) - _SESSION_GAP)
        existing_df = self.episodes.read(
            batch.version,
            lambda day: day >= min_day,
            only=lambda df: df.join(accounts_df, "account_id", "semi"),
        )
        existing_df = materialize(existing_df)
        # (account_id, last_day) is unique. An episode extended to a later day is deleted from its old partition.
        changes_df = (
            merge_runs(existing_df.drop("last_day").unionByName(new_runs_df))
            .withColumn("last_day", expr("date(last_txn_datetime)"))
            .join(
                existing_df.selectExpr(*self._KEY, "transfer_count AS before"),
                list(self._KEY),
                "full",
            )
            .filter("NOT transfer_count <=> before")
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.write_changes(new_df, batch.version),
            lambda: self.episodes.write_changes(
                changes_df, batch.version, removed=isnull("transfer_count")
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.episodes.read()
            .filter(f"transfer_count >= {MIN_TRANSFERS}")
            .drop("last_day")
        )
