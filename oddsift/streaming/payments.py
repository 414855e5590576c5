"""Streaming jobs for card payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from oddsift.functions.numeric import finite, ratio_to_mean, stable_mean
from oddsift.functions.temporal import timestamp_literal
from oddsift.operators.joins import LookupTable
from oddsift.operators.rules import with_rules
from oddsift.operators.zscore import group_baselines, with_zscore_flag_and_score, zscore
from oddsift.plans.detection import MODEL_FREE_DETECTORS, ensemble_score
from oddsift.plans.domains import PAYMENTS
from oddsift.plans.transactions import deduplicate_records, with_hourly_velocity
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize, temporary_tables
from oddsift.streaming.runner import Batch, StreamJob

_CLOCK_HOUR = "unix_date(day) * 24 + hour(txn_datetime)"


class PaymentVelocity(StreamJob):
    """Maintains each payment's one-hour velocity. Late arrivals increase the counts of payments already processed."""

    source = "payments"
    _PAYMENT = ("transaction_id", "account_id", "txn_datetime")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.velocity = self._table(
            "velocity",
            "transaction_id string, account_id string, txn_datetime timestamp_ntz, txn_count_last_1h bigint, day date",
            ["transaction_id"],
            partition="day",
        )

    def relevant(self, records: DataFrame) -> DataFrame:
        return records.select(*self._PAYMENT)

    def apply(self, batch: Batch) -> None:
        """Recompute velocity for each new payment's account, in its hourly bucket and the two adjacent ones.

        Counts never decrease, so a lower result means the lookback window was incomplete and the stored count is kept.
        """
        hours_expr = f"explode(sequence({_CLOCK_HOUR} - 1, {_CLOCK_HOUR} + 1)) AS hour"
        affected_hours = LookupTable.store(
            batch.rows.selectExpr("account_id", hours_expr, "true AS touched")
            .dropna()
            .distinct()
        )

        def filter_affected_hours(df: DataFrame) -> DataFrame:
            with_hour = df.withColumn("hour", expr(_CLOCK_HOUR))
            return (
                affected_hours.attach(with_hour, ["account_id", "hour"])
                .filter("touched")
                .select(df.columns)
            )

        existing = self.velocity.read(
            batch.version, batch.near(margin=1), only=filter_affected_hours
        )
        existing = existing.withColumnRenamed("txn_count_last_1h", "stored")
        combined = existing.unionByName(batch.rows, allowMissingColumns=True)
        recomputed = with_hourly_velocity(
            combined.groupBy(*self._PAYMENT, "day").agg(expr("max(stored) AS stored"))
        )
        changes = recomputed.filter("stored IS NULL OR txn_count_last_1h > stored")
        self.velocity.write_changes(changes, batch.version)

    def result(self) -> DataFrame:
        return self.velocity.read().drop("day")


class PaymentAlerts(StreamJob):
    """Scores payments at or after ``since`` against frozen baselines and emits each alert exactly once."""

    source = "payments"

    def __init__(self, spark: SparkSession, folder: str, since: str):
        super().__init__(spark, folder)
        self.since = since
        self.baselines = self.folder.subfolder("baselines")
        self.alerts = self._table(
            "alerts",
            "transaction_id string, day date, zscore double, amount_ratio double,"
            " zscore_flag boolean, amount_spike_rule boolean, geo_mismatch_rule boolean, alert_score double",
            partition="day",
        )

    def freeze_baselines(self, payments: DataFrame) -> PaymentAlerts:
        """Compute and store category and account baselines from payments before ``since``, unless both exist."""
        if self.baselines.has("categories") and self.baselines.has("accounts"):
            return self
        history = payments.filter(col("txn_datetime") < timestamp_literal(self.since))
        history = history.select(
            "transaction_id", "account_id", "merchant_category", "transaction_amount"
        )
        with temporary_tables(self.spark):
            history = materialize(deduplicate_records(history, "transaction_amount"))
            categories = group_baselines(
                history, "transaction_amount", ["merchant_category"]
            )
            accounts = (
                history.groupBy("account_id")
                .agg(stable_mean("transaction_amount").alias("account_mean"))
                .dropna()
            )
            run_concurrently(
                self.spark,
                lambda: self.baselines.write_parquet("categories", categories),
                lambda: self.baselines.write_parquet("accounts", accounts),
            )
        return self

    def relevant(self, records: DataFrame) -> DataFrame:
        recent = records.filter(
            col("txn_datetime") >= timestamp_literal(self.since)
        ).drop("is_synthetic_anomaly", "posted_at")
        return recent.withColumn("transaction_amount", finite("transaction_amount"))

    def apply(self, batch: Batch) -> None:
        def load_baselines(table: str, join_key: str) -> LookupTable:
            batch_keys = batch.rows.select(join_key).distinct()
            return LookupTable.store(
                self.baselines.read_parquet(table).join(
                    batch_keys, join_key, "left_semi"
                )
            )

        categories, accounts = run_concurrently(
            self.spark,
            lambda: load_baselines("categories", "merchant_category"),
            lambda: load_baselines("accounts", "account_id"),
        )
        features = accounts.attach(
            categories.attach(batch.rows, ["merchant_category"]), ["account_id"]
        ).withColumns(
            {
                "zscore": zscore("transaction_amount"),
                "amount_to_account_avg_ratio": ratio_to_mean(
                    "transaction_amount", "account_mean"
                ),
            }
        )
        existing_alerts = self.alerts.read(batch.version, batch.near())
        new_alerts = (
            with_rules(with_zscore_flag_and_score(features), PAYMENTS.rules)
            .filter("zscore_flag OR rule_flag")
            .withColumn(
                "alert_score", ensemble_score(PAYMENTS.using(*MODEL_FREE_DETECTORS))
            )
            .withColumnRenamed("amount_to_account_avg_ratio", "amount_ratio")
            .join(existing_alerts, "transaction_id", "left_anti")
        )
        self.alerts.write_changes(new_alerts, batch.version)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")
