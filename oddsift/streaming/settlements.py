"""Monitor the settlement rules for saturation as trades arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsift.operators.rules import firing_counts, with_base_rates
from oddsift.plans.domains import FUNDS
from oddsift.plans.transactions import with_settlement_days
from oddsift.session import run_concurrently
from oddsift.streaming.runner import Batch, StreamJob


class RuleRates(StreamJob):
    """Maintains each rule's firing rate per trade date. Late-arriving trades count toward their original trade date."""

    source = "settlements"
    event_col = "trade_date"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self._table(
            "seen", "settlement_id string, day date", partition="day"
        )
        self.rates = self._table(
            "rates",
            "trade_date date, rule_name string, record_count bigint, fired_count bigint, fired_rate double,"
            " is_saturated boolean",
        )

    def relevant(self, records: DataFrame) -> DataFrame:
        rule_input_columns = (
            "trade_date",
            "settlement_date",
            "fund_base_currency",
            "settlement_currency",
        )
        return records.select("settlement_id", *rule_input_columns)

    def apply(self, batch: Batch) -> None:
        new_settlements = batch.rows.join(
            self.seen.read(batch.version, batch.near()), "settlement_id", "left_anti"
        )
        counts = (
            firing_counts(
                with_settlement_days(new_settlements), FUNDS.rules, by=["trade_date"]
            )
            .unionByName(self.rates.read(batch.version), allowMissingColumns=True)
            .groupBy("trade_date", "rule_name")
            .agg(
                expr("sum(record_count) AS record_count"),
                expr("sum(fired_count) AS fired_count"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.write_changes(new_settlements, batch.version),
            lambda: self.rates.write_snapshot(with_base_rates(counts), batch.version),
        )

    def result(self) -> DataFrame:
        return self.rates.read()
