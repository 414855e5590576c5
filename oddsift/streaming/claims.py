"""Stream the claim feed into the claims register."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsift.functions.temporal import month_key
from oddsift.jobs.feed import read_stored_claims
from oddsift.operators.joins import union_all
from oddsift.plans import feed
from oddsift.plans.claims import APPROVED, DENIED
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize
from oddsift.streaming.runner import Batch, StreamJob

_TOTALS_INPUT_COLUMNS = ("insurance_type", "loss_dt", "claim_status", "claim_amount")


class ClaimTotals(StreamJob):
    """Maintains the claims register, a quarantine table, and totals by insurance type and loss month.

    Each batch upserts only changed claims, and updates the totals by adding their new values and subtracting the old.
    """

    source = "claim_feed"
    event_col = arrival_col = "received_at"

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: Mapping[str, DataFrame]
    ):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        self.register = self._table(
            "register",
            feed.REGISTER_COLUMNS,
            ["transaction_id"],
            feed.REGISTER_PARTITION,
        )
        self.quarantine = self._table(
            "quarantine", feed.QUARANTINE_COLUMNS, ["feed_id"], "date(received_at)"
        )
        self.totals = self._table(
            "totals",
            "insurance_type string, loss_month string, total_claims bigint, approved_count bigint,"
            " denied_count bigint, total_claim_amount decimal(22,2)",
        )

    def start_from(self, claims: DataFrame) -> ClaimTotals:
        """Write the initial register and totals snapshots from ``claims``, unless already initialized."""
        if self.totals.latest_version() is None:
            self.register.write_snapshot(feed.initial_register(claims), 0)
            self.totals.write_snapshot(_sum_deltas(_to_signed_deltas(claims, 1)), 0)
        return self

    def apply(self, batch: Batch) -> None:
        validated_feed = materialize(feed.checked_feed(batch.rows, self.dimensions))
        existing = read_stored_claims(
            self.register, validated_feed.filter("reasons = ''"), batch.version
        )
        existing = materialize(
            existing.select(
                "transaction_id", "txn_date_time", "feed_id", *_TOTALS_INPUT_COLUMNS
            )
        )
        changes = materialize(
            feed.register_changes(existing, feed.accepted_records(validated_feed))
        )
        replaced = existing.join(changes, "transaction_id", "left_semi")
        totals = _sum_deltas(
            union_all(
                [
                    self.totals.read(batch.version),
                    _to_signed_deltas(changes, 1),
                    _to_signed_deltas(replaced, -1),
                ]
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.write_changes(
                feed.rejected_records(validated_feed), batch.version
            ),
            lambda: self.register.write_changes(changes, batch.version),
            lambda: self.totals.write_snapshot(totals, batch.version),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _to_signed_deltas(claims: DataFrame, sign: int) -> DataFrame:
    return claims.withColumn("loss_month", month_key("loss_dt")).selectExpr(
        "insurance_type",
        "loss_month",
        f"{sign} AS total_claims",
        f"if({APPROVED}, {sign}, 0) AS approved_count",
        f"if({DENIED}, {sign}, 0) AS denied_count",
        f"{sign} * claim_amount AS total_claim_amount",
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    counts = (
        expr(f"sum({name}) AS {name}")
        for name in ("total_claims", "approved_count", "denied_count")
    )
    amount = expr(
        "cast(sum(total_claim_amount) AS decimal(22, 2)) AS total_claim_amount"
    )
    return (
        deltas.groupBy("insurance_type", "loss_month")
        .agg(*counts, amount)
        .filter("total_claims > 0")
    )
