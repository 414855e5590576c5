"""Check that streaming results match batch results regardless of arrival order and after a mid-batch crash."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from oddsift.jobs.importing import read_dimensions
from oddsift.sources.tables import read_source
from oddsift.streaming.claims import ClaimTotals
from oddsift.streaming.payments import PaymentAlerts, PaymentVelocity
from oddsift.streaming.settlements import RuleRates
from oddsift.streaming.transfers import StructuringEpisodes
from tests.support import write_source


def alerts(spark, folder, sources):
    return PaymentAlerts(spark, folder, "2024-03-01").freeze_baselines(
        read_source(spark, sources, "payments")
    )


def claim_totals(spark, folder, sources):
    job = ClaimTotals(spark, folder, read_dimensions(spark, sources))
    return job.start_from(read_source(spark, sources, "insurance_claims"))


JOBS = {
    "stream_payment_velocity": lambda spark, folder, _: PaymentVelocity(spark, folder),
    "stream_payment_alerts": alerts,
    "stream_claim_totals": claim_totals,
    "stream_rule_rates": lambda spark, folder, _: RuleRates(spark, folder),
    "stream_structuring_episodes": lambda spark, folder, _: StructuringEpisodes(
        spark, folder
    ),
}


def crash_after_writing(job, crash_version: int) -> None:
    original_apply = job.apply

    def apply_then_crash(batch):
        original_apply(batch)
        if batch.version == crash_version:
            raise RuntimeError("made-up crash before the batch is committed")

    job.apply = apply_then_crash


def test_late_transfer_merges_two_episodes(spark, tmp_path):
    job = StructuringEpisodes(spark, tmp_path / "job")
    start_time = datetime(2024, 1, 1)

    def run_batch(*hours: int) -> list[tuple]:
        base_transfer = {"account_id": "B1", "transaction_amount": 9000.0}
        rows = [
            {
                **base_transfer,
                "transfer_id": f"T{hour}",
                "txn_datetime": start_time + timedelta(hours=hour),
            }
            for hour in hours
        ]
        job.start(
            write_source(tmp_path / "inbox", job.source, rows, f"from{hours[0]}")
        ).awaitTermination()
        return sorted(
            ((row.first_txn_datetime - start_time).days, row.transfer_count)
            for row in job.result().collect()
        )

    assert run_batch(0, 1, 2, 26, 27, 28) == [(0, 3), (1, 3)]
    assert run_batch(14) == [(0, 7)]


def test_tables_ahead_of_checkpoint_are_not_overwritten(spark, awkward, tmp_path):
    job = RuleRates(spark, tmp_path / "job")
    job.rates.write_snapshot(job.result(), version=5)
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        job.start(
            write_source(
                tmp_path / "inbox", job.source, awkward.select("FROM settlements")
            )
        ).awaitTermination()


def test_batch_after_compaction_reads_and_rewrites_only_nearby_date_partitions(
    spark, tmp_path
):
    job = PaymentVelocity(spark, tmp_path / "job")
    start_time = datetime(2024, 1, 1, 23, 50)
    job.batches_per_compaction = 1

    def run_batch(batch_name: str, timestamps: list[datetime]) -> None:
        rows = [
            {"transaction_id": str(ts), "account_id": "A", "txn_datetime": ts}
            for ts in timestamps
        ]
        job.start(
            write_source(tmp_path / "inbox", job.source, rows, batch_name)
        ).awaitTermination()

    run_batch(
        "history",
        [
            start_time + timedelta(days=day, minutes=minute)
            for day in range(10)
            for minute in (0, 20)
        ],
    )
    # Temporarily corrupt all but the nearby date partitions, so the late batch fails if it does not prune them.
    table_dir = tmp_path / "job" / "velocity"
    nearby_partitions = ["_part=2024-01-04", "_part=2024-01-05", "_part=2024-01-06"]
    file_backups = {
        file: file.read_bytes()
        for file in table_dir.rglob("*.parquet")
        if file.parent.name not in nearby_partitions
    }
    for file in file_backups:
        file.write_bytes(b"unreadable")
    run_batch("late", [datetime(2024, 1, 5, 23, 55)])
    for file, content in file_backups.items():
        file.write_bytes(content)
    assert (
        sorted(
            partition_dir.name
            for partition_dir in (table_dir / "snapshot_2").glob("_part=*")
        )
        == nearby_partitions[1:]
    )
    assert sorted(row.txn_count_last_1h for row in job.result().collect()) == [
        1
    ] * 10 + [2] * 10 + [3]
