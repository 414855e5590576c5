"""Ingest a feed of new and corrected claims, quarantining invalid records so they do not fail the whole load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsift.jobs.importing import ValidationResult, read_dimensions
from oddsift.jobs.layout import OutputLayout
from oddsift.plans import feed
from oddsift.plans.validation import validate
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize, materialize_observed
from oddsift.sources.tables import read_source
from oddsift.sources.typed_text import report_failed_cells
from oddsift.sources.versioned import VersionedTable

MERGES_PER_SNAPSHOT = 30


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    outcomes: DataFrame


def validate_feed(source_dir: str, output: OutputLayout) -> ValidationResult:
    """Check whether the feed as a whole is valid for publishing, and write the findings."""
    typed_df = feed.cast_feed(read_source(output.spark, source_dir, "claim_feed"))
    findings_df = validate(
        "claim_feed", typed_df, read_dimensions(output.spark, source_dir)
    )
    return ValidationResult.reach(output.feed.write_csv("findings", findings_df))


def quarantine_feed(source_dir: str, output: OutputLayout) -> QuarantineResult:
    """Publish accepted records with typed columns, and quarantine the rest with raw values and rejection reasons."""
    spark = output.spark
    checked_df = materialize(
        feed.checked_feed(
            read_source(spark, source_dir, "claim_feed"),
            read_dimensions(spark, source_dir),
        )
    )
    accepted_df, rejected_df, _ = run_concurrently(
        spark,
        lambda: output.feed.write_parquet(
            "accepted", feed.accepted_records(checked_df)
        ),
        lambda: output.feed.write_parquet(
            "quarantine", feed.rejected_records(checked_df)
        ),
        lambda: report_failed_cells(checked_df, "claim_feed"),
    )
    return QuarantineResult(
        accepted_df, rejected_df, feed.classify_outcomes(checked_df, accepted_df)
    )


def get_register_table(output: OutputLayout) -> VersionedTable:
    folder = output.feed.subfolder("register")
    return VersionedTable(
        folder, feed.REGISTER_COLUMNS, ["transaction_id"], feed.REGISTER_PARTITION
    )


def read_stored_claims(
    register: VersionedTable, records_df: DataFrame, before_version: int | None = None
) -> DataFrame:
    """Read the stored claims whose IDs appear in ``records_df``, scanning only the partitions for those IDs."""
    ids_df = records_df.select("transaction_id").distinct()
    ids_df, metrics = materialize_observed(
        ids_df, parts=expr(f"collect_set(string({register.partition}))")
    )
    partitions = set(metrics["parts"])
    return register.read(
        before_version,
        partitions.__contains__,
        only=lambda df: df.join(ids_df, "transaction_id", "semi"),
    )


def upsert_feed(source_dir: str, output: OutputLayout) -> DataFrame:
    """Upsert the feed into the stored register, which is initialized from the source register, and return the result.

    Each merge writes a new version, so an interrupted write leaves the previous one readable. The first version is a
    full snapshot; later versions store only changed claims and are compacted periodically.
    """
    accepted_df = quarantine_feed(source_dir, output).accepted
    register = get_register_table(output)
    version = (register.latest_version() or 0) + 1
    if version > 1:
        register.write_changes(
            feed.register_changes(
                read_stored_claims(register, accepted_df), accepted_df
            ),
            version,
        )
    else:
        initial_df = feed.initial_register(
            read_source(output.spark, source_dir, "insurance_claims")
        )
        changes_df = materialize(
            feed.register_changes(
                initial_df.join(accepted_df, "transaction_id", "left_semi"), accepted_df
            )
        )
        register.write_snapshot(feed.upsert_register(initial_df, changes_df), version)
    if version % MERGES_PER_SNAPSHOT == 0:
        register.compact()
    return register.read()
