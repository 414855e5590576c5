"""Cast, validate and deduplicate raw feed records, then upsert them into the claims register."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, struct

from oddsift.operators.checks import with_reasons
from oddsift.operators.ordering import first_per_key
from oddsift.plans.validation import CLAIM_RULES, REPORTED_BEFORE_LOSS
from oddsift.sources.schemas import CLAIM_FEED, CLAIMS, to_ddl
from oddsift.sources.typed_text import apply_schema

REGISTER_COLUMNS = f"{to_ddl(CLAIMS)}, merge_action string, feed_id bigint"
# Hash into a fixed number of partitions, co-locating IDs that differ only in their last five characters.
REGISTER_PARTITION = (
    "pmod(xxhash64(left(transaction_id, length(transaction_id) - 5)), 4096)"
)
QUARANTINE_COLUMNS = f"{to_ddl(CLAIM_FEED)}, reasons string"


def cast_feed(feed: DataFrame) -> DataFrame:
    return apply_schema(feed, CLAIMS, keep=["feed_id", "received_at"])


def checked_feed(feed: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Cast and validate the feed, adding rejection ``reasons``. Rejected records also keep their ``raw`` values."""
    typed_df = apply_schema(
        feed,
        CLAIMS,
        keep=["feed_id", "received_at", struct(*CLAIMS.names).alias("raw")],
    )
    return with_reasons(typed_df, CLAIM_RULES, dimensions).withColumn(
        "raw", expr("if(reasons != '', raw, NULL)")
    )


def rejected_records(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("reasons != ''").select(
        "feed_id", "received_at", "raw.*", "reasons"
    )


def accepted_records(checked_df: DataFrame) -> DataFrame:
    """Return the latest valid record per claim by ``txn_date_time``, then ``feed_id``, regardless of arrival time."""
    valid_df = checked_df.filter("reasons = ''").select(*CLAIMS.names, "feed_id")
    return first_per_key(
        valid_df, ["transaction_id"], [desc("txn_date_time"), desc("feed_id")]
    )


def classify_outcomes(checked_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Classify each record as accepted, superseded by a newer version or rejected."""
    return checked_df.join(
        accepted_df.selectExpr("feed_id", "true AS won"), "feed_id", "left"
    ).selectExpr(
        "feed_id",
        "transaction_id",
        "CASE WHEN reasons != '' THEN 'rejected' WHEN won THEN 'accepted' ELSE 'superseded' END AS outcome",
        "reasons",
        f"nvl({REPORTED_BEFORE_LOSS.offends}, false) AS reported_before_loss",
    )


def initial_register(claims: DataFrame) -> DataFrame:
    return claims.selectExpr(
        *CLAIMS.names, "'kept' AS merge_action", "bigint(NULL) AS feed_id"
    )


def register_changes(register: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the accepted records that are new or newer than the stored version, in the register schema.

    Versions are compared by ``txn_date_time``, then by the ``feed_id`` stored in the register. This makes the merge
    idempotent and order-independent: a feed can be replayed, or merged in batches in any order, with the same result.
    """
    stored_versions = register.selectExpr(
        "transaction_id", "struct(txn_date_time, feed_id) AS stored"
    )
    return (
        accepted_df.join(stored_versions, "transaction_id", "left")
        .filter("stored IS NULL OR struct(txn_date_time, feed_id) > stored")
        .selectExpr(
            *CLAIMS.names,
            "if(stored IS NULL, 'inserted', 'updated') AS merge_action",
            "feed_id",
        )
    )


def upsert_register(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the register by ``transaction_id``.

    Uses an anti join instead of a full outer join, so Spark can avoid shuffling the register when there are few changes.
    """
    return changes.unionByName(register.join(changes, "transaction_id", "left_anti"))
