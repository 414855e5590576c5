"""Data cleaning for the claims register and its two dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from oddsift.functions.numeric import divide_if_positive
from oddsift.operators.cleaning import (
    consolidate_address,
    fill_numeric_nulls,
    fill_unknown,
    impute_median,
)
from oddsift.operators.features import entity_frequencies
from oddsift.operators.quantiles import exact_medians
from oddsift.session import run_concurrently, repartition_small_scan

# Columns to merge, drop, fill with a placeholder and impute with the median, respectively.
ADDRESS_LINES = ("address_line1", "address_line2")
SENSITIVE_COLUMNS = (
    "ssn",
    "routing_number",
    "acct_number",
    "emp_routing_number",
    "emp_acct_number",
)
CITY_COLUMNS = ("city", "incident_city")
IMPUTED_COLUMNS = (
    "age",
    "tenure",
    "no_of_family_members",
    "any_injury",
    "police_report_available",
    "incident_hour_of_the_day",
)
NUMERIC_COLUMNS = ("premium_amount", "claim_amount", *IMPUTED_COLUMNS)

# Category codes used in the register, in report order.
APPROVED = "claim_status = 'A'"
DENIED = "claim_status = 'D'"
RISK_SEGMENTS = ("L", "M", "H")
SEVERITIES = ("Minor Loss", "Major Loss", "Total Loss")


def claim_medians(claims: DataFrame) -> dict[str, float | None]:
    return exact_medians(claims, NUMERIC_COLUMNS)


def clean_table(
    table: DataFrame, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Merge address lines, drop sensitive columns, fill null cities with a placeholder and median-impute null integers.

    Pass precomputed ``medians`` to avoid the scans needed to compute them.
    """
    cleaned_df = fill_unknown(
        consolidate_address(table.drop(*SENSITIVE_COLUMNS), ADDRESS_LINES), CITY_COLUMNS
    )
    if medians is None:
        return impute_median(cleaned_df, IMPUTED_COLUMNS)
    return fill_numeric_nulls(
        cleaned_df, {name: medians[name] for name in IMPUTED_COLUMNS}
    )


def with_claim_measures(claims: DataFrame) -> DataFrame:
    """Add the two row-level claim features. Negative ``days_to_process`` values are kept as potential anomalies."""
    return claims.withColumns(
        {
            "days_to_process": datediff("report_dt", "loss_dt"),
            "claim_to_premium_ratio": divide_if_positive(
                "claim_amount", "premium_amount"
            ),
        }
    )


def clean_claims(
    claims: DataFrame, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Clean and enrich claims for analysis. A null ``vendor_id`` is preserved, as it means no vendor was involved."""
    medians, frequencies = run_concurrently(
        claims.sparkSession,
        lambda: medians or exact_medians(claims, IMPUTED_COLUMNS),
        lambda: entity_frequencies(claims, "customer_id", "customer_claim_frequency"),
    )
    return frequencies.attach(
        with_claim_measures(clean_table(repartition_small_scan(claims), medians)),
        ["customer_id"],
    )
