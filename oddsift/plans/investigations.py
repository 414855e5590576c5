"""Detect patterns that per-record scoring misses: agent and vendor outliers, timing, seasonality and fraud rings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month

from oddsift.functions.text import literal
from oddsift.operators.graph import connected_components
from oddsift.operators.joins import lookup
from oddsift.operators.quantiles import exact_quantiles, grouped_quantiles, tukey_fences
from oddsift.operators.zscore import Z_THRESHOLD, with_zscore
from oddsift.plans.claims import APPROVED
from oddsift.plans.profile import measures
from oddsift.sources.scratch import materialize, materialize_observed

FENCE_TOLERANCE = 1e-7
HIGH_VALUE_PERCENTILE = 0.95
EARLY_LOSS_DAYS = 30
LAST_NIGHT_HOUR = 4
# Minimum denied claims to link an agent and a vendor. At least half of their shared claims must also be denied.
MIN_RING_DENIALS = 3


def agent_outliers(claims: DataFrame, agents: DataFrame) -> DataFrame:
    """Aggregate claims per agent and flag volume, value or out-of-territory rate above the upper Tukey fence."""
    state_totals = claims.groupBy("agent_id", "incident_state").agg(
        *measures("claim_count", "total_claim_amount")
    )
    out_of_territory = "incident_state != state"
    summary = materialize(
        lookup(
            state_totals, agents.select("agent_id", "agent_name", "state"), ["agent_id"]
        )
        .groupBy("agent_id", "agent_name")
        .agg(
            expr("sum(claim_count) AS claim_count"),
            expr(
                "cast(sum(total_claim_amount) AS decimal(22, 2)) AS total_claim_amount"
            ),
            expr(
                f"sum(claim_count * int({out_of_territory})) / sum(if(({out_of_territory}) IS NULL, NULL, claim_count))"
                " AS out_of_territory_rate"
            ),
        )
    )
    flags = {
        "high_volume": "claim_count",
        "high_value": "total_claim_amount",
        "high_out_of_territory": "out_of_territory_rate",
    }
    quartiles = exact_quantiles(summary, list(flags.values()), [0.25, 0.75])

    def exceeds_upper_fence(name: str) -> Column:
        _, upper_fence = tukey_fences(*quartiles[name])
        return expr(
            f"nvl(double({name}) - {literal(upper_fence)} > {FENCE_TOLERANCE}, false)"
        )

    return summary.withColumns(
        {flag: exceeds_upper_fence(name) for flag, name in flags.items()}
    )


def vendor_concentration(claims: DataFrame) -> DataFrame:
    """Return each vendor's binomial z-scores for high-value and denied claims, and its top agent by claim count."""
    thresholds = grouped_quantiles(
        claims, ["insurance_type"], "claim_amount", {"limit": HIGH_VALUE_PERCENTILE}
    )
    df = claims.select(
        "vendor_id",
        "agent_id",
        "insurance_type",
        "claim_amount",
        "claim_status",
        "transaction_id",
    )
    count_cols = ("claim_count", "high_value_count", "denied_count")
    vendors, totals = materialize_observed(
        lookup(df.dropna(subset=["vendor_id"]), thresholds, ["insurance_type"])
        .groupBy("vendor_id", "agent_id")
        .agg(
            *measures("claim_count", "denied_count"),
            expr("count_if(claim_amount > `limit`) AS high_value_count"),
        )
        .groupBy("vendor_id")
        .agg(
            expr("min(struct(-claim_count AS lack, agent_id)) AS top"),
            *(F.sum(c).alias(c) for c in count_cols),
        ),
        **{name: F.sum(name) for name in count_cols},
    )

    def binomial_z(count_col: str) -> str:
        rate = literal(
            totals[count_col] / totals["claim_count"] if totals["claim_count"] else 0.0
        )
        return f"nvl(try_divide({count_col} - claim_count * {rate}, sqrt(claim_count * {rate} * (1 - {rate}))), 0d)"

    return vendors.selectExpr(
        "vendor_id",
        *count_cols,
        f"{binomial_z('high_value_count')} AS high_value_z",
        f"{binomial_z('denied_count')} AS denied_z",
        f"greatest(high_value_z, denied_z) > {Z_THRESHOLD} AS is_disproportionate",
        "top.agent_id AS top_agent_id",
        "-top.lack / claim_count AS top_agent_share",
    )


def claim_timing_flags(claims: DataFrame) -> DataFrame:
    """Return claims with a loss near the policy start, a late report for their type, or a late-night incident."""
    quartiles = grouped_quantiles(
        claims, ["insurance_type"], "days_to_process", {"q1": 0.25, "q3": 0.75}
    )
    timing = claims.selectExpr(
        "transaction_id",
        "datediff(loss_dt, policy_eff_dt) AS days_since_policy_start",
        "days_to_process",
        "insurance_type",
        "incident_hour_of_the_day",
    )
    return (
        lookup(timing, quartiles, ["insurance_type"])
        .selectExpr(
            "transaction_id",
            "days_since_policy_start",
            "days_to_process",
            f"days_since_policy_start <= {EARLY_LOSS_DAYS} AS early_loss",
            "days_to_process > q3 + 1.5 * (q3 - q1) AS delayed_report",
            f"nvl(incident_hour_of_the_day BETWEEN 0 AND {LAST_NIGHT_HOUR}, false) AS late_night",
        )
        .selectExpr(
            "*",
            "int(early_loss) + int(delayed_report) + int(late_night) AS signal_count",
        )
        .filter("signal_count > 0")
    )


def repeated_claims(claims: DataFrame) -> DataFrame:
    """Return duplicate claims (same policy, loss date and amount under a new id) with the original claim's id.

    ``approved_again`` flags duplicates that were approved even though an earlier submission already was.
    """
    loss_keys = ["policy_number", "loss_dt", "claim_amount"]
    entries = claims.selectExpr(
        *loss_keys,
        f"{APPROVED} AS approved",
        "struct(txn_date_time, transaction_id, agent_id) AS entry",
    )
    losses = entries.groupBy(*loss_keys).agg(
        expr("count(*) AS entries"),
        expr("min(entry) AS original"),
        expr("min(entry) FILTER (WHERE approved) AS first_approved"),
    )
    return (
        lookup(entries, losses.filter("entries > 1"), loss_keys)
        .filter("entry > original")
        .selectExpr(
            "entry.transaction_id",
            "original.transaction_id AS original_id",
            *loss_keys,
            "datediff(date(entry.txn_date_time), date(original.txn_date_time)) AS days_after_original",
            "entry.agent_id != original.agent_id AS other_agent",
            "approved AND entry > first_approved AS approved_again",
        )
    )


def seasonal_zscore(settlements: DataFrame) -> DataFrame:
    """Z-score deduplicated settlements by instrument, overall and per calendar month, and report which flags each."""
    df = settlements.withColumn("season", month("trade_date"))
    df = with_zscore(df, "settlement_amount", ["instrument_type"], "plain_z")
    df = with_zscore(
        df, "settlement_amount", ["instrument_type", "season"], "seasonal_z"
    )
    plain_flag = f"abs(plain_z) > {Z_THRESHOLD}"
    seasonal_flag = f"abs(seasonal_z) > {Z_THRESHOLD}"
    verdict = f"if({plain_flag}, if({seasonal_flag}, 'both', 'plain_only'), if({seasonal_flag}, 'seasonal_only', 'neither'))"
    return df.selectExpr(
        "settlement_id", "season", "plain_z", "seasonal_z", f"{verdict} AS verdict"
    )


def agent_vendor_rings(claims: DataFrame) -> DataFrame:
    """Return agents and vendors linked by frequently denied claims, with the size and claim value of their ring."""
    edges = materialize(
        claims.dropna(subset=["agent_id", "vendor_id"])
        .groupBy("agent_id", "vendor_id")
        .agg(*measures("claim_count", "denied_count", "total_claim_amount"))
        .filter(
            f"denied_count >= {MIN_RING_DENIALS} AND 2 * denied_count >= claim_count"
        )
        .selectExpr(
            "'A' || agent_id AS agent",
            "'V' || vendor_id AS vendor",
            "claim_count",
            "total_claim_amount",
        )
    )
    agent_totals = edges.groupBy(expr("agent AS node")).agg(
        expr("sum(claim_count) AS claims"), expr("sum(total_claim_amount) AS amount")
    )
    members = connected_components(edges, "agent", "vendor").selectExpr(
        "*",
        "if(startswith(node, 'A'), 'agent', 'vendor') AS member_type",
        "substr(node, 2) AS member_id",
    )
    rings = (
        members.join(agent_totals, "node", "left")
        .groupBy("component")
        .agg(
            expr("min(member_id) FILTER (WHERE member_type = 'agent') AS ring_id"),
            expr("count_if(member_type = 'agent') AS ring_agents"),
            expr("count_if(member_type = 'vendor') AS ring_vendors"),
            expr("sum(claims) AS ring_claims"),
            expr("cast(sum(amount) AS decimal(22, 2)) AS ring_claim_amount"),
        )
    )
    return lookup(members, rings, ["component"]).drop("node", "component")
