"""Exploratory data analysis of the cleaned claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)

from oddsift.functions.numeric import decimal_mean, sample_std, fraction_where
from oddsift.functions.temporal import WEEKDAYS, month_key, weekday_name
from oddsift.functions.text import literal
from oddsift.operators import statistics
from oddsift.operators.joins import reindex_by_keys
from oddsift.operators.ordering import top_rows, with_rank, with_tertiles
from oddsift.operators.quantiles import exact_medians, grouped_quantiles
from oddsift.operators.rules import differ_or_null
from oddsift.plans.claims import APPROVED, DENIED, RISK_SEGMENTS, SEVERITIES

# Numeric columns used for plots, summary statistics and correlations, in report order.
PLOTTED_MEASURES = ("claim_amount", "premium_amount", "days_to_process")
KEY_MEASURES = (*PLOTTED_MEASURES, "claim_to_premium_ratio")
CORRELATED_FEATURES = (
    "claim_amount",
    "premium_amount",
    "age",
    "tenure",
    "no_of_family_members",
    "days_to_process",
    "claim_to_premium_ratio",
    "customer_claim_frequency",
    "incident_hour_of_the_day",
    "any_injury",
    "police_report_available",
)
TOP_CORRELATIONS, TOP_AGENTS = 10, 15

_MEASURES = {
    "claim_count": lambda: expr("count(*)"),
    "approved_count": lambda: expr(f"count_if({APPROVED})"),
    "denied_count": lambda: expr(f"count_if({DENIED})"),
    "approval_rate": lambda: fraction_where(APPROVED),
    "avg_claim_amount": lambda: decimal_mean("claim_amount"),
    "avg_premium_amount": lambda: decimal_mean("premium_amount"),
    "avg_claim_to_premium_ratio": lambda: avg("claim_to_premium_ratio"),
    "total_claim_amount": lambda: F.sum("claim_amount"),
    "flagged_count": lambda: count_if("is_top_100_anomaly"),
    "flagged_rate": lambda: fraction_where("is_top_100_anomaly"),
    "avg_ensemble_score": lambda: avg("ensemble_score"),
}


def measures(*names: str) -> list[Column]:
    """Return claim aggregate expressions by name, so that all reports share the same definitions."""
    return [_MEASURES[name]().alias(name) for name in names]


def feature_profile(claims: DataFrame) -> DataFrame:
    """Return a single row of data quality metrics for the derived features."""
    medians = exact_medians(claims, ["days_to_process", "claim_to_premium_ratio"])
    per_customer = claims.groupBy("customer_id").agg(
        expr("count(*) AS claims"),
        expr("count_if(days_to_process < 0) AS negative_gaps"),
        expr("count_if(premium_amount = 0) AS zero_premiums"),
        expr("count_if(vendor_id IS NULL) AS no_vendor"),
        expr(f"count_if({differ_or_null('state', 'incident_state')}) AS mismatches"),
    )
    return per_customer.selectExpr(
        "nvl(sum(claims), 0) AS claim_count",
        "nvl(sum(negative_gaps), 0) AS negative_gap_count",
        "nvl(sum(zero_premiums), 0) AS zero_premium_count",
        "nvl(sum(no_vendor), 0) AS no_vendor_count",
        "sum(no_vendor) / sum(claims) AS no_vendor_share",
        "sum(mismatches) / sum(claims) AS state_mismatch_rate",
        f"{literal(medians['days_to_process'])} AS median_days_to_process",
        f"{literal(medians['claim_to_premium_ratio'])} AS median_ratio",
        "max(claims) AS max_claim_frequency",
    )


def summary_stats(claims: DataFrame) -> DataFrame:
    return statistics.describe(claims, KEY_MEASURES)


def claim_histograms(claims: DataFrame) -> DataFrame:
    rate_histogram = statistics.histograms(
        _agent_approval_rates(claims), ["agent_approval_rate"], bins=20
    )
    return statistics.histograms(claims, PLOTTED_MEASURES, bins=40).unionByName(
        rate_histogram
    )


def box_stats(claims: DataFrame) -> DataFrame:
    return statistics.box_plots(claims, PLOTTED_MEASURES)


def correlation_matrix(claims: DataFrame) -> DataFrame:
    return statistics.correlations(claims, CORRELATED_FEATURES)


def top_correlations(matrix: DataFrame) -> DataFrame:
    return statistics.strongest_correlations(
        matrix, CORRELATED_FEATURES, TOP_CORRELATIONS
    )


def outlier_report(claims: DataFrame) -> DataFrame:
    """Return claims that are IQR outliers by amount or claim-to-premium ratio, largest amount first."""
    flags = {
        "outlier_claim_amount": "claim_amount",
        "outlier_ratio": "claim_to_premium_ratio",
    }
    report_df = claims.select(
        "transaction_id",
        "customer_id",
        "agent_id",
        "vendor_id",
        "insurance_type",
        "claim_amount",
        "premium_amount",
        "claim_to_premium_ratio",
        "claim_status",
        "incident_severity",
    )
    outliers = statistics.with_iqr_outliers(report_df, flags).filter(" OR ".join(flags))
    return outliers.orderBy(desc("claim_amount"), "transaction_id")


def customer_segments(claims: DataFrame) -> DataFrame:
    """Return each customer's totals and tertiles by claim count and amount. Ties are broken by customer id."""
    totals = claims.groupBy("customer_id").agg(
        *measures("claim_count", "total_claim_amount", "avg_claim_amount")
    )
    segments = {
        "frequency_segment": "claim_count",
        "amount_segment": "total_claim_amount",
    }
    return with_tertiles(totals.dropna(), segments, "customer_id")


def segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("frequency_segment", "amount_segment").agg(
        expr("count(*) AS customers"),
        expr("avg(claim_count) AS avg_claim_count"),
        decimal_mean("total_claim_amount").alias("avg_total_claim_amount"),
    )


def median_claim_by_type(claims: DataFrame) -> DataFrame:
    return grouped_quantiles(
        claims, ["insurance_type"], "claim_amount", {"median_claim_amount": 0.5}
    )


def type_summary(claims: DataFrame) -> DataFrame:
    summary = (
        claims.groupBy("insurance_type")
        .agg(
            *measures(
                "claim_count", "avg_claim_amount", "avg_premium_amount", "approval_rate"
            )
        )
        .join(median_claim_by_type(claims), "insurance_type")
        .select(
            "insurance_type",
            "claim_count",
            "avg_claim_amount",
            "median_claim_amount",
            "avg_premium_amount",
            "approval_rate",
        )
    )
    return _rank_by_measure(summary, "sort_order", "avg_claim_amount", "insurance_type")


def severity_crosstab(claims: DataFrame) -> DataFrame:
    share_cols = {
        f"{severity.lower().replace(' ', '_')}_share": severity
        for severity in SEVERITIES
    }
    return statistics.crosstab_shares(
        claims, "insurance_type", "incident_severity", share_cols, total="claim_count"
    )


def agent_summary(claims: DataFrame, agents: DataFrame) -> DataFrame:
    """Aggregate claims per agent and rank the top agents by claim count."""
    metrics = (
        "claim_count",
        "approval_rate",
        "avg_claim_amount",
        "avg_claim_to_premium_ratio",
    )
    summary = (
        claims.groupBy("agent_id").agg(*measures(*metrics)).dropna(subset=["agent_id"])
    )
    top_agents = top_rows(
        summary, TOP_AGENTS, [desc("claim_count"), "agent_id"], "top_15_rank"
    )
    return (
        summary.join(
            broadcast(top_agents.select("agent_id", "top_15_rank")), "agent_id", "left"
        )
        .join(agents.select("agent_id", "agent_name"), "agent_id", "left")
        .select("agent_id", "agent_name", *metrics, "top_15_rank")
    )


def agent_rate_spread(claims: DataFrame) -> DataFrame:
    """Return summary statistics of agent approval rates, weighting each agent equally."""
    return _agent_approval_rates(claims).agg(
        expr("count(*) AS agent_count"),
        expr("avg(agent_approval_rate) AS mean_rate"),
        sample_std("agent_approval_rate").alias("std_rate"),
        expr("min(agent_approval_rate) AS min_rate"),
        expr("max(agent_approval_rate) AS max_rate"),
    )


def state_summary(claims: DataFrame) -> DataFrame:
    summary = claims.groupBy("state").agg(
        *measures("claim_count", "avg_claim_amount", "total_claim_amount")
    )
    return _rank_by_measure(
        summary.dropna(subset=["state"]), "volume_rank", "claim_count", "state"
    )


def temporal_counts(claims: DataFrame) -> DataFrame:
    """Count claims by loss month, weekday and incident hour in a single scan, and flag the peak of each."""

    def build_period(period_type: str, value: Column, sort_sql: str) -> Column:
        sort_key = expr(f"double({sort_sql}) AS at")
        return struct(
            lit(period_type).alias("period_type"), value.alias("period_value"), sort_key
        )

    periods = array(
        build_period(
            "month", month_key("loss_dt"), "year(loss_dt) * 12 + month(loss_dt)"
        ),
        build_period("day_of_week", weekday_name("loss_dt"), "weekday(loss_dt)"),
        build_period("hour", expr("format_number(hour, '0.#')"), "hour"),
    )
    hourly_counts = claims.groupBy(
        "loss_dt", expr("incident_hour_of_the_day AS hour")
    ).agg(*measures("claim_count"))
    all_weekdays = claims.sparkSession.tvf.posexplode(lit(list(WEEKDAYS))).selectExpr(
        "'day_of_week' AS period_type", "col AS period_value", "double(pos) AS at"
    )
    period_window = Window.partitionBy("period_type")
    is_peak = row_number().over(period_window.orderBy(desc("claim_count"), "at")) == 1
    return (
        hourly_counts.select(inline(periods), "claim_count")
        .filter("at IS NOT NULL")
        .unionByName(all_weekdays, allowMissingColumns=True)
        .groupBy("period_type", "period_value", "at")
        .agg(expr("sum(claim_count) AS claim_count"))
        .withColumn("sort_order", row_number().over(period_window.orderBy("at")))
        .withColumn("is_peak", is_peak & isnotnull("claim_count"))
        .drop("at")
        .sortWithinPartitions("period_type", "sort_order")
    )


def risk_summary(claims: DataFrame) -> DataFrame:
    metrics = (
        "claim_count",
        "avg_claim_amount",
        "avg_premium_amount",
        "avg_claim_to_premium_ratio",
        "approval_rate",
    )
    summary = claims.groupBy("risk_segmentation").agg(*measures(*metrics))
    return reindex_by_keys(summary, "risk_segmentation", RISK_SEGMENTS)


def _agent_approval_rates(claims: DataFrame) -> DataFrame:
    return (
        claims.dropna(subset=["agent_id"])
        .groupBy("agent_id")
        .agg(fraction_where(APPROVED).alias("agent_approval_rate"))
    )


def _rank_by_measure(
    summary: DataFrame, name: str, measure: str, key: str
) -> DataFrame:
    return (
        with_rank(summary, name, [desc(measure), key])
        .withColumn(name, col(name).cast("int"))
        .orderBy(name)
    )
