"""Claim scoring and reports on the scoring results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, expr, lit

from oddsift.functions.numeric import fraction_where
from oddsift.functions.text import literal
from oddsift.operators import evaluation, statistics
from oddsift.operators.features import with_days_since_start
from oddsift.operators.joins import reindex_by_keys, union_with_tag
from oddsift.operators.ordering import top_rows
from oddsift.plans import detection
from oddsift.plans.claims import SEVERITIES
from oddsift.plans.domains import CLAIMS
from oddsift.plans.profile import TOP_AGENTS
from oddsift.plans.scenario import DETECTORS, Scenario

DETAILED_CLAIMS_SCENARIO = replace(CLAIMS, shortlist_size=500)
# A mean AUC below this threshold indicates that the label is only weakly related to the anomaly scores.
WEAK_AUC = 0.55

# Output schemas for the shortlist and the method comparison.
SHORTLIST_COLUMNS = (
    "rank int, transaction_id string, customer_id string, agent_id string, agent_name string, vendor_id string,"
    " insurance_type string, claim_amount decimal(12,2), premium_amount decimal(12,2), claim_to_premium_ratio double,"
    " incident_severity string, claim_status string, state string, incident_state string, zscore_score double,"
    " iso_score double, lof_score double, rule_score double, ensemble_score double, explanation string"
)
COMPARISON_COLUMNS = f"method string, label_type string, {evaluation.METRICS_SCHEMA}"


def with_proxy_label(claims: DataFrame) -> DataFrame:
    """Add ``proxy_label``, which treats a total loss as positive because claims have no fraud label."""
    return claims.withColumn(
        "proxy_label", expr("int(incident_severity <=> 'Total Loss')")
    )


def prepare_detection_input(claims: DataFrame) -> DataFrame:
    return with_proxy_label(with_days_since_start(claims, "loss_dt"))


def score_claims(claims: DataFrame, scenario: Scenario = CLAIMS) -> DataFrame:
    """Return the claims with detector results, the proxy label and ``ensemble_score``."""
    scored_df = detection.score(
        prepare_detection_input(claims), scenario
    ).withColumnRenamed("zscore", "claim_zscore")
    last_cols = ("proxy_label", "ensemble_score")
    result_cols = [
        name
        for name in scored_df.columns
        if name not in (*claims.columns, "days_since_start", *last_cols)
    ]
    return scored_df.select(*claims.columns, *result_cols, *last_cols)


def with_missing_detector_columns(df: DataFrame) -> DataFrame:
    """Add null columns for disabled detectors to keep report schemas stable."""
    dtypes = {
        **{d.score: "double" for d in DETECTORS.values()},
        **{d.flag: "boolean" for d in DETECTORS.values()},
    }
    return df.withColumns(
        {c: lit(None).cast(dtype) for c, dtype in dtypes.items() if c not in df.columns}
    )


def claims_shortlist(scored_df: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the most anomalous claims with agent name and explanation, ordered by descending score."""
    top_df = detection.shortlist(
        scored_df.withColumnRenamed("claim_zscore", "zscore"),
        _infer_scenario(scored_df),
    )
    joined_df = top_df.join(agents.select("agent_id", "agent_name"), "agent_id", "left")
    columns = [field.split()[0] for field in SHORTLIST_COLUMNS.split(", ")]
    return (
        with_missing_detector_columns(joined_df)
        .select(columns)
        .orderBy("rank")
        .limit(DETAILED_CLAIMS_SCENARIO.shortlist_size)
    )


def shortlist_summary(scored_df: DataFrame) -> DataFrame:
    return detection.shortlist_summary(
        scored_df.withColumnRenamed("claim_zscore", "zscore"),
        _infer_scenario(scored_df),
    )


def shortlist_breakdown(shortlist: DataFrame) -> DataFrame:
    """Count shortlisted claims by insurance type, severity and agent name (most frequent agents only)."""

    def count_by(column: str) -> DataFrame:
        return (
            shortlist.groupBy(col(column).alias("value"))
            .agg(expr("count(*) AS claim_count"))
            .dropna()
        )

    def count_top_values(column: str, limit: int) -> DataFrame:
        return top_rows(
            count_by(column), limit, [desc("claim_count"), "value"], "sort_order"
        )

    counts_by_dimension = {
        "insurance_type": count_top_values(
            "insurance_type", DETAILED_CLAIMS_SCENARIO.shortlist_size
        ),
        "incident_severity": reindex_by_keys(
            count_by("incident_severity"), "value", SEVERITIES
        ),
        "agent_name": count_top_values("agent_name", TOP_AGENTS),
    }
    return union_with_tag("dimension", counts_by_dimension)


def method_comparison(scored_df: DataFrame) -> DataFrame:
    """Evaluate each detector against the proxy label. This measures agreement with severity, not fraud."""
    titles = {name: detector.title for name, detector in DETECTORS.items()}
    return (
        detection.compare_methods(scored_df, _infer_scenario(scored_df))
        .drop("scenario")
        .replace(titles, subset=["method"])
    )


def roc_curves(scored_df: DataFrame) -> DataFrame:
    score_cols = {
        name: detector.score
        for name, detector in _infer_scenario(scored_df).detectors.items()
    }
    return evaluation.roc_curves(scored_df, "proxy_label", score_cols)


def diagnostics(scored_df: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return one row of sanity checks: label prevalence, flag rates, and warnings for no z-score flags or a weak label."""
    mean_auc = literal(comparison.agg(avg("roc_auc")).first()[0])
    detectors = _infer_scenario(scored_df).detectors
    zscore_exprs = [
        "max(abs(claim_zscore)) AS max_abs_zscore",
        "count_if(zscore_flag) = 0 AS warn_no_zscore_flags",
    ]
    return scored_df.agg(
        expr("count(*) AS claim_count"),
        fraction_where("proxy_label = 1").alias("label_prevalence"),
        *(
            fraction_where(detector.flag).alias(f"{detector.flag}_rate")
            for detector in detectors.values()
        ),
        *map(expr, zscore_exprs if "zscore" in detectors else []),
        expr(f"{mean_auc} AS mean_auc"),
        expr(f"nvl({mean_auc} < {WEAK_AUC}d, false) AS warn_weak_label"),
    )


def score_agreement(scored_df: DataFrame) -> DataFrame:
    """Return pairwise correlations of detector scores. Low values mean the detectors find different anomalies."""
    matrix = statistics.correlations(scored_df, _score_columns(scored_df))
    return matrix.withColumnsRenamed({"feature_a": "score_a", "feature_b": "score_b"})


def score_histograms(scored_df: DataFrame) -> DataFrame:
    counts = statistics.histograms(
        scored_df, [*_score_columns(scored_df), "ensemble_score"], bins=30
    )
    return counts.withColumnsRenamed(
        {"measure": "score_name", "value_count": "claim_count"}
    )


def reconcile(dedicated_metrics: DataFrame, generic_metrics: DataFrame) -> DataFrame:
    """Compare F1 scores between the claims job and the configurable job for each detector that both ran."""
    names_by_title = {detector.title: name for name, detector in DETECTORS.items()}
    dedicated_f1 = dedicated_metrics.selectExpr(
        "method", "method AS display_name", "f1 AS f1_dedicated"
    )
    generic_f1 = generic_metrics.filter(col("scenario") == CLAIMS.name).selectExpr(
        "method", "f1 AS f1_generic"
    )
    match_expr = (
        "abs(f1_dedicated - f1_generic) <= 1e-6 + 1e-5 * abs(f1_generic) AS f1_match"
    )
    return (
        dedicated_f1.replace(names_by_title, subset="method")
        .join(generic_f1, "method")
        .selectExpr("*", match_expr)
    )


def _infer_scenario(scored_df: DataFrame) -> Scenario:
    return DETAILED_CLAIMS_SCENARIO.using(
        *(
            name
            for name, detector in DETECTORS.items()
            if detector.score in scored_df.columns
        )
    )


def _score_columns(scored_df: DataFrame) -> list[str]:
    return [
        detector.score for detector in _infer_scenario(scored_df).detectors.values()
    ]
