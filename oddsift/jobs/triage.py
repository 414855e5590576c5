"""Triage jobs: fit all four detectors once on historical claims, persist them, and score new claims without refitting."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from oddsift.errors import MissingInputError
from oddsift.functions.numeric import minmax_scale
from oddsift.functions.temporal import timestamp_literal, whole_days_since
from oddsift.jobs.feed import quarantine_feed
from oddsift.jobs.layout import OutputLayout
from oddsift.operators import lof, zscore
from oddsift.operators.cleaning import fill_numeric_nulls
from oddsift.operators.forest import IsolationForest, build_trees, score_points
from oddsift.operators.joins import lookup
from oddsift.operators.neighbors import Neighborhoods
from oddsift.operators.points import FeatureStats, Points
from oddsift.operators.rules import with_rules
from oddsift.operators.thresholds import score_cutoff, score_range
from oddsift.plans import detection
from oddsift.plans.claims import with_claim_measures
from oddsift.plans.domains import CLAIMS
from oddsift.session import run_concurrently
from oddsift.sources.scratch import materialize, materialize_counted, temporary_tables
from oddsift.sources.tables import read_source

RESULT_COLUMNS = (
    "transaction_id string, feed_id bigint, claim_zscore double, zscore_flag boolean, zscore_score double,"
    " iso_flag boolean, iso_score double, lof double, lof_flag boolean, lof_score double, rule_flag boolean,"
    " rule_score double, ensemble_score double, needs_review boolean"
)

_ID_COL = CLAIMS.id_col
_RAW_SCORE_COLUMNS = {"iso": "raw_score", "lof": "lof"}


def fit_detectors(sources: str, output: OutputLayout) -> None:
    """Fit the detectors on historical claims and persist the model artifacts.

    The settings are cleared first and written last, so an incomplete fit can be detected.
    """
    spark = output.spark
    model = output.claim_detectors
    claims = with_claim_measures(read_source(spark, sources, "insurance_claims"))
    start = claims.agg(F.min("loss_dt").cast("string")).first()[0]
    claims = _with_days_since(claims, start)
    points = Points.prepare(
        claims, _ID_COL, [*CLAIMS.forest_features, *CLAIMS.lof_features]
    )
    settings = {"start": start, "claims": points.count, "features": points.features}

    def fit_forest() -> DataFrame:
        inputs = points.only(CLAIMS.forest_features)
        return score_points(
            inputs,
            IsolationForest.load(
                model.write_parquet("trees", build_trees(inputs, CLAIMS.forest))
            ),
        )

    def fit_lof() -> DataFrame:
        neighborhoods = Neighborhoods(points.only(CLAIMS.lof_features), CLAIMS.search)
        reference_points = model.write_parquet(
            "points", lof.build_reference_points(neighborhoods)
        )
        lof_scores = lof.compute_lof_from_neighborhoods(
            neighborhoods, reference_points
        ).drop("raw_error")
        return materialize(lof_scores, compact=True).withColumnRenamed("id", _ID_COL)

    def fit_baselines() -> DataFrame:
        return model.write_parquet(
            "baselines",
            zscore.group_baselines(claims, CLAIMS.amount_col, [CLAIMS.group_col]),
        )

    model.write_parquet("settings", spark.range(0).select(lit("").alias("json")))
    if points.count > 1:
        with temporary_tables(spark):
            *results, baselines = run_concurrently(
                spark, fit_forest, fit_lof, fit_baselines
            )
            settings["ranges"] = {
                name: score_range(df, name)
                for df, name in zip(results, _RAW_SCORE_COLUMNS.values())
            }
            blended_df = _blend_scores(claims, results, baselines, settings["ranges"])
            settings["review_from"] = score_cutoff(
                materialize(blended_df.select("ensemble_score")), "ensemble_score"
            )
    model.write_parquet(
        "settings", spark.range(1).select(lit(json.dumps(settings)).alias("json"))
    )


def triage_feed(sources: str, output: OutputLayout) -> DataFrame:
    """Quarantine invalid feed records, score the new claims and write the review queue with explanations.

    Each claim is scored against historical claims only. The result is empty if the detectors were fitted on fewer
    than two claims.
    """
    spark = output.spark
    model = output.claim_detectors
    settings_row = model.read_parquet("settings").first()
    if settings_row is None:
        raise MissingInputError(
            f"the last fit did not finish: run '{model.written_by}' first"
        )
    settings = json.loads(settings_row.json)
    empty_df = spark.createDataFrame([], RESULT_COLUMNS).limit(0)
    with temporary_tables(spark):
        accepted_df = quarantine_feed(sources, output).accepted
        if settings["claims"] < 2:
            output.feed.write_csv(
                "review_queue", empty_df.withColumn("explanation", lit(""))
            )
            return output.feed.write_parquet("triage", empty_df)
        new_df = accepted_df.join(
            read_source(spark, sources, "insurance_claims"), _ID_COL, "left_anti"
        )
        scored_df = materialize(
            _score_new_claims(
                _with_days_since(with_claim_measures(new_df), settings["start"]),
                settings,
                output,
            )
        )
        review_queue = detection.with_explanation(
            scored_df.filter("needs_review"), CLAIMS
        )
        output.feed.write_csv(
            "review_queue", review_queue.select(*empty_df.columns, "explanation")
        )
        return output.feed.write_parquet("triage", scored_df.select(empty_df.columns))


def _score_new_claims(
    claims: DataFrame, settings: Mapping, output: OutputLayout
) -> DataFrame:
    model, (claims, count) = output.claim_detectors, materialize_counted(claims)
    features = {
        name: FeatureStats(*values) for name, values in settings["features"].items()
    }
    imputed_df = fill_numeric_nulls(
        claims.select(_ID_COL, *features),
        {name: stats.median for name, stats in features.items()},
    )
    points = Points(imputed_df, _ID_COL, count, features)
    num_neighbors = min(CLAIMS.search.neighbors, settings["claims"] - 1)
    results = [
        score_points(
            points.only(CLAIMS.forest_features),
            IsolationForest.load(model.read_parquet("trees")),
        ),
        lof.compute_novelty_lof(
            points.only(CLAIMS.lof_features),
            model.read_parquet("points"),
            num_neighbors,
        ),
    ]
    blended_df = _blend_scores(
        claims, results, model.read_parquet("baselines"), settings["ranges"]
    )
    return blended_df.withColumns(
        {
            "claim_zscore": col("zscore"),
            "needs_review": col("ensemble_score") >= settings["review_from"],
        }
    )


def _blend_scores(
    claims: DataFrame,
    results: Sequence[DataFrame],
    baselines: DataFrame,
    ranges: Mapping,
) -> DataFrame:
    """Add detector flags, detector scores and the ensemble score. Scores are scaled to the training data and clipped."""
    df = lookup(claims, baselines, [CLAIMS.group_col]).withColumn(
        "zscore", zscore.zscore(CLAIMS.amount_col)
    )
    df = df.join(
        detection.merge_model_results(
            [result.drop("raw_error") for result in results], _ID_COL
        ),
        _ID_COL,
    )
    for prefix, raw_col in _RAW_SCORE_COLUMNS.items():
        low, threshold, high = ranges[raw_col]
        score = greatest(lit(0.0), least(minmax_scale(raw_col, low, high), lit(1.0)))
        df = df.withColumns(
            {f"{prefix}_flag": col(raw_col) > threshold, f"{prefix}_score": score}
        )
    scored_df = with_rules(
        zscore.with_zscore_flag_and_score(df, CLAIMS.z_threshold), CLAIMS.rules
    )
    return scored_df.withColumn("ensemble_score", detection.ensemble_score(CLAIMS))


def _with_days_since(claims: DataFrame, start: str | None) -> DataFrame:
    return claims.withColumn(
        "days_since_start", whole_days_since(timestamp_literal(start), "loss_dt")
    )
