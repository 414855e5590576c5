"""Command-line interface: ``python -m oddsift COMMAND --input SOURCES --output RESULTS``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql.functions import col

from oddsift.errors import JobError
from oddsift.functions.temporal import timestamp_literal
from oddsift.jobs import frozen_forest, triage
from oddsift.jobs.baselines import CategoryBaselines
from oddsift.jobs.feed import quarantine_feed, upsert_feed, validate_feed
from oddsift.jobs.importing import load_csv_table, read_dimensions
from oddsift.jobs.layout import OutputLayout
from oddsift.jobs.scenarios import run_custom, run_domain
from oddsift.jobs.stages import DONE, FAILED, STAGE_NAMES, FullRun
from oddsift.plans.domains import CLAIMS, FUNDS, PAYMENTS, TRANSFERS
from oddsift.plans.scenario import DETECTORS
from oddsift.queries.catalog import QUERIES
from oddsift.session import start_session
from oddsift.sources.tables import read_source
from oddsift.streaming.claims import ClaimTotals
from oddsift.streaming.payments import PaymentAlerts, PaymentVelocity
from oddsift.streaming.runner import StreamJob
from oddsift.streaming.settlements import RuleRates
from oddsift.streaming.transfers import StructuringEpisodes

log = logging.getLogger("oddsift")

_DOMAINS = {
    scenario.name: scenario for scenario in (CLAIMS, PAYMENTS, FUNDS, TRANSFERS)
}
_SIMPLE_STREAM_JOBS = {
    "velocity": PaymentVelocity,
    "rule_rates": RuleRates,
    "structuring": StructuringEpisodes,
}
_STAGE_HELP = {
    "import": "validate and clean claims, agents and vendors",
    "profile": "write the exploratory analysis of the clean claims",
    "detect": "score the clean claims and shortlist the most anomalous",
    "scenarios": "run claims, payments and settlements through the configurable job and compare the methods",
    "dashboard": "write the dashboard tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args, OutputLayout(start_session(), args.output))
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="oddsift", description="Find and explain unusual financial records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, summary: str, requires_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=requires_input, help="folder of source tables"
        )
        subparser.add_argument("--output", required=True, help="folder of results")
        subparser.set_defaults(
            run=handler, claim_files=None, detectors=tuple(DETECTORS)
        )
        return subparser

    run_parser = add_command(
        "run", _handle_run, "run all five stages, resuming after the last finished one"
    )
    run_parser.add_argument(
        "--until",
        choices=STAGE_NAMES,
        default=STAGE_NAMES[-1],
        help="stop after this stage",
    )
    run_parser.add_argument(
        "--redo", action="store_true", help="also run the stages that are finished"
    )
    stage_parsers = {
        name: add_command(name, _handle_stage, summary, name in ("import", "scenarios"))
        for name, summary in _STAGE_HELP.items()
    }
    for subparser in (run_parser, stage_parsers["import"]):
        subparser.add_argument(
            "--claim-files",
            help="folder of CSV files to take the claims from, in place of the register",
        )

    domain_parser = add_command(
        "domain", _handle_domain, "run the configurable job on one built-in domain"
    )
    domain_parser.add_argument("name", choices=_DOMAINS)
    for subparser in (run_parser, stage_parsers["detect"], domain_parser):
        subparser.add_argument(
            "--detectors", nargs="+", choices=DETECTORS, help="run only these detectors"
        )
    custom_parser = add_command(
        "custom",
        _handle_custom,
        "run the configurable job on the Parquet or CSV table at --input",
    )
    custom_parser.add_argument(
        "config", type=Path, help="JSON file that describes the scenario"
    )

    add_command(
        "validate",
        _handle_validate,
        "check the claim feed as a whole, and fail if it has errors",
    )
    add_command(
        "quarantine",
        lambda args, output: quarantine_feed(args.input, output),
        "sort the claim feed",
    )
    add_command(
        "upsert",
        lambda args, output: upsert_feed(args.input, output),
        "merge the claim feed into the register",
    )
    add_command(
        "fit-detectors",
        lambda args, output: triage.fit_detectors(args.input, output),
        "fit on the register",
    )
    add_command(
        "triage",
        lambda args, output: triage.triage_feed(args.input, output),
        "score the feed's new claims",
    )
    load_parser = add_command(
        "load-csv", _handle_load_csv, "load the CSV parts at --input as one typed table"
    )
    load_parser.add_argument("name", help="name of the table")
    load_parser.add_argument(
        "--columns",
        required=True,
        help="names and types, such as 'id bigint, at timestamp_ntz'",
    )
    load_parser.add_argument(
        "--never-null",
        nargs="+",
        default=(),
        help="columns in which an unreadable cell stops the load",
    )
    add_command(
        "baselines",
        _handle_baselines,
        "merge new monthly loads of payments into the category baselines",
    )
    train_parser = add_command(
        "train-forest",
        _handle_train_forest,
        "fit and store an isolation forest on past payments",
    )
    train_parser.add_argument(
        "--before", required=True, help="the date at which the past ends"
    )
    add_command(
        "score-forest", _handle_score_forest, "score payments with the stored forest"
    )

    stream_parser = add_command(
        "stream", _handle_stream, "work off the Parquet files that arrive in an inbox"
    )
    stream_parser.add_argument(
        "job", choices=[*_SIMPLE_STREAM_JOBS, "alerts", "claim_totals"]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running with a batch at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    stream_parser.add_argument(
        "--since", help="for alerts: the date at which history ends and scoring starts"
    )

    query_parser = add_command(
        "query", _handle_query, "write the result of one ready-made analysis as Parquet"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def _handle_run(args: argparse.Namespace, output: OutputLayout) -> None:
    stage_names = STAGE_NAMES[: STAGE_NAMES.index(args.until) + 1]
    statuses = FullRun(args.input, output, args.detectors, args.claim_files).attempt(
        stage_names, args.redo
    )
    if set(statuses.values()) != {DONE}:
        raise JobError(f"not every stage finished: {statuses}")


def _handle_stage(args: argparse.Namespace, output: OutputLayout) -> None:
    statuses = FullRun(args.input, output, args.detectors, args.claim_files).attempt(
        [args.command], redo=True
    )
    if statuses[args.command] == FAILED:
        raise JobError(f"stage {args.command} did not finish")


def _handle_domain(args: argparse.Namespace, output: OutputLayout) -> None:
    run_domain(args.input, _DOMAINS[args.name].using(*args.detectors), output)


def _handle_custom(args: argparse.Namespace, output: OutputLayout) -> None:
    run_custom(args.input, json.loads(args.config.read_text(encoding="utf-8")), output)


def _handle_load_csv(args: argparse.Namespace, output: OutputLayout) -> None:
    load_csv_table(args.input, args.name, args.columns, args.never_null, output)


def _handle_validate(args: argparse.Namespace, output: OutputLayout) -> None:
    validate_feed(args.input, output).raise_on_errors()


def _handle_baselines(args: argparse.Namespace, output: OutputLayout) -> None:
    baselines = CategoryBaselines(output)
    baselines.catch_up(args.input)
    output.models.write_csv("category_thresholds", baselines.history())


def _handle_train_forest(args: argparse.Namespace, output: OutputLayout) -> None:
    train_df = read_source(output.spark, args.input, "payments").filter(
        col("txn_datetime") < timestamp_literal(args.before)
    )
    frozen_forest.train_forest(
        frozen_forest.build_point_in_time_features(train_df), "transaction_id", output
    )


def _handle_score_forest(args: argparse.Namespace, output: OutputLayout) -> None:
    output.models.require(frozen_forest.MODEL_NAME)
    features_df = frozen_forest.build_point_in_time_features(
        read_source(output.spark, args.input, "payments")
    )
    output.models.write_parquet(
        "payment_scores", frozen_forest.with_pretrained_scores(features_df, output)
    )


def _handle_stream(args: argparse.Namespace, output: OutputLayout) -> None:
    _create_stream_job(args, output).start(
        args.inbox, args.every, args.files_per_batch
    ).awaitTermination()


def _create_stream_job(args: argparse.Namespace, output: OutputLayout) -> StreamJob:
    spark = output.spark
    output_dir = output.streams.table_path(args.job)
    if args.job == "alerts":
        if not args.since:
            raise JobError("the alerts stream needs --since")
        return PaymentAlerts(spark, output_dir, args.since).freeze_baselines(
            read_source(spark, args.input, "payments")
        )
    if args.job == "claim_totals":
        job = ClaimTotals(spark, output_dir, read_dimensions(spark, args.input))
        return job.start_from(read_source(spark, args.input, "insurance_claims"))
    return _SIMPLE_STREAM_JOBS[args.job](spark, output_dir)


def _handle_query(args: argparse.Namespace, output: OutputLayout) -> None:
    output.queries.write_parquet(
        args.name, QUERIES[args.name](output.spark, args.input)
    ).show()
