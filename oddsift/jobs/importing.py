"""Import stage: validate claims, agents and vendors, and publish the cleaned tables only if validation passes."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from oddsift.errors import DataQualityError, MissingInputError
from oddsift.jobs.layout import OutputLayout
from oddsift.operators.joins import union_all
from oddsift.plans import findings
from oddsift.plans.claims import claim_medians, clean_claims, clean_table
from oddsift.plans.validation import DIMENSION_RULES, validate
from oddsift.session import run_concurrently
from oddsift.sources import files
from oddsift.sources.csv_text import parse_csv_records, read_csv_files
from oddsift.sources.schemas import CLAIMS
from oddsift.sources.scratch import materialize
from oddsift.sources.tables import read_source, read_typed_csv
from oddsift.sources.typed_text import apply_schema, report_failed_cells

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The findings of a validation run. Errors block publishing; warnings do not."""

    findings: list[Row]

    @classmethod
    def reach(cls, checks_df: DataFrame) -> ValidationResult:
        """Collect all check results and log those with violations."""
        result = cls(checks_df.collect())
        for table, check, column, _, violations, blocks_publish in result.findings:
            if violations:
                level = logging.ERROR if blocks_publish else logging.WARNING
                log.log(
                    level,
                    "%s check on %s.%s, violations: %d",
                    check,
                    table,
                    column,
                    violations,
                )
        return result

    @property
    def errors(self) -> list[Row]:
        return [finding for finding in self.findings if finding.blocks_publish]

    def raise_on_errors(self) -> None:
        if self.errors:
            failed_checks = ", ".join(
                f"{error.check_name}:{error.table_name}.{error.column_name}"
                for error in self.errors
            )
            raise DataQualityError(
                f"the data may not be published, because these checks failed: {failed_checks}"
            )


class ImportResult(NamedTuple):
    """The cleaned claims and their validation result, returned even if validation blocked publishing."""

    claims: DataFrame
    verdict: ValidationResult


def read_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in DIMENSION_RULES}


def import_claims(source_dir: str, output: OutputLayout) -> ImportResult:
    """Import the claims register and its dimension tables from ``source_dir``."""
    claims_df = read_source(output.spark, source_dir, "insurance_claims")
    return _validate_and_publish(
        "insurance_claims", claims_df, read_dimensions(output.spark, source_dir), output
    )


def import_claim_files(
    csv_files_df: DataFrame, file_col: str, source_dir: str, output: OutputLayout
) -> ImportResult:
    """Import claims from CSV files, given as rows of ``file_col`` and ``csv_text``, instead of from the register."""
    return _import_records(
        parse_csv_records(csv_files_df, file_col, "csv_text", CLAIMS.names),
        file_col,
        source_dir,
        output,
    )


def import_claim_folder(
    csv_dir: str, source_dir: str, output: OutputLayout
) -> ImportResult:
    """Import claims from all CSV files under ``csv_dir``, regardless of size, instead of from the register."""
    if not files.exists(output.spark, csv_dir):
        raise MissingInputError(f"the folder of CSV files {csv_dir} does not exist")
    records_df = read_csv_files(
        output.spark, [csv_dir], CLAIMS.names, pattern="*.[cC][sS][vV]"
    )
    return _import_records(records_df, "file_name", source_dir, output)


def load_csv_table(
    csv_dir: str,
    table_name: str,
    schema_ddl: str,
    non_null_cols: Sequence[str],
    output: OutputLayout,
) -> DataFrame:
    """Load the CSV part files under ``csv_dir`` into one typed table, listing each row's parse failures in ``failed_columns``."""
    return output.loaded.write_parquet(
        table_name, read_typed_csv(output.spark, csv_dir, schema_ddl, non_null_cols)
    )


def publish_unvalidated(
    source_dir: str, output: OutputLayout, *tables: str
) -> list[DataFrame]:
    """Clean and publish the given tables without validation, for exploring data that would fail it."""

    def publish_table(name: str) -> DataFrame:
        clean_fn = clean_claims if name == "insurance_claims" else clean_table
        return output.clean.write_parquet(
            name, clean_fn(read_source(output.spark, source_dir, name))
        )

    return run_concurrently(
        output.spark, *(partial(publish_table, name) for name in tables)
    )


def _import_records(
    records_df: DataFrame, file_col: str, source_dir: str, output: OutputLayout
) -> ImportResult:
    dimensions = read_dimensions(output.spark, source_dir)
    typed_df = materialize(apply_schema(records_df, CLAIMS, keep=[file_col]))
    report_failed_cells(typed_df, "claim_files")
    return _validate_and_publish(
        "claim_files", typed_df.drop("failed_columns"), dimensions, output
    )


def _validate_and_publish(
    table_name: str,
    claims_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    output: OutputLayout,
) -> ImportResult:
    def clean_with_medians() -> tuple[DataFrame, dict[str, float | None]]:
        medians = claim_medians(claims_df)
        return clean_claims(claims_df, medians), medians

    (cleaned_df, medians), validation = run_concurrently(
        output.spark,
        clean_with_medians,
        lambda: ValidationResult.reach(validate(table_name, claims_df, dimensions)),
    )
    tables = {
        "insurance_claims": cleaned_df,
        **{name: clean_table(df) for name, df in dimensions.items()},
    }
    write_tasks = (
        []
        if validation.errors
        else [partial(output.clean.write_parquet, *item) for item in tables.items()]
    )
    report_task = partial(
        _publish_findings, {table_name: claims_df, **dimensions}, medians, output
    )
    _, *published_dfs = run_concurrently(output.spark, report_task, *write_tasks)
    if validation.errors:
        return ImportResult(cleaned_df, validation)
    log.info(
        "all %d checks allow publishing: wrote %s",
        len(validation.findings),
        output.clean.path,
    )
    return ImportResult(published_dfs[0], validation)


def _publish_findings(
    tables: Mapping[str, DataFrame],
    medians: Mapping[str, float | None],
    output: OutputLayout,
) -> None:
    """Write and log a report of the changes made by cleaning, even if validation blocks publishing."""
    report_df = union_all(
        [findings.cleaning_findings(name, df, medians) for name, df in tables.items()]
    )
    for subject, finding, row_count, value in output.clean.write_csv(
        findings.TABLE, report_df
    ).collect():
        if row_count:
            log.info(
                "%s: %s in %d rows%s",
                subject,
                finding,
                row_count,
                "" if value is None else f", with {value}",
            )
