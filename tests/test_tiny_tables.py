"""Check that reports keep their structure for empty and single-row inputs."""

import pytest

from oddsift.sources.schemas import SOURCE_TABLES
from tests.awkward_data import make_claim
from tests.support import Dataset, write_source


def make_dataset(spark, source_dir, **rows_by_table) -> Dataset:
    for table_name in SOURCE_TABLES:
        write_source(source_dir, table_name, rows_by_table.get(table_name, []))
    return Dataset(spark, source_dir)


def test_single_claim_is_scored_by_rules_only(spark, tmp_path):
    (scored_claim,) = make_dataset(
        spark, tmp_path, insurance_claims=[make_claim(0)]
    ).rows("claims_scoring")
    assert [
        scored_claim[name]
        for name in ("zscore_score", "iso_score", "lof_score", "rule_score")
    ] == [0, 0, 0, 0.3]
