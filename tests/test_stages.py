"""End-to-end CLI run from sources to dashboard, stopped after the detect stage and then resumed."""

import csv
import shutil
from pathlib import Path

import pytest

from oddsift.cli import main
from oddsift.queries import sql


def get_part_file_mtimes(output_dir: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")}


def read_csv_records(table_dir: Path) -> list[dict]:
    return [
        row
        for part_file in sorted(table_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.open(newline="", encoding="utf-8"))
    ]


@pytest.fixture(scope="module")
def finished(typical, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    command = ["run", "--input", typical.folder, "--output", str(output_dir)]
    assert main([*command, "--until", "detect"]) == 0
    partial_run_mtimes = get_part_file_mtimes(output_dir)
    assert main(command) == 0
    assert partial_run_mtimes.items() < get_part_file_mtimes(output_dir).items()
    return output_dir


def test_risk_segments_are_sorted_from_low_to_high(finished):
    assert [
        row["risk_segmentation"]
        for row in read_csv_records(finished / "dashboard/risk_segmentation")
    ] == ["L", "M", "H"]
