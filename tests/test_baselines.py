"""Incremental baselines must match a full recomputation regardless of payment arrival time or order."""

import os
from pathlib import Path

import pytest

from oddsift.errors import JobError
from oddsift.jobs.baselines import CategoryBaselines
from tests.support import write_source


@pytest.fixture
def deliver(awkward, tmp_path, output):
    """Return a helper that writes a payments file and merges it into the baselines, simulating a new job run."""

    def load_batch(file_name, predicate, source_dir=tmp_path):
        write_source(
            source_dir / "payments.parquet",
            "payments",
            awkward.select(f"FROM payments WHERE {predicate}"),
            file_name,
        )
        baselines = CategoryBaselines(output)
        baselines.catch_up(str(source_dir))
        return baselines

    return load_batch


def test_rejects_load_that_would_lose_rows(deliver, tmp_path):
    deliver("first", "posted_at < '2024-03-02'")
    with pytest.raises(JobError, match="fewer payments"):
        deliver("first", "posted_at < '2024-03-01'")
    with pytest.raises(JobError, match="first.parquet is gone"):
        deliver("rest", "posted_at >= '2024-03-02'", source_dir=tmp_path / "elsewhere")
