import os
from pathlib import Path

import pytest

from oddsift.jobs.layout import OutputLayout
from oddsift.session import session_builder
from tests.awkward_data import (
    make_agent,
    make_claim,
    make_vendor,
    write_edge_case_tables,
)
from tests.support import Dataset, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with a DST transition in the data's date range, and limit AQE partition coalescing so that
        # small tables are split across tasks as large ones would be.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(spark, data_dir):
    return Dataset(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Dataset(spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["typical", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(spark, tmp_path):
    return OutputLayout(spark, tmp_path / "output")


@pytest.fixture
def sources(tmp_path):
    """Return a source directory containing a few valid claims and their dimension tables."""
    write_source(tmp_path / "sources", "agents", [make_agent(1)])
    write_source(tmp_path / "sources", "service_vendors", [make_vendor(1)])
    return write_source(
        tmp_path / "sources", "insurance_claims", [make_claim(i) for i in range(40)]
    )
