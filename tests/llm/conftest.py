import pytest


@pytest.fixture(scope="session")
def samples(data_dir):
    """Return the path to the sample corpus directory."""
    return str(data_dir / "sf0.01")
