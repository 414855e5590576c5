"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddsift.queries import (
    dashboard,
    detectors,
    ensembles,
    evaluation,
    features,
    ingest,
    investigations,
    profile,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        profile,
        features,
        detectors,
        ensembles,
        evaluation,
        dashboard,
        investigations,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
