"""Reference implementations of the queries in DuckDB SQL. Tests compare each query's output with its reference.

The statements favour readability over performance, and can embed one another as subqueries using ``${name}``.
Those in this directory read only source tables. The isolation forest cannot be trained in SQL, so those in
``given_scores`` also read the results of the queries in ``SCORE_TABLES``.
"""

from __future__ import annotations

from importlib import resources
from string import Template

SCORE_TABLES = (
    "claims_scoring",
    "scenario_insurance",
    "scenario_payments",
    "scenario_funds",
)


def names(given_scores: bool = False) -> list[str]:
    filenames = (file.name for file in _folder(given_scores).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    template = Template(
        _folder(name not in names()).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"(\n{render_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


def _folder(given_scores: bool):
    return (
        resources.files(__name__) / "given_scores"
        if given_scores
        else resources.files(__name__)
    )
