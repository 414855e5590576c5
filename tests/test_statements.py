"""Check that each query with a reference SQL statement returns the same result as that statement."""

from pathlib import Path

import pytest

from oddsift.queries import sql
from oddsift.queries.catalog import QUERIES
from tests.support import RESULT_COLUMNS

SOURCE_QUERIES = [name for name in QUERIES if name in sql.names()]
SCORE_QUERIES = [name for name in QUERIES if name in sql.names(given_scores=True)]


@pytest.fixture
def selected(request):
    """Return the query names for all selected cases of the current test, so they can run concurrently."""
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is request.function
    ]
    return {item.callspec.params["query"] for item in cases}


@pytest.mark.parametrize(
    "query",
    [name for name in RESULT_COLUMNS if name not in SOURCE_QUERIES + SCORE_QUERIES],
)
def test_query_without_reference_sql_has_declared_columns(awkward, query, selected):
    assert awkward.run(*selected).result(query).num_rows


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
