"""Compare every query that has a SQL equivalent against its reference SQL, run in DuckDB."""

from __future__ import annotations

import sys

import pytest

from skywake.catalog import discover_queries
from tests.comparison import assert_matches_sql
from tests.overlap import overlapping

SCENARIOS = {
    "sample": ("spark", "sample_tables"),
    "awkward": ("spark", "awkward_tables"),
    "awkward-split": ("tight_spark", "awkward_tables"),
    "empty": ("spark", "empty_tables"),
}
QUERIES = discover_queries()
# A query's reference SQL is the uppercase constant of the same name in its sibling ``_sql`` module.
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            sys.modules.get(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=SCENARIOS)
def results(request):
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    with overlapping(
        request, "name", lambda name: QUERIES[name](spark, data_dir).toArrow()
    ) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), SQL_STATEMENTS[name], data_dir)
