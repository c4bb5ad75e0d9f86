"""Test that results are unchanged when shuffle outputs are lost and recomputed.

A local session has a single executor, which cannot be killed. These tests simulate executor loss
by repeatedly removing that executor's shuffle outputs from the map output tracker.
"""

from __future__ import annotations

from threading import Event, Thread

import pytest

from tests.comparison import assert_matches_sql
from tests.overlap import overlapping
from tests.test_against_sql import QUERIES, SQL_STATEMENTS

MAX_EXECUTOR_LOSSES = 30
# These queries use partition-based row IDs, salting, observed metrics or state.
QUERY_NAMES = [
    "nearest_five_ranked",
    "close_event_pairs",
    "velocity_outliers",
    "neighbour_pagerank",
    "stream_latest_plane_state",
    "velocity_enricher",
]


@pytest.fixture(scope="module")
def repeated_losses(spark):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(MAX_EXECUTOR_LOSSES):
            if not stop_event.wait(1):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="module")
def results(request, tight_spark, awkward_tables, repeated_losses):
    def run_query(name: str):
        return QUERIES[name](tight_spark, awkward_tables).toArrow()

    with overlapping(request, "name", run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_result_matches_sql_after_shuffle_output_loss(results, awkward_tables, name):
    assert_matches_sql(results[name].result(), SQL_STATEMENTS[name], awkward_tables)
