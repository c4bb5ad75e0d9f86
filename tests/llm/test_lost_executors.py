"""Test that results are unchanged when shuffle outputs are lost mid-query and tasks are retried."""

from __future__ import annotations

from threading import Event, Thread

import pytest

from skywake.llm import queries
from tests.comparison import assert_same_rows

MAX_EXECUTOR_LOSSES = 6


# These queries partition keys per batch, use random numbers, or write their own files.
@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_passages, queries.mixed_sources, queries.token_checksums],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    tight_spark, sample_tables, query
):
    expected = query(tight_spark, sample_tables).toArrow()
    tracker = tight_spark._jsc.sc().env().mapOutputTracker()
    finished = Event()

    def simulate_executor_loss() -> None:
        for _ in range(MAX_EXECUTOR_LOSSES):
            if not finished.wait(0.6):
                tracker.removeOutputsOnExecutor(
                    tight_spark.conf.get("spark.executor.id")
                )

    thread = Thread(target=simulate_executor_loss)
    thread.start()
    try:
        assert_same_rows(query(tight_spark, sample_tables), expected)
    finally:
        finished.set()
        thread.join()
