"""Extreme field values must not fail a job or prevent an event from being enriched."""

from __future__ import annotations

import random

import pytest

from skywake.catalog import discover_queries
from tests import made_up
from tests.overlap import overlapping

NUM_EVENTS = 400
LEAST = -(2**63)
GREATEST = 2**63 - 1
HUGE = 1.7e308
ONE_ROW_PER_EVENT = {
    "velocity_enricher",
    "nearest_planes_enricher",
    "address_enricher",
    "chained_enrichers",
    "enrichment_backfill",
    "late_event_upsert",
}


def make_overflow_rows() -> dict[str, list[tuple]]:
    """Generate synthetic reports whose differences, sums and squares overflow."""
    rng = random.Random(1)
    timestamps = [
        ms
        for delta in (0, 1, 700, 6000)
        for ms in (LEAST + delta, delta, GREATEST - delta)
    ]
    field_values = [
        [LEAST, 0, 1, 2, GREATEST],
        timestamps,
        [0.0, 0.0, 0.01, 90.0, HUGE, -HUGE],
        [0.0, 0.0, 180.0, -180.0, HUGE],
        [0.0, 0.0, HUGE, -HUGE],
        [5.0, HUGE, -HUGE],
    ]
    reports = [tuple(map(rng.choice, field_values)) for _ in range(NUM_EVENTS)]
    neighbour_payloads = [
        made_up.make_neighbour_payload(*report[:4], [(HUGE, GREATEST)])
        for report in reports
    ]
    return made_up.make_edge_case_rows() | {
        "plane_positions": made_up.make_archive_rows(
            reports, GREATEST - NUM_EVENTS + 1
        ),
        "position_messages": made_up.make_message_rows(
            [made_up.payload(*report) for report in reports]
        ),
        "velocity_messages": made_up.make_message_rows(neighbour_payloads),
        "neighbour_messages": made_up.make_message_rows(neighbour_payloads),
        "plane_labels": [(1, "jet"), (2, "rotor")],
    }


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    tables_dir = made_up.write_tables(
        tmp_path_factory.mktemp("extreme"), **make_overflow_rows()
    )
    queries = discover_queries()
    with overlapping(
        request, "name", lambda name: queries[name](spark, tables_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_extreme_values(results, name):
    row_count = results[name].result().num_rows
    assert name not in ONE_ROW_PER_EVENT or row_count == NUM_EVENTS
