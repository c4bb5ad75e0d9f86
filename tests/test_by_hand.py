"""Small synthetic cases with hand-computed expected results, independent of the reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from skywake.catalog import discover_queries
from tests.comparison import assert_same_rows
from tests.made_up import (
    MIDNIGHT_MS,
    make_message_rows,
    to_utc_datetime,
    make_neighbour_payload,
    payload,
    write_tables,
)
from tests.overlap import overlapping

SECOND, DAY = MIDNIGHT_MS // 1000, 86_400_000


def positions(*reports: tuple) -> dict[str, list[tuple]]:
    """Build archive rows from (plane ID, event time, x, y, arrival time), in ms since midnight."""
    rows = [
        (
            n,
            plane_id,
            MIDNIGHT_MS + ms,
            float(x),
            float(y),
            0.0,
            100.0,
            to_utc_datetime(MIDNIGHT_MS + arrival_ms),
        )
        for n, (plane_id, ms, x, y, arrival_ms) in enumerate(reports, 1)
    ]
    return {"plane_positions": rows}


def make_square_zone(zone_id: int, level: int, low: float, high: float) -> tuple:
    corners = [(low, low), (low, high), (high, high), (high, low)]
    return zone_id, level, f"zone {zone_id}", corners


def call(call_id: int, ms: int, status: int, body: str) -> tuple:
    return call_id, to_utc_datetime(MIDNIGHT_MS + ms), 1.1, 1.1, status, 5, body


FAILED_CALL = call(3, 200, 500, "error")
# Plane 1 passes its full rank to plane 2, a dangling node that redistributes half of its rank back:
# s' = 0.075 + 0.425 * (1 - s), starting from s = 0.5.
_STEADY_STATE_RANK = 0.5 / 1.425
_EXPECTED_RANK = _STEADY_STATE_RANK + (0.5 - _STEADY_STATE_RANK) * 0.425**20

CASES = {
    # Planes 1 and 2 are 0.092 apart at 2 s and converge at 0.004 per second; plane 3 diverges.
    "predicted_conflicts": (
        positions(
            *[(1, 0, 0, 0, 0), (1, 1000, 0.002, 0, 0), (2, 0, 0.1, 0.01, 0)],
            *[(2, 1000, 0.098, 0.01, 0), (3, 0, 0, 0.05, 0), (3, 1000, 0, 0.052, 0)],
        ),
        [(SECOND + 1, 1, 2, 0.01, 23.0)],
    ),
    # Three planes form a chain for six seconds; a fourth joins for one second and splits the run.
    "convoy_detection": (
        positions(
            *[
                (plane_id, 1000 * s, 0.04 * plane_id, 0, 0)
                for plane_id in (1, 2, 3)
                for s in range(6)
            ],
            (4, 3000, 0.16, 0, 0),
        ),
        [(1, SECOND, SECOND + 2, [1, 2, 3])],
    ),
    # A five-second gap continues an episode; a six-second gap ends it.
    "encounter_episodes": (
        positions(
            *[(1, 1000 * s, 0, 0, 0) for s in (0, 5, 6, 9, 12)],
            *[
                (2, 1000 * s, x, 0, 0)
                for s, x in [(0, 0.04), (5, 0.01), (6, 0.01), (9, 0.06)]
            ],
            (2, 12_000, 0.05, 0, 0),
        ),
        [
            (1, 2, SECOND, SECOND + 6, 3, 0.01, SECOND + 5),
            (1, 2, SECOND + 12, SECOND + 12, 1, 0.05, SECOND + 12),
        ],
    ),
    "address_by_zone": (
        positions((1, 0, 1, 1, 0), (1, 0, 3, 3, 0), (1, 0, 11, 5, 0))
        | {
            "geocode_zones": [
                make_square_zone(1, 1, 0, 10),
                make_square_zone(3, 2, 2, 4),
                make_square_zone(2, 2, 2.5, 5),
            ]
        },
        [(1, 1, 1, "zone 1"), (2, 3, 2, "zone 2"), (3, 0, None, None)],
    ),
    "address_as_of_cache": (
        positions(
            *[(1, ms, 1.2, 1, 0) for ms in (99, 100, 300, DAY + 101)],
            (1, 300, 1.25, 1, 0),
        )
        | {
            "geocode_calls": [
                call(1, 100, 200, "a"),
                call(2, 100, 200, "b"),
                FAILED_CALL,
            ]
        },
        [
            (1, None, None, None, True),
            (2, 2, "b", 0, False),
            (3, 2, "b", 200, False),
            (4, 2, "b", DAY + 1, True),
            (5, None, None, None, True),
        ],
    ),
    "neighbour_pagerank": (
        {
            "neighbour_messages": make_message_rows(
                [make_neighbour_payload(1, 0, pairs=[(0.1, 2), (0.0, 1)])]
            )
        },
        [(1, _EXPECTED_RANK, 0), (2, 1 - _EXPECTED_RANK, 1)],
    ),
    # The first delivery advances event time to 20 s. The second has events in the one-second
    # windows ending at 10 s and 19 s.
    "watermark_delay_loss": (
        positions(
            *[
                (1, 20_000, 0, 0, 20_000),
                (2, 9999, 0, 0, 25_000),
                (2, 18_000, 0, 0, 25_000),
            ],
            (3, 999_000, 0, 0, 20_000),
        ),
        [
            (0, 3, 2, 1),
            (2000, 3, 1, 1),
            (10_000, 3, 1, 1),
            (60_000, 3, 0, 0),
            (600_000, 3, 0, 0),
        ],
    ),
    # Plane 3 arrives one delivery later. It is close to plane 1 but only second nearest to plane 2.
    "batch_split_neighbours": (
        positions(
            (1, 0, 0, 0, 0), (2, 0, -1, 0, 0), (3, 0, 0.01, 0, 5000), (4, 1000, 0, 0, 0)
        ),
        [(MIDNIGHT_MS, 4, 3, 2, 2)],
    ),
    "plane_clock_faults": (
        positions(
            *[
                (1, ms, 0, 0, 0)
                for ms in (7 - MIDNIGHT_MS, SECOND - MIDNIGHT_MS, 5000, 1, 0)
            ],
            (2, -5, 0, 0, 0),
        ),
        [(1, 5, 1, 1, 2, 5000)],
    ),
    "published_claims_audit": (
        {
            "neighbour_messages": make_message_rows(
                [
                    payload(1, 0, avgVelocity=5.0, maxVelocity=9.0, minVelocity=1.0),
                    payload(1, 0, avgVelocity=0.0, maxVelocity=100.0, minVelocity=1.0),
                    make_neighbour_payload(1, 0, pairs=[(0.5, 2)] * 6),
                    make_neighbour_payload(1, 0, pairs=[(-0.5, 1), (0.5, 2), (0.5, 2)]),
                    "deliberately not JSON",
                ]
            )
        },
        [(date(2025, 3, 2), 0, 4, 1, 1, 1, 1, 1, 2)],
    ),
    "topic_offset_gaps": (
        {
            "velocity_messages": [
                (7, n, to_utc_datetime(0), None) for n in (3, 4, 6, 10**6)
            ]
        },
        [
            ("velocity_messages", 7, 5, 5, 1),
            ("velocity_messages", 7, 7, 999_999, 999_993),
        ],
    ),
    # Planes 7 and 8 duplicate a report shared by planes 1, 2 and 9. Only half of plane 9's reports
    # are duplicates.
    "ghost_plane_repair": (
        positions(
            *[(1, ms, 0, 0, 0) for ms in (0, 1, 2, 3)],
            *[(2, 0, 0, 0, 0), (2, 1, -0.0, 0, 0), (2, 50, 0, 0, 0)],
            *[
                (7, 0, 0, 0, 0),
                (7, 0, 0, 0, 0),
                (8, 0, 0, 0, 0),
                (9, 0, 0, 0, 0),
                (9, 60, 0, 0, 0),
            ],
        ),
        [(2, 1, 3, 2, 3), (7, 1, 1, 1, 2), (8, 1, 1, 1, 1)],
    ),
    # The second delivery has lower offsets than the first and must not rewind the committed offset.
    "address_enricher_commits": (
        {
            "neighbour_messages": make_message_rows(
                [make_neighbour_payload(1, 0), None], 8, 4999
            )
            + make_message_rows([make_neighbour_payload(1, 0, x=-1.0)], 3, 5000)
        },
        [
            ("address_enricher", 0, 0, 8, 10, 1, 1),
            ("address_enricher", 1, 0, 3, 10, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by-hand")
    queries = discover_queries()

    def run_query(name: str):
        return queries[name](
            spark, write_tables(root / name, **CASES[name][0])
        ).toArrow()

    with overlapping(request, "name", run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
