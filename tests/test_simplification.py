"""Test track simplification against a recursive Douglas-Peucker reference implementation."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np

from skywake.plans.flights import track_simplification
from skywake.sources.tables_sql import POINTS
from tests.comparison import assert_same_rows, run_sql

TOLERANCE = 0.0005


def distance_to_segment(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    direction = end - start
    projection = (
        sum((point - start) * direction) / sum(direction * direction)
        if direction.any()
        else 0.0
    )
    return math.sqrt(
        sum((point - (start + min(max(projection, 0.0), 1.0) * direction)) ** 2)
    )


def get_retained_indices(coords: np.ndarray, first: int, last: int) -> set[int]:
    distances = {
        i: distance_to_segment(coords[i], coords[first], coords[last])
        for i in range(first + 1, last)
    }
    farthest = max(distances, key=distances.get, default=None)
    if farthest is None or distances[farthest] <= TOLERANCE:
        return {first, last}
    return get_retained_indices(coords, first, farthest) | get_retained_indices(
        coords, farthest, last
    )


def simplify_recursively(tables_dir: str) -> list[tuple]:
    sql = f"""WITH {POINTS} SELECT position_id, plane_id, event_ms, start_ms, x, y, z
              FROM flown ORDER BY plane_id, event_ms"""
    points = [tuple(row.values()) for row in run_sql(sql, tables_dir).to_pylist()]
    expected = []
    for _, (*flight,) in groupby(points, lambda point: (point[1], point[3])):
        coords = np.array([point[4:] for point in flight])
        expected += [
            flight[i][:4] for i in get_retained_indices(coords, 0, len(flight) - 1)
        ]
    return expected


def test_simplification_matches_recursive_reference(spark, any_tables):
    assert_same_rows(
        track_simplification(spark, any_tables), simplify_recursively(any_tables)
    )


def test_flights_exceeding_task_row_limit_match_recursive_reference(
    tight_spark, awkward_tables
):
    simplified_df = track_simplification(tight_spark, awkward_tables)
    assert_same_rows(simplified_df, simplify_recursively(awkward_tables))
