"""Test nearest-neighbour search against a brute-force reference on synthetic point clouds."""

from __future__ import annotations

import math
import random
from collections import namedtuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skywake.operators.enrich import enriched
from skywake.operators.nearest import Search, with_neighbours
from skywake.operators.nearest.compare import find_local_neighbours
from tests.comparison import assert_same_rows
from tests.made_up import make_archive_rows, to_dataframe
from tests.overlap import overlapping

Point = namedtuple("Point", "position_id bucket plane_id x y z")

SEARCHES = {
    "seven-records": Search(7, report=("plane_id", "position_id")),
    "three-planes": Search(3, distinct_planes=True),
    "one": Search(1),
}


def brute_force(points: list[Point], search: Search) -> list[list[tuple]]:
    neighbour_lists = []
    for point in points:
        candidates = []
        for other in points:
            if other.bucket == point.bucket and other.plane_id != point.plane_id:
                dx = point.x - other.x
                dy = point.y - other.y
                dz = point.z - other.z
                output_values = (getattr(other, name) for name in search.report)
                candidates.append(
                    (math.sqrt(dx * dx + dy * dy + dz * dz), *output_values)
                )
        if search.distinct_planes:
            candidates = {
                pair[1]: pair for pair in sorted(candidates, reverse=True)
            }.values()
        neighbour_lists.append(sorted(candidates)[: search.k])
    return neighbour_lists


def make_edge_case_points() -> list[Point]:
    rng = random.Random(11)

    def random_coords(scale: float) -> list[float]:
        return [rng.uniform(-scale, scale) for _ in "xyz"]

    point_clouds = [
        [(rng.randrange(60), *random_coords(1)) for _ in range(300)],
        [(n % 9, n % 7 / 8, n // 7 % 7 / 8, n // 49 / 8) for n in range(200)],
        [(1, *random_coords(0.01)) for _ in range(200)]
        + [(2, 50.0, 0.0, 0.0), (3, -9.0, 9.0, 0.0)],
        [(1, *random_coords(1)) for _ in range(100)],
        [(n % 40, 0.5, 0.5, 0.0) for n in range(150)]
        + [(n, *random_coords(1)) for n in range(30)],
        [(n % 25, *random_coords(10.0 ** rng.randrange(-200, 13))) for n in range(150)],
        [(n % 3, *random_coords(1e300)) for n in range(80)],
        [(1, 0.0, 0.0, 0.0)],
    ]
    rows = [
        (bucket, *point) for bucket, cloud in enumerate(point_clouds) for point in cloud
    ]
    return [Point(position_id, *row) for position_id, row in enumerate(rows)]


@pytest.fixture(scope="module", params=["spark", "tight_spark"])
def found(request):
    spark = request.getfixturevalue(request.param)
    points_df = spark.createDataFrame(
        pa.Table.from_pylist([p._asdict() for p in make_edge_case_points()])
    )

    def run_search(name: str) -> list:
        return (
            with_neighbours(points_df, SEARCHES[name])
            .select("position_id", "neighbours")
            .collect()
        )

    with overlapping(request, "name", run_search) as futures:
        yield futures


@pytest.mark.parametrize("name", SEARCHES)
def test_search_matches_brute_force(found, name):
    expected = brute_force(make_edge_case_points(), SEARCHES[name])
    assert sorted(found[name].result()) == list(enumerate(expected))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    sizes=st.lists(st.integers(1, 300), min_size=1, max_size=3),
    planes=st.integers(1, 30),
    steps=st.sampled_from([1, 3, 6, 1000]),
    search=st.sampled_from(list(SEARCHES.values())),
)
def test_local_search_matches_brute_force(sizes, planes, steps, search):
    rng = random.Random(sum(sizes))
    buckets = [bucket for bucket, size in enumerate(sizes) for _ in range(size)]
    points = [
        Point(
            position_id,
            bucket,
            rng.randrange(planes),
            *(rng.randrange(steps) / 10 for _ in "xyz"),
        )
        for position_id, bucket in enumerate(buckets)
    ]
    batch = pa.RecordBatch.from_pylist([point._asdict() for point in points])
    neighbour_lists = find_local_neighbours(
        batch, np.cumsum([0, *sizes]), search
    ).to_pylist()
    assert [
        [tuple(n.values()) for n in neighbours] for neighbours in neighbour_lists
    ] == brute_force(points, search)


def test_top_k_limit_applies_before_neighbour_deduplication(spark):
    reports = [(1, 0, 0.0, 0.0, 0.0, 100.0), (1, -999, 9.0, 0.0, 0.0, 300.0)]
    reports += [(2, 10, 1.0, 0.0, 0.0, 5.0)] * 3
    reports += [(plane_id, 999, 0.0, 2.0, 0.0, 5.0) for plane_id in (5, 4, 3)]
    reports.append((1, 1000, 0.0, -1.0, 0.0, 900.0))
    enriched_df = enriched(
        to_dataframe(spark, "plane_positions", make_archive_rows(reports))
    )
    columns = "position_id", "avg_velocity", "nearest_planes", "address"
    assert_same_rows(
        enriched_df.filter("position_id IN (1, 9)").select(*columns),
        [(1, 200.0, [(1.0, 2), (2.0, 3), (2.0, 4)], "USA"), (9, 900.0, [], None)],
    )


def test_rejects_invalid_search_options():
    for options in (dict(k=0), dict(report=("position_id",))):
        with pytest.raises(ValueError):
            Search(**options)
