"""Each approximate query stays within its documented error bound of the exact result."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from skywake.plans import estimates
from skywake.sources.tables_sql import ADDRESS, EVENTS, PAIRS, floor_time_sql
from tests import made_up
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def dense_tables(tmp_path_factory) -> str:
    """Write synthetic traffic too large for the sketches to be exact, with a few heavy hitters."""
    rng = random.Random(2)
    heavy_hitters = {1: 9000, 2: 310, 3: 140}
    plane_ids = [
        plane_id for plane_id, count in heavy_hitters.items() for _ in range(count)
    ]
    plane_ids += range(10, 10 + 30_000 - len(plane_ids))
    rng.shuffle(plane_ids)
    reports = []
    for i, plane_id in enumerate(plane_ids):
        ms = made_up.MIDNIGHT_MS + (0 if i < 2000 else 1000 * rng.randrange(1, 300))
        coords = rng.gauss(0.2, 0.1), rng.gauss(0.2, 0.1), rng.random() / 10
        reports.append((plane_id, ms, *coords, rng.uniform(0, 899)))
    tables_dir = tmp_path_factory.mktemp("dense")
    return made_up.write_tables(
        tables_dir, plane_positions=made_up.make_archive_rows(reports)
    )


@pytest.fixture(
    params=["sample_tables", "awkward_tables", "dense_tables", "empty_tables"]
)
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns: int) -> dict[tuple, tuple]:
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def exact(sql: str, tables_dir: str, num_key_columns: int) -> dict[tuple, tuple]:
    return index_by_key(
        [list(row.values()) for row in run_sql(sql, tables_dir).to_pylist()],
        num_key_columns,
    )


def assert_ranks_within_tolerance(
    quantiles, probabilities, sorted_values: list[float], relative_error: float
) -> None:
    assert list(quantiles) == sorted(quantiles)
    max_rank_error = relative_error * len(sorted_values) + 1
    for value, probability in zip(quantiles, probabilities, strict=True):
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert any(
            abs(rank - probability * len(sorted_values)) <= max_rank_error
            for rank in ranks
        )


def test_distinct_planes(spark, tables):
    sql = f"""WITH {EVENTS}
    SELECT width, {floor_time_sql("event_ms", "width")}, coalesce({ADDRESS}, 'unknown'),
           count(*), count(DISTINCT plane_id)
    FROM (SELECT *, unnest([3600000, 86400000]) AS width FROM events) GROUP BY ALL"""
    expected = exact(sql, tables, 3)
    result = index_by_key(estimates.approx_distinct_planes(spark, tables).collect(), 3)
    assert result.keys() == expected.keys()
    for key, (event_count, plane_count) in expected.items():
        assert result[key][0] == event_count
        assert abs(result[key][1] - plane_count) <= max(0.05 * plane_count, 2)


def test_velocity_quantiles(spark, tables):
    sql = f"""WITH {EVENTS}
    SELECT plane_id, {floor_time_sql("event_ms", 86400000)}, list_sort(list(velocity))
    FROM events GROUP BY ALL"""
    expected = exact(sql, tables, 2)
    result = index_by_key(
        estimates.approx_velocity_quantiles(spark, tables).collect(), 2
    )
    assert result.keys() == expected.keys()
    for key, (sorted_values,) in expected.items():
        assert result[key][:3] == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert_ranks_within_tolerance(
            result[key][3:], (0.5, 0.9, 0.99), sorted_values, 0.005
        )


def test_separation_quantiles(spark, tables):
    sql = f"""WITH {EVENTS}, {PAIRS}
    SELECT {floor_time_sql("event_ms", 3600000)}, list_sort(list(separation))
    FROM events JOIN (SELECT id, min(distance) AS separation FROM pairs GROUP BY id) USING (id)
    GROUP BY ALL"""
    expected = exact(sql, tables, 1)
    result = index_by_key(
        estimates.approx_separation_quantiles(spark, tables).collect(), 1
    )
    assert result.keys() == expected.keys()
    for key, (sorted_values,) in expected.items():
        assert result[key][0] == len(sorted_values)
        assert_ranks_within_tolerance(
            result[key][1:], (0.1, 0.5, 0.9), sorted_values, 0.03
        )


def test_heavy_planes(spark, tables):
    sql = """SELECT arrived_at::DATE AS day, plane_id, count(*),
                    (sum(count(*)) OVER (PARTITION BY day))::BIGINT
             FROM plane_positions WHERE plane_id IS NOT NULL GROUP BY day, plane_id"""
    expected = exact(sql, tables, 2)
    result = index_by_key(estimates.approx_heavy_planes(spark, tables).collect(), 2)
    assert {
        key for key, (count, total) in expected.items() if count >= 0.01 * total
    } <= result.keys()
    for key, (daily_count, estimate) in result.items():
        count, total = expected[key]
        assert daily_count == total
        assert abs(estimate - count) <= 0.005 * total <= count


def assert_neighbour_recall(spark, tables_dir: str) -> None:
    result = estimates.approx_nearest_five(spark, tables_dir).toArrow().to_pandas()
    result = result.sort_values(["position_id", "place"], ignore_index=True)
    sql = f"""WITH {EVENTS}, {PAIRS},
    nearest AS (SELECT id, min(distance, 5) AS five FROM pairs GROUP BY id)
    SELECT id, bucket, plane_id, x, y, z, coalesce(len(five), 0) AS places, list_max(five) AS reach
    FROM events LEFT JOIN nearest USING (id) ORDER BY id"""
    events = run_sql(sql, tables_dir).to_pandas().set_index("id")
    origins = events.loc[result.position_id].reset_index()
    neighbours = events.loc[result.neighbour_position_id].reset_index()
    expected_ranks = [
        [position_id, i + 1]
        for position_id, count in events.places.items()
        for i in range(count)
    ]
    assert result[["position_id", "place"]].to_numpy().tolist() == expected_ranks
    assert not result.duplicated(["position_id", "neighbour_position_id"]).any()
    assert (
        (origins.bucket == neighbours.bucket)
        & (origins.plane_id != neighbours.plane_id)
    ).all()
    assert (result.neighbour_plane_id == neighbours.plane_id).all()
    assert np.allclose(
        result.distance, np.linalg.norm((origins - neighbours)[["x", "y", "z"]], axis=1)
    )
    assert not (result.groupby("position_id").distance.diff() < 0).any()
    assert (result.distance <= origins.reach).sum() >= 0.9 * len(result)


def test_nearest_five(spark, tables):
    assert_neighbour_recall(spark, tables)


def test_nearest_five_with_tiling(tight_spark, awkward_tables):
    assert_neighbour_recall(tight_spark, awkward_tables)
