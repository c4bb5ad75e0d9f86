"""Conflict detection by closest point of approach (CPA), assuming constant plane velocity."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from skywake.functions.binding import compute_once
from skywake.functions.clock import SECOND_MS, bucket
from skywake.functions.geometry import (
    AXES,
    dot,
    length,
    subtract_vectors,
    vector_columns,
)
from skywake.operators import grid
from skywake.operators.tracks import track_window, with_previous
from skywake.sources.workspace import checkpoint_reliably

COURSE_GAP_MS = 10_000
MAX_UNITS_PER_SECOND = 0.01
_CELL_SIZE = 0.25
_EPSILON = 1e-9


def estimate_courses(points: DataFrame) -> DataFrame:
    """Estimate each plane's course per bucket: its end-of-bucket position and its velocity.

    The course is extrapolated from the plane's last point in the bucket and the preceding point.
    It is omitted after a long gap, or if the two points imply an impossible speed.
    """
    next_event_ms = lead("event_ms").over(track_window())
    last_points = (
        with_previous(points, AXES, COURSE_GAP_MS)
        .withColumn("_last", ~bucket(next_event_ms).eqNullSafe(bucket()))
        .filter(col("_last") & col("gap_ms").isNotNull())
    )
    gap_s = col("gap_ms") / SECOND_MS
    velocity = [
        delta / gap_s
        for delta in subtract_vectors(vector_columns(), vector_columns("previous_{}"))
    ]
    remaining_s = ((bucket() + 1) * SECOND_MS - col("event_ms")) / SECOND_MS
    return last_points.filter(length(velocity) <= MAX_UNITS_PER_SECOND).select(
        bucket().alias("bucket"),
        col("plane_id").alias("plane"),
        *((col(axis) + v * remaining_s).alias(axis) for axis, v in zip(AXES, velocity)),
        *(v.alias(f"speed_{axis}") for axis, v in zip(AXES, velocity)),
    )


def detect_conflicts(
    points: DataFrame, separation: float = 0.02, horizon_s: float = 60.0
) -> DataFrame:
    """Find pairs of planes predicted to come within ``separation`` during the time horizon.

    Each course is exploded to the grid cells overlapping its swept bounding box, padded by half
    the separation. To avoid duplicates, a pair is compared only in its first shared cell.
    """
    courses = checkpoint_reliably(estimate_courses(points))
    margin = separation / 2 + _EPSILON
    candidate_pairs = grid.find_dense_buckets(courses).apply(
        courses,
        ordinary=lambda df: grid.join_on_cells(
            *_explode_swept_cells(df, margin, horizon_s)
        ),
        crowded=lambda df: grid.salted_join_on_cells(
            *_explode_swept_cells(df, margin, horizon_s)
        ),
    )
    is_first_shared_cell = reduce(
        operator.and_,
        (greatest(f"first_{c}_a", f"first_{c}_b") == col(c) for c in grid.CELL_COLUMNS),
    )

    rel_pos = subtract_vectors(vector_columns("{}_a"), vector_columns("{}_b"))
    rel_vel = subtract_vectors(
        vector_columns("speed_{}_a"), vector_columns("speed_{}_b")
    )
    cpa_time = coalesce(
        try_divide(-dot(rel_pos, rel_vel), dot(rel_vel, rel_vel)), lit(0.0)
    )
    clamped_cpa_time = greatest(lit(0.0), least(cpa_time, lit(horizon_s)))
    min_distance = length(
        [d + v * col("seconds_ahead") for d, v in zip(rel_pos, rel_vel)]
    )
    return (
        candidate_pairs.filter(is_first_shared_cell)
        .withColumn("seconds_ahead", compute_once(clamped_cpa_time))
        .withColumn("min_distance", min_distance)
        .filter(col("min_distance") <= separation)
        .select(
            "bucket",
            "plane_a",
            "plane_b",
            _snap_to_zero("min_distance"),
            _snap_to_zero("seconds_ahead"),
        )
    )


def _explode_swept_cells(
    courses: DataFrame, margin: float, horizon_s: float
) -> list[DataFrame]:
    """Explode courses to their bounding-box cells; return both join sides, suffixed _a and _b."""
    endpoints = [
        (pos, pos + v * horizon_s)
        for pos, v in zip(vector_columns(), vector_columns("speed_{}"))
    ]
    low = [least(*pair) - margin for pair in endpoints]
    high = [greatest(*pair) + margin for pair in endpoints]
    first_cell = {
        f"first_{name}": cell
        for name, cell in grid.compute_grid_cell(low, _CELL_SIZE).items()
    }
    exploded = grid.explode_to_cells(
        courses.withColumns(first_cell), low, high, _CELL_SIZE
    )
    value_cols = [
        name for name in exploded.columns if name not in ("bucket", *grid.CELL_COLUMNS)
    ]
    return [
        exploded.withColumnsRenamed({name: f"{name}_{side}" for name in value_cols})
        for side in "ab"
    ]


def _snap_to_zero(name: str) -> Column:
    return when(col(name) < _EPSILON, 0.0).otherwise(col(name)).alias(name)
