"""Douglas-Peucker simplification of whole flights.

The algorithm splits a segment at its farthest point and processes both sides independently.
Segments too large for one task are split with Spark aggregations, which rewrite only the segment
table; once a segment is small enough, it is simplified within a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from skywake.functions.geometry import (
    AXES,
    distance,
    dot,
    subtract_vectors,
    vector_columns,
)
from skywake.operators.grouped import map_groups
from skywake.operators.tracks import sessionize, join_to_intervals
from skywake.session import Limits
from skywake.sources.workspace import checkpoint_reliably, materialize_to_parquet

_FIRST_POINT_COLUMNS = tuple(f"first_{axis}" for axis in AXES)
_LAST_POINT_COLUMNS = tuple(f"last_{axis}" for axis in AXES)
_FLIGHT_KEY = ("plane_id", "session_start_ms")
_SEGMENT_COLUMNS = (
    *_FLIGHT_KEY,
    "start_ms",
    *_FIRST_POINT_COLUMNS,
    "end_ms",
    *_LAST_POINT_COLUMNS,
)
_OUTPUT_COLUMNS = ("position_id", "plane_id", "event_ms", "session_start_ms")


def simplify_tracks(points: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return the points needed to keep every flight within ``tolerance`` of its full track."""
    max_rows = Limits.of(points.sparkSession).task_rows
    points = checkpoint_reliably(points)
    flights = sessionize(points).withColumn("session_start_ms", col("start_ms"))
    flights = checkpoint_reliably(flights.select(*_SEGMENT_COLUMNS, "events"))
    segments = flights.filter(col("events") <= max_rows).select(
        *_SEGMENT_COLUMNS, _segment_state("short")
    )
    long_flights = flights.filter(col("events") > max_rows).select(
        *_SEGMENT_COLUMNS, _segment_state("long")
    )
    if not long_flights.isEmpty():
        segments = segments.unionByName(
            _split_long_segments(long_flights, points, tolerance, max_rows)
        )

    is_endpoint = col("event_ms").isin(col("start_ms"), col("end_ms"))
    segment_points = (
        join_to_intervals(points, segments)
        .filter((col("state") == "short") | is_endpoint)
        .select(*_OUTPUT_COLUMNS, "start_ms", *AXES)
    )

    def simplify_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        return batch.filter(
            _compute_keep_mask(
                np.stack([batch[axis] for axis in AXES]), bounds, tolerance
            )
        )

    simplified = map_groups(
        segment_points,
        ["plane_id", "start_ms"],
        simplify_batch,
        segment_points.schema,
        ["event_ms"],
    )
    # Adjacent segments share an endpoint; keep only the earlier segment's copy.
    is_duplicate = (col("event_ms") == col("start_ms")) & (
        col("start_ms") > col(_FLIGHT_KEY[1])
    )
    return simplified.filter(~is_duplicate).select(*_OUTPUT_COLUMNS)


def _segment_state(value: str) -> Column:
    """Build the state column: ``long`` (pending), ``short`` (fits one task) or ``straight`` (done)."""
    return lit(value).alias("state")


def _split_long_segments(
    segments: DataFrame, points: DataFrame, tolerance: float, max_rows: int
) -> DataFrame:
    """Split long segments at their farthest points until each is short or straight."""
    points = checkpoint_reliably(
        join_to_intervals(points, segments).select("plane_id", "event_ms", *AXES)
    )
    start = vector_columns("first_{}")
    direction = subtract_vectors(vector_columns("last_{}"), vector_columns("first_{}"))
    fraction = try_divide(
        dot(subtract_vectors(vector_columns(), start), direction),
        dot(direction, direction),
    )
    fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
    deviation = distance(
        vector_columns(), [s + fraction * d for s, d in zip(start, direction)]
    )
    is_interior = (col("event_ms") > col("start_ms")) & (
        col("event_ms") < col("end_ms")
    )
    farthest = F.min(
        when(is_interior, struct((-deviation).alias("nearness"), "event_ms", *AXES))
    )

    def build_segment(
        first_cols: list[str], last_cols: list[str], state: str
    ) -> Column:
        endpoints = (
            col(source).alias(name)
            for source, name in zip(first_cols + last_cols, _SEGMENT_COLUMNS[2:])
        )
        return struct(*endpoints, _segment_state(state))

    first_cols = ["start_ms", *_FIRST_POINT_COLUMNS]
    last_cols = ["end_ms", *_LAST_POINT_COLUMNS]
    split_cols = [f"cut.{name}" for name in ("event_ms", *AXES)]
    subsegments = array(
        build_segment(first_cols, split_cols, "long"),
        build_segment(split_cols, last_cols, "long"),
    )
    next_segments = (
        when(
            col("points") <= max_rows,
            array(build_segment(first_cols, last_cols, "short")),
        )
        .when(-col("cut.nearness") > tolerance, subsegments)
        .otherwise(array(build_segment(first_cols, last_cols, "straight")))
    )
    is_long = col("state") == "long"
    while not segments.filter(is_long).isEmpty():
        segment_stats = join_to_intervals(points, segments.filter(is_long)).groupBy(
            *_SEGMENT_COLUMNS
        )
        segment_stats = segment_stats.agg(
            count("*").alias("points"), farthest.alias("cut")
        )
        updated = segment_stats.select(*_FLIGHT_KEY, inline(next_segments))
        segments = materialize_to_parquet(
            segments.filter(~is_long).unionByName(updated).hint("rebalance")
        )
    return segments


def _compute_keep_mask(
    positions: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep, vectorizing the splits across all pending segments."""
    first, last = bounds[:-1], bounds[1:] - 1
    keep_mask = np.zeros(bounds[-1], bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = sizes.cumsum() - sizes
        interior_idx = np.arange(sizes.sum()) + np.repeat(first + 1 - offsets, sizes)
        start = np.repeat(positions[:, first], sizes, axis=1)
        direction = np.repeat(positions[:, last] - positions[:, first], sizes, axis=1)
        deviation = _distance_to_segment(positions[:, interior_idx], start, direction)
        max_deviation = np.maximum.reduceat(deviation, offsets)
        farthest_idx = np.where(
            deviation == np.repeat(max_deviation, sizes), interior_idx, len(keep_mask)
        )
        needs_split = max_deviation > tolerance
        split_idx = np.minimum.reduceat(farthest_idx, offsets)[needs_split]
        keep_mask[split_idx] = True
        first = np.concatenate([first[needs_split], split_idx])
        last = np.concatenate([split_idx, last[needs_split]])
    return keep_mask


def _distance_to_segment(
    points: np.ndarray, start: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    with np.errstate(all="ignore"):
        fraction = ((points - start) * direction).sum(axis=0) / (
            direction * direction
        ).sum(axis=0)
        nearest = start + np.clip(np.nan_to_num(fraction), 0, 1) * direction
        return np.sqrt(((points - nearest) ** 2).sum(axis=0))
