"""Time-series operators over each plane's track.

One plane may send a third of all reports, so no window is partitioned by plane alone. Tracks are
also partitioned into time slices. A track has at most one point per millisecond, which bounds slice
size regardless of report volume; state crosses slices as a short overlap or a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    try_add,
    try_subtract,
    when,
)

from skywake.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    subtract_duration,
    truncating_divide,
    window_index,
)
from skywake.functions.geometry import AXES, distance, vector_columns
from skywake.functions.velocity import (
    merge_velocity_aggregates,
    partial_velocity_aggregates,
)
from skywake.operators.runs import merge_intervals
from skywake.session import Limits

SESSION_GAP_MS = MINUTE_MS
SLICE_COLUMN = "slice"
MEASURE_COLUMNS = (*AXES, "velocity")


def first_report_aggregates() -> list[Column]:
    """Return aggregates that select the report with the smallest ``position_id``."""
    measures = [min_by(name, "position_id").alias(name) for name in MEASURE_COLUMNS]
    return [F.min("position_id").alias("position_id"), *measures]


def build_track_points(events: DataFrame) -> DataFrame:
    """Deduplicate events by plane and timestamp, keeping the first report."""
    return events.groupBy("plane_id", "event_ms").agg(*first_report_aggregates())


def track_window() -> WindowSpec:
    """Return a window partitioned by plane and slice, ordered by event time."""
    return Window.partitionBy("plane_id", SLICE_COLUMN).orderBy("event_ms")


def assign_time_slices(
    points: DataFrame, history_ms: int = 0, future_ms: int = 0
) -> DataFrame:
    """Add each point's ``slice``; ``overlap`` flags rows replicated into adjacent slices.

    With these rows, each slice includes ``history_ms`` before its start and ``future_ms`` after its
    end. Slices are numbered like buckets, so a bucket never spans two slices.
    """
    slice_ms = Limits.of(points.sparkSession).slice_ms
    event_slice = truncating_divide("event_ms", slice_ms)
    if not history_ms and not future_ms:
        return points.withColumn(SLICE_COLUMN, event_slice)
    first_slice, last_slice = (
        coalesce(
            truncating_divide(try_add("event_ms", lit(offset_ms)), slice_ms),
            event_slice,
        )
        for offset_ms in (-future_ms, history_ms)
    )
    replicated = points.withColumn(
        SLICE_COLUMN, explode(sequence(first_slice, last_slice))
    )
    return replicated.withColumn("overlap", col(SLICE_COLUMN) != event_slice)


def with_previous(
    points: DataFrame, columns: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Add ``gap_ms`` and ``previous_<column>`` from the same plane's previous point.

    All are null if there is no previous point within ``max_gap_ms``. The result stays partitioned by
    plane and ``slice``, so a downstream window or aggregation on those keys needs no shuffle.
    """
    gap = try_subtract("event_ms", lag("event_ms").over(track_window()))
    lag_cols = {f"previous_{name}": lag(name).over(track_window()) for name in columns}
    within_max_gap = col("gap_ms") <= max_gap_ms
    return (
        assign_time_slices(points, history_ms=max_gap_ms)
        .withColumns({"gap_ms": gap, **lag_cols})
        .filter(~col("overlap"))
        .withColumns(
            {name: when(within_max_gap, col(name)) for name in ("gap_ms", *lag_cols)}
        )
        .drop("overlap")
    )


def sessionize(points: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per flight, splitting each plane's track at gaps longer than ``gap_ms``.

    Each row has ``start_ms``, ``end_ms``, velocity aggregates, and the positions ``first_<axis>`` and
    ``last_<axis>``. If the points have a ``leg`` column, it is summed as ``path_length``.
    """
    has_legs = "leg" in points.columns
    # Points in the same gap_ms window belong to one flight, so pre-aggregate them before sorting.
    group_keys = [
        "plane_id",
        *([SLICE_COLUMN] if has_legs else []),
        window_index("event_ms", gap_ms),
    ]
    partial_sessions = points.groupBy(*group_keys).agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        *partial_velocity_aggregates(),
        *(min_by(axis, "event_ms").alias(f"first_{axis}") for axis in AXES),
        *(max_by(axis, "event_ms").alias(f"last_{axis}") for axis in AXES),
        *([F.sum("leg").alias("path_length")] if has_legs else []),
    )
    aggregates = [
        *merge_velocity_aggregates(),
        *(min_by(f"first_{axis}", "start_ms").alias(f"first_{axis}") for axis in AXES),
        *(max_by(f"last_{axis}", "end_ms").alias(f"last_{axis}") for axis in AXES),
        *([F.sum("path_length").alias("path_length")] if has_legs else []),
    ]
    return merge_intervals(partial_sessions, ["plane_id"], gap_ms, aggregates)


def with_legs(points: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add the previous point's measures and ``leg``, the distance from it (0 at a flight's start)."""
    leg = coalesce(distance(vector_columns(), vector_columns("previous_{}")), lit(0.0))
    return with_previous(points, MEASURE_COLUMNS, gap_ms).withColumn("leg", leg)


def join_to_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each point to its plane's ``[start_ms, end_ms]`` intervals that contain it.

    Exploding each interval into the slices it covers turns the range join into an equi-join.
    """
    slice_ms = Limits.of(points.sparkSession).slice_ms
    covered_slices = sequence(
        truncating_divide("start_ms", slice_ms), truncating_divide("end_ms", slice_ms)
    )
    sliced = points if SLICE_COLUMN in points.columns else assign_time_slices(points)
    joined = sliced.join(
        intervals.withColumn(SLICE_COLUMN, explode(covered_slices)),
        ["plane_id", SLICE_COLUMN],
    )
    return joined.filter(col("event_ms").between(col("start_ms"), col("end_ms")))


def resample_tracks(
    points: DataFrame, step_ms: int = SECOND_MS, max_gap_ms: int = 10_000
) -> DataFrame:
    """Resample position and velocity at multiples of ``step_ms``, interpolating across short gaps.

    Each point generates the ticks after the previous point, up to and including its own timestamp.
    """
    event_ms = col("event_ms")
    tick_ms = col("tick_ms")
    first_tick = (
        window_index(subtract_duration(event_ms, coalesce("gap_ms", lit(1))), step_ms)
        + 1
    )
    last_tick = window_index(event_ms, step_ms)
    fraction = (tick_ms - (event_ms - col("gap_ms"))) / col("gap_ms")
    values = []
    for name in MEASURE_COLUMNS:
        previous = col(f"previous_{name}")
        current = col(name)
        values.append(
            when(tick_ms == event_ms, current).otherwise(
                previous + (current - previous) * fraction
            )
        )
    return (
        with_previous(points, MEASURE_COLUMNS, max_gap_ms)
        .filter(first_tick <= last_tick)
        .withColumn("tick_no", explode(sequence(first_tick, last_tick)))
        .withColumn("tick_ms", col("tick_no") * step_ms)
        .select(
            "plane_id",
            "tick_ms",
            *(value.alias(name) for name, value in zip(MEASURE_COLUMNS, values)),
            (tick_ms != event_ms).alias("interpolated"),
        )
    )
