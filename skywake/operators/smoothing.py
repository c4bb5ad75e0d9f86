"""Exponential smoothing along tracks of any length.

Each point applies an affine transform to the previous smoothed value: ``s -> kept * s + added``.
These transforms compose, so each time slice is smoothed independently from an initial value of zero.
The per-slice transforms are then chained per plane, and each slice adds the decayed contribution of
its true initial value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lead, lit, when

from skywake.operators.grouped import map_adjacent_groups
from skywake.operators.tracks import (
    SESSION_GAP_MS,
    SLICE_COLUMN,
    track_window,
    with_previous,
)
from skywake.sources.workspace import checkpoint_reliably


def with_smoothed_velocity(points: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Add ``smoothed_velocity``, an exponential moving average that resets at each flight's start."""
    is_flight_start = col("gap_ms").isNull()
    steps = with_previous(points, [], SESSION_GAP_MS).select(
        *points.columns,
        SLICE_COLUMN,
        lead("event_ms").over(track_window()).isNull().alias("ends_slice"),
        when(is_flight_start, 0.0).otherwise(1 - alpha).alias("kept"),
        (when(is_flight_start, 1.0).otherwise(alpha) * col("velocity")).alias("added"),
    )
    partials = checkpoint_reliably(
        _compose_affine_steps(steps, ["plane_id", SLICE_COLUMN], "event_ms")
    )

    # A flight cannot skip a slice, since slices are at least as long as its longest gap.
    slice_steps = partials.filter("ends_slice").select(
        "plane_id", SLICE_COLUMN, "kept", "added"
    )
    initial_values = _compose_affine_steps(
        slice_steps.repartition("plane_id"), ["plane_id"], SLICE_COLUMN
    ).select(
        "plane_id",
        (col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
        col("added").alias("carried"),
    )
    smoothed = col("added") + col("kept") * coalesce("carried", lit(0.0))
    return partials.join(initial_values, ["plane_id", SLICE_COLUMN], "left").select(
        *points.columns, smoothed.alias("smoothed_velocity")
    )


def _compose_affine_steps(
    steps: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Replace the last two columns, ``kept`` and ``added``, with their cumulative composition."""

    def compose(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        scale = np.array(batch["kept"])
        offset = np.array(batch["added"])
        idx_in_group = np.arange(batch.num_rows) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        stride = 1
        while len(idx := np.flatnonzero(idx_in_group >= stride)):
            offset[idx] += scale[idx] * offset[idx - stride]
            scale[idx] *= scale[idx - stride]
            stride *= 2
        return pa.record_batch(
            [*batch.columns[:-2], scale, offset], schema=batch.schema
        )

    sorted_steps = steps.sortWithinPartitions(*keys, order_by)
    return map_adjacent_groups(sorted_steps, keys, compose, steps.schema)
