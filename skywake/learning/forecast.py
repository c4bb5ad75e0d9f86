"""Forecast a plane's position five to ten seconds ahead.

Displacement along each axis is a learned linear combination of the plane's velocity over three
lookback periods and its acceleration. Weights are shared across axes, so the model is independent
of heading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    inline,
    last,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skywake.functions.geometry import (
    AXES,
    KMH_PER_UNIT_PER_MS,
    distance,
    dot,
    vector_columns,
)
from skywake.functions.velocity import JUMP_KMH
from skywake.learning.linear import load_linear_weights, train_linear_model
from skywake.operators.tracks import (
    SLICE_COLUMN,
    assign_time_slices,
    build_track_points,
)
from skywake.session import Limits
from skywake.sources.tables import read_geolocated_events
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

HORIZON_MS = (5_000, 10_000)
HOLDOUT_MODULUS = 5
_LOOK_BACK_MS = {"near": 400, "middle": 2_000, "far": 5_000}
_MAX_HISTORY_MS = 30_000
_DEAD_RECKONING_PRIOR = {"near": 1.0, "middle": 0.0, "far": 0.0, "turn": 0.0}
_NOISE_UNITS = 0.001


def _is_reachable(other_point: str) -> Column:
    """Return true if the implied speed to another point is within the sensor error threshold."""
    elapsed_ms = F.abs(col("event_ms") - col(f"{other_point}.event_ms"))
    return (
        distance(vector_columns(), vector_columns(other_point + ".{}"))
        * KMH_PER_UNIT_PER_MS
        <= JUMP_KMH * elapsed_ms
    )


def build_forecast_samples(points_df: DataFrame) -> DataFrame:
    """Return each point that has a ``target``, along with the lookback points used to predict it."""
    track_window = Window.partitionBy("plane_id", SLICE_COLUMN)
    point = struct("event_ms", "position_id", *AXES)
    # Use the offset from the slice start so extreme event times cannot overflow the window bounds.
    slice_offset_ms = (
        col("event_ms") - col(SLICE_COLUMN) * Limits.of(points_df.sparkSession).slice_ms
    )

    def find_nearest_point(order: Column, min_gap_ms: int) -> Column:
        range_window = track_window.orderBy(order).rangeBetween(
            Window.unboundedPreceding, -min_gap_ms
        )
        return last(point).over(range_window)

    def nullify_invalid_point(name: str) -> Column:
        is_recent = col("event_ms") - col(f"{name}.event_ms") <= _MAX_HISTORY_MS
        return when(is_recent & _is_reachable(name), col(name))

    lookback_points = {
        name: find_nearest_point(asc("clock"), lag_ms)
        for name, lag_ms in _LOOK_BACK_MS.items()
    }
    return (
        assign_time_slices(points_df, _MAX_HISTORY_MS, HORIZON_MS[1])
        .withColumn("clock", slice_offset_ms)
        .withColumns(lookback_points)
        .withColumn("target", find_nearest_point(desc("clock"), HORIZON_MS[0]))
        .withColumn("horizon_ms", col("target.event_ms") - col("event_ms"))
        .filter(~col("overlap") & (col("horizon_ms") <= HORIZON_MS[1]))
        .withColumns({name: nullify_invalid_point(name) for name in _LOOK_BACK_MS})
        .withColumns({name: coalesce(name, *_LOOK_BACK_MS) for name in _LOOK_BACK_MS})
        .drop(SLICE_COLUMN, "overlap", "clock", "velocity")
    )


def _build_features(axis: str) -> list[Column]:
    """Build displacement features by extrapolating each lookback velocity and the acceleration."""
    horizon = col("horizon_ms")
    lags_ms = {
        name: col("event_ms") - col(f"{name}.event_ms") for name in _LOOK_BACK_MS
    }
    velocities = {
        name: (col(axis) - col(f"{name}.{axis}")) / lag_ms
        for name, lag_ms in lags_ms.items()
    }
    acceleration_term = try_divide(
        velocities["near"] - velocities["far"], lags_ms["far"] - lags_ms["near"]
    )
    return [
        zeroifnull(velocity * horizon)
        for velocity in (*velocities.values(), acceleration_term * horizon)
    ]


def train_forecast_model(samples_df: DataFrame, model_path: str) -> None:
    """Train on samples with a reachable target and a valid lookback point, and save the model."""

    def build_axis_sample(axis: str) -> Column:
        features = (
            value.alias(name)
            for name, value in zip(_DEAD_RECKONING_PRIOR, _build_features(axis))
        )
        return struct(*features, (col(f"target.{axis}") - col(axis)).alias("label"))

    valid_df = samples_df.filter(_is_reachable("target") & col("near").isNotNull())
    training_df = valid_df.select(inline(array(*map(build_axis_sample, AXES))))
    train_linear_model(training_df, _DEAD_RECKONING_PRIOR, _NOISE_UNITS, model_path)


def with_forecast(samples_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_x``, ``predicted_y`` and ``predicted_z`` using a saved model."""
    weights = load_linear_weights(samples_df.sparkSession, model_path)
    return samples_df.withColumns(
        {
            f"predicted_{axis}": col(axis) + dot(_build_features(axis), weights)
            for axis in AXES
        }
    )


def learned_position_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the position five to ten seconds ahead of each track point.

    The target is the plane's earliest point in that interval. One in five planes is held out from
    training so that its forecasts can be used to evaluate the model.
    """
    samples_df = build_forecast_samples(
        build_track_points(read_geolocated_events(spark, sf_dir))
    )
    samples_df = checkpoint_reliably(
        samples_df.withColumn("held_out", col("plane_id") % HOLDOUT_MODULUS == 0)
    )
    model_path = new_run_folder(spark, "forecast-model")
    train_forecast_model(samples_df.filter(~col("held_out")), model_path)
    return with_forecast(samples_df, model_path).select(
        "position_id",
        col("target.position_id").alias("target_position_id"),
        "horizon_ms",
        "held_out",
        *vector_columns("predicted_{}"),
    )
