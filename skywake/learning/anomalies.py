"""Flight anomaly detection based on velocity, course and distance to neighbours.

Normal behaviour is modelled by the mean and covariance of a few features over all flights. The
anomaly score is the Mahalanobis distance, so it also detects rare combinations of individually
normal feature values, such as a jet's speed at a helicopter's altitude.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    greatest,
    hypot,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from skywake.functions.clock import SECOND_MS, bucket
from skywake.functions.geometry import KMH_PER_UNIT_PER_MS, dot
from skywake.functions.velocity import JUMP_KMH, is_plausible_velocity
from skywake.operators import tracks
from skywake.operators.enrich import with_separation
from skywake.operators.proximity import PROXIMITY_RADIUS
from skywake.sources.tables import read_geolocated_events
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

FEATURE_COLUMNS = (
    "velocity",
    "height",
    "velocity_spread",
    "speed_mismatch",
    "turning",
    "climbing",
    "jumps",
    "closeness",
    "crowding",
)
_FLIGHT_KEY = ("plane_id", "start_ms", "end_ms")
# Regularizes the covariance so that zero-variance features do not inflate small deviations.
_VARIANCE_FLOOR = 1e-4
# Flights scoring above this threshold in the initial fit are excluded from the refit.
_OUTLIER_THRESHOLD = math.sqrt(len(FEATURE_COLUMNS)) + 2


def extract_flight_features(points_df: DataFrame) -> DataFrame:
    """Return one row per flight with its ``points`` count and log-scaled features."""
    points_df = with_separation(
        checkpoint_reliably(points_df.withColumn("bucket", bucket()))
    )
    legs_df = checkpoint_reliably(tracks.with_legs(points_df))
    implied_kmh = col("leg") * KMH_PER_UNIT_PER_MS / col("gap_ms")
    is_valid_leg = implied_kmh <= JUMP_KMH
    valid_velocity = when(is_plausible_velocity(), col("velocity"))
    dx, dy, dz = (
        when(is_valid_leg, col(axis) - col(f"previous_{axis}")) for axis in "xyz"
    )
    straightness = try_divide(hypot(F.sum(dx), F.sum(dy)), F.sum(hypot(dx, dy)))
    kmh_per_unit = KMH_PER_UNIT_PER_MS / greatest(
        F.sum(when(is_valid_leg, col("gap_ms"))), lit(SECOND_MS)
    )
    features = {
        "velocity": avg(valid_velocity) / 100,
        "height": avg("z") * 100,
        "velocity_spread": stddev_pop(valid_velocity),
        "speed_mismatch": F.sum(when(is_valid_leg, col("leg"))) * kmh_per_unit
        - avg(valid_velocity),
        "turning": 100 * (1 - straightness),
        "climbing": F.sum(F.abs(dz)) * kmh_per_unit,
        "jumps": 100 * avg((~is_valid_leg).cast("int")),
        "closeness": PROXIMITY_RADIUS / (F.min("separation") + PROXIMITY_RADIUS / 100),
        "crowding": avg((col("separation") <= PROXIMITY_RADIUS).cast("int")),
    }
    scaled_features = [
        _log_scale(features[name]).alias(name) for name in FEATURE_COLUMNS
    ]
    flight_legs_df = tracks.join_to_intervals(
        legs_df, tracks.sessionize(legs_df).select(*_FLIGHT_KEY)
    )
    return flight_legs_df.groupBy(*_FLIGHT_KEY).agg(
        count("*").alias("points"), *scaled_features
    )


def _log_scale(feature: Column) -> Column:
    """Return ``log1p`` of a feature's absolute value, capped to stay finite. Nulls become 0."""
    return log1p(least(F.abs(zeroifnull(feature)), lit(1e12)))


def _compute_moments(flights_df: DataFrame) -> DataFrame:
    """Compute the model as a single row of feature means and mean pairwise products."""
    means = array(*(zeroifnull(avg(name)) for name in FEATURE_COLUMNS))
    products = [
        f"coalesce(avg({min(a, b)} * {max(a, b)}), 0)"
        for a in FEATURE_COLUMNS
        for b in FEATURE_COLUMNS
    ]
    return flights_df.agg(
        means.alias("means"), array(*map(expr, products)).alias("products")
    )


def _whiten_features(model: Row) -> Column:
    """Apply ZCA whitening, so each output component still corresponds to its original feature."""
    means = np.array(model.means)
    covariance = np.reshape(model.products, (len(means), -1)) - np.outer(means, means)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance + _VARIANCE_FLOOR * np.eye(len(means))
    )
    centred = [col(name) - mean for name, mean in zip(FEATURE_COLUMNS, model.means)]
    return array(
        *(
            dot(centred, row)
            for row in (eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T).tolist()
        )
    )


def _score_flights(flights_df: DataFrame, model: Row) -> DataFrame:
    squared_distance = aggregate("_shares", lit(0.0), lambda acc, x: acc + x)
    top_feature_index = array_position("_shares", array_max("_shares")).cast("int")
    return (
        flights_df.withColumn(
            "_shares", transform(_whiten_features(model), lambda value: value * value)
        )
        .withColumn("anomaly_score", sqrt(squared_distance))
        .withColumn(
            "main_cause", element_at(lit(list(FEATURE_COLUMNS)), top_feature_index)
        )
        .drop("_shares")
    )


def train_anomaly_model(flights_df: DataFrame, model_path: str) -> None:
    """Fit the model, refit it without the initial fit's outliers, and save it."""
    scored_df = _score_flights(flights_df, _compute_moments(flights_df).first())
    _compute_moments(
        scored_df.filter(col("anomaly_score") <= _OUTLIER_THRESHOLD)
    ).write.parquet(model_path)


def with_anomaly_score(flights_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``anomaly_score`` and its top contributing feature, ``main_cause``, using a saved model."""
    return _score_flights(
        flights_df, flights_df.sparkSession.read.parquet(model_path).first()
    )


def learned_track_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flight with its anomaly score and top contributing feature."""
    flights_df = checkpoint_reliably(
        extract_flight_features(
            tracks.build_track_points(read_geolocated_events(spark, sf_dir))
        )
    )
    model_path = new_run_folder(spark, "behaviour-model")
    train_anomaly_model(flights_df, model_path)
    return with_anomaly_score(flights_df, model_path).drop(*FEATURE_COLUMNS)
