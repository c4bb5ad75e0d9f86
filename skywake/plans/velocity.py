"""Velocity statistics over the position archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from skywake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, window_start
from skywake.functions.geometry import is_finite
from skywake.functions.velocity import (
    merge_velocity_aggregates,
    velocity_aggregates,
    finalize_velocity_aggregates,
    partial_velocity_aggregates,
)
from skywake.operators.ranking import with_group_median
from skywake.operators.skew import with_group_aggregates
from skywake.operators.smoothing import with_smoothed_velocity
from skywake.operators.tracks import build_track_points
from skywake.sources.tables import (
    has_plane_id_and_time,
    read_events,
    read_geolocated_events,
    read_table,
)

ROLLUP_WIDTHS_MS = (MINUTE_MS, HOUR_MS, DAY_MS)
OUTLIER_MIN_EVENTS = 5
OUTLIER_THRESHOLD_KMH = 100


def velocity_stats_per_second(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average, maximum and minimum velocity per plane and second.

    Duplicates are counted, and all finite readings are included, even implausible ones.
    """
    partial_aggs_df = (
        read_events(spark, sf_dir)
        .groupBy("plane_id", "bucket")
        .agg(*partial_velocity_aggregates())
    )
    return partial_aggs_df.select(
        "plane_id", "bucket", "events", *finalize_velocity_aggregates()
    )


def velocity_minute_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add per-plane, per-minute velocity statistics to each report with a plane ID and event time.

    Only finite velocities are aggregated. A report with an invalid velocity is kept and receives
    the statistics of the other reports in its window.
    """
    reports_df = read_table(spark, sf_dir, "plane_positions").filter(
        has_plane_id_and_time()
    )
    minute_start = window_start("event_ms", MINUTE_MS).alias("window_start_ms")
    return with_group_aggregates(
        reports_df.select("position_id", "plane_id", minute_start, "velocity"),
        ["plane_id", "window_start_ms"],
        velocity_aggregates(when(is_finite(col("velocity")), col("velocity"))),
    )


def velocity_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up velocity statistics by minute, hour and day, per plane and for the whole fleet.

    Fleet-wide rows have a null ``plane_id``. Events are read and shuffled once into per-plane,
    per-minute partial aggregates, from which all coarser levels are derived.
    """
    minute_start = window_start("event_ms", MINUTE_MS).alias("minute")
    return (
        read_events(spark, sf_dir)
        .groupBy("plane_id", minute_start)
        .agg(*partial_velocity_aggregates())
        .withColumn(
            "width_ms", explode(lit(list(ROLLUP_WIDTHS_MS)).cast("array<bigint>"))
        )
        .withColumn("plane_id", explode(array("plane_id", lit(None))))
        .withColumn("window_start_ms", window_start("minute", col("width_ms")))
        .groupBy("width_ms", "window_start_ms", "plane_id")
        .agg(*merge_velocity_aggregates())
        .select(
            "width_ms",
            "window_start_ms",
            "plane_id",
            "events",
            *finalize_velocity_aggregates(),
        )
    )


def velocity_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings more than 100 km/h from the exact median for their plane and minute.

    Groups with fewer than five events are skipped.
    """
    minute_start = window_start("event_ms", MINUTE_MS).alias("minute")
    event_cols = ["position_id", "plane_id", "event_ms", "velocity"]
    events_df = read_events(spark, sf_dir).select(*event_cols, minute_start)
    return (
        with_group_median(events_df, ["plane_id", "minute"], "velocity")
        .filter(col("size") >= OUTLIER_MIN_EVENTS)
        .filter(F.abs(col("velocity") - col("median")) > OUTLIER_THRESHOLD_KMH)
        .select(
            *event_cols,
            col("median").alias("median_velocity"),
            col("size").alias("events"),
        )
    )


def velocity_smoothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exponentially smooth the velocity along each track, resetting after a one-minute gap."""
    points_df = build_track_points(read_geolocated_events(spark, sf_dir))
    return with_smoothed_velocity(
        points_df.select("position_id", "plane_id", "event_ms", "velocity")
    )
