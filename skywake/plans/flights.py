"""Track and flight analysis over each plane's position history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from skywake.functions.address import fill_unknown_address, rule_address
from skywake.functions.clock import SECOND_MS
from skywake.functions.geometry import KMH_PER_UNIT_PER_MS
from skywake.functions.velocity import JUMP_KMH, finalize_velocity_aggregates
from skywake.operators import tracks
from skywake.operators.geocode import get_latest_cells, join_cell_entries
from skywake.operators.simplify import simplify_tracks
from skywake.sources.tables import (
    EVENT_COLUMNS,
    read_events,
    read_geolocated_events,
    read_table,
)
from skywake.sources.workspace import (
    checkpoint_reliably,
    new_run_folder,
    materialize_to_parquet,
)


def _read_track_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tracks.build_track_points(read_geolocated_events(spark, sf_dir))


def deduplicate_reports(events: DataFrame, output_path: str) -> DataFrame:
    """Write the first report per plane and event time to Parquet and return the result."""
    measures = tracks.MEASURE_COLUMNS
    variants = events.groupBy(
        "plane_id", "event_ms", *(col(m).alias(f"_{m}") for m in measures)
    )
    variants = variants.agg(
        *tracks.first_report_aggregates(), count("*").alias("copies")
    )
    deduplicated = variants.groupBy("plane_id", "event_ms").agg(
        *tracks.first_report_aggregates(),
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
    )
    return materialize_to_parquet(
        deduplicated.select("position_id", *EVENT_COLUMNS, "copies", "variants"),
        output_path,
    )


def report_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate reports by plane and event time, counting copies and distinct variants.

    The report with the lowest ``position_id`` is kept. Multiple variants indicate a conflict.
    """
    return deduplicate_reports(
        read_events(spark, sf_dir), new_run_folder(spark, "reports")
    )


def flight_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize tracks into flights with start and end times, path length and velocity statistics.

    A gap of over a minute ends a flight. The path length covers every point, including jumps.
    """
    flights = tracks.sessionize(tracks.with_legs(_read_track_points(spark, sf_dir)))
    point_count = col("events").alias("points")
    return flights.select(
        "plane_id",
        "start_ms",
        "end_ms",
        point_count,
        "path_length",
        *finalize_velocity_aggregates(),
    )


def track_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare reported speed with the speed implied by consecutive positions, and flag jumps.

    Returns one row for each point within a minute of its predecessor. ``acceleration`` is in km/h
    per second, and a jump is a leg with an implied speed above 2000 km/h.
    """
    implied_velocity = col("leg") * KMH_PER_UNIT_PER_MS / col("gap_ms")
    velocity_delta = col("velocity") - col("previous_velocity")
    legs = tracks.with_legs(_read_track_points(spark, sf_dir)).filter(
        col("gap_ms").isNotNull()
    )
    return legs.select(
        "position_id",
        "plane_id",
        "velocity",
        "gap_ms",
        col("leg").alias("distance"),
        implied_velocity.alias("implied_velocity"),
        (velocity_delta * SECOND_MS / col("gap_ms")).alias("acceleration"),
        (implied_velocity > JUMP_KMH).alias("is_jump"),
    )


def track_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each plane's position and velocity at every whole second.

    Gaps of over ten seconds are not interpolated, and nothing is extrapolated.
    """
    return tracks.resample_tracks(_read_track_points(spark, sf_dir))


def track_simplification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simplify each flight's track with a 50 m tolerance, for storage and display."""
    return simplify_tracks(_read_track_points(spark, sf_dir))


def address_crossings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find address changes between consecutive points of each plane's track.

    Points without an address are skipped, and the two points must be at most a minute apart.
    """
    points = _read_track_points(spark, sf_dir).withColumn("address", rule_address())
    points = points.filter(col("address").isNotNull())
    return (
        tracks.with_previous(points, ["address"], tracks.SESSION_GAP_MS)
        .filter(col("address") != col("previous_address"))
        .select(
            "position_id",
            "plane_id",
            "event_ms",
            "velocity",
            col("previous_address").alias("from_address"),
            col("address").alias("to_address"),
            "gap_ms",
        )
    )


def origin_destination_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flights by origin and destination address.

    Single-point sessions are excluded. Addresses are looked up in the geocode cell table and
    default to ``unknown``.
    """
    cells = get_latest_cells(read_table(spark, sf_dir, "geocode_cells"))
    cells = checkpoint_reliably(cells.select("lat_cell", "lon_cell", "address"))
    flights = tracks.sessionize(_read_track_points(spark, sf_dir)).filter(
        col("events") > 1
    )
    for name, prefix in (("origin", "first"), ("destination", "last")):
        flights = join_cell_entries(flights, cells, f"{prefix}_x", f"{prefix}_y")
        flights = flights.withColumn(name, fill_unknown_address(col("address"))).drop(
            "address"
        )
    return flights.groupBy("origin", "destination").agg(
        count("*").alias("flights"),
        count_distinct("plane_id").alias("planes"),
        avg(col("end_ms") - col("start_ms")).alias("avg_duration_ms"),
    )
