"""Clusters flights with similar paths into routes.

Each path is resampled to a few waypoints evenly spaced in time, then extrapolated at both ends
along its overall heading so that even short flights are separated by direction. Paths are binned
on a grid by those two endpoints, and each occupied cell links to the densest neighbouring cell with
a similar mean path. Cells that lead to the same density peak form a route. The number of routes is
therefore determined by the data, and flights are never compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skywake.functions.geometry import KMH_PER_UNIT_PER_MS, distance, subtract_vectors
from skywake.functions.velocity import JUMP_KMH
from skywake.operators import tracks
from skywake.operators.components import connected_components
from skywake.operators.skew import lookup_join, with_group_aggregates
from skywake.sources.tables import read_geolocated_events
from skywake.sources.workspace import checkpoint_reliably

WAYPOINT_COUNT = 5
# Paths are similar if the root mean square distance between their points is at most 10 km.
TOLERANCE = 0.1
# At this length, a heading difference of 20 degrees separates the endpoints by TOLERANCE.
EXTRAPOLATION_LENGTH = 0.3

_FLIGHT_KEY = ("plane_id", "start_ms", "end_ms")
_ENDPOINT_COLUMNS = ("x_behind", "y_behind", "x_ahead", "y_ahead")
_PATH_COLUMNS = (
    *(f"{axis}{i}" for i in range(WAYPOINT_COUNT) for axis in "xy"),
    *_ENDPOINT_COLUMNS,
)
_CELL_KEY = tuple(f"square_{name}" for name in _ENDPOINT_COLUMNS)


def resample_flight_paths(points: DataFrame) -> DataFrame:
    """Return one row per flight with the points nearest to evenly spaced times, avoiding jumps."""
    legs = checkpoint_reliably(tracks.with_legs(points))
    is_plausible_leg = col("leg") * KMH_PER_UNIT_PER_MS <= JUMP_KMH * col("gap_ms")
    elapsed, duration = (col(name) - col("start_ms") for name in ("event_ms", "end_ms"))
    # Pick a point after a position jump only as a last resort; the 0.1 ms offset breaks ties.
    jump_penalty = when(is_plausible_leg, 0).otherwise(duration)
    time_errors = [
        F.abs(elapsed - duration * i / (WAYPOINT_COUNT - 1) + 0.1)
        for i in range(WAYPOINT_COUNT)
    ]
    waypoints = [
        min_by(axis, time_error + jump_penalty).alias(f"{axis}{i}")
        for i, time_error in enumerate(time_errors)
        for axis in "xy"
    ]
    flights = tracks.join_to_intervals(
        legs, tracks.sessionize(legs).select(*_FLIGHT_KEY)
    )
    return flights.groupBy(*_FLIGHT_KEY).agg(*waypoints)


def _extrapolate_paths(paths: DataFrame) -> DataFrame:
    """Add an extrapolated point at each end. Paths with zero displacement are not extended."""
    first, last = (
        [col(f"{axis}{i}") for axis in "xy"] for i in (0, WAYPOINT_COUNT - 1)
    )
    scale = zeroifnull(try_divide(lit(EXTRAPOLATION_LENGTH), distance(last, first)))
    offset = [delta * scale for delta in subtract_vectors(last, first)]
    endpoints = [
        *subtract_vectors(first, offset),
        *(coord + delta for coord, delta in zip(last, offset)),
    ]
    return paths.withColumns(dict(zip(_ENDPOINT_COLUMNS, endpoints)))


def _rms_distance(prefix: str) -> Column:
    """Return the root mean square distance between a path and the one in the prefixed columns."""
    num_points = len(_PATH_COLUMNS) // 2
    return (
        distance(
            map(col, _PATH_COLUMNS), (col(prefix + name) for name in _PATH_COLUMNS)
        )
        / num_points**0.5
    )


def _find_density_peaks(paths: DataFrame, tolerance: float) -> DataFrame:
    """Map each occupied grid cell to its density ``peak``."""
    cells = paths.groupBy(*_CELL_KEY).agg(
        count("*").alias("flights"), *(avg(name).alias(name) for name in _PATH_COLUMNS)
    )
    cells = checkpoint_reliably(cells.withColumn("node", monotonically_increasing_id()))
    probes = cells
    for key, name in zip(_CELL_KEY, _ENDPOINT_COLUMNS):
        lower = floor(col(name) / tolerance - 0.5)
        probes = probes.withColumn(key, explode(array(lower, lower + 1)))
    neighbours = cells.withColumnsRenamed(
        {n: f"other_{n}" for n in ("flights", "node", *_PATH_COLUMNS)}
    )
    densest = max_by("other_node", struct("other_flights", *_CELL_KEY))
    similar_pairs = probes.join(neighbours, list(_CELL_KEY)).filter(
        _rms_distance("other_") <= tolerance
    )
    peaks = connected_components(
        similar_pairs.groupBy(col("node").alias("a")).agg(densest.alias("b"))
    )
    return cells.join(peaks, "node").select(*_CELL_KEY, col("component").alias("peak"))


def with_route(paths: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Assign each flight to a route, identified by the flight closest to the route's mean path."""
    cell_indexes = {
        key: floor(col(name) / tolerance)
        for key, name in zip(_CELL_KEY, _ENDPOINT_COLUMNS)
    }
    paths = checkpoint_reliably(_extrapolate_paths(paths).withColumns(cell_indexes))
    members = lookup_join(
        paths, checkpoint_reliably(_find_density_peaks(paths, tolerance)), _CELL_KEY
    )
    members = with_group_aggregates(
        members, ["peak"], {f"mean_{n}": avg(n) for n in _PATH_COLUMNS}
    )
    track = array(
        *(
            struct(col(f"x{i}").alias("x"), col(f"y{i}").alias("y"))
            for i in range(WAYPOINT_COUNT)
        )
    )
    deviation = F.round(_rms_distance("mean_"), 9).alias("deviation")
    members = checkpoint_reliably(
        members.select(*_FLIGHT_KEY, "peak", deviation, track.alias("track"))
    )
    representative = F.min(struct("deviation", "plane_id", "start_ms", "track"))
    routes = members.groupBy("peak").agg(
        representative["plane_id"].alias("route_plane_id"),
        representative["start_ms"].alias("route_start_ms"),
        count("*").alias("route_flights"),
        representative["track"].alias("route_track"),
    )
    return lookup_join(members.drop("track"), routes, ["peak"]).drop("peak")


def learned_common_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every flight with its route, the route's flight count and its representative track."""
    return with_route(
        resample_flight_paths(
            tracks.build_track_points(read_geolocated_events(spark, sf_dir))
        )
    )
