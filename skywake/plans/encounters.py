"""Proximity analysis: close pairs, encounter episodes, clusters and traffic hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from skywake.functions.clock import truncating_divide
from skywake.functions.geometry import MAX_LATITUDE, MAX_LONGITUDE, grid_index
from skywake.operators.components import connected_components
from skywake.operators.conflicts import detect_conflicts
from skywake.operators.proximity import (
    find_close_event_pairs,
    close_planes,
    find_clusters,
)
from skywake.operators.runs import merge_intervals
from skywake.operators.skew import salted_join
from skywake.operators.tracks import build_track_points
from skywake.sources.tables import read_events, read_geolocated_events
from skywake.sources.workspace import checkpoint_reliably

EPISODE_GAP_BUCKETS = 5
CONVOY_MIN_PLANES = 3
CONVOY_MIN_BUCKETS = 3
SQUARES_PER_UNIT = 16


def close_event_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of events from different planes that are within 5 km in the same second.

    Each pair appears once, with the lower plane ID first. Duplicate events produce separate pairs.
    """
    return find_close_event_pairs(read_events(spark, sf_dir))


def encounter_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each plane pair's close encounters into episodes, with a five-second maximum gap.

    ``closest_bucket`` is the earliest second in which the episode's minimum distance is reached.
    """
    encounters = close_planes(read_events(spark, sf_dir))
    encounters = encounters.withColumns(
        {"first_bucket": col("bucket"), "last_bucket": col("bucket")}
    )
    closest = F.min(struct("min_distance", col("bucket").alias("closest_bucket")))
    episodes = merge_intervals(
        encounters,
        ["plane_a", "plane_b"],
        EPISODE_GAP_BUCKETS,
        [count("*").alias("close_buckets"), closest.alias("closest")],
        "first_bucket",
        "last_bucket",
    )
    return episodes.select("*", "closest.*").drop("closest")


def predicted_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict which planes will come within 2 km in the next minute at constant course and speed.

    Returns one warning per second and pair. The lookahead starts at the end of that second, and
    ``seconds_ahead`` is the earliest time of closest approach.
    """
    return detect_conflicts(build_track_points(read_geolocated_events(spark, sf_dir)))


def proximity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster planes into the connected components of each second's proximity graph.

    The cluster ID is its lowest plane ID. An isolated plane forms a singleton cluster.
    """
    return find_clusters(read_events(spark, sf_dir))


def convoy_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of three or more planes with unchanged membership for at least three seconds.

    A cluster continues from the previous second if every member had the same cluster ID and size
    in that second. Member lists therefore only need to be collected for the reported convoys.
    """
    members = find_clusters(read_events(spark, sf_dir), min_size=CONVOY_MIN_PLANES)
    members = checkpoint_reliably(
        members.withColumnRenamed("cluster_id", "lead_plane_id")
    )
    previous_members = members.withColumns(
        {"bucket": col("bucket") + 1, "stayed": lit(True)}
    )
    is_continuation = (count("stayed") == count("*")).cast("int")
    intervals = (
        members.join(previous_members, members.columns, "left")
        .groupBy("lead_plane_id", col("bucket").alias("last_bucket"))
        .agg((F.min("bucket") - is_continuation).alias("first_bucket"))
    )
    runs = merge_intervals(
        intervals, ["lead_plane_id"], 0, start="first_bucket", end="last_bucket"
    )
    convoys = runs.filter(
        col("last_bucket") - col("first_bucket") + 1 >= CONVOY_MIN_BUCKETS
    )
    initial_members = members.withColumnRenamed("bucket", "first_bucket")
    return (
        salted_join(initial_members, convoys, ["lead_plane_id", "first_bucket"])
        .groupBy(*convoys.columns)
        .agg(sort_array(collect_list("plane_id")).alias("members"))
    )


def encounter_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group planes into the connected components of the all-time encounter graph.

    The group ID is its lowest plane ID. ``partners`` is the number of distinct planes that a plane
    has encountered directly.
    """
    events = read_events(spark, sf_dir)
    pairs = checkpoint_reliably(
        close_planes(events).select("plane_a", "plane_b").distinct()
    )
    edges = pairs.union(events.select("plane_id", "plane_id").distinct()).toDF("a", "b")
    groups = connected_components(edges).toDF("plane_id", "group_id", "group_size")
    endpoints = pairs.select(explode(array("plane_a", "plane_b")).alias("plane_id"))
    partner_counts = endpoints.groupBy("plane_id").agg(count("*").alias("partners"))
    return groups.join(partner_counts, "plane_id", "left").fillna(0, ["partners"])


def density_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group grid squares used by multiple planes into hotspots, using 8-connectivity.

    Each square is 1/16 of a unit wide. A hotspot is identified by its first square, ordered by x
    and then y.
    """
    # Number squares in row-major order, with a padding column to prevent wraparound between rows.
    offset_x = MAX_LATITUDE * SQUARES_PER_UNIT
    offset_y = MAX_LONGITUDE * SQUARES_PER_UNIT
    stride = 2 * offset_y + 2
    grid_columns = [
        grid_index(axis, SQUARES_PER_UNIT).alias(f"square_{axis}") for axis in "xy"
    ]
    busy_squares = checkpoint_reliably(
        read_geolocated_events(spark, sf_dir)
        .groupBy(*grid_columns, "plane_id")
        .count()
        .groupBy("square_x", "square_y")
        .agg(F.sum("count").alias("events"), count("*").alias("planes"))
        .filter(col("planes") > 1)
        .withColumn(
            "node", (col("square_x") + offset_x) * stride + col("square_y") + offset_y
        )
        .withColumn("node", col("node").cast("long"))
    )
    neighbour_ids = array(
        *(col("node") + step for step in (0, 1, stride - 1, stride, stride + 1))
    )
    edges = busy_squares.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    )
    edges = edges.join(busy_squares.select(col("node").alias("b")), "b", "left_semi")
    return busy_squares.join(connected_components(edges), "node").select(
        "square_x",
        "square_y",
        "events",
        "planes",
        (truncating_divide("component", stride) - offset_x)
        .cast("int")
        .alias("hotspot_x"),
        (col("component") % stride - offset_y).cast("int").alias("hotspot_y"),
        col("size").alias("hotspot_squares"),
    )
