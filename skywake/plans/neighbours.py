"""Nearest-neighbour queries between planes, with no distance limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    zeroifnull,
)

from skywake.functions.address import rule_address
from skywake.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    bucket,
    window_index,
    window_start,
)
from skywake.functions.geometry import AXES
from skywake.operators.enrich import NEIGHBOUR_COUNT
from skywake.operators.nearest import Search, with_neighbours
from skywake.operators.ranking import first_per_group, top_n_per_group
from skywake.sources.tables import read_events
from skywake.sources.workspace import checkpoint_reliably

_POINT_COLUMNS = ("position_id", "plane_id", *AXES)
_RECORD_KEY = ("plane_id", "position_id")
HALF_SECOND_MS = 500


def rank_neighbours(events: DataFrame, k: int) -> DataFrame:
    """Return one row per event and neighbour, with a 1-based rank in ``place``.

    An event with no neighbours gets a single row with ``place`` 0.
    """
    knn = with_neighbours(
        events.select("bucket", *_POINT_COLUMNS), Search(k, report=_RECORD_KEY)
    )
    return knn.select("position_id", posexplode_outer("neighbours")).select(
        "position_id",
        zeroifnull(col("pos") + 1).alias("place"),
        col("col.position_id").alias("neighbour_position_id"),
        col("col.plane_id").alias("neighbour_plane_id"),
        "col.distance",
    )


def nearest_planes(events: DataFrame, k: int) -> DataFrame:
    """Return each plane's ``k`` nearest other planes per bucket, by minimum distance between events.

    Any of these neighbours is also among the ``k`` nearest planes of the event at which it comes
    closest, so aggregating the per-event neighbour lists is sufficient.
    """
    knn = with_neighbours(
        events.select("bucket", *_POINT_COLUMNS), Search(k, distinct_planes=True)
    )
    pairs = (
        knn.select("bucket", "plane_id", explode("neighbours").alias("other"))
        .groupBy("bucket", "plane_id", col("other.plane_id").alias("neighbour_id"))
        .agg(F.min("other.distance").alias("distance"))
    )
    ranked = top_n_per_group(
        pairs, ["bucket", "plane_id"], ["distance", "neighbour_id"], k
    )
    return ranked.select("bucket", "plane_id", "place", "neighbour_id", "distance")


def nearest_five_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each event's five nearest events from other planes in the same second.

    Each neighbour is a row with both position ids, for traceability. Ties are broken by lowest
    plane id, then lowest position id. The same plane may appear at several ranks.
    """
    return rank_neighbours(read_events(spark, sf_dir), NEIGHBOUR_COUNT)


def nearest_distinct_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plane's five nearest distinct planes per second.

    The distance between two planes is the minimum distance between their events. A plane that is
    alone in a second produces no row.
    """
    return nearest_planes(read_events(spark, sf_dir), NEIGHBOUR_COUNT)


def nearest_planes_five_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plane's latest position and its five nearest planes per five-minute window."""
    window = window_start("event_ms", 5 * MINUTE_MS).alias("window_start_ms")
    latest = F.max(struct("event_ms", "position_id", *AXES)).alias("last")
    latest_positions = (
        read_events(spark, sf_dir).groupBy(window, "plane_id").agg(latest)
    )
    latest_positions = checkpoint_reliably(
        latest_positions.select("window_start_ms", "plane_id", "last.*")
    )
    knn = with_neighbours(
        latest_positions, Search(NEIGHBOUR_COUNT, ("window_start_ms",))
    )
    nearest = col("neighbours").alias("nearest_planes")
    return knn.select("window_start_ms", "plane_id", "position_id", nearest)


def nearest_across_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each event's nearest other plane within +/-500 ms, across bucket boundaries.

    The search is grouped by half-second slot. Each event is replicated into both adjacent slots as
    a candidate-only (``guest``) row.
    """
    replicated = read_events(spark, sf_dir).withColumn(
        "shift", explode(lit([-1, 0, 1]))
    )
    replicated = replicated.select(
        (window_index("event_ms", HALF_SECOND_MS) + col("shift")).alias("slot"),
        (col("shift") != 0).alias("guest"),
        "event_ms",
        *_POINT_COLUMNS,
    )
    search = Search(1, ("slot",), (*_RECORD_KEY, "event_ms"), max_lag_ms=HALF_SECOND_MS)
    nearest = get("neighbours", 0)
    return with_neighbours(replicated, search).select(
        "position_id",
        nearest["position_id"].alias("neighbour_position_id"),
        nearest["plane_id"].alias("neighbour_plane_id"),
        nearest["distance"].alias("distance"),
        (bucket(nearest["event_ms"]) != bucket()).alias("other_bucket"),
    )


def mutual_nearest_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of planes that are mutual nearest neighbours and count the seconds in which they are.

    There is no distance limit, and ties are broken by lowest plane id.
    """
    pair_key = (
        least("plane_id", "neighbour_id").alias("plane_a"),
        greatest("plane_id", "neighbour_id").alias("plane_b"),
    )
    return (
        nearest_planes(read_events(spark, sf_dir), 1)
        .groupBy("bucket", *pair_key)
        .agg(count("*").alias("choices"), F.min("distance").alias("distance"))
        .filter(col("choices") == 2)
        .groupBy("plane_a", "plane_b")
        .agg(
            count("*").alias("buckets"),
            F.min("bucket").alias("first_bucket"),
            F.max("bucket").alias("last_bucket"),
            F.min("distance").alias("min_distance"),
        )
    )


def closest_approach_per_plane(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily safety report of each plane's closest approach, with both velocities and the address.

    Ties are broken by the plane's own lowest position id, then by the other plane's.
    """
    events = read_events(spark, sf_dir).select(
        "bucket", "event_ms", "velocity", *_POINT_COLUMNS
    )
    knn = with_neighbours(
        events, Search(1, report=("position_id", "plane_id", "velocity"))
    )
    approaches = knn.withColumn("other", explode("neighbours")).select(
        "plane_id",
        window_start("event_ms", DAY_MS).alias("day_start_ms"),
        "event_ms",
        "velocity",
        rule_address().alias("address"),
        col("other.plane_id").alias("other_plane_id"),
        col("other.velocity").alias("other_velocity"),
        "other.distance",
        "position_id",
    )
    closest = first_per_group(
        approaches, ["plane_id", "day_start_ms"], ["distance", "position_id"]
    )
    return closest.drop("position_id")
