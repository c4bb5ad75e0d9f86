"""Reverse geocoding of the position archive, and traffic reports by address."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, desc

from skywake.functions.address import component, fill_unknown_address, rule_address
from skywake.functions.clock import HOUR_MS, MINUTE_MS, window_start
from skywake.functions.velocity import is_plausible_velocity
from skywake.operators import geocode
from skywake.operators.enrich import with_separation
from skywake.operators.proximity import PROXIMITY_RADIUS
from skywake.operators.ranking import top_n_per_group
from skywake.operators.skew import lookup_join, repartition_small_scan
from skywake.operators.zones import locate_in_zones
from skywake.sources.geocoder import STUB_GEOCODING_SERVICE, GeocodingService
from skywake.sources.tables import read_events, read_table
from skywake.sources.workspace import (
    checkpoint_reliably,
    new_run_folder,
    materialize_to_parquet,
)

logger = logging.getLogger(__name__)

ADDRESS_LEVELS = ("town", "province", "country")
FASTEST_PLANES = 5


def _read_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "plane_positions").select("position_id", "x", "y")


def address_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each archived row's address from the geocoder's rule, without calling the service.

    The address is null where the service would fail, and for non-finite coordinates.
    """
    return _read_coordinates(spark, sf_dir).withColumn("address", rule_address())


@dataclass(frozen=True)
class GeocodedArchive:
    """The tables written by :func:`geocode_archive`, with its lookup and failure counts."""

    places: DataFrame
    positions: DataFrame
    lookups: int
    failures: int


def geocode_archive(
    positions: DataFrame,
    output_dir: str,
    geocoder: GeocodingService = STUB_GEOCODING_SERVICE,
) -> GeocodedArchive:
    """Call the geocoder once per distinct location, and write every row with its address."""
    locations = materialize_to_parquet(
        geocode.geocode_distinct_locations(positions, geocoder), f"{output_dir}/places"
    )
    geocoded = materialize_to_parquet(
        geocode.with_location_address(positions, locations), f"{output_dir}/positions"
    )
    lookups, successes = locations.agg(count("*"), count("address")).first()
    logger.info("%d lookups, %d failed", lookups, lookups - successes)
    return GeocodedArchive(locations, geocoded, lookups, lookups - successes)


def address_by_resolver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct archived location with its geocoded address and a ``failed`` flag.

    The archive's rows are also written with their addresses; see :func:`geocode_archive`.
    """
    positions = read_table(spark, sf_dir, "plane_positions")
    locations = geocode_archive(positions, new_run_folder(spark, "geocoded")).places
    locations = locations.withColumnsRenamed({"x": "latitude", "y": "longitude"})
    return locations.withColumn("failed", col("address").isNull())


def address_by_cell_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each archived row to the latest lookup entry for its cell.

    The latest entry is used even if its address is null. Null, non-finite or extremely large
    coordinates never match.
    """
    cells = geocode.get_latest_cells(
        read_table(spark, sf_dir, "geocode_cells").drop("components")
    )
    return geocode.join_cell_entries(
        _read_coordinates(spark, sf_dir), checkpoint_reliably(cells)
    ).drop("x", "y")


def address_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each archived row with the town, province and country of its cell.

    Each is the first component of that type in the cell's latest entry, or null if there is none.
    """
    components = col("components")
    cells = geocode.get_latest_cells(read_table(spark, sf_dir, "geocode_cells")).select(
        "lat_cell",
        "lon_cell",
        *(
            component(components, level)["long_name"].alias(level)
            for level in ADDRESS_LEVELS
        ),
        component(components, "country")["short_name"].alias("country_code"),
    )
    return geocode.join_cell_entries(
        _read_coordinates(spark, sf_dir), checkpoint_reliably(cells)
    ).drop("x", "y")


def address_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of address polygons containing each archived row, and the most specific one."""
    zones = read_table(spark, sf_dir, "geocode_zones")
    position_zones = locate_in_zones(
        repartition_small_scan(_read_coordinates(spark, sf_dir), "position_id"), zones
    )
    geocoded = lookup_join(
        position_zones, zones.select("zone_id", "address"), ["zone_id"]
    )
    return geocoded.select(*position_zones.columns, "address")


def address_traffic_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic, velocity and proximity metrics per address and minute.

    An event counts toward ``crowded_events`` if another plane, at any address, is within 5 km in
    the same second. Events without an address are reported under ``unknown``.
    """
    events = with_separation(read_events(spark, sf_dir).drop("arrived_at"))
    minute = window_start("event_ms", MINUTE_MS).alias("minute_start_ms")
    return events.groupBy(
        fill_unknown_address(rule_address()).alias("address"), minute
    ).agg(
        count("*").alias("events"),
        count_distinct("plane_id").alias("planes"),
        avg("velocity").alias("avg_velocity"),
        F.max("velocity").alias("max_velocity"),
        F.min("separation").alias("min_separation"),
        count_if(col("separation") <= PROXIMITY_RADIUS).alias("crowded_events"),
    )


def fastest_planes_per_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five fastest planes per address and hour, using only plausible readings.

    Planes are ranked by maximum velocity, with ties broken by smallest id.
    """
    hour = window_start("event_ms", HOUR_MS).alias("hour_start_ms")
    plane_stats = (
        read_events(spark, sf_dir)
        .withColumn("address", rule_address())
        .filter(is_plausible_velocity() & col("address").isNotNull())
        .groupBy("address", hour, "plane_id")
        .agg(
            count("*").alias("events"),
            F.max("velocity").alias("max_velocity"),
            avg("velocity").alias("avg_velocity"),
        )
    )
    group_keys = ["address", "hour_start_ms"]
    fastest = top_n_per_group(
        plane_stats, group_keys, [desc("max_velocity"), "plane_id"], FASTEST_PLANES
    )
    return fastest.select(
        *group_keys, "place", "plane_id", "events", "max_velocity", "avg_velocity"
    )
