"""Reverse geocoding using a geocoding service or a lookup table of map cells."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, isnotnull, isnull
from pyspark.sql.types import StringType, StructField, StructType

from skywake.functions.geometry import all_finite, grid_index
from skywake.operators.ranking import first_per_group
from skywake.operators.skew import lookup_join, salted_join
from skywake.sources.geocoder import ClientPool, GeocodingService

TILES_PER_UNIT = 4
TILE_KEY = ("lat_tile", "lon_tile")


def compute_tile_key(latitude: str, longitude: str) -> list[Column]:
    """Return the :data:`TILE_KEY` columns for a location. The service has one address per tile."""
    return [
        grid_index(c, TILES_PER_UNIT).alias(n)
        for c, n in zip((latitude, longitude), TILE_KEY)
    ]


def geocode_distinct_locations(df: DataFrame, geocoder: GeocodingService) -> DataFrame:
    """Return the ``events`` count and ``address`` for each distinct finite (``x``, ``y``) pair.

    x is the latitude and y the longitude. A lookup that exhausts its retries yields a null address.
    Every action on the result calls the service again, so materialize it before reuse.
    """
    locations = (
        df.filter(all_finite("x", "y"))
        .groupBy("x", "y")
        .agg(count("*").alias("events"))
    )
    if geocoder.clients:
        locations = locations.repartition(geocoder.clients, "x", "y")

    def geocode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(ClientPool(geocoder)) as pool:
            for batch in batches:
                addresses = pool.answers(
                    *(batch[axis].to_numpy().tolist() for axis in "xy")
                )
                yield batch.append_column("address", pa.array(addresses, pa.string()))

    schema = StructType([*locations.schema, StructField("address", StringType())])
    return locations.mapInArrow(geocode_batches, schema)


def with_location_address(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join the ``address`` from :func:`geocode_distinct_locations`; null if unmatched."""
    joined = salted_join(df, locations.select("x", "y", "address"), ["x", "y"], "left")
    return joined.select(*df.columns, "address")


def with_geocoded_address(
    df: DataFrame, geocoder: GeocodingService, tile_cache: DataFrame | None = None
) -> DataFrame:
    """Add ``address`` using the cheapest available lookup; null if the lookup fails.

    ``tile_cache`` maps tiles to an ``address``. The geocoder is called only for cache misses.
    """
    if tile_cache is not None:
        tiled = df.select("*", *compute_tile_key("x", "y"))
        joined = lookup_join(
            tiled, tile_cache.select(*TILE_KEY, "address"), TILE_KEY
        ).drop(*TILE_KEY)
        geocoded_misses = with_geocoded_address(
            joined.filter(isnull("address")).drop("address"), geocoder
        )
        return joined.filter(isnotnull("address")).unionByName(geocoded_misses)
    if geocoder.expression:
        return df.withColumn("address", geocoder.expression())
    return with_location_address(df, geocode_distinct_locations(df, geocoder))


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest revision of each entry in the cell table."""
    return first_per_group(cells, ["lat_cell", "lon_cell"], [desc("entry_id")])


def join_cell_entries(
    df: DataFrame, entries: DataFrame, x: str = "x", y: str = "y"
) -> DataFrame:
    """Left-join each row to the unique entry for its unit grid cell; nulls if unmatched."""
    cell_key = {"lat_cell": grid_index(x), "lon_cell": grid_index(y)}
    return lookup_join(df.withColumns(cell_key), entries, list(cell_key)).drop(
        *cell_key
    )
