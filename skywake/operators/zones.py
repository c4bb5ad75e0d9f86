"""Point-in-polygon join using ray casting (the even-odd rule).

A position is inside a polygon if an eastward ray from it crosses an odd number of edges. Zones are
indexed on a unit grid, positions are equi-joined to their grid cell, and each cell stores only
nearby edges. The other edges are not needed: every boundary section east of the cell's grid column
starts and ends at an edge that leaves the column (an *exit*), and the ray crosses that section an
odd number of times if and only if exactly one of its two exits is north of the ray. Counting the
exits to the north therefore gives the same parity as testing all edges to the east.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from skywake.functions.geometry import MAX_LATITUDE, MAX_LONGITUDE, is_finite
from skywake.operators.skew import fits_broadcast, salted_join
from skywake.sources.workspace import checkpoint_reliably

_CELL_KEY = ["band", "column"]


def locate_in_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the count of containing ``zones`` and the most specific ``zone_id`` per ``position_id``.

    The most specific zone has the highest level, with ties broken by smallest id. Polygons that are
    null, have fewer than three vertices or have a non-finite vertex are ignored.

    If the grid index is small enough to broadcast, the positions are not shuffled.
    """
    grid_index = checkpoint_reliably(_zones_by_cell(zones))
    keyed_positions = positions.withColumns(
        {"band": _latitude_band(col("x")), "column": _longitude_column(col("y"))}
    )
    if fits_broadcast(grid_index):
        cells = grid_index.groupBy(*_CELL_KEY).agg(collect_list("zone").alias("nearby"))
        matches = F.filter("nearby", _contains_position)["precedence"].alias("holding")
        joined = keyed_positions.join(broadcast(cells), _CELL_KEY, "left").select(
            "position_id", matches
        )
        match_stats = joined.select(
            "position_id", array_size("holding"), array_min("holding")
        )
    else:
        matches = when(_contains_position(col("zone")), col("zone.precedence")).alias(
            "holding"
        )
        joined = salted_join(keyed_positions, grid_index, _CELL_KEY, "left").select(
            "position_id", matches
        )
        match_stats = joined.groupBy("position_id").agg(
            count("holding"), F.min("holding")
        )
    return match_stats.toDF("position_id", "zones", "finest").select(
        "position_id", zeroifnull("zones").cast("int").alias("zones"), "finest.zone_id"
    )


def _contains_position(zone: Column) -> Column:
    x, y = col("x"), col("y")

    def flips_parity(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        intersection_lon = (b["lon"] - a["lon"]) * (x - a["lat"]) / (
            b["lat"] - a["lat"]
        ) + a["lon"]
        crosses_ray = when(
            (a["lat"] > x) != (b["lat"] > x), y < intersection_lon
        ).otherwise(False)
        return crosses_ray != (edge["exit_lat"] > x)

    return (size(F.filter(zone["edges"], flips_parity)) + zone["exits_beyond"]) % 2 == 1


def _zones_by_cell(zones: DataFrame) -> DataFrame:
    """Build the grid index, with one row per ``zone`` and cell it may overlap.

    The struct holds the ``edges`` near the cell and the number of exit edges entirely north of it.
    """
    band = col("band")
    nearby_edges = F.filter(
        "edges", lambda edge: band.between(edge["south"], edge["north"])
    )
    north_exits = F.filter(
        "edges", lambda edge: (edge["south"] > band) & is_finite(edge["exit_lat"])
    )
    precedence = struct(-col("zone_level").cast("long"), "zone_id").alias("precedence")
    zone = struct(
        precedence, nearby_edges.alias("edges"), size(north_exits).alias("exits_beyond")
    )
    return (
        _edges_by_column(zones)
        .groupBy("zone_id", "zone_level", "column")
        .agg(
            collect_list(struct("a", "b", "exit_lat", "south", "north")).alias("edges"),
            sequence(F.min("south"), F.max("north")).alias("bands"),
        )
        .withColumn("band", explode("bands"))
        .select(*_CELL_KEY, zone.alias("zone"))
        .filter((size("zone.edges") > 0) | (col("zone.exits_beyond") % 2 == 1))
    )


def _edges_by_column(zones: DataFrame) -> DataFrame:
    """Explode polygons into one row per edge (``a`` to ``b``) and grid column it spans."""
    outline = col("outline")
    num_vertices = size("outline")
    all_finite = forall(
        outline, lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"])
    )
    next_vertices = concat(F.slice(outline, 2, num_vertices), F.slice(outline, 1, 1))
    edges = arrays_zip(outline.alias("a"), next_vertices.alias("b"))
    west, east = (
        _longitude_column(bound_fn("a.lon", "b.lon")) for bound_fn in (least, greatest)
    )
    south, north = (
        _latitude_band(bound_fn("a.lat", "b.lat")) for bound_fn in (least, greatest)
    )
    east_vertex = when(col("a.lon") > col("b.lon"), col("a")).otherwise(col("b"))
    exit_lat = when(east > col("column"), east_vertex["lat"]).otherwise(-math.inf)
    return (
        zones.filter((num_vertices >= 3) & all_finite)
        .select("zone_id", "zone_level", inline(edges))
        .withColumn("column", explode(sequence(west, east)))
        .withColumns({"south": south, "north": north, "exit_lat": exit_lat})
    )


def _latitude_band(latitude: Column) -> Column:
    return _floor_and_clamp(latitude, MAX_LATITUDE)


def _longitude_column(longitude: Column) -> Column:
    return _floor_and_clamp(longitude, MAX_LONGITUDE)


def _floor_and_clamp(value: Column, limit: int) -> Column:
    """Floor a coordinate to its cell index, clamping out-of-range values to the outermost cells."""
    clamped = greatest(least(value, lit(limit)), lit(-limit))
    return when(is_finite(value), floor(clamped))
