"""Partitions oversized groups into spatial tiles and finds the candidate tiles for each query.

Points are range-partitioned along a Z-order curve and split into tiles with a fixed row count, so
tiles cover less space where traffic is dense, and even duplicate points cannot exceed the limit.
Consecutive tiles form the nodes of a bounding-box hierarchy. Joining down this hierarchy prunes
the search to the few tiles that could contain a nearer neighbour.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skywake.functions.binding import let
from skywake.functions.clock import truncating_divide
from skywake.functions.geometry import AXES, dot, length, vector_columns
from skywake.operators.grouped import map_adjacent_groups
from skywake.operators.nearest.compare import find_local_neighbours
from skywake.operators.nearest.spec import Search
from skywake.operators.ranking import first_per_group, top_n_per_group
from skywake.operators.skew import lookup_join
from skywake.session import Limits
from skywake.sources.workspace import checkpoint_reliably

BoundingBox = tuple[list[Column], list[Column]]

# The curve covers 512 units per axis in 2**21 steps. Results stay exact for points outside it.
# The origin is offset by a third of a unit so that ground level never falls on a cell boundary.
_CURVE_BITS = 21
_CURVE_UNITS = 512
_CURVE_START = -256 - 1 / 3
# Shifts and masks that move bit i of a 21-bit number to bit 3i.
_BIT_INTERLEAVE_MASKS = (
    (32, 0x1F00000000FFFF),
    (16, 0x1F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)
# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def partition_into_tiles(points: DataFrame, search: Search) -> DataFrame:
    """Assign each point a ``point`` ID, a ``tile``, and its ``neighbours`` within that tile.

    A tile is keyed by the group columns and ``tile``. The IDs depend on the range boundaries, so
    the result must be materialised before it is reused. Additional columns:

    * ``stacked``: all points in the tile have identical coordinates.
    * ``reach``: the search radius, i.e. the distance to the k-th neighbour; infinite if fewer
      than ``k`` were found.
    * ``settled``: no other tile has a point within the radius. Morton codes are monotonic along
      each axis, so it suffices that the low and high corners of the search box fall within the
      tile's code range.
    """
    tile_rows = Limits.of(points.sparkSession).tile_rows
    order_by = [
        *search.group,
        "_curve",
        *AXES,
        *search.report,
        xxhash64(*points.columns),
    ]
    row_number = col("point") % 2**_ROW_BITS
    tiled = (
        _with_morton_codes(points, _curve=vector_columns())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by[:-1])
        .withColumn("point", monotonically_increasing_id())
        .withColumn(
            "tile", col("point") - row_number + truncating_divide(row_number, tile_rows)
        )
    )
    tile_stats_schema = StructType.fromDDL(
        "stacked boolean, _first bigint, _last bigint"
    )
    schema = StructType(
        [*tiled.schema, search.neighbours_field(points.schema), *tile_stats_schema]
    )

    def search_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        coords = np.column_stack([batch[axis] for axis in AXES])
        starts = bounds[:-1]
        is_constant = np.minimum.reduceat(coords, starts) == np.maximum.reduceat(
            coords, starts
        )
        morton_codes = batch["_curve"].to_numpy()
        tile_stats = (
            is_constant.all(axis=1),
            morton_codes[starts],
            morton_codes[bounds[1:] - 1],
        )
        stats_columns = [values.repeat(np.diff(bounds)) for values in tile_stats]
        columns = [
            *batch.columns,
            find_local_neighbours(batch, bounds, search),
            *stats_columns,
        ]
        return pa.record_batch(columns, names=schema.names)

    radius = coalesce(get("neighbours", search.k - 1)["distance"], lit(math.inf))
    local_results = map_adjacent_groups(
        tiled, [*search.group, "tile"], search_tiles, schema
    )
    # Pad the radius to cover any rounding error or underflow in the distance.
    padded_radius = col("reach") * (1 + 1e-12) + 1e-150
    low, high = (
        [value + sign * padded_radius for value in vector_columns()] for sign in (-1, 1)
    )
    is_resolved = (col("_first") < col("_low")) & (col("_high") < col("_last"))
    return (
        _with_morton_codes(
            local_results.withColumn("reach", radius), _low=low, _high=high
        )
        .withColumn("settled", is_resolved)
        .drop("_curve", "_first", "_last", "_low", "_high")
    )


def select_neighbour_candidates(tiled: DataFrame, search: Search) -> DataFrame:
    """Select the points that can appear in a neighbour list.

    Coincident points are equidistant from every query, so only the first few in tie-break order can
    reach the top ``k``. Pruning the rest avoids scanning many tiles of duplicates.
    """
    location_keys = [*search.group, *AXES, *["event_ms"] * search.is_timed]
    columns = [*search.group, "tile", *search.measured, *["guest"] * search.is_timed]
    max_per_plane = search.places_per_plane
    coincident = top_n_per_group(
        tiled.filter("stacked"),
        [*location_keys, "plane_id"],
        search.report,
        max_per_plane,
    )
    coincident = top_n_per_group(
        coincident, location_keys, search.report, search.k + max_per_plane
    ).select(*columns)
    return (
        tiled.filter(~col("stacked"))
        .select(*columns)
        .unionByName(checkpoint_reliably(coincident))
    )


def bounding_box_aggregates(prefix: str) -> list[Column]:
    """Build the aggregates for a bounding box, to be read with :func:`get_bounding_box`."""
    lower_bounds = [F.min(axis).alias(f"{prefix}_low_{axis}") for axis in AXES]
    return lower_bounds + [F.max(axis).alias(f"{prefix}_high_{axis}") for axis in AXES]


def get_bounding_box(prefix: str) -> BoundingBox:
    """Return the columns for the low and high corners of a bounding box."""
    return vector_columns(prefix + "_low_{}"), vector_columns(prefix + "_high_{}")


def min_box_distance(a: BoundingBox, b: BoundingBox) -> Column:
    """Return a lower bound on the distance between points in two boxes, valid after rounding."""
    return length(
        [greatest(al - bh, bl - ah, lit(0.0)) for al, ah, bl, bh in zip(*a, *b)]
    )


def max_box_distance(a: BoundingBox, b: BoundingBox) -> Column:
    """Return an upper bound on the distance between points in two boxes."""
    return length([greatest(ah - bl, bh - al) for al, ah, bl, bh in zip(*a, *b)])


def find_candidate_tiles(
    query_batches: DataFrame, candidates: DataFrame, search: Search, max_group_size: int
) -> DataFrame:
    """Pair each batch of query points with the tiles (``node``) that it may have to search.

    A batch has a ``party`` ID, a bounding box prefixed ``party`` and a search radius
    ``party_reach``. A single-plane batch sets ``party_plane`` and may start with an infinite
    radius, which is tightened during the traversal by nodes that contain other planes.
    """
    group_keys = list(search.group)
    same_plane_only = col("party_plane").eqNullSafe(col("first_plane")) & (
        col("first_plane") == col("last_plane")
    )
    within_radius = min_box_distance(
        get_bounding_box("party"), get_bounding_box("node")
    ) <= col("party_reach")

    frontier, join_keys = query_batches, group_keys
    for nodes in reversed(_build_tile_hierarchy(candidates, search, max_group_size)):
        pairs = lookup_join(frontier, nodes, join_keys, "inner")
        pairs = checkpoint_reliably(pairs.filter(within_radius & ~same_plane_only))
        pairs = (
            pairs.join(_compute_search_radius(pairs, search), "party", "left")
            .withColumn("party_reach", least("party_reach", "sufficient"))
            .filter(within_radius)
        )
        frontier = pairs.select(*query_batches.columns, col("node").alias("parent"))
        join_keys = [*group_keys, "parent"]
    low, high = get_bounding_box("node")
    return pairs.select(*query_batches.columns, "node", *low, *high)


def _compute_search_radius(pairs: DataFrame, search: Search) -> DataFrame:
    """Compute a radius guaranteed to contain ``k`` neighbours for single-plane query batches."""
    other_planes = F.filter("planes", lambda plane_id: plane_id != col("party_plane"))
    max_distance = max_box_distance(
        get_bounding_box("party"), get_bounding_box("node")
    ).alias("sufficient")
    upper_bounds = pairs.select(
        "party", max_distance, explode(other_planes).alias("plane")
    )
    if search.distinct_planes:
        upper_bounds = first_per_group(upper_bounds, ["party", "plane"], ["sufficient"])
    top_k = top_n_per_group(upper_bounds, ["party"], ["sufficient"], search.k)
    return top_k.filter(col("place") == search.k).select("party", "sufficient")


def _build_tile_hierarchy(
    candidates: DataFrame, search: Search, max_group_size: int
) -> list[DataFrame]:
    """Build one node table per level, bottom-up, until a group has about ``fan_out`` nodes."""
    limits = Limits.of(candidates.sparkSession)
    always_eligible = ~col("guest") if search.is_timed else lit(True)
    tiles = checkpoint_reliably(
        candidates.groupBy(*search.group, col("tile").alias("node")).agg(
            *bounding_box_aggregates("node"),
            F.min("plane_id").alias("first_plane"),
            F.max("plane_id").alias("last_plane"),
            _truncate_plane_ids(
                collect_list(when(always_eligible, col("plane_id"))), search
            ),
        )
    )
    # Compact the tile IDs to close the gaps between consecutive partitions.
    local_index = col("node") % 2**_ROW_BITS
    stride = tiles.agg(F.max(local_index) + 1).first()[0]
    global_index = shiftright("node", _ROW_BITS) * stride + local_index
    levels = [
        tiles.withColumn("parent", truncating_divide(global_index, limits.fan_out))
    ]
    for _ in range(
        math.ceil(math.log(max_group_size / limits.tile_rows, limits.fan_out)) - 1
    ):
        parents = levels[-1].groupBy(*search.group, col("parent").alias("node"))
        parents = parents.agg(
            *(F.min(f"node_low_{axis}").alias(f"node_low_{axis}") for axis in AXES),
            *(F.max(f"node_high_{axis}").alias(f"node_high_{axis}") for axis in AXES),
            F.min("first_plane").alias("first_plane"),
            F.max("last_plane").alias("last_plane"),
            _truncate_plane_ids(flatten(collect_list("planes")), search),
        )
        levels.append(
            parents.withColumn("parent", truncating_divide("node", limits.fan_out))
        )
    return levels


def _truncate_plane_ids(plane_ids: Column, search: Search) -> Column:
    """Keep just enough plane IDs to tell whether a node has ``k`` neighbours for a given plane."""
    max_per_plane = search.places_per_plane

    def truncate(ids: Column) -> Column:
        capped_ids = F.filter(
            ids, lambda plane_id, i: ~plane_id.eqNullSafe(get(ids, i - max_per_plane))
        )
        return F.slice(capped_ids, 1, search.k + max_per_plane)

    return let(sort_array(plane_ids), truncate).alias("planes")


def _with_morton_codes(points: DataFrame, **positions: list[Column]) -> DataFrame:
    """Add a Morton (Z-order) code column for each position, named after its keyword."""
    max_cell = lit(2.0**_CURVE_BITS - 1)
    scaled_coords = {
        name + axis: (value - _CURVE_START) * (2**_CURVE_BITS / _CURVE_UNITS)
        for name, position in positions.items()
        for axis, value in zip(AXES, position)
    }
    points = points.withColumns(
        {
            name: greatest(least(s, max_cell), lit(0)).cast("long")
            for name, s in scaled_coords.items()
        }
    )
    for shift, mask in _BIT_INTERLEAVE_MASKS:
        points = points.withColumns(
            {
                n: shiftleft(n, shift).bitwiseOR(col(n)).bitwiseAND(mask)
                for n in scaled_coords
            }
        )
    morton_codes = {
        name: dot(vector_columns(name + "{}"), (4, 2, 1)) for name in positions
    }
    return points.withColumns(morton_codes).drop(*scaled_coords)
