"""Distributed k-nearest-neighbour search on Spark.

Small groups are co-located with one shuffle and searched directly. Oversized groups are partitioned
into tiles (see :mod:`.tiles`). Each point first searches its own tile; the distance to its k-th
neighbour becomes its search radius (``reach``). Other tiles are searched only if that radius
extends into them. No task ever holds more than one tile and its share of the query points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from skywake.functions.binding import let
from skywake.functions.geometry import vector_columns
from skywake.operators.grouped import map_adjacent_groups
from skywake.operators.nearest import tiles
from skywake.operators.nearest.compare import (
    find_neighbours_in_tile,
    find_local_neighbours,
)
from skywake.operators.nearest.spec import Search
from skywake.operators.ranking import first_per_group, top_n_per_group
from skywake.operators.skew import (
    SALT_COLUMN,
    OversizedGroups,
    explode_salts,
    lookup_join,
    salted_join,
)
from skywake.session import Limits
from skywake.sources.workspace import checkpoint_reliably


def find_crowds(points: DataFrame, group: Sequence[str]) -> OversizedGroups:
    """Find the groups that are too large to be searched directly."""
    return OversizedGroups.find(
        points, group, Limits.of(points.sparkSession).search_rows
    )


def with_neighbours(
    points: DataFrame,
    search: Search,
    oversized_groups: OversizedGroups | None = None,
    prepartitioned: bool = False,
) -> DataFrame:
    """Add ``neighbours`` to each point: its nearest points of other planes in the same group.

    The list is ordered by distance and then by the reported columns. It is empty, never null, for
    a point that has no candidates. Points need ``plane_id`` and finite ``x``, ``y`` and ``z``;
    other columns and duplicate rows are preserved. Halo (``guest``) points are not returned.

    Pass the result of :func:`find_crowds` as ``oversized_groups`` to avoid a scan. If each group
    is already in one partition, set ``prepartitioned`` to skip the shuffle and keep the existing
    partitioning.
    """
    if oversized_groups is None:
        oversized_groups = find_crowds(points, search.group)
    return oversized_groups.apply(
        points,
        ordinary=lambda df: _search_small_groups(df, search, prepartitioned),
        crowded=lambda df: _search_by_tiles(df, search, oversized_groups.largest),
    )


def _search_small_groups(
    points: DataFrame, search: Search, prepartitioned: bool
) -> DataFrame:
    """Search groups of at most ``search_rows`` points, each within one task."""

    def search_groups(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        return batch.append_column(
            "neighbours", find_local_neighbours(batch, bounds, search)
        )

    schema = StructType([*points.schema, search.neighbours_field(points.schema)])
    partitioned = points if prepartitioned else points.repartition(*search.group)
    sorted_points = partitioned.sortWithinPartitions(*search.group)
    results = map_adjacent_groups(sorted_points, search.group, search_groups, schema)
    return _drop_halo_points(results, search)


def _drop_halo_points(points: DataFrame, search: Search) -> DataFrame:
    return points.filter(~col("guest")) if search.is_timed else points


def _search_by_tiles(
    points: DataFrame, search: Search, max_group_size: int
) -> DataFrame:
    """Search oversized groups, the largest of which has ``max_group_size`` points.

    Points that are not resolved within their own tile become queries against other tiles. Queries
    are routed in batches (``party``) by bounding box, which produces far fewer rows than routing
    each point individually.
    """
    tiled = checkpoint_reliably(tiles.partition_into_tiles(points, search))
    candidates = tiles.select_neighbour_candidates(tiled, search)
    non_halo_points = _drop_halo_points(tiled, search)
    unresolved = non_halo_points.filter(~col("settled"))

    # Batch queries by tile; those with an infinite search radius are also split by plane.
    unbounded_plane_id = when(col("reach") == math.inf, col("plane_id")).alias(
        "short_plane"
    )
    tile_keys = [*search.group, "tile"]
    queries = unresolved.select(
        *tile_keys, *search.measured, "point", "reach", unbounded_plane_id
    )
    query_batches = queries.groupBy(
        *tile_keys, col("short_plane").alias("party_plane")
    ).agg(
        F.min("point").alias("party"),
        count("*").alias("party_size"),
        F.max("reach").alias("party_reach"),
        *tiles.bounding_box_aggregates("party"),
    )
    routes = tiles.find_candidate_tiles(
        query_batches, candidates, search, max_group_size
    )
    routes = checkpoint_reliably(routes.filter(col("node") != col("tile")))

    combined = sort_array(concat("neighbours", "abroad"))
    if search.distinct_planes:
        combined = let(combined, _deduplicate_by_plane)
    top_k = coalesce(F.slice(combined, 1, search.k), "neighbours").alias("neighbours")
    remote_results = unresolved.join(
        _search_remote_tiles(routes, queries, candidates, search), "point", "left"
    )
    local_results = non_halo_points.filter("settled").select(
        *points.columns, "neighbours"
    )
    return local_results.unionByName(remote_results.select(*points.columns, top_k))


def _deduplicate_by_plane(ordered: Column) -> Column:
    plane_ids = ordered["plane_id"]
    return F.filter(
        ordered, lambda n, i: array_position(plane_ids, n["plane_id"]) == i + 1
    )


def _search_remote_tiles(
    routes: DataFrame, queries: DataFrame, candidates: DataFrame, search: Search
) -> DataFrame:
    """Return each point's nearest neighbours (``abroad``) in the tiles its batch is routed to.

    To limit skew, a heavily queried tile is replicated and its queries are salted across replicas.
    """
    queries_per_replica = Limits.of(routes.sparkSession).search_rows
    target_keys = [*search.group, "node"]
    num_replicas = ceil(F.sum("party_size") / queries_per_replica).alias("copies")
    replica_counts = checkpoint_reliably(routes.groupBy(*target_keys).agg(num_replicas))

    min_distance = tiles.min_box_distance(
        (vector_columns(), vector_columns()), tiles.get_bounding_box("node")
    )
    salt = pmod(xxhash64("point"), "copies").alias(SALT_COLUMN)
    routed_queries = (
        salted_join(
            lookup_join(routes, replica_counts, target_keys),
            queries,
            [*search.group, "tile"],
        )
        .filter(col("party_plane").eqNullSafe(col("short_plane")))
        .filter(min_distance <= least("reach", "party_reach"))
        .select(*target_keys, salt, *search.measured, "point", "reach")
    )
    tile_points = lookup_join(
        candidates.withColumnRenamed("tile", "node"),
        replica_counts,
        target_keys,
        "inner",
    )
    tile_points = tile_points.select(
        *target_keys, explode_salts(col("copies")).alias(SALT_COLUMN), *search.measured
    )
    # Both sides share lineage, so re-alias their columns to avoid ambiguity in the cogroup.
    routed_queries, tile_points = (
        df.toDF(*df.columns) for df in (routed_queries, tile_points)
    )

    def search_tile(tile_queries: pa.Table, tile: pa.Table) -> pa.Table:
        return pa.table(
            {
                "point": tile_queries["point"],
                "neighbours": find_neighbours_in_tile(tile_queries, tile, search),
            }
        )

    schema = StructType(
        [StructField("point", LongType()), search.neighbours_field(queries.schema)]
    )
    matches = (
        routed_queries.groupBy(*target_keys, SALT_COLUMN)
        .cogroup(tile_points.groupBy(*target_keys, SALT_COLUMN))
        .applyInArrow(search_tile, schema)
        .select("point", inline("neighbours"))
    )
    order_by = ["distance", *search.report]
    if search.distinct_planes:
        matches = first_per_group(matches, ["point", "plane_id"], order_by)
    top_k = top_n_per_group(matches, ["point"], order_by, search.k).groupBy("point")
    return top_k.agg(sort_array(collect_list(struct(*order_by))).alias("abroad"))
