"""Proximity joins and clustering of planes within each bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when

from skywake.functions.geometry import AXES, distance, vector_columns
from skywake.operators import grid
from skywake.operators.components import connected_components
from skywake.operators.skew import lookup_join
from skywake.sources.workspace import checkpoint_reliably

# Two planes are considered close within 0.05 units (5 km).
PROXIMITY_RADIUS = 0.05

_POSITION_KEY = ("bucket", "plane_id", *AXES)
# Replicating a point to a neighbouring cell costs far more than a comparison, so cells are many
# radii wide, and wider still where traffic is sparse.
_CELL_SIZE_IN_RADII = 16
_DENSE_CELL_SIZE_IN_RADII = 4
_ROUNDING_MARGIN = 1 + 1e-9


def find_close_event_pairs(
    events: DataFrame, radius: float = PROXIMITY_RADIUS
) -> DataFrame:
    """Return one row per pair of events from different planes within ``radius`` in a bucket."""
    return grid.find_dense_buckets(events).apply(
        events.select(*_POSITION_KEY, col("position_id").alias("position")),
        ordinary=lambda df: _find_close_pairs(df, radius),
        crowded=lambda df: _find_close_pairs(
            checkpoint_reliably(df), radius, crowded=True
        ),
    )


def close_planes(events: DataFrame, radius: float = PROXIMITY_RADIUS) -> DataFrame:
    """Return ``min_distance`` and ``event_pairs`` for each bucket and pair of close planes.

    In dense buckets, events are deduplicated before the join and weighted by their count.
    """

    def find_sparse_pairs(df: DataFrame) -> DataFrame:
        return _find_close_pairs(df.withColumn("count", lit(1).cast("long")), radius)

    def find_dense_pairs(df: DataFrame) -> DataFrame:
        return _find_close_pairs(
            checkpoint_reliably(df.groupBy(*_POSITION_KEY).count()),
            radius,
            crowded=True,
        )

    pairs = grid.find_dense_buckets(events).apply(
        events.select(*_POSITION_KEY), find_sparse_pairs, find_dense_pairs
    )
    return pairs.groupBy("bucket", "plane_a", "plane_b").agg(
        F.min("distance").alias("min_distance"),
        F.sum(col("count_a") * col("count_b")).alias("event_pairs"),
    )


def find_clusters(
    events: DataFrame, radius: float = PROXIMITY_RADIUS, min_size: int = 1
) -> DataFrame:
    """Return each plane's ``cluster_id`` and ``cluster_size`` in each bucket.

    Clusters are the connected components of the proximity graph. In dense buckets, close pairs far
    outnumber planes and most are redundant, so planes are first merged into cores without
    enumerating pairs, and only different cores are compared.
    """

    def build_sparse_edges(df: DataFrame) -> DataFrame:
        edges = _select_edges(
            _find_close_pairs(df, radius), "plane_a", "plane_b"
        ).distinct()
        return (
            edges
            if min_size > 1
            else edges.unionByName(_select_edges(df, "plane_id", "plane_id"))
        )

    def build_dense_edges(df: DataFrame) -> DataFrame:
        positions = checkpoint_reliably(df.distinct())
        cores = checkpoint_reliably(_find_cluster_cores(positions, radius))
        positions = lookup_join(positions, cores, ["bucket", "plane_id"], "inner")
        close_cores = close_planes(
            positions.withColumn("plane_id", col("core")), radius
        )
        intra_core_edges = _select_edges(cores, "plane_id", "core")
        return intra_core_edges.unionByName(
            _select_edges(close_cores, "plane_a", "plane_b")
        )

    edges = grid.find_dense_buckets(events).apply(
        events.select(*_POSITION_KEY), build_sparse_edges, build_dense_edges
    )
    column_mapping = {
        "node": "plane_id",
        "component": "cluster_id",
        "size": "cluster_size",
    }
    members = connected_components(edges, ["bucket"]).filter(col("size") >= min_size)
    return members.withColumnsRenamed(column_mapping)


def _select_edges(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select("bucket", col(a).alias("a"), col(b).alias("b"))


def _find_cluster_cores(events: DataFrame, radius: float) -> DataFrame:
    """Group planes that are guaranteed to be connected, using O(n) edges for n events.

    All events in a grid cell half the radius wide are close to each other, so each is linked only
    to the cell's representative event. Representatives within the radius are then linked.
    """
    cell_size = radius / 2
    # Rounding would widen cells at very large coordinates, so each such value gets its own cell.
    cell_origins = {
        name: when(
            F.abs(value) < 1e9 * cell_size, floor(value / cell_size) * cell_size
        ).otherwise(value)
        for name, value in zip(grid.CELL_COLUMNS, vector_columns())
    }
    cell_keys = ["bucket", *grid.CELL_COLUMNS]
    cell_planes = events.withColumns(cell_origins).groupBy(*cell_keys, "plane_id")
    cell_planes = checkpoint_reliably(
        cell_planes.agg(F.min(struct(*AXES)).alias("spot"))
    )
    representatives = cell_planes.groupBy(*cell_keys).agg(
        F.min(struct("plane_id", "spot")).alias("first")
    )
    representatives = checkpoint_reliably(
        representatives.select(*cell_keys, "first.plane_id", "first.spot.*")
    )
    intra_cell_pairs = lookup_join(
        cell_planes,
        representatives.select(*cell_keys, col("plane_id").alias("first")),
        cell_keys,
    )
    edges = _select_edges(intra_cell_pairs, "plane_id", "first").unionByName(
        _select_edges(close_planes(representatives, radius), "plane_a", "plane_b")
    )
    return connected_components(edges, ["bucket"]).select(
        "bucket", col("node").alias("plane_id"), col("component").alias("core")
    )


def _find_close_pairs(
    points: DataFrame, radius: float, crowded: bool = False
) -> DataFrame:
    """Return close pairs with their ``distance``; extra columns get ``_a`` and ``_b`` suffixes.

    One side of the join keeps its own cell; the other is replicated to all cells within the radius.
    """
    if not radius > 0:
        raise ValueError(f"radius must be positive: {radius}")
    extra_columns = [name for name in points.columns if name not in _POSITION_KEY]

    def select_with_suffix(suffix: str) -> DataFrame:
        columns = [
            col(name).alias(f"{name}_{suffix}") for name in (*AXES, *extra_columns)
        ]
        return points.select(
            "bucket", col("plane_id").alias(f"plane_{suffix}"), *columns
        )

    padded_radius = radius * _ROUNDING_MARGIN
    cell_size = padded_radius * (
        _DENSE_CELL_SIZE_IN_RADII if crowded else _CELL_SIZE_IN_RADII
    )
    coords_a = vector_columns("{}_a")
    coords_b = vector_columns("{}_b")
    a = select_with_suffix("a").withColumns(grid.compute_grid_cell(coords_a, cell_size))
    b = grid.explode_to_cells(
        select_with_suffix("b"),
        [v - padded_radius for v in coords_b],
        [v + padded_radius for v in coords_b],
        cell_size,
    )
    candidate_pairs = (
        grid.salted_join_on_cells(a, b) if crowded else grid.join_on_cells(a, b)
    )
    suffixed_columns = [f"{name}_{suffix}" for name in extra_columns for suffix in "ab"]
    return (
        candidate_pairs.withColumn("distance", distance(coords_a, coords_b))
        .filter(col("distance") <= radius)
        .select(*suffixed_columns, "bucket", "plane_a", "plane_b", "distance")
    )
