"""Task-local k-nearest-neighbour search within tiles of bounded size.

Each tile is recursively bisected into leaves of a few dozen points. Each query point scans the
leaves in order of distance and stops at the first that cannot improve its result. Every step is
vectorised across the query points.

A neighbour is encoded as ``distance + 1j * rank``, where the rank is its index in tie-break order.
numpy sorts complex numbers by real and then imaginary part, which matches the result order.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from skywake.functions.geometry import AXES
from skywake.operators.nearest.spec import Search

_LEAF_ROWS = 32
_QUERY_BATCH_SIZE = 512
# Sentinel for a distance that overflowed, since infinity marks excluded candidates.
_OVERFLOW_DISTANCE = np.finfo(np.float64).max

Arrays = dict[str, np.ndarray]
Points = pa.RecordBatch | pa.Table


def find_local_neighbours(
    points: pa.RecordBatch, bounds: np.ndarray, search: Search
) -> pa.Array:
    """Find each point's neighbours in its own tile. Halo (``guest``) points get an empty list."""
    tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if search.is_timed:
        tile_ids[points["guest"].to_numpy(zero_copy_only=False)] = -1
    return _find_neighbours(
        points, tile_ids, np.full(len(tile_ids), np.inf), points, bounds, search
    )


def find_neighbours_in_tile(
    queries: pa.Table, tile: pa.Table, search: Search
) -> pa.Array:
    """Find each query point's neighbours in a tile, within its search radius (``reach``)."""
    radii = queries["reach"].to_numpy()
    bounds = np.array([0, tile.num_rows])
    return _find_neighbours(
        queries, np.zeros(len(radii), int), radii, tile, bounds, search
    )


def _find_neighbours(
    queries: Points,
    query_tile_ids: np.ndarray,
    radii: np.ndarray,
    candidates: Points,
    bounds: np.ndarray,
    search: Search,
) -> pa.Array:
    """Return a neighbour list for each query point, from the tile given by ``query_tile_ids``.

    Tile ``i`` holds the candidates from ``bounds[i]`` up to ``bounds[i + 1]``. Tiles of similar
    size are padded to the same power of two and searched together.
    """
    sizes = np.diff(bounds)
    query_arrays = {name: queries[name].to_numpy() for name in search.measured}
    candidate_arrays = {name: candidates[name].to_numpy() for name in search.measured}
    tie_breakers = [candidate_arrays[name] for name in reversed(search.report)]
    sort_indices = np.lexsort([*tie_breakers, np.repeat(np.arange(len(sizes)), sizes)])
    candidate_arrays = {
        name: values[sort_indices] for name, values in candidate_arrays.items()
    }

    top_k = np.full((queries.num_rows, search.k), np.inf, complex)
    widths = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for width in np.unique(widths[sizes > 0]):
        tile_ids = np.flatnonzero(widths == width)
        index = _LeafIndex(
            candidate_arrays, bounds[tile_ids], sizes[tile_ids], width, search
        )
        query_rows = np.flatnonzero(np.isin(query_tile_ids, tile_ids))
        for rows in np.array_split(
            query_rows, len(query_rows) // _QUERY_BATCH_SIZE + 1
        ):
            batch = {name: values[rows, None] for name, values in query_arrays.items()}
            top_k[rows] = index.nearest(
                batch, np.searchsorted(tile_ids, query_tile_ids[rows]), radii[rows]
            )

    is_valid = top_k.real <= np.minimum(radii, _OVERFLOW_DISTANCE)[:, None]
    distances = top_k.real[is_valid]
    ranks = top_k.imag[is_valid].astype(int)
    columns = [np.where(distances == _OVERFLOW_DISTANCE, np.inf, distances)]
    columns += [candidate_arrays[name][ranks] for name in search.report]
    offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()]).astype(np.int32)
    neighbours = pa.StructArray.from_arrays(columns, ["distance", *search.report])
    return pa.ListArray.from_arrays(offsets, neighbours)


def _split_into_leaves(coords: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Split each tile's row of ``ranks`` into leaves by repeatedly bisecting the widest axis.

    Slots and leaves are sorted in tie-break order, so the first of several equidistant ones wins.
    """
    num_tiles, width = ranks.shape
    while width > 2 * _LEAF_ROWS and ranks.shape[1] > max(_LEAF_ROWS, width**0.5):
        node_coords = coords[:, ranks]
        extents = (
            np.fmax.reduce(node_coords, axis=2) / 2
            - np.fmin.reduce(node_coords, axis=2) / 2
        )
        split_coords = node_coords[extents.argmax(axis=0), np.arange(len(ranks))]
        ranks = np.take_along_axis(ranks, split_coords.argsort(kind="stable"), axis=1)
        ranks = ranks.reshape(2 * len(ranks), -1)
    leaves = np.sort(ranks).reshape(num_tiles, -1, ranks.shape[1])
    return np.take_along_axis(leaves, leaves[:, :, :1].argsort(axis=1), axis=1)


class _LeafIndex:
    """Spatial index over tiles padded to one width. Arrays are indexed by tile, leaf and slot."""

    def __init__(
        self,
        points: Arrays,
        starts: np.ndarray,
        sizes: np.ndarray,
        width: int,
        search: Search,
    ) -> None:
        padding_rank = len(points["x"])
        coords = np.stack([np.append(points[axis], np.nan) for axis in AXES])
        slots = np.arange(width)
        ranks = np.where(slots < sizes[:, None], starts[:, None] + slots, padding_rank)
        leaves = _split_into_leaves(coords, ranks)
        self.ranks = leaves[:, (leaves[:, :, 0] < padding_rank).any(axis=0)]
        self.vacant = self.ranks == padding_rank
        # Fill padding slots with a point from the same leaf so they do not widen its bounds.
        rows = np.minimum(
            np.where(self.vacant, self.ranks[:, :, :1], self.ranks), padding_rank - 1
        )
        self.values = {name: values[rows] for name, values in points.items()}
        self.low = {name: self.values[name].min(axis=2) for name in (*AXES, "plane_id")}
        self.high = {name: self.values[name].max(axis=2) for name in self.low}
        self.planes = points["plane_id"]
        self.search = search

    def nearest(
        self, queries: Arrays, tile_ids: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the ``k`` nearest neighbours of each query point in its assigned tile."""
        leaf_distances = _euclidean_norm(
            queries[axis]
            - np.clip(
                queries[axis], self.low[axis][tile_ids], self.high[axis][tile_ids]
            )
            for axis in AXES
        )
        is_single_plane = self.low["plane_id"] == self.high["plane_id"]
        same_plane_only = is_single_plane[tile_ids] & (
            self.low["plane_id"][tile_ids] == queries["plane_id"]
        )
        np.putmask(
            leaf_distances, same_plane_only | self.vacant[tile_ids, :, 0], np.inf
        )

        top_k = np.full((len(tile_ids), self.search.k), np.inf, complex)
        radii = np.minimum(radii, _OVERFLOW_DISTANCE)
        rows = np.arange(len(tile_ids))
        while len(rows):
            leaf_ids = leaf_distances[rows].argmin(axis=1)
            lower_bound = (
                leaf_distances[rows, leaf_ids]
                + 1j * self.ranks[tile_ids[rows], leaf_ids, 0]
            )
            can_improve = (lower_bound < top_k[rows, -1]) & (
                lower_bound.real <= radii[rows]
            )
            rows, leaf_ids = rows[can_improve], leaf_ids[can_improve]
            leaf_distances[rows, leaf_ids] = np.inf
            candidates = self._offers(
                {name: v[rows] for name, v in queries.items()},
                (tile_ids[rows], leaf_ids),
            )
            top_k[rows] = self._merged(top_k[rows], candidates)
        return top_k

    def _offers(
        self, queries: Arrays, leaf: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return each query's top ``k`` candidates in its leaf, given as (tile, leaf) indices."""
        distances = _euclidean_norm(
            queries[axis] - self.values[axis][leaf] for axis in AXES
        )
        plane_ids = self.values["plane_id"][leaf]
        excluded = self.vacant[leaf] | (plane_ids == queries["plane_id"])
        if self.search.is_timed:
            lags = np.abs(queries["event_ms"] - self.values["event_ms"][leaf])
            excluded |= lags > self.search.max_lag_ms
        np.putmask(distances, excluded, np.inf)
        rows, candidates = np.arange(len(plane_ids)), []
        for _ in range(min(self.search.k, plane_ids.shape[1])):
            slot = distances.argmin(axis=1)
            candidates.append(distances[rows, slot] + 1j * self.ranks[(*leaf, slot)])
            if self.search.distinct_planes:
                np.putmask(distances, plane_ids == plane_ids[rows, slot, None], np.inf)
            else:
                distances[rows, slot] = np.inf
        return np.column_stack(candidates)

    def _merged(self, top_k: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Merge candidates into the top ``k``, deduplicating by plane if ``distinct_planes``."""
        merged = np.sort(np.hstack([top_k, candidates]))
        if self.search.distinct_planes:
            plane_ids = self.planes[merged.imag.astype(int)]
            for offset in range(1, merged.shape[1]):
                merged[:, offset:][
                    plane_ids[:, offset:] == plane_ids[:, :-offset]
                ] = np.inf
            merged.sort()
        return merged[:, : self.search.k]


def _euclidean_norm(deltas: Iterable[np.ndarray]) -> np.ndarray:
    with np.errstate(over="ignore"):
        total, y, z = (np.square(delta, out=delta) for delta in deltas)
        total += y
        total += z
    return np.minimum(np.sqrt(total, out=total), _OVERFLOW_DISTANCE, out=total)
