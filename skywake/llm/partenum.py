"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets of similar size and high Jaccard similarity differ in at most k elements. Shingles are hashed
into more than k / 2 partitions, so in at least one partition the sets differ by at most one
element. Each partition is split into three cells, and every two-cell subset yields a signature:
the hash of the set's elements in those cells. Both sets have the same signature for the subset
that excludes the differing cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skywake.llm.batches import (
    Words,
    bounds_of,
    splitmix64_mix,
    ranges,
    sizes_to_segment_ids,
)
from skywake.llm.repeats import KeyBatch

_CELLS_PER_PARTITION = 3
_MAX_MATRIX_CELLS = 1 << 22


class PackedHashSets(NamedTuple):
    """Sets of 64-bit hashes, stored contiguously in a flat array."""

    values: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> list[np.ndarray]:
        """Return two independent, order-invariant checksums per set for detecting equal sets."""
        offsets = bounds_of(self.sizes)
        prefix_sums = (
            np.insert(np.cumsum(hashes), 0, 0)
            for hashes in (self.values, splitmix64_mix(self.values))
        )
        return [np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums]

    def overlaps(self) -> np.ndarray:
        """Compute the matrix of pairwise intersection sizes using incidence matrix products."""
        n_sets = len(self.sizes)
        codes, _ = pd.factorize(self.values)
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        rows = sizes_to_segment_ids(self.sizes)[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        n_columns = int(is_shared.sum())
        block_size = max(1, _MAX_MATRIX_CELLS // n_sets)
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        for block_start in range(0, n_columns, block_size):
            in_block = (columns >= block_start) & (columns < block_start + block_size)
            incidence = np.zeros(
                (n_sets, min(block_size, n_columns - block_start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - block_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def sets(self, texts: pa.Array) -> PackedHashSets:
        """Return the distinct shingle hashes of each text after ASCII lowercasing.

        A text shorter than the shingle size yields one shingle, and a text with no words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        rows = sizes_to_segment_ids(shingle_counts)
        starts = ranges(words.bounds[:-1], shingle_counts)
        ends = np.minimum(starts + self.shingle_words, words.bounds[rows + 1])
        hashes = splitmix64_mix(words.rabin_karp(starts, ends))
        is_first = (
            ~pd.Series(hashes + splitmix64_mix(np.arange(len(texts)))[rows])
            .duplicated()
            .to_numpy()
        )
        return PackedHashSets(
            hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))
        )

    def signatures(self, texts: pa.Array) -> KeyBatch:
        """Generate signatures such that any two matching, non-identical sets share at least one.

        A pair is matched in the size band of its larger set. Each set therefore emits signatures
        for its own band, and for the next band if it could match a set there.
        """
        sets = self.sets(texts)
        max_match_sizes = sets.sizes * 100 // self.percent
        upper_bounds = self._band_tops(int(max_match_sizes.max(initial=0)))
        own_bounds, match_bounds = (
            upper_bounds[np.searchsorted(upper_bounds, n)]
            for n in (sets.sizes, max_match_sizes)
        )
        band_signatures = [
            self._in_band(sets, rows, band_bounds[rows])
            for band_bounds, should_emit in (
                (own_bounds, sets.sizes > 0),
                (match_bounds, match_bounds > own_bounds),
            )
            for rows in [np.flatnonzero(should_emit)]
        ]
        rows, values = map(np.concatenate, zip(*band_signatures))
        return KeyBatch(rows, values, values)

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return the upper bound of each size band. A set and its matches span at most two bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < max_size:
            upper_bounds.append((upper_bounds[-1] + 1) * 100**2 // self.percent**2)
        return np.array(upper_bounds)

    def _most_differences(self, summed_sizes: np.ndarray) -> np.ndarray:
        return summed_sizes * (100 - self.percent) // (100 + self.percent)

    def _in_band(
        self, sets: PackedHashSets, rows: np.ndarray, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index and value of each signature for ``rows`` in the given size bands.

        Each band uses slightly more partitions than required, so similar sets share several
        signatures. A set can then prune the signatures that cover the fewest elements, which
        unrelated sets would also share. This is prefix filtering: when sorted by coverage, the
        first signature two sets share is preceded only by those their differences invalidate.
        """
        sizes = sets.sizes[rows]
        max_band_differences = self._most_differences(2 * upper_bounds)
        partition_counts = (max_band_differences + max_band_differences // 10) // 2 + 2
        cell_counts = partition_counts * _CELLS_PER_PARTITION
        cell_offsets = bounds_of(cell_counts)

        hashes = sets.values[ranges(bounds_of(sets.sizes)[rows], sizes)]
        scaled_hashes = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            cell_counts, sizes
        )
        cell_ids = np.repeat(cell_offsets[:-1], sizes) + (scaled_hashes >> 31)
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_sums, cell_ids, hashes)
        coverage = _leave_one_out_sums(np.bincount(cell_ids, minlength=len(cell_sums)))

        max_differences = self._most_differences(
            sizes + np.minimum(upper_bounds, sizes * 100 // self.percent)
        )
        max_invalidated = max_differences + (_CELLS_PER_PARTITION - 2) * np.minimum(
            max_differences, partition_counts
        )
        prefix_lengths = np.where(max_differences > 0, max_invalidated + 1, 0)
        set_ids = sizes_to_segment_ids(cell_counts)
        coverage_order = np.argsort((set_ids << 32) - coverage, kind="stable")
        selected = coverage_order[ranges(cell_offsets[:-1], prefix_lengths)]
        set_ids = set_ids[selected]
        subset_salts = splitmix64_mix(
            (upper_bounds[set_ids] << 32) + selected - cell_offsets[set_ids]
        )
        return rows[set_ids], _leave_one_out_sums(cell_sums)[selected] + subset_salts


def _leave_one_out_sums(cells: np.ndarray) -> np.ndarray:
    """For each cell, sum the other cells in its partition, giving one sum per subset."""
    partitions = cells.reshape(-1, _CELLS_PER_PARTITION)
    return (partitions.sum(axis=1, keepdims=True) - partitions).ravel()
