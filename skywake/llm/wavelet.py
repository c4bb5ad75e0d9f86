"""File format for a shard of token ids: a compressed wavelet matrix with rank and select.

Ids are mapped to codes by descending frequency. Bit plane 0 holds each code's most significant bit;
the codes are then stably sorted by that bit, plane 1 holds their next bit, and so on. Traversing
the planes downwards with *rank* reads or counts a token, and traversing upwards with *select* finds
an occurrence. Each needs one block per plane, and only those blocks are read and decompressed.

Layout, all integers little-endian::

    header     "SKYWM001", then as uint64: token count, distinct id count, document count,
               bits per block, directory size in bytes
    directory  one Zstandard frame of int64: distinct ids in code order, document ids, document
               offsets, each plane's count of ones before each block and in total, block offsets
    blocks     one Zstandard frame of packed bits per block, ordered by plane

Every frame has a checksum, so corruption raises an error instead of returning incorrect tokens.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import BinaryIO

import numpy as np
import zstandard

from skywake.llm.batches import bounds_of

BLOCK_BITS = 1 << 16
_MAGIC = b"SKYWM001"
_HEADER_FORMAT = "<8s5Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def write_shard(
    file: BinaryIO,
    ids: np.ndarray,
    doc_ids: np.ndarray,
    doc_offsets: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> None:
    """Write a shard of at least one token. Document ``i`` spans offsets ``i`` to ``i + 1``."""
    # Process one block at a time so that the index arrays fit in the CPU cache.
    split_points = np.arange(block_bits, len(ids), block_bits)
    id_count = int(ids.max()) + 1
    frequencies = sum(
        np.bincount(block, minlength=id_count) for block in np.split(ids, split_points)
    )
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    id_to_code = np.zeros(id_count, np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = id_to_code[ids]

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    frames, ones_before = [], []
    for shift in reversed(range(_bit_plane_count(len(alphabet)))):
        zeros, ones = [], []
        for block in np.split(codes, split_points):
            bits = block & (1 << shift) != 0
            frames.append(compress(np.packbits(bits).tobytes()))
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
        ones_before.append(bounds_of(np.array(list(map(len, ones)))))
        np.concatenate(zeros + ones, out=codes)

    frame_offsets = bounds_of(np.array(list(map(len, frames))))
    tables = np.concatenate(
        [alphabet, doc_ids, doc_offsets, *ones_before, frame_offsets]
    )
    directory = compress(tables.astype("<i8").tobytes())
    sizes = len(ids), len(alphabet), len(doc_ids), block_bits, len(directory)
    file.write(
        b"".join([struct.pack(_HEADER_FORMAT, _MAGIC, *sizes), directory, *frames])
    )


def _bit_plane_count(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())


class ShardReader:
    """Random-access reader for an open shard file. Positions are zero-based within the shard."""

    def __init__(self, file: BinaryIO) -> None:
        header = file.read(_HEADER_BYTES)
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("not a shard of token ids")
        sizes = struct.unpack(_HEADER_FORMAT, header)[1:]
        self.n_tokens, n_ids, n_docs, self._block_bits, directory_bytes = sizes
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._planes = range(_bit_plane_count(n_ids))
        self._n_blocks = -(-self.n_tokens // self._block_bits)

        tables = np.frombuffer(self._decompress(file.read(directory_bytes)), "<i8")
        split_points = np.cumsum(
            [n_ids, n_docs, n_docs + 1, len(self._planes) * (self._n_blocks + 1)]
        )
        self._alphabet, self.doc_ids, self.doc_bounds, ones, frame_offsets = np.split(
            tables, split_points
        )
        self._ones_before = ones.reshape(len(self._planes), -1)
        self._zeros = self.n_tokens - self._ones_before[:, -1]
        self._frame_bounds = frame_offsets + _HEADER_BYTES + directory_bytes

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.n_tokens)).any():
            raise IndexError(f"positions must lie from 0 to {self.n_tokens - 1}")
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            rank, next_rank = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            codes = 2 * codes + next_rank - rank
            positions = np.where(
                next_rank > rank, self._zeros[plane] + rank, positions - rank
            )
        return self._alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in ``[start, end)``."""
        low, high = self._descend(
            token_id, start, self.n_tokens if end is None else end
        )
        return max(0, int(high - low))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        positions = np.arange(*self._descend(token_id, 0, self.n_tokens))
        for plane, bit in reversed(self._path(token_id)):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's sort, from the last plane to the first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            zeros, ones = np.split(codes, [self._zeros[plane]])
            ones |= 1 << shift
            codes = np.empty_like(codes)
            for block_index, ones_before in enumerate(
                self._ones_before[plane, :-1].tolist()
            ):
                bits = self._block(plane, block_index)
                start = block_index * self._block_bits
                for source, mask in (
                    (zeros[start - ones_before :], ~bits),
                    (ones[ones_before:], bits),
                ):
                    indices = np.flatnonzero(mask)
                    codes[start:][indices] = source[: len(indices)]
        return self._alphabet.astype("<u4")[codes]

    def _path(self, token_id: int) -> list[tuple[int, int]]:
        """Return the (plane, bit) pairs of an id's code, or an empty list if the id is absent."""
        codes = np.flatnonzero(self._alphabet == token_id).tolist()
        return [
            (p, code >> (self._planes[-1] - p) & 1)
            for code in codes
            for p in self._planes
        ]

    def _descend(self, token_id: int, start: int, end: int) -> np.ndarray:
        """Map an id's occurrences in ``[start, end)`` to their contiguous range at the leaf level."""
        path = self._path(token_id)
        bounds = np.clip([start, end], 0, self.n_tokens if path else 0)
        for plane, bit in path:
            ones = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ones if bit else bounds - ones
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = np.minimum(positions // self._block_bits, self._n_blocks - 1)
        local_ranks = self._look_up(
            plane, blocks, positions - blocks * self._block_bits, bounds_of
        )
        return self._ones_before[plane, blocks] + local_ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based rank n."""
        starts = np.arange(self._n_blocks) * self._block_bits
        block_ranks = (
            self._ones_before[plane, :-1]
            if bit
            else starts - self._ones_before[plane, :-1]
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        local_ranks = ranks - block_ranks[blocks]
        offsets = self._look_up(
            plane, blocks, local_ranks, lambda bits: np.flatnonzero(bits == bit)
        )
        return starts[blocks] + offsets

    def _look_up(
        self,
        plane: int,
        blocks: np.ndarray,
        indices: np.ndarray,
        build_table: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Index a lookup table built from each block's bits, reading each requested block once."""
        result = np.zeros(len(blocks), np.int64)
        order = np.argsort(blocks, kind="stable")
        unique_blocks, starts = np.unique(blocks[order], return_index=True)
        for block_index, queries in zip(
            unique_blocks.tolist(), np.split(order, starts[1:])
        ):
            result[queries] = build_table(self._block(plane, block_index))[
                indices[queries]
            ]
        return result

    def _block(self, plane: int, block_index: int) -> np.ndarray:
        frame = plane * self._n_blocks + block_index
        start, end = self._frame_bounds[frame : frame + 2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(self._decompress(self._file.read(end - start)), np.uint8)
        n_bits = min(self._block_bits, self.n_tokens - block_index * self._block_bits)
        return np.unpackbits(packed, count=n_bits).view(bool)
