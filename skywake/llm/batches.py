"""Vectorised helpers for text in Arrow batches: byte buffers, tokenisation and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20
# Odd multipliers of two independent Rabin-Karp hashes modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def iter_text_ranges(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices of roughly ``target_bytes`` each. An oversized text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff(bounds_of(sizes)[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound task memory."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_ranges(batch["text"], target_bytes)
    )


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = bounds_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text, treating nulls as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`to_utf8_buffer`."""
    offset_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace.

    Attributes:
        starts: The byte offset of each word in the buffer returned by :func:`to_utf8_buffer`.
        hashes: A 64-bit hash of each word.
        bounds: The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words, and hash each distinct word once."""
        data, text_offsets = to_utf8_buffer(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        encoded = (
            to_string_array(data[in_word], bounds_of(sizes))
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return cls(
            starts,
            hashes[encoded.indices.to_numpy()],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rabin_karp(
        self, starts: np.ndarray, ends: np.ndarray, base: int = BASE
    ) -> np.ndarray:
        """Return the polynomial hash in ``base`` of the word hashes in each ``[start, end)`` window.

        Updating a rolling hash is sequential. The difference of two prefix sums gives the same
        value, in constant time for a window of any width.
        """
        num_words = len(self.hashes)
        inverse_powers = np.cumprod(np.full(num_words, pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes * inverse_powers, out=prefix_sums[1:])
        powers = np.cumprod(np.full(num_words, base, np.uint64))
        return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]
