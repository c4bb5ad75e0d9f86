"""Batch tokenization of texts into token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from skywake.llm import batches

_PIECES_PER_CALL = 256
_CALL_BYTES = 256 << 10
_REMEMBERED_BYTES = 24 << 20
# Lead bytes of multi-byte UTF-8 whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts without special tokens; special token strings are treated as plain text.

    Byte-level BPE never merges across the space before a word or the end of a run of letters. For
    such a tokenizer, texts are split at those boundaries and each piece's ids are stored in a
    size-limited cache. This yields the same ids much faster. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str) -> None:
        # Spark allocates one core per task, so extra threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._by_pieces = _is_plain_byte_bpe(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts yield no tokens."""
        if not self._by_pieces:
            return self._encode_each(texts)
        chunks = self._numbered_pieces(texts)
        # Arrow would otherwise retain its hash table's memory during the remaining steps.
        pa.default_memory_pool().release_unused()
        ids, token_counts = [], []
        for piece_indices, text_offsets in chunks:
            starts = self._piece_bounds[piece_indices]
            lengths = self._piece_bounds[piece_indices + 1] - starts
            ids.append(self._piece_ids[batches.ranges(starts, lengths)])
            token_counts.append(np.diff(batches.bounds_of(lengths)[text_offsets]))
        return np.concatenate(ids), batches.bounds_of(np.concatenate(token_counts))

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids, self._piece_bounds = np.zeros(0, self._id_type), np.zeros(
            1, np.int64
        )

    def _numbered_pieces(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the pieces' cache indices and the per-text offsets for each chunk of texts.

        Pieces missing from the cache are encoded and added to it.
        """
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunks, text_offsets = zip(
            *(_pieces(texts[rows]) for rows in batches.iter_text_ranges(texts))
        )
        n_cached = len(self._pieces)
        encoded = pa.chunked_array([self._pieces, *chunks]).dictionary_encode().chunks
        self._pieces = encoded[-1].dictionary if encoded else self._pieces
        ids, offsets = self._encode_pieces(self._pieces[n_cached:])
        self._piece_bounds = np.concatenate(
            [self._piece_bounds, offsets[1:] + len(self._piece_ids)]
        )
        self._piece_ids = np.concatenate([self._piece_ids, ids])
        indices = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32())[
            n_cached:
        ].to_numpy()
        return list(
            zip(np.split(indices, np.cumsum(list(map(len, chunks)))), text_offsets)
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pieces, then recover per-piece offsets from token byte lengths."""
        data, offsets = batches.to_utf8_buffer(pieces)
        can_concat = _word_boundary_mask(data, offsets)[offsets]
        can_concat[::_PIECES_PER_CALL] = False
        ids, _ = self._encode_each(batches.to_string_array(data, offsets[~can_concat]))
        return ids, np.searchsorted(batches.bounds_of(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, self._id_type)]
        token_counts = []
        for rows in batches.iter_text_ranges(texts, _CALL_BYTES):
            chunk = texts[rows].fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            chunk_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(chunk_ids), self._id_type))
            token_counts.extend(map(len, chunk_ids))
        return np.concatenate(ids), batches.bounds_of(np.array(token_counts, np.int64))


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a non-whitespace character in the same text."""
    next_bytes = data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[: len(next_bytes)] = (data[:-1] == 0x20) & (next_bytes > 0x20)
    for lead_byte in _WIDE_SPACE_LEADS:
        mask[: len(next_bytes)] &= next_bytes != lead_byte
    mask[offsets - 1] = False
    return mask


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return the flattened pieces with per-text offsets."""
    data, offsets = batches.to_utf8_buffer(texts)
    is_boundary = _word_boundary_mask(data, offsets)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    split_points = np.flatnonzero(is_boundary)
    return batches.to_string_array(data, split_points), np.searchsorted(
        split_points, offsets
    )
