"""Removes duplicate passages from a corpus using Rabin-Karp hashes of sliding word windows.

Every fixed-size word window is hashed, and Spark counts the hashes. Duplicate hashes are joined
back to their documents, where the matching windows are merged into maximal spans and removed.
Positions are not shuffled, because rehashing a document is cheaper than shuffling them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set

from skywake.llm import batches
from skywake.llm.batches import Words
from skywake.llm.corpus import (
    prevent_broadcast,
    deduplicate_by_id,
    make_temp_column_name,
    with_struct_fields,
)
from skywake.llm.repeats import KeyBatch, find_duplicate_keys
from skywake.sources.workspace import settled

_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from ``text`` every word window that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within one document. Duplicates
    are detected on the original input. Each word is removed with its trailing whitespace; the rest
    of the text is unchanged. Adds ``n_words``, ``n_removed`` and ``removed``, the maximal spans as
    zero-based word positions with exclusive ends.

    Texts shorter than one window are unchanged, and a null text stays null with a word count of 0.
    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive: {window_words}")
    docs = deduplicate_by_id(docs)
    keys_col = make_temp_column_name(docs)
    occurrences = find_duplicate_keys(docs, partial(_hash_windows, width=window_words))
    by_document = occurrences.repartition("doc_id").groupBy("doc_id")
    duplicates = prevent_broadcast(
        settled(by_document.agg(collect_set("key").alias(keys_col)))
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans(texts: pa.Array, keys: pa.Array) -> pa.Array:
        row_ranges = batches.iter_text_ranges(texts)
        return pa.concat_arrays(
            [
                _remove_repeated_spans(texts[rows], keys[rows], window_words)
                for rows in row_ranges
            ]
        )

    return with_struct_fields(
        docs.join(duplicates, "doc_id", "left"), remove_spans("text", keys_col)
    ).drop(keys_col)


def _enumerate_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of every window."""
    counts = np.maximum(words.counts - width + 1, 0)
    return batches.sizes_to_segment_ids(counts), batches.ranges(
        words.bounds[:-1], counts
    )


def _hash_windows(texts: pa.Array, width: int) -> KeyBatch:
    words = Words.of(texts)
    rows, starts = _enumerate_windows(words, width)
    bases = batches.BASE, batches.SECOND_BASE
    return KeyBatch(
        rows, *(words.rabin_karp(starts, starts + width, base) for base in bases)
    )


def _merge_repeated_windows(
    words: Words, duplicate_keys: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent repeated windows and return each span's row, start and end."""
    rows, starts = _enumerate_windows(words, width)
    hashes = words.rabin_karp(starts, starts + width).view(np.int64)
    is_duplicate = pc.is_in(hashes, value_set=duplicate_keys).to_numpy(
        zero_copy_only=False
    )
    rows = rows[is_duplicate]
    starts = starts[is_duplicate]
    is_span_start = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > width
    )
    return (
        rows[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + width,
    )


def _remove_repeated_spans(
    texts: pa.Array, duplicate_keys: pa.Array, width: int
) -> pa.StructArray:
    words = Words.of(texts)
    rows, starts, ends = _merge_repeated_windows(words, duplicate_keys.flatten(), width)
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))

    data, text_bounds = batches.to_utf8_buffer(texts)
    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(data))[ends], text_bounds[rows + 1]
    )
    segment_sizes = np.diff(
        np.column_stack([start_bytes, end_bytes]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    bytes_removed_before = batches.bounds_of(end_bytes - start_bytes)[span_bounds]
    cleaned = batches.to_string_array(
        data[keep_mask], text_bounds - bytes_removed_before
    ).cast(pa.string())

    relative_positions = [
        positions - words.bounds[rows] for positions in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(relative_positions, ["start", "end"])
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned, None),
        "n_words": words.counts,
        "n_removed": np.diff(batches.bounds_of(ends - starts)[span_bounds]),
        "removed": batches.to_list_array(spans, span_bounds),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
