"""Column expressions for text and arrays, using only built-in Spark functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from skywake.functions.binding import let
from skywake.functions.clock import truncating_divide

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHUNK_SIZE = 128

CombineFn = Callable[[Column, Column], Column]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words matching ``pattern``; by default, split on ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def window_starts(words: Column, width: Column | int) -> Column:
    """Return the 1-based start positions of all sliding windows of ``width`` words."""
    last_start = size(words) - width + 1
    return when(last_start > 0, sequence(lit(1), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def count_where(values: Column, predicate: Callable[..., Column]) -> Column:
    """Count the array elements that satisfy a predicate."""
    return size(F.filter(values, predicate))


def total(values: Column, combine: CombineFn = operator.add) -> Column:
    """Fold an integer array with ``combine``, starting from 0; by default, sum it."""
    return aggregate(values, lit(0), lambda acc, x: combine(acc, x))


def running_totals(values: Column, combine: CombineFn = operator.add) -> Column:
    """Return the :func:`total` of every non-empty prefix of an integer array.

    Appending to an array copies it, so a single fold over a long array would take quadratic time.
    The array is scanned in chunks instead, each seeded with the total of the preceding chunks.
    """

    def scan(chunk: Column, initial: Column) -> Column:
        return aggregate(
            chunk,
            F.array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_chunks(array: Column) -> Column:
        chunk_indexes = sequence(
            lit(0), truncating_divide(size(array), _CHUNK_SIZE).cast("int")
        )
        return transform(
            chunk_indexes, lambda i: F.slice(array, i * _CHUNK_SIZE + 1, _CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        prefix_totals = scan(
            transform(chunks, lambda chunk: total(chunk, combine)), lit(0)
        )
        seeds = F.slice(prefix_totals, 1, size(chunks))
        return flatten(
            zip_with(chunks, seeds, lambda c, s: F.slice(scan(c, s), 2, _CHUNK_SIZE))
        )

    return let(let(values, split_into_chunks), scan_chunks)
